"""Shared streaming job support: triggers, checkpointing, table compaction and per-batch reports."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstlight import files
from firstlight.defaults import BATCH_SECONDS, ZONE
from firstlight.session import SMALL_BATCH_CONF, get_local_mode_conf, unless_set
from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sinks.tables import Table
from firstlight.streaming.state import count_rows
from firstlight.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

Report = dict[str, Any]

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available input and stop, or run every ``batch_seconds`` if ``live``."""

    live: bool = False
    batch_seconds: float = BATCH_SECONDS
    files_per_batch: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        if self.live:
            return {
                "processingTime": f"{round(self.batch_seconds * 1000)} milliseconds"
            }
        return {"availableNow": True}


CATCH_UP = Pace()


class StreamJob(ABC):
    """Applies each micro-batch to the tables in ``folder``.

    Spark commits a batch only after ``process`` returns, and replays uncommitted batches. Table
    writes are atomic and idempotent per batch, which gives exactly-once semantics.
    """

    output_mode = "append"
    compact_every = 20
    settings: Mapping[str, str] = SMALL_BATCH_CONF

    def __init__(self, spark: SparkSession, folder: str, zone: str = ZONE):
        self.spark = spark
        self.folder = folder
        self.zone = zone
        self.outputs: list[Table] = []
        self._keyed_tables: list[KeyedTable] = []
        self._log_tables: list[Table] = []
        self._held = ExitStack()
        self._pace = CATCH_UP

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that must run on the stream itself, such as stateful operators."""
        return stream

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Return the input rows for ``process``. They are computed once and cached for the batch."""
        return batch

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> Report:
        """Write a non-empty batch and return the metrics for its report."""

    def start(
        self, stream: DataFrame, trigger_config: Pace = CATCH_UP
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        checkpoint = f"{self.folder}/progress"
        if not files.exists(self.spark, checkpoint):
            self._refuse_used_outputs()
        self._pace = trigger_config
        # A streaming query copies the session config when it starts.
        with unless_set(
            self.spark, {**self.settings, **get_local_mode_conf(self.spark)}
        ):
            writer = self.transform(stream).writeStream.outputMode(self.output_mode)
            writer = writer.option("checkpointLocation", checkpoint).trigger(
                **trigger_config.trigger()
            )
            return writer.foreachBatch(self.apply).start()

    def run(self, stream: DataFrame, trigger_config: Pace = CATCH_UP) -> None:
        """Start the streaming query and block until it terminates."""
        query = self.start(stream, trigger_config)
        try:
            self.watch(query)
        finally:
            query.stop()

    def watch(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, and raise if it failed."""
        query.awaitTermination()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if batch_id and batch_id % self.compact_every == 0:
            self._compact(batch_id)
        with self._adaptive(batch.sparkSession), self._held:
            rows = self.hold(self.prepare(batch))
            input_count, aggregate_count = count_rows(rows)
            if input_count or aggregate_count:
                metrics = {"rows": input_count, **self.process(rows, batch_id)}
                self._report(batch_id, metrics, time.monotonic() - start_time)

    def reports(self) -> list[Report]:
        """Return the stored reports of all non-empty batches, oldest first."""
        names = files.find(self.spark, self.folder, "reports/*.json")
        return [files.read_json(self.spark, f"{self.folder}/{name}") for name in names]

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Register and return an output table that supports upserts and deletes."""
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key, partition_by
        )
        self.outputs.append(table.versions)
        self._keyed_tables.append(table)
        return table

    def log_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Register and return an append-only output table."""
        table = Table(self.spark, f"{self.folder}/{name}", schema, partition_by)
        self.outputs.append(table)
        self._log_tables.append(table)
        return table

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` from their first use until the batch ends."""
        return self._held.enter_context(cached(rows))

    def side_by_side(self, **actions: Callable[[], Any]) -> Report:
        """Run independent Spark actions concurrently and return their results by name."""
        return dict(zip(actions, run_concurrently(self.spark, *actions.values())))

    @contextmanager
    def _adaptive(self, session: SparkSession) -> Iterator[None]:
        """Temporarily apply the job's AQE setting. Stateful streams disable AQE, but writes need it."""
        previous_aqe = session.conf.get(_AQE_SETTING)
        session.conf.set(_AQE_SETTING, self.spark.conf.get(_AQE_SETTING))
        try:
            yield
        finally:
            session.conf.set(_AQE_SETTING, previous_aqe)

    def _compact(self, batch_id: int) -> None:
        """Run tiered compaction: merge ``compact_every`` batches, then that many merges, and so on.

        The cost is proportional to the data those batches wrote. Only major compactions, which
        reach back to the first batch and become increasingly rare, fully rewrite updated partitions.
        """
        num_batches = self.compact_every
        while batch_id % (num_batches * self.compact_every) == 0:
            num_batches *= self.compact_every
        start_batch_id = batch_id - num_batches
        is_major = start_batch_id == 0 and num_batches > self.compact_every
        actions = [table.compact for table in self._log_tables]
        actions += [
            table.rewrite if is_major else table.compact for table in self._keyed_tables
        ]
        run_concurrently(
            self.spark,
            *(partial(action, start_batch_id, batch_id) for action in actions),
        )

    def _refuse_used_outputs(self) -> None:
        """Raise if an output already has batches: a new query's IDs restart at 0 and look like replays."""
        for table in self.outputs:
            if table.next_batch_id() > 0:
                raise FileExistsError(
                    f"{table.path} holds the batches of another stream"
                )

    def _report(self, batch_id: int, metrics: Report, elapsed_seconds: float) -> None:
        report = {"batch_id": batch_id, **metrics, "seconds": round(elapsed_seconds, 3)}
        path = f"{self.folder}/reports/{batch_id:012d}.json"
        if files.read_json(self.spark, path) is None:
            files.write_json(self.spark, path, report)
        is_lagging = self._pace.live and elapsed_seconds > self._pace.batch_seconds
        log.log(
            logging.WARNING if is_lagging else logging.INFO,
            "%s %s",
            type(self).__name__,
            report,
        )


def run_stages(
    stages: Sequence[tuple[StreamJob, DataFrame]], trigger_config: Pace
) -> None:
    """Run chained jobs concurrently on processing-time triggers, stopping all if any terminates.

    Unless ``trigger_config.live`` is set, all jobs stop as soon as the last one has caught up.
    """
    with ExitStack() as stack:
        queries = []
        for job, stream in stages:
            queries.append(job.start(stream, replace(trigger_config, live=True)))
            stack.callback(queries[-1].stop)
        if trigger_config.live:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        else:
            for query in queries:
                query.processAllAvailable()
