"""Topic consumer jobs that resolve start offsets and track progress per consumer group."""

import logging
from abc import abstractmethod
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from firstlight import files
from firstlight.defaults import DEFAULT_GROUP, ZONE
from firstlight.operators.logs import parse_lines, filter_rejected, filter_valid
from firstlight.operators.offsets import (
    PARTITION_KEY,
    get_offset_ranges,
    get_partition_bounds,
    resolve_start_offsets,
)
from firstlight.operators.per_row import ensure_parallelism
from firstlight.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    DAU_COLUMNS,
    OFFSET_LEDGER_SCHEMA,
    POSITION_COLUMNS,
)
from firstlight.sinks.offset_store import OffsetStore
from firstlight.sinks.tables import SEED_BATCH_ID
from firstlight.sources.tables import literal_dataframe
from firstlight.sources.topics import Topic
from firstlight.streaming.job import Report, StreamJob
from firstlight.streaming.state import (
    ROCKSDB_STATE_CONF,
    union_with_aggregates,
    get_aggregate_rows,
    get_input_rows,
)
from firstlight.workspace import run_concurrently

log = logging.getLogger(__name__)

REJECT_COLUMNS = (*POSITION_COLUMNS, "reason", "record_value")


class Consumer(StreamJob):
    """Commits every partition's offset to ``ledger`` after each batch is written.

    Restarts recover from Spark's checkpoint. The ledger is for auditing, and lets a job in a new
    directory ``resume`` where this one stopped. It therefore includes start offsets and idle
    partitions, and its offsets never decrease. Offsets are also saved to ``offset_store``, if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = ZONE,
        group: str = DEFAULT_GROUP,
        offset_store: OffsetStore | None = None,
    ):
        super().__init__(spark, folder, zone)
        self.group = group
        self.offset_store = offset_store
        self.ledger = self.log_table(
            "ledger", f"{OFFSET_LEDGER_SCHEMA}, records bigint, rejected bigint"
        )
        self._first_ledger_batch = 0
        self._positions: dict[tuple[str, int], int] | None = None

    @abstractmethod
    def consume(self, df: DataFrame, batch_id: int) -> Report:
        """Write a batch of prepared records."""

    def process(self, df: DataFrame, batch_id: int) -> Report:
        # One row per partition.
        ranges_df = get_offset_ranges(df)
        report, ranges = run_concurrently(
            self.spark, lambda: self.consume(df, batch_id), ranges_df.collect
        )
        self.save_ranges(ranges, batch_id)
        offsets = {
            row.partition_id: (row.from_offset, row.until_offset)
            for row in sorted(ranges)
        }
        return report | {"offsets": offsets}

    def save_ranges(self, ranges: Sequence[tuple], batch_id: int) -> None:
        """Advance and commit partition offsets from a batch's ``get_offset_ranges`` result."""
        if self._positions is None:
            ends = (
                self.ledger.read()
                .groupBy(*PARTITION_KEY)
                .agg(F.max("until_offset"))
                .collect()
            )
            self._positions = {
                (topic, partition): end for topic, partition, end in ends
            }
        commits = {tp: (end, end, 0, 0) for tp, end in self._positions.items()}
        for topic, partition, start, end, *counts in ranges:
            position = self._positions.get((topic, partition), start)
            commits[topic, partition] = (
                max(start, position),
                max(end, position),
                *counts,
            )

        ledger_batch_id = self._first_ledger_batch + batch_id
        now = datetime.now(UTC)
        rows = [
            (topic, self.group, partition, ledger_batch_id, start, end, now, *counts)
            for (topic, partition), (start, end, *counts) in commits.items()
        ]
        commits_df = literal_dataframe(self.spark, self.ledger.schema, rows)
        if self.offset_store:
            self.offset_store.save(commits_df)
        self.ledger.append(commits_df, batch_id)
        self._positions = {tp: end for tp, (_, end, *_) in commits.items()}

    def subscribe(self, topic: Topic, at: Column | None = None) -> DataFrame:
        """Stream records appended after timestamp ``at``, or from the latest offsets by default."""

        def plan_subscription() -> dict:
            if at is None:
                bounds_df = topic.bounds(self.spark)
            else:
                bounds_df = get_partition_bounds(
                    topic.read(self.spark).filter(col("appended_at") <= at)
                )
            offsets_df = bounds_df.select("partition_id", "end_offset", lit("latest"))
            return _build_subscription(offsets_df.collect(), newest_batch=None)

        return self._stream_from(topic, plan_subscription)

    def resume(self, topic: Topic, ledger_df: DataFrame) -> DataFrame:
        """Stream from this group's committed offsets in ``ledger_df``, falling back to latest."""

        def plan_subscription() -> dict:
            group_df = ledger_df.filter(
                (col("topic") == topic.name) & (col("group_id") == self.group)
            )
            bounds_df = topic.bounds(self.spark).withColumn("group_id", lit(self.group))
            resolved_df = resolve_start_offsets(bounds_df, group_df)
            offsets_df = resolved_df.select(
                "partition_id", "start_offset", "start_mode"
            )
            return _build_subscription(
                *run_concurrently(
                    self.spark,
                    offsets_df.collect,
                    lambda: group_df.agg(F.max("batch_id")).first()[0],
                )
            )

        return self._stream_from(topic, plan_subscription)

    def subscription(self) -> dict | None:
        """Load the saved start offsets, start modes and partitions that started ``at_latest``."""
        return files.read_json(self.spark, f"{self.folder}/subscription.json")

    def _stream_from(
        self, topic: Topic, plan_subscription: Callable[[], dict]
    ) -> DataFrame:
        """Open the stream, resolving start offsets only once so a restart can't skip records."""
        subscription = self.subscription()
        if subscription is None:
            subscription = plan_subscription()
            files.write_json(
                self.spark, f"{self.folder}/subscription.json", subscription
            )
            log.info(
                "group %s joins topic %s: %s", self.group, topic.name, subscription
            )
        self._first_ledger_batch = subscription["first_ledger_batch"]
        offsets = dict(subscription["starts"])
        if not self.ledger.parts():
            empty_ranges = [
                (topic.name, p, offset, offset, 0, 0) for p, offset in offsets.items()
            ]
            self.save_ranges(empty_ranges, SEED_BATCH_ID)
        return topic.stream(self.spark, offsets)


def _build_subscription(
    offsets: Sequence[tuple[int, int, str]], newest_batch: int | None
) -> dict:
    """Build the subscription metadata.

    Ledger batch IDs continue after ``newest_batch``, with one reserved for the start offsets.
    """
    return {
        "starts": [(partition, offset) for partition, offset, _ in offsets],
        "modes": [(partition, mode) for partition, _, mode in offsets],
        "at_latest": sorted(
            partition for partition, _, mode in offsets if mode != "saved"
        ),
        "first_ledger_batch": 1 if newest_batch is None else newest_batch + 2,
    }


class TopicCopy(Consumer):
    """Copies consumed records unchanged to the ``records`` table."""

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.records = self.log_table(
            "records", f"{ARRIVAL_SCHEMA}, record_key string, record_value string"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.distinct().withColumn("reason", lit(None).cast("string"))

    def consume(self, df: DataFrame, batch_id: int) -> Report:
        return {"delivered": self.records.append(df, batch_id)}

    def delivered(self) -> DataFrame:
        """Return the delivered records, deduplicated across batches."""
        records_df = self.records.read()
        return records_df.distinct() if len(self.records.parts()) > 1 else records_df


class LogConsumer(Consumer):
    """Parses records as log lines and writes invalid ones to ``quarantine``."""

    # Parsed columns that ``store`` needs in addition to the arrival-order columns.
    columns: tuple[str, ...] = DAU_COLUMNS

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.quarantine = self.log_table(
            "quarantine",
            "partition_id bigint, record_offset bigint, reason string, record_value string",
        )

    @abstractmethod
    def store(self, valid_df: DataFrame, batch_id: int) -> Report:
        """Write a batch's valid records, which may contain duplicates."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("topic", *ARRIVAL_ORDER, "record_value")

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.parse(ensure_parallelism(df))

    def parse(self, df: DataFrame) -> DataFrame:
        rejected_value = when(col("reason").isNotNull(), col("record_value"))
        return parse_lines(df, "record_value", self.zone).select(
            "topic",
            *ARRIVAL_ORDER,
            *self.columns,
            "reason",
            rejected_value.alias("rejected_value"),
        )

    def consume(self, df: DataFrame, batch_id: int) -> Report:
        rejected_df = (
            filter_rejected(df)
            .select(*POSITION_COLUMNS, "reason", "rejected_value")
            .distinct()
        )
        report, rejected_count = run_concurrently(
            self.spark,
            lambda: self.store(
                filter_valid(df).select(*ARRIVAL_ORDER, *self.columns), batch_id
            ),
            lambda: self.quarantine.append(rejected_df.toDF(*REJECT_COLUMNS), batch_id),
        )
        return {"rejected": rejected_count, **report}

    def rejects(self) -> DataFrame:
        """Return the quarantined records, deduplicated across batches."""
        return self.quarantine.read().distinct()


class AggregatingConsumer(LogConsumer):
    """Aggregates log lines to one row per key in the state store to avoid table lookups.

    While a batch is being written, ``folded`` holds the aggregate rows for that batch's keys.
    """

    output_mode = "update"
    # Eviction of expired state can wait until the next non-empty batch.
    settings = {
        **ROCKSDB_STATE_CONF,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    folded: DataFrame

    @abstractmethod
    def fold(self, valid_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Return the streaming aggregate of ``valid_df``, the valid lines parsed from ``raw_df``."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = self.parse(stream_df)
        valid_df = filter_valid(parsed_df).select(*ARRIVAL_ORDER, *self.columns)
        return union_with_aggregates(parsed_df, self.fold(valid_df, stream_df))

    def prepare(self, df: DataFrame) -> DataFrame:
        return df

    def process(self, df: DataFrame, batch_id: int) -> Report:
        self.folded = get_aggregate_rows(df)
        return super().process(get_input_rows(df), batch_id)
