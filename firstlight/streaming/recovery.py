"""Recovery drill that injects a failure into the daily-active job between write and offset commit."""

import logging
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from firstlight.defaults import ZONE
from firstlight.schemas import TOPIC_RECORDS_SCHEMA
from firstlight.sinks.tables import Table
from firstlight.sources.topics import FileTopic, Topic
from firstlight.streaming.daily_active import DailyActive

log = logging.getLogger(__name__)


class _FailBeforeCommit(DailyActive):
    """Fails after writing a batch but before committing its offsets."""

    failed_as_planned = False

    def save_ranges(self, offset_ranges: Sequence[tuple], batch_id: int) -> None:
        self.failed_as_planned = True
        raise RuntimeError(f"recovery drill: planned failure in batch {batch_id}")


def replay_in_slices(
    spark: SparkSession, topic: Topic, folder: str, num_slices: int
) -> Iterator[FileTopic]:
    """Replay a topic's retained records into ``folder`` in equal slices of arrival time.

    Yields the cumulative copy after each slice. Slices completed by an earlier replay are kept.
    """
    records = topic.read(spark)
    arrival = col("appended_at")
    arrival_range = records.agg(
        unix_micros(F.min(arrival)), unix_micros(F.max(arrival))
    ).first()
    min_us, max_us = (micros or 0 for micros in arrival_range)
    slice_us = (max_us - min_us) // num_slices + 1
    boundaries = [
        timestamp_micros(lit(max_us - i * slice_us)) for i in range(num_slices, -1, -1)
    ]
    replay_table = Table(spark, folder, TOPIC_RECORDS_SCHEMA)
    for slice_id, (start, end) in enumerate(pairwise(boundaries)):
        replay_table.append(
            records.filter((arrival > start) & (arrival <= end)), slice_id
        )
        yield FileTopic(folder, topic.name, nested=True)


def run_recovery_drill(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    num_batches: int,
    fail_at: int,
    zone: str = ZONE,
) -> DailyActive:
    """Replay ``topic`` in ``num_batches`` batches and crash the job in batch ``fail_at``.

    If that batch is empty, the next non-empty one fails. Returns the restarted job, which recovered
    from ``folder`` alone and ran to completion.
    """
    if not 0 <= fail_at < num_batches:
        raise ValueError(
            f"fail_at must be one of the {num_batches} batches, counted from 0"
        )
    failing_job = _FailBeforeCommit(spark, folder, zone)
    for slice_id, replay_topic in enumerate(
        replay_in_slices(spark, topic, f"{folder}/feed", num_batches)
    ):
        should_fail = slice_id >= fail_at and not failing_job.failed_as_planned
        job = failing_job if should_fail else DailyActive(spark, folder, zone)
        try:
            job.run(replay_topic.stream(spark))
        except StreamingQueryException:
            if not (should_fail and failing_job.failed_as_planned):
                raise
            log.info(
                "the job failed as planned; its successor starts from the saved progress"
            )
    if job is failing_job:
        job = DailyActive(spark, folder, zone)
        job.run(replay_topic.stream(spark))
    return job
