"""Jobs for topic subscription, offset management, and topic and consumer group monitoring."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstlight.defaults import (
    BATCH_SECONDS,
    DAU_GROUP,
    DEFAULT_GROUP,
    STARTUP_TOPIC,
    ZONE,
)
from firstlight.functions.clock import HOUR_SECONDS, plus_seconds
from firstlight.operators import delivery, first_seen, offsets
from firstlight.operators.logs import filter_valid
from firstlight.plans.inputs import read_parsed_startup_topic
from firstlight.schemas import ARRIVAL_ORDER, DEVICE_DAY_KEY, POSITION_COLUMNS
from firstlight.sinks.offset_store import OffsetStore
from firstlight.sinks.tables import publish
from firstlight.sources.tables import literal_dataframe, read_table
from firstlight.sources.topics import FileTopic, open_topic
from firstlight.streaming.consumer import TopicCopy
from firstlight.streaming.job import CATCH_UP, Pace
from firstlight.workspace import cached, resolve_job_folder, new_run_folder

_HANDOVER_SCHEMA = (
    "run_number int, partition_id bigint, start_mode string, from_offset bigint, "
    "records bigint, saved_offset bigint"
)


def subscribe_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str = STARTUP_TOPIC,
    group: str = DEFAULT_GROUP,
    hours_back: int = 24,
    brokers: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Consume and store a topic from its end offsets as of ``hours_back`` before its latest record.

    This is how a group without committed offsets starts. Returns one unparsed row per record
    received. A restart resumes from the checkpoint instead of seeking to the end again. If
    ``brokers`` is set, reads from Kafka starting at the current end offsets.
    """
    source = open_topic(data_dir, topic, group, brokers, pace.files_per_batch)
    start_time = None if brokers else _lookback_cutoff(source.read(spark), hours_back)
    job = TopicCopy(
        spark, resolve_job_folder(spark, "subscription", out_dir), group=group
    )
    job.run(job.subscribe(source, at=start_time), pace)
    return job.delivered().select(
        *POSITION_COLUMNS, "appended_at", "record_key", "record_value"
    )


def resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str = STARTUP_TOPIC,
    group: str = "REPORT_GROUP",
    brokers: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Resume a consumer group from its committed offsets and record the offset ranges read.

    The committed offset is the end of the group's latest batch, even if that batch rewound it. A
    partition whose offset is missing or no longer retained starts at its end offset. Returns one
    unparsed row per record. If ``brokers`` is set, reads from Kafka.
    """
    source = open_topic(data_dir, topic, group, brokers, pace.files_per_batch)
    job = TopicCopy(
        spark, resolve_job_folder(spark, "resumed-group", out_dir), group=group
    )
    job.run(job.resume(source, read_table(spark, data_dir, "offset_ledger")), pace)
    return job.delivered().select(*POSITION_COLUMNS, "record_value")


def saved_offsets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save each group's current offsets as one string map per topic, and load them back.

    Returns one row per topic, group and partition, with the map's ``offset_key`` and the most
    recently committed offset, which is not necessarily the highest.
    """
    store = OffsetStore(
        spark, f"{resolve_job_folder(spark, 'offset-store', out_dir)}/offsets"
    )
    store.save(read_table(spark, data_dir, "offset_ledger"))
    return store.load()


def offset_store_handover(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    store_dir: str | None = None,
    topic: str = STARTUP_TOPIC,
    group: str = DAU_GROUP,
    runs: int = 2,
    brokers: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Consume a topic without gaps or duplicates across runs that share only the offset store.

    Each run loads the group's offsets from the store in ``store_dir``, writes the records it
    receives, and commits every partition's offset after each batch. An empty store is seeded from
    the ledger. Each run except the last reads a snapshot of the retained topic one day older than
    the next run's; if ``brokers`` is set, every run reads the live Kafka topic. Returns one row
    per run and partition, including idle partitions.
    """
    job_dir = resolve_job_folder(spark, "handover", out_dir)
    store = OffsetStore(spark, store_dir or f"{job_dir}/offsets")
    if store.load().isEmpty():
        store.save(read_table(spark, data_dir, "offset_ledger"))
    rows = []
    for run in range(1, runs + 1):
        source = open_topic(data_dir, topic, group, brokers, pace.files_per_batch)
        if run < runs and not brokers:
            source = _topic_as_of(spark, source, hours_back=24 * (runs - run))
        job = TopicCopy(spark, new_run_folder(job_dir), group=group, offset_store=store)
        records = job.resume(source, store.as_ledger())
        job.run(records, pace if run == runs else replace(pace, live=False))
        rows += [(run, *summary) for summary in _summarize_run(job, topic)]
    return literal_dataframe(spark, _HANDOVER_SCHEMA, rows)


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's restart plan: starting offsets, backlog and what would be skipped.

    Returns one row per group and partition of its topic. ``start_mode`` is ``saved``, ``latest`` if
    no offset is committed, or ``reset`` if the offset is no longer retained. The last two skip the
    whole partition.
    """
    return offsets.build_restart_plan(*_read_records_and_ledger(spark, data_dir))


def day_replay_ranges(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Find the offset ranges needed to rebuild a day's index without replaying the whole topic.

    Returns one row per day and partition in which any of the day's ``devices`` first arrived. Late
    records extend a range past the end of the day. ``until_offset`` is exclusive.
    """
    startups = filter_valid(read_parsed_startup_topic(spark, data_dir, zone))
    return offsets.get_replay_ranges(first_seen.get_first_arrival_offsets(startups))


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_seconds: int = BATCH_SECONDS,
    zone: str = ZONE,
) -> DataFrame:
    """Report offset ranges and input, rejected and kept record counts per batch and partition.

    Batches are ``batch_seconds`` windows of broker time, so this shows the load on the DAU job
    without running it. ``kept`` counts the first arrival of each device-day.
    """
    path = f"{resolve_job_folder(spark, 'batch-metrics', out_dir)}/metrics"
    parsed = read_parsed_startup_topic(spark, data_dir, zone).select(
        *ARRIVAL_ORDER, *DEVICE_DAY_KEY, "reason"
    )
    with cached(parsed) as records:
        return publish(first_seen.compute_batch_counts(records, batch_seconds), path)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly consumer lag for each group.

    Lag is measured in offsets at the end of every hour with records: total lag, maximum partition
    lag and the number of lagging partitions. Until a group commits an offset, its lag is measured
    from the partition's earliest offset.
    """
    return offsets.compute_hourly_lag(*_read_records_and_ledger(spark, data_dir))


def offset_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batches where a consumer skipped or replayed offsets.

    Returns one row per batch that doesn't start at ``expected_offset`` (the end of the previous
    batch), classified as a ``gap`` or a ``replay`` of ``offset_count`` offsets.
    """
    return offsets.find_ledger_discontinuities(
        read_table(spark, data_dir, "offset_ledger")
    )


def record_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each group read once, repeatedly, never, or over a batch interval late.

    Returns one row per group and partition. An unread record is ``skipped`` if the group advanced
    past it, which violates at-least-once delivery, and ``pending`` otherwise.
    """
    return delivery.delivery_audit(*_read_records_and_ledger(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition for load, offset gaps and duplicate deliveries.

    ``load_ratio`` is the partition's distinct record count relative to the topic average.
    """
    return offsets.compute_partition_health(
        read_table(spark, data_dir, "topic_records")
    )


def _read_records_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "topic_records")
    return records, read_table(spark, data_dir, "offset_ledger")


def _lookback_cutoff(records: DataFrame, hours: int) -> Column:
    return plus_seconds(
        records.agg(F.max("appended_at")).scalar(), -hours * HOUR_SECONDS
    )


def _topic_as_of(spark: SparkSession, topic: FileTopic, hours_back: int) -> FileTopic:
    records = topic.read(spark)
    snapshot = records.filter(
        col("appended_at") <= _lookback_cutoff(records, hours_back)
    )
    end_offsets = (
        offsets.get_partition_bounds(snapshot)
        .select("partition_id", "end_offset")
        .collect()
    )
    return replace(topic, ends=dict(end_offsets))


def _summarize_run(job: TopicCopy, topic: str) -> list[tuple]:
    """Return each partition's start mode, start offset, record count and committed offset."""
    matches_subscription = (col("topic") == topic) & (col("group_id") == job.group)
    group_offsets = job.offset_store.load().filter(matches_subscription)
    committed = dict(group_offsets.select("partition_id", "saved_offset").collect())
    record_counts = dict(job.delivered().groupBy("partition_id").count().collect())
    start_offsets, modes = (
        dict(job.subscription()[name]) for name in ("starts", "modes")
    )
    return [
        (
            partition,
            modes[partition],
            start,
            record_counts.get(partition, 0),
            committed[partition],
        )
        for partition, start in start_offsets.items()
    ]
