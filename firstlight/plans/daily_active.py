"""Jobs that produce, resume and backfill daily active user (DAU) records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, from_json, lit

from firstlight.defaults import DAU_GROUP, DAU_INDEX_PREFIX, STARTUP_TOPIC, ZONE
from firstlight.functions.rendering import format_dau_json
from firstlight.operators import first_seen
from firstlight.operators.activity import device_days
from firstlight.operators.logs import filter_rejected, filter_valid
from firstlight.plans.inputs import read_parsed_logs, read_parsed_startup_topic
from firstlight.schemas import DAU_COLUMNS, DAU_RECORD_SCHEMA, DEVICE_DAY_KEY
from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sinks.services import KafkaSink, SearchIndexSink
from firstlight.sinks.tables import rebalance_for_write, publish
from firstlight.sources.tables import read_table, stream_table
from firstlight.sources.topics import KafkaTopic, open_topic, open_retained_topic
from firstlight.streaming.collector import Collector
from firstlight.streaming.consumer import REJECT_COLUMNS
from firstlight.streaming.daily_active import DailyActive
from firstlight.streaming.day_sets import ExpiringIndexer, ResumedIndexer
from firstlight.streaming.job import CATCH_UP, Pace, run_stages
from firstlight.streaming.recovery import run_recovery_drill
from firstlight.workspace import cached, resolve_job_folder, run_concurrently


def dau_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str = STARTUP_TOPIC,
    group: str = DAU_GROUP,
    brokers: str | None = None,
    search_nodes: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Consume the startup topic and store the first startup to arrive per device and day.

    Returns one row per ``dt`` and ``mid``. Late records count toward their event date, with no
    lateness limit. Invalid records are quarantined. Offsets are committed only after a batch is
    written, so crashes and batch boundaries do not affect the result.

    If ``brokers`` is set, reads from Kafka, starting at the latest offset on the first run. If
    ``search_nodes`` is set, also writes the documents to a search index.
    """
    source = open_topic(data_dir, topic, group, brokers, pace.files_per_batch)
    search_index = SearchIndexSink(search_nodes) if search_nodes else None
    job = DailyActive(
        spark,
        resolve_job_folder(spark, "daily-active", out_dir),
        zone,
        group,
        search_index,
    )
    job.run(source.stream(spark), pace)
    return job.documents()


def dau_stream_processing_day(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    brokers: str | None = None,
    search_nodes: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Index DAU documents by arrival date, deduplicating with per-day device sets that expire.

    Intended for consumers that depend on this layout: one row per ``index_name`` and ``mid``. A
    startup is dropped if its device is already in the set for its day, which expires after 24 hours
    without a record. A late startup overwrites its device's document in the current index, so index
    sizes drift from the true counts; ``dau_stream`` avoids this. See ``dau_stream`` for ``brokers``
    and ``search_nodes``.
    """
    job_dir = resolve_job_folder(spark, "arrival-day", out_dir)
    search_index = _build_arrival_day_sink(search_nodes)
    job = ExpiringIndexer(spark, job_dir, zone, DAU_GROUP, search_index=search_index)
    topic = open_topic(
        data_dir, STARTUP_TOPIC, DAU_GROUP, brokers, pace.files_per_batch
    )
    job.run(topic.stream(spark), pace)
    return job.indexes.table.read().select(_index_name(), *DAU_COLUMNS)


def dau_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    group: str = DAU_GROUP,
    brokers: str | None = None,
    search_nodes: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Resume from a stopped job's offsets and deduplication state, and process the backlog.

    A partition whose offset is missing or no longer retained starts at the latest offset and is
    listed in ``subscription.json``. Startups not in the seen-device sets are merged by arrival date
    into a copy of the indexes, which is returned in full. See ``dau_stream`` for ``brokers`` and
    ``search_nodes``.
    """
    job_dir = resolve_job_folder(spark, "resume", out_dir)
    search_index = _build_arrival_day_sink(search_nodes)
    job = ResumedIndexer(spark, job_dir, zone, group, search_index=search_index)
    topic = open_topic(data_dir, STARTUP_TOPIC, group, brokers, pace.files_per_batch)
    index_df, seen_devices_df, offsets_df = (
        read_table(spark, data_dir, name)
        for name in ("dau_index", "seen_devices", "offset_ledger")
    )
    _, backlog_df = run_concurrently(
        spark,
        lambda: job.take_over(index_df, seen_devices_df),
        lambda: job.resume(topic, offsets_df),
    )
    job.run(backlog_df, pace)
    return job.indexes.table.read()


def dau_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = 3,
    fail_at: int = 1,
    zone: str = ZONE,
) -> DataFrame:
    """Simulate a crash between a batch's write and its commit, then reconcile record counts.

    Returns one row per partition, computed from the recovered job's output: ``records`` broken down
    into ``rejected``, ``suppressed`` and ``kept``, plus the ``saved_offset``. The values match those
    of a run without a crash.
    """
    topic = open_retained_topic(data_dir, STARTUP_TOPIC)
    job_dir = resolve_job_folder(spark, "recovery-drill", out_dir)
    return run_recovery_drill(spark, topic, job_dir, batches, fail_at, zone).accounts()


def logs_to_dau(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Run the collector, then the DAU job on its startup topic, until both catch up.

    Each stage has its own checkpoint and quarantine. Returns one row per day and device, from the
    first startup received, with its ``log_id``. Non-startup events never mark a device as active.
    """
    job_dir = resolve_job_folder(spark, "logs-to-dau", out_dir)
    collector = Collector(spark, f"{job_dir}/collector", zone)
    collector.run(stream_table(spark, data_dir, "app_logs"))
    job = DailyActive(spark, f"{job_dir}/daily_active", zone)
    job.run(collector.topic(STARTUP_TOPIC).stream(spark))
    return job.table.read().select(*DAU_COLUMNS, col("record_offset").alias("log_id"))


def dau_live_services(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    brokers: str | None = None,
    search_nodes: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the collector and the DAU job concurrently on a processing-time trigger.

    If ``brokers`` is set, they communicate through Kafka; otherwise the DAU job reads the retained
    topic and the collector's topic directory. If ``search_nodes`` is set, documents are also written
    to a search index. Both run indefinitely if ``pace`` is live, and otherwise stop once both have
    caught up. A batch that exceeds the trigger interval logs a warning.
    """
    job_dir = resolve_job_folder(spark, "services", out_dir)
    kafka_sink = KafkaSink(brokers) if brokers else None
    search_index = SearchIndexSink(search_nodes) if search_nodes else None
    collector = Collector(spark, f"{job_dir}/collector", zone, broker=kafka_sink)
    job = DailyActive(spark, f"{job_dir}/daily_active", zone, search_index=search_index)
    if brokers:
        topic = KafkaTopic(brokers, STARTUP_TOPIC, job.group)
        startups_df = topic.since(datetime.now(UTC)).stream(spark)
    else:
        retained_df = open_retained_topic(
            data_dir, STARTUP_TOPIC, pace.files_per_batch
        ).stream(spark)
        startups_df = retained_df.unionByName(
            collector.topic(STARTUP_TOPIC).stream(spark)
        )
    logs_df = stream_table(spark, data_dir, "app_logs", pace.files_per_batch)
    run_stages([(collector, logs_df), (job, startups_df)], pace)
    return job.documents()


def dau_first_seen(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Compute DAU records from raw logs in a single batch, using event time.

    Returns one row per day and device, from the first startup ordered by ``ts`` and ``log_id``, with
    that day's ``startups`` count. A rerun overwrites only the date partitions it has rows for.
    """
    dau_df = first_seen.get_earliest_startups(
        filter_valid(read_parsed_logs(spark, data_dir, zone))
    )
    return publish(
        dau_df, f"{resolve_job_folder(spark, 'first-seen', out_dir)}/dau", ["dt"]
    )


def dau_backfill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Backfill the DAU history by upserting the entire retained topic, keyed by day and device.

    Keeps the record with the earliest event time, preferring the existing row on ties. Returns the
    backfilled copy, where ``action`` marks each row as ``kept``, ``replaced`` or ``inserted``.
    """
    job_dir = resolve_job_folder(spark, "backfill", out_dir)
    history_table = KeyedTable(
        spark,
        f"{job_dir}/history",
        f"{DAU_RECORD_SCHEMA}, action string",
        DEVICE_DAY_KEY,
        ["dt"],
    )
    with cached(read_parsed_startup_topic(spark, data_dir, zone)) as startups_df:
        rejected_df = filter_rejected(startups_df).select(*REJECT_COLUMNS).distinct()
        publish(rejected_df, f"{job_dir}/quarantine")
        return history_table.merge(
            read_table(spark, data_dir, "dau_index"),
            lambda existing_df: first_seen.backfill(
                existing_df, filter_valid(startups_df)
            ),
        )


def dau_bulk_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the stored records as JSON Lines for bulk loading, partitioned by index.

    Null fields are omitted. The files are read back and parsed to validate the row count. Returns
    ``index_name``, ``doc_id`` and ``doc``.
    """
    path = f"{resolve_job_folder(spark, 'bulk-export', out_dir)}/documents"
    index_df = read_table(spark, data_dir, "dau_index")
    documents_df = rebalance_for_write(index_df, ["index_date"]).select(
        format_dau_json().alias("doc"), _index_name()
    )
    lines_df = publish(
        documents_df, path, ["index_name"], rebalance=False, file_format="text"
    )
    parsed_doc = from_json("doc", DAU_RECORD_SCHEMA, {"mode": "FAILFAST"})
    exported_df = lines_df.select(
        "index_name", parsed_doc["mid"].alias("doc_id"), "doc"
    )
    _check_count(
        "exported documents",
        exported_df.agg(count("doc_id")).first()[0],
        index_df.count(),
    )
    return exported_df


def reindex_by_event_day(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Migrate arrival-date indexes to event-date indexes, deduplicating by device and day.

    Keeps the row from the earliest index and records that index's date as ``source_index_date``.
    Fails if the sum of ``copies`` does not match the source row count.
    """
    index_df = read_table(spark, data_dir, "dau_index")
    source_date = col("index_date").alias("source_index_date")
    path = f"{resolve_job_folder(spark, 'reindex', out_dir)}/dau"
    migrated_df = publish(
        device_days(index_df).select(*DAU_COLUMNS, source_date, "copies"), path, ["dt"]
    )
    _check_count(
        "migrated rows",
        migrated_df.agg(F.sum("copies")).first()[0] or 0,
        index_df.count(),
    )
    return migrated_df


def _build_arrival_day_sink(search_nodes: str | None) -> SearchIndexSink | None:
    index_template = f"{DAU_INDEX_PREFIX}{{index_date}}"
    return SearchIndexSink(search_nodes, index_template) if search_nodes else None


def _index_name() -> Column:
    return concat(lit(DAU_INDEX_PREFIX), "index_date").alias("index_name")


def _check_count(label: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RuntimeError(f"read back {actual} {label}, but the source has {expected}")
