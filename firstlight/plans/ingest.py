"""Jobs that collect, archive, parse and validate log lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from firstlight.defaults import DEFAULT_GROUP, EVENT_TOPIC, ZONE
from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.operators import delivery, logs, repairs, sketches, traffic
from firstlight.operators.facts import FACT_COLUMNS, extract_log_facts
from firstlight.operators.per_row import ensure_parallelism
from firstlight.plans.inputs import read_parsed_logs, read_parsed_startup_topic
from firstlight.schemas import COMMON_FIELDS, POSITION_COLUMNS
from firstlight.session import clone_session
from firstlight.sinks.archive import (
    TARGET_FILE_BYTES,
    filter_archivable,
    read_archived_lines,
    compact_archive,
    repartition_by_hour,
    open_log_archive,
)
from firstlight.sinks.services import KafkaSink
from firstlight.sinks.tables import publish
from firstlight.sources.tables import read_table, stream_table
from firstlight.sources.topics import open_retained_topic
from firstlight.streaming.collector import Collector
from firstlight.streaming.consumer import REJECT_COLUMNS
from firstlight.streaming.events import EventLanding
from firstlight.streaming.job import CATCH_UP, Pace
from firstlight.workspace import (
    cached,
    resolve_job_folder,
    materialize,
    new_run_folder,
    scratch_space,
    run_concurrently,
)


def collect_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    topics_dir: str | None = None,
    brokers: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Archive every raw line by day, then route it unchanged to the startup or event topic.

    All lines, including malformed ones, are archived first so that a parser or broker failure loses
    no data. A JSON object whose top-level ``start`` is present, non-null and non-empty is a
    ``STARTUP``; any other object is an ``EVENT``. The rest are quarantined as ``bad_json`` or
    ``not_object``. Returns every request with its ``ingest_dt`` and ``route``, read back from the
    outputs.

    If ``brokers`` is set, writes to Kafka topics and returns only the quarantined requests.
    """
    job_dir = resolve_job_folder(spark, "collector", out_dir)
    kafka_sink = KafkaSink(brokers) if brokers else None
    job = Collector(spark, job_dir, zone, archive_dir, topics_dir, kafka_sink)
    job.run(stream_table(spark, data_dir, "app_logs", pace.files_per_batch), pace)
    return job.routed_lines()


def archive_replay(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write the text archive and replay its lines through routing, as after a broker outage.

    Returns ``line_count`` and ``byte_count`` per ingest date and route. A body containing newlines
    is read back as fragments, which are routed independently and usually quarantined.
    """
    job_dir = resolve_job_folder(spark, "archive-replay", out_dir)
    logs_df = logs.with_ingest_day(
        ensure_parallelism(read_table(spark, data_dir, "app_logs")), zone
    )
    archive = open_log_archive(spark, f"{job_dir}/archive")
    archive.replace_partitions(filter_archivable(logs_df))
    destination = when(logs.is_routable(), col("route")).otherwise("quarantine")
    routed_df = logs.route_lines(read_archived_lines(archive)).withColumn(
        "outlet", destination
    )
    replayed_df = publish(
        routed_df, f"{new_run_folder(job_dir)}/replayed", ["outlet"], rebalance=False
    )
    return replayed_df.groupBy("ingest_dt", "route").agg(
        count("*").alias("line_count"), F.sum(octet_length("body")).alias("byte_count")
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    archive_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    zone: str = ZONE,
) -> DataFrame:
    """Compact the small archive files of each completed day without changing their contents.

    Compacts the collector's archive in ``archive_dir``; if unset, ``app_logs`` is first archived by
    hour. Returns one row per day, with the line count, byte count and checksum read from the files
    after compaction, and the file counts before and after. The latest day is not compacted.
    """
    archive = open_log_archive(spark, resolve_job_folder(spark, "archive", archive_dir))
    if not archive_dir:
        logs_df = logs.with_ingest_day(read_table(spark, data_dir, "app_logs"), zone)
        archive.replace_partitions(
            repartition_by_hour(filter_archivable(logs_df), zone)
        )
    with scratch_space(spark) as persist_result:
        return persist_result(compact_archive(archive, file_bytes))


def split_log_facts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Flatten raw logs into typed page view, action and error fact tables, partitioned by date.

    Resent lines are deduplicated and invalid lines are quarantined. Returns the union of all three
    tables. A rerun overwrites only the date partitions it has rows for.
    """
    job_dir = resolve_job_folder(spark, "log-facts", out_dir)
    parsed_df = read_parsed_logs(spark, data_dir, zone).select(
        "log_id", "body", "mid", "ts", "reason"
    )
    with cached(parsed_df) as logs_df, cached(
        extract_log_facts(logs.filter_valid(logs_df), zone)
    ) as facts_df:

        def write_fact_table(fact: str) -> DataFrame:
            table_df = facts_df.filter(col("fact") == fact).select(*FACT_COLUMNS[fact])
            return publish(table_df, f"{job_dir}/{fact}s", ["dt"])

        rejected_df = logs.filter_rejected(logs_df).select("log_id", "reason", "body")
        write_quarantine = partial(publish, rejected_df, f"{job_dir}/quarantine")
        _, *fact_dfs = run_concurrently(
            spark,
            write_quarantine,
            *(partial(write_fact_table, fact) for fact in FACT_COLUMNS),
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)


def parse_startups(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Parse valid startup records into a typed table with date and hour columns.

    Returns one row per record. Apps send inconsistent types, so numbers and booleans in ``common``
    are cast to strings, and ``ts`` may be quoted, fractional or in scientific notation. Strings are
    never trimmed or normalized.
    """
    startups_df = logs.filter_valid(read_parsed_startup_topic(spark, data_dir, zone))
    return startups_df.select(
        *POSITION_COLUMNS, *COMMON_FIELDS, "ts", "dt", "hr"
    ).distinct()


def startup_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid startup records with their topic position and rejection reason.

    ``reason`` is the first applicable of ``bad_json``, ``not_object``, ``no_common``, ``no_mid``
    and ``no_ts``. The raw value is preserved so that it can be fixed and replayed.
    """
    rejected_df = logs.filter_rejected(
        read_parsed_startup_topic(spark, data_dir, ZONE)
    ).select(*REJECT_COLUMNS)
    return publish(
        rejected_df.distinct(),
        f"{resolve_job_folder(spark, 'rejects', out_dir)}/quarantine",
    )


def salvage_startups(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Repair startups rejected only for their timestamp, and flag those that add an active device.

    Returns one row per such record. ``repair`` names the fix: ``grouped_digits`` strips commas,
    ``microseconds`` converts to milliseconds, and ``arrival_time`` is the fallback. ``adds_device``
    is true if the device has no valid record on that day.
    """
    return repairs.repair_timestamps(
        read_parsed_startup_topic(spark, data_dir, zone), zone
    )


def enrich_startup_json(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Add date and hour to each valid startup's JSON, preserving all other fields.

    Intended for consumers that need the full payload rather than a fixed schema. Returns one row per
    record; ``doc`` has top-level ``dt`` and ``hr`` fields, which overwrite any sent by the app.
    """
    startups_df = read_parsed_startup_topic(
        clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), data_dir, zone
    )
    enriched_df = logs.with_enriched_json(
        logs.filter_valid(startups_df), "record_value"
    )
    return materialize(
        enriched_df.select(*POSITION_COLUMNS, "dt", "hr", "doc").distinct(),
        reader=spark,
    )


def event_landing_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    group: str = DEFAULT_GROUP,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest the event topic into a table partitioned by date and hour, deduplicating resent lines.

    Returns one row per distinct valid line, with the topic position of its first arrival. Late
    events are written to the partition for their event time.
    """
    job = EventLanding(
        spark, resolve_job_folder(spark, "event-landing", out_dir), zone, group
    )
    job.run(
        open_retained_topic(data_dir, EVENT_TOPIC, pace.files_per_batch).stream(spark),
        pace,
    )
    return job.events.read().select(*POSITION_COLUMNS, *job.columns)


def archive_topic_reconcile(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find collected lines that never reached their topic, and store them for replay.

    A line is delivered if its topic has a record with identical text. Returns one row per
    undelivered line: ``lost`` if the topic has had a record since the line was received, otherwise
    ``pending``.
    """
    logs_df = ensure_parallelism(read_table(spark, data_dir, "app_logs"))
    undelivered_df = delivery.undelivered_lines(
        logs_df, read_table(spark, data_dir, "topic_records")
    )
    path = (
        f"{new_run_folder(resolve_job_folder(spark, 'reconcile', out_dir))}/undelivered"
    )
    return publish(undelivered_df, path, ["topic"], rebalance=False).drop("body")


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the time between them, to help size deduplication state.

    Returns one row per duplicated non-empty body, identified by ``first_log_id``, with its
    ``copies``, their ``senders`` and the ``span_ms`` between the first and last occurrence.
    """
    return traffic.find_duplicate_bodies(read_table(spark, data_dir, "app_logs"))


def log_field_profile(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Profile the fields and JSON types observed in the logs, and when each was seen.

    Surfaces schema drift before it breaks a job. Returns one row per ``scope`` (``top`` or
    ``common``), field name and type, with the line count and the first and last ingest date.
    """
    logs_df = read_table(
        clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), data_dir, "app_logs"
    )
    return materialize(
        traffic.profile_fields(ensure_parallelism(logs_df), zone), reader=spark
    )


def sender_quality(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Report traffic and invalid lines per sender and day, to find broken or flooding clients.

    ``unroutable`` counts bodies that are not JSON objects, ``incomplete`` counts objects that fail
    validation, and ``devices`` counts distinct devices in the valid lines.
    """
    return traffic.compute_sender_totals(read_parsed_logs(spark, data_dir, zone))


def heavy_devices(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, zone: str = ZONE
) -> DataFrame:
    """Find each day's heavy-hitter devices using bounded memory.

    These devices would skew any job keyed by device. Every device with at least ``share`` of an
    ingest date's valid lines is returned with a ``line_estimate``. Devices below half that share
    are never returned.
    """
    return sketches.find_frequent_devices(
        logs.filter_valid(read_parsed_logs(spark, data_dir, zone)), share
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Estimate ingestion latency percentiles, to help choose a watermark for late data.

    Returns one row per ingest date, with the 50th, 95th and 99th percentiles of arrival time minus
    event time. Records from devices with clock skew are included.
    """
    return sketches.estimate_delay_quantiles(
        logs.filter_valid(read_parsed_logs(spark, data_dir, zone))
    )
