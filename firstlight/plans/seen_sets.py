"""Jobs that deduplicate startups by day and device, and audit the seen sets used to do so."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from firstlight.defaults import SEEN_SET_PREFIX, STARTUP_TOPIC, ZONE
from firstlight.operators import audits, first_seen, repairs, sketches
from firstlight.operators.logs import filter_valid
from firstlight.plans.inputs import read_parsed_startup_topic
from firstlight.schemas import DEVICE_DAY_KEY, POSITION_COLUMNS, SEEN_DEVICES_SCHEMA
from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sinks.tables import publish
from firstlight.sources.tables import read_table
from firstlight.sources.topics import open_retained_topic
from firstlight.streaming.bounded import BoundedDedup
from firstlight.streaming.day_sets import ExpiringDedup
from firstlight.streaming.job import CATCH_UP, Pace
from firstlight.workspace import resolve_job_folder


def seen_set_check(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Classify startups as new, already in the stored seen sets, or duplicate.

    Returns one row per valid record. ``status`` is ``seen`` if the device is in that day's set.
    Otherwise it is ``new`` for the first arrival per day and device, and ``repeat`` for the rest.
    """
    startups = filter_valid(read_parsed_startup_topic(spark, data_dir, zone))
    return first_seen.classify_startups(
        startups, read_table(spark, data_dir, "seen_devices")
    )


def seen_set_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Merge the topic's devices into the stored seen sets and refresh each set's TTL.

    Returns one row per ``set_key`` and member, with an ``added`` flag. ``expires_at`` applies to
    the whole set and is 24 hours after the last record for its day, even if that record's device
    was already seen. No members are removed.
    """
    path = f"{resolve_job_folder(spark, 'seen-sets', out_dir)}/seen"
    schema = f"{SEEN_DEVICES_SCHEMA}, added boolean, expires_at timestamp"
    startups = filter_valid(read_parsed_startup_topic(spark, data_dir, zone))
    merged_sets = KeyedTable(spark, path, schema, DEVICE_DAY_KEY, ["dt"]).merge(
        read_table(spark, data_dir, "seen_devices"),
        lambda stored: first_seen.merge_seen_sets(stored, startups),
    )
    set_key = concat(lit(SEEN_SET_PREFIX), "dt").alias("set_key")
    return merged_sets.select(set_key, "mid", "added", "expires_at")


def dedup_bounded_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    grace_days: int = 1,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate startups with bounded state, quarantining those too late or too far in the future.

    Returns one row per day and device with a record dated within a day of its arrival. Spark's
    state store evicts a day once no such record can still arrive. Records outside that window are
    counted and written to ``diverted``. Records from a partition that lags by more than
    ``grace_days`` are checked against the table.
    """
    job = BoundedDedup(
        spark, resolve_job_folder(spark, "bounded-dedup", out_dir), zone, grace_days
    )
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.first_seen.read()


def dedup_ttl_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate startups using sets with a 24-hour idle TTL, to expose duplicates after expiry.

    Returns one row per emitted record; ``emission`` is its 1-based sequence number per day and
    device. Every record refreshes the TTL of its day's whole set, based on broker time.
    """
    job = ExpiringDedup(
        spark, resolve_job_folder(spark, "expiring-dedup", out_dir), zone
    )
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.emissions().select(*POSITION_COLUMNS, *DEVICE_DAY_KEY, "ts", "emission")


def approx_seen_filter(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Check startups against a persisted Bloom filter of the seen sets, which stores no device IDs.

    Returns one row per day and device in the topic. ``maybe_seen`` is true for every set member,
    with a false positive rate of about 0.4%.
    """
    bloom_filter = publish(
        sketches.build_bloom_filter(read_table(spark, data_dir, "seen_devices")),
        f"{resolve_job_folder(spark, 'seen-filter', out_dir)}/filter",
    )
    device_days = (
        filter_valid(read_parsed_startup_topic(spark, data_dir, zone))
        .select(*DEVICE_DAY_KEY)
        .distinct()
    )
    return sketches.probe_bloom_filter(device_days, bloom_filter)


def late_startups(spark: SparkSession, data_dir: str, *, zone: str = ZONE) -> DataFrame:
    """Report how late startups arrive, and how many devices a late-data cutoff would drop.

    Returns one row per arrival day and ``days_late``, which is negative for clocks that run ahead.
    ``first_seen`` counts the ``records`` that were the first for their day and device.
    """
    return first_seen.summarize_lateness(
        filter_valid(read_parsed_startup_topic(spark, data_dir, zone)), zone
    )


def seen_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seen sets with the DAU index and return the mismatches.

    ``no_document`` devices were marked as seen but never indexed, so the counts miss them.
    ``not_seen`` devices are indexed but missing from the seen sets, so they could be written twice.
    These are reported for the latest two days only, since older sets have expired.
    """
    seen_devices = read_table(spark, data_dir, "seen_devices")
    return audits.seen_mismatches(
        seen_devices, read_table(spark, data_dir, "dau_index")
    )


def restore_lost_documents(
    spark: SparkSession, data_dir: str, *, zone: str = ZONE
) -> DataFrame:
    """Rebuild documents from the topic for devices that were marked as seen but never indexed.

    A resumed job would always drop these devices as duplicates. Returns one row per affected day
    and device still retained in the topic: the document for its earliest-arriving startup, with
    that record's partition and offset.
    """
    return repairs.rebuild_lost_documents(
        read_table(spark, data_dir, "seen_devices"),
        read_table(spark, data_dir, "dau_index"),
        filter_valid(read_parsed_startup_topic(spark, data_dir, zone)),
    )
