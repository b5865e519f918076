"""Streaming jobs that incrementally update metric tables from startups and log lines."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.defaults import STARTUP_TOPIC, ZONE
from firstlight.schemas import DAU_INDEX_SCHEMA
from firstlight.sources.tables import stream_files, stream_table, table_path
from firstlight.sources.topics import open_retained_topic
from firstlight.streaming.bounded import DailyEstimates
from firstlight.streaming.counters import HourlyCounters, SlidingActives
from firstlight.streaming.devices import DeviceProfiles, NewDevices
from firstlight.streaming.events import FirstEvents, Sessions
from firstlight.streaming.job import CATCH_UP, Pace
from firstlight.workspace import resolve_job_folder


def dau_counter_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain exact hourly counts of active devices, with a running total for each day.

    A device counts once per day, in the hour of its first startup to arrive. Returns one row per
    day and hour with active devices. Late records increment the counts for their event date.
    """
    job = HourlyCounters(
        spark, resolve_job_folder(spark, "hourly-counters", out_dir), zone
    )
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.counters.read()


def approx_dau_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Estimate daily active devices using state that does not grow with device cardinality.

    Returns one row per day. ``dau_estimate`` has a standard error below 1% and is unaffected by
    duplicates.
    """
    job = DailyEstimates(
        spark, resolve_job_folder(spark, "daily-estimates", out_dir), zone
    )
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.estimates.read()


def new_device_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Emit devices that are not in the DAU history, with their install channel.

    Returns one row per new device, from its first startup to arrive.
    """
    job_dir = resolve_job_folder(spark, "new-devices", out_dir)
    job = NewDevices(spark, job_dir, zone, history=_stream_history(spark, data_dir))
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.devices()


def device_profile_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain one profile per device, bootstrapped from the history and updated with each batch.

    A profile holds the device's first and last event time, its ``active_days``, and ``last_vc``, the
    version from its latest record that has one. Late records never overwrite newer values.
    """
    job_dir = resolve_job_folder(spark, "device-profiles", out_dir)
    job = DeviceProfiles(spark, job_dir, zone, history=_stream_history(spark, data_dir))
    job.run(
        open_retained_topic(data_dir, STARTUP_TOPIC, pace.files_per_batch).stream(
            spark
        ),
        pace,
    )
    return job.profiles()


def sliding_actives_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count active devices across all log lines in one-hour windows that slide every 15 minutes.

    Windows use ingestion time. Returns one row per window with valid lines, including open windows.
    Out-of-order lines are still counted.
    """
    job = SlidingActives(
        spark, resolve_job_folder(spark, "sliding-actives", out_dir), zone
    )
    job.run(stream_table(spark, data_dir, "app_logs", pace.files_per_batch), pace)
    return job.windows.read()


def app_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each device's log lines using a 30-minute inactivity gap.

    Sessions use event time and may span midnight; resent lines are deduplicated. Returns one row per
    session, open or closed. An arbitrarily late line may extend a session or merge two.
    """
    job = Sessions(spark, resolve_job_folder(spark, "sessions", out_dir), zone)
    job.run(stream_table(spark, data_dir, "app_logs", pace.files_per_batch), pace)
    return job.sessions()


def startup_first_event_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    zone: str = ZONE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Measure the time from each startup to its first event, and find startups without one.

    Returns one row per startup, with the device's next event within a minute and the ``wait_ms``,
    or nulls if there is none. Late events are still matched to their startup.
    """
    job = FirstEvents(spark, resolve_job_folder(spark, "first-events", out_dir), zone)
    job.run(stream_table(spark, data_dir, "app_logs", pace.files_per_batch), pace)
    return job.pairs()


def _stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the DAU history in a single batch, so no record is processed before it is loaded."""
    return stream_files(spark, table_path(data_dir, "dau_index"), DAU_INDEX_SCHEMA)
