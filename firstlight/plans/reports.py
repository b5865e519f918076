"""Reports on the stored daily active user (DAU) history.

A *device-day* is a distinct (day, device) pair, with attributes taken from its earliest index.
"""

from pyspark.sql import DataFrame, SparkSession

from firstlight.operators import activity, audits, engagement, identity, sketches
from firstlight.plans.inputs import read_active_days, read_device_days
from firstlight.sinks.tables import publish
from firstlight.sources.tables import read_table
from firstlight.workspace import resolve_job_folder


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices and accounts, with the day-over-day change.

    ``signed_out`` counts the devices without an account. A day without devices counts as 0.
    """
    return activity.daily_totals(read_device_days(spark, data_dir, "uid"))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices by hour and compare them with the previous day.

    Returns 24 rows per day: the ``devices`` first seen in the hour, the running total, and the
    previous day's running total at that hour, if available.
    """
    return activity.hourly_curve(read_device_days(spark, data_dir, "hr"))


def dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices per install channel, with share and rank.

    Channel values are not normalized; null and empty values are included. Ties share a rank.
    """
    return activity.channel_shares(read_device_days(spark, data_dir, "ch"))


def dau_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of weekly active devices by area, channel and version, with subtotals.

    Weeks start on Monday. ``rolled_up`` is a bitmask of the rolled-up dimensions (area = 4,
    channel = 2, version = 1), which distinguishes a subtotal from a null in the data.
    """
    return activity.weekly_cube(read_device_days(spark, data_dir, "ar", "ch", "vc"))


def rolling_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts, plus stickiness.

    Returns one row per active day, using trailing windows of 1, 7 and 30 calendar days that
    include that day. ``stickiness`` is DAU / MAU.
    """
    return engagement.rolling_counts(read_active_days(spark, data_dir))


def approx_rolling_actives(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and monthly active devices per channel from stored daily sketches.

    Returns one row per day and channel, computed from the sketches alone, with a standard error
    below 1%.
    """
    daily_sketches = sketches.build_daily_channel_sketches(
        read_table(spark, data_dir, "dau_index")
    )
    path = f"{resolve_job_folder(spark, 'channel-sketches', out_dir)}/sketches"
    return sketches.estimate_rolling_actives(publish(daily_sketches, path))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily activity into new, retained, returned and lapsed devices.

    ``retained`` devices were also active the previous day; ``returned`` devices were last active
    before that. ``lapsed`` devices were active the previous day but not the current one.
    """
    return engagement.growth(read_active_days(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for cohorts defined by first active day and install channel.

    Returns one row per cohort and ``day_offset`` with an active device. Later activity counts
    regardless of its channel.
    """
    return engagement.retention(read_device_days(spark, data_dir, "ch"))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's active days and streaks of consecutive active days.

    Returns one row per device. ``longest_from`` is the start of the longest streak, with ties
    going to the earliest.
    """
    return engagement.streaks(read_active_days(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app version's daily share, and the cumulative share on that version or newer.

    Only versions with a prefix like ``v2.10.0`` are included. They are ordered by major, minor and
    patch number, ignoring any suffix.
    """
    return activity.version_shares(read_device_days(spark, data_dir, "vc"))


def device_version_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each device's app version history as an SCD Type 2 table for point-in-time lookups.

    Each period covers [``valid_from``, ``valid_to``) and ends where the next starts; the last is
    open-ended. Inactive days and days without a version do not close a period.
    """
    periods = engagement.version_periods(read_device_days(spark, data_dir, "vc"))
    return publish(
        periods, f"{resolve_job_folder(spark, 'version-history', out_dir)}/versions"
    )


def dau_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each channel's daily active devices relative to the prior week.

    ``baseline`` is the median of the previous seven days; more than double is a ``spike``, less
    than half a ``drop``. Covers every day from a week after the oldest index until the latest,
    incomplete one.
    """
    first_day, last_day = activity.index_day_range(
        read_table(spark, data_dir, "dau_index")
    )
    device_days = read_device_days(spark, data_dir, "ch")
    return activity.channel_anomalies(device_days, first_day, last_day)


def index_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily index's document count with the true device count for that day.

    Indexes are named by arrival date, so late events and clock skew put documents in another day's
    index. Returns one row per index, with its documents broken down by event date and the
    ``drift`` from ``true_dau``.
    """
    return audits.index_drift(read_table(spark, data_dir, "dau_index"))


def device_account_groups(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Group devices into connected components linked by shared accounts.

    Returns one row per device, with the group's minimum device ID as ``group_mid`` and the group's
    device and account counts.
    """
    groups = identity.build_device_groups(read_table(spark, data_dir, "dau_index"))
    return publish(
        groups, f"{resolve_job_folder(spark, 'account-groups', out_dir)}/groups"
    )


def person_dau(
    spark: SparkSession,
    data_dir: str,
    *,
    max_devices: int = identity.MAX_DEVICES_PER_ACCOUNT,
) -> DataFrame:
    """Count daily active people by linking devices through shared, non-public accounts.

    An account on more than ``max_devices`` devices is treated as public. Returns one row per day,
    with its ``devices``, the ``persons`` they resolve to, and the ``new_persons`` first seen on it.
    """
    return identity.count_daily_persons(
        read_table(spark, data_dir, "dau_index"), max_devices
    )
