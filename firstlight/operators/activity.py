"""Daily and weekly metrics from the stored daily-active indexes.

Devices are unique within an index, so each has at most one row per index day. ``mid`` is therefore
not a skewed key here, and the history is repartitioned by it once for all per-device steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    length,
    lit,
    map_from_entries,
    nullif,
    rank,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from firstlight.functions.clock import day_number, format_epoch_day, hour_text
from firstlight.operators.grouping import first_per_key, with_previous_day_value
from firstlight.schemas import DEVICE_DAY_KEY

_VERSION_PATTERN = r"\Av0*([0-9]+)\.0*([0-9]+)\.0*([0-9]+)"
# Bit set in a cube row's ``rolled_up`` grouping id when the dimension is rolled up.
_CUBE_BITS = {"ar": 4, "ch": 2, "vc": 1}


def device_days(index: DataFrame) -> DataFrame:
    """Deduplicate by day and device, keeping the earliest index's row; add ``copies``, ``day``."""
    by_device = index.repartition("mid")
    deduplicated = first_per_key(
        by_device, DEVICE_DAY_KEY, ["index_date"], copies=count("*")
    )
    return deduplicated.withColumn("day", day_number("dt"))


def active_days(index: DataFrame) -> DataFrame:
    """Return only the keys of ``device_days``, avoiding the cost of choosing among duplicates."""
    distinct_keys = index.select(*DEVICE_DAY_KEY).repartition("mid").distinct()
    return distinct_keys.withColumn("day", day_number("dt"))


def index_day_range(index: DataFrame) -> tuple[int, int]:
    """Return the epoch days of the earliest and latest index, or zeros if there are none."""
    first, last = index.agg(
        *map(day_number, [F.min("index_date"), F.max("index_date")])
    ).first()
    return first or 0, last or 0


def daily_totals(daily_activity: DataFrame) -> DataFrame:
    """Count devices, accounts and signed-out devices per day, with the day-over-day DAU change."""
    account = nullif("uid", lit(""))
    totals = daily_activity.groupBy("dt", "day").agg(
        count("*").alias("dau"),
        count_distinct(account).alias("accounts"),
        count_if(account.isNull()).alias("signed_out"),
    )
    return (
        with_previous_day_value(totals, "dau", "before")
        .withColumn("dau_change", col("dau") - coalesce("before", lit(0)))
        .drop("day", "before")
    )


def with_running_total(hourly: DataFrame) -> DataFrame:
    """Add ``devices_so_far``, the running total of ``devices`` by ``hr`` within each ``dt``."""
    running_total = F.sum("devices").over(Window.partitionBy("dt").orderBy("hr"))
    return hourly.withColumn("devices_so_far", running_total)


def hourly_curve(daily_activity: DataFrame) -> DataFrame:
    """Return all 24 hours of each day, with running totals for that day and the previous day."""
    counts_by_hour = map_from_entries(collect_list(struct("hr", "count")))
    all_hours = transform(sequence(lit(0), lit(23)), hour_text)
    hourly = (
        daily_activity.groupBy("dt", "day", "hr")
        .count()
        .groupBy("dt", "day")
        .agg(counts_by_hour.alias("counts"))
        .withColumn("hr", explode(all_hours))
        .withColumn("devices", coalesce(try_element_at("counts", "hr"), lit(0)))
    )
    curve = with_previous_day_value(
        with_running_total(hourly), "devices_so_far", "yesterday_so_far", "hr"
    )
    return curve.drop("day", "counts")


def channel_shares(daily_activity: DataFrame) -> DataFrame:
    """Count devices per day and install channel, with the channel's share and rank."""
    day_window = Window.partitionBy("dt")
    return (
        daily_activity.groupBy("dt", "ch")
        .agg(count("*").alias("devices"))
        .withColumn("day_share", col("devices") / F.sum("devices").over(day_window))
        .withColumn(
            "channel_rank", rank().over(day_window.orderBy(col("devices").desc()))
        )
    )


def weekly_cube(daily_activity: DataFrame) -> DataFrame:
    """Count weekly device-days and distinct devices over a cube of area, channel and version.

    A device has at most seven entries per week, and devices with identical entries are
    pre-aggregated before expanding the grouping sets. ``cube`` with a distinct count would shuffle
    eight copies of the history instead.
    """
    group_cols = ["monday", "rolled_up", *_CUBE_BITS]
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in _CUBE_BITS.items()
    }
    week_start = col("day") - weekday(date_from_unix_date("day"))
    return (
        daily_activity.groupBy("mid", week_start.alias("monday"))
        .agg(sort_array(collect_list(struct(*_CUBE_BITS))).alias("week"))
        .groupBy("monday", "week")
        .agg(count("*").alias("devices"))
        .select("*", inline("week"))
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(_CUBE_BITS))))))
        .withColumns(masked_dimensions)
        .groupBy("week", "devices", *group_cols)
        .agg(F.sum("devices").alias("device_days"))
        .groupBy(*group_cols)
        .agg(
            F.sum("device_days").alias("device_days"), F.sum("devices").alias("devices")
        )
        .select(
            format_epoch_day("monday").alias("week_start"),
            *group_cols[1:],
            "device_days",
            "devices"
        )
    )


def version_shares(daily_activity: DataFrame) -> DataFrame:
    """Return each ``vN.N.N`` version's daily share, and the share on that version or newer."""
    components = [regexp_extract("vc", _VERSION_PATTERN, group) for group in (1, 2, 3)]
    # Sort by length, then lexicographically, to order integers of any size without overflow.
    newest_first = [
        key.desc() for digits in components for key in (length(digits), digits)
    ]
    day_window = Window.partitionBy("dt")
    total = F.sum("devices").over(day_window)
    return (
        daily_activity.groupBy("dt", "vc")
        .agg(count("*").alias("devices"))
        .filter(col("vc").rlike(_VERSION_PATTERN))
        .withColumn("day_share", col("devices") / total)
        .withColumn(
            "share_at_least",
            F.sum("devices").over(day_window.orderBy(*newest_first)) / total,
        )
    )


def channel_anomalies(
    daily_activity: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Assign a ``status`` to each channel's daily count against the previous seven days' median.

    Covers epoch days from a week after ``first_day`` up to ``last_day`` (exclusive).
    """
    day = col("day")
    devices = col("devices")
    baseline = col("baseline")

    def get_device_count(epoch_day: Column) -> Column:
        return coalesce(try_element_at("counts", epoch_day), lit(0))

    prior_week_counts = sort_array(
        transform(sequence(day - 7, day - 1), get_device_count)
    )
    status = when(devices > 2 * baseline, "spike").when(2 * devices < baseline, "drop")
    return (
        daily_activity.filter(col("ch").isNotNull())
        .groupBy("ch", "day")
        .count()
        .groupBy("ch")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("counts"))
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .filter((day >= first_day + 7) & (day < last_day))
        .select(
            "ch",
            format_epoch_day(day).alias("dt"),
            get_device_count(day).alias("devices"),
            prior_week_counts[3].alias("baseline"),
        )
        .withColumn("status", status.otherwise("normal"))
    )
