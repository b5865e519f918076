"""Device acquisition, retention and churn metrics, computed from ``activity.device_days``.

The input has at most one row per device and calendar day, so per-device windows stay small.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from firstlight.functions.clock import format_epoch_day
from firstlight.operators.grouping import first_per_key, with_previous_day_value

WEEK_DAYS = 7
MONTH_DAYS = 30


def _device_window() -> WindowSpec:
    return Window.partitionBy("mid").orderBy("day")


def rolling_counts(device_days: DataFrame) -> DataFrame:
    """Compute exact distinct device counts over the 1, 7 and 30 days ending on each active day.

    A device is counted only via its latest active day, which covers the days until its next one.
    Rows are pre-aggregated by day and coverage length, so only counts are exploded to later days.
    """
    days_covered = least(
        lead("day").over(_device_window()) - col("day"), lit(MONTH_DAYS)
    )
    age = col("age")
    return (
        device_days.select("day", days_covered.alias("held"))
        .groupBy("day", "held")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("held") - 1)))
        .groupBy(format_epoch_day(col("day") + age).alias("dt"))
        .agg(
            F.sum(when(age == 0, col("count"))).alias("dau"),
            F.sum(when(age < WEEK_DAYS, col("count"))).alias("wau"),
            F.sum("count").alias("mau"),
        )
        .filter(col("dau").isNotNull())
        .withColumn("stickiness", col("dau") / col("mau"))
    )


def growth(device_days: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed devices per day."""
    gap_days = col("pause")
    daily_counts = (
        device_days.withColumn("pause", col("day") - lag("day").over(_device_window()))
        .groupBy("dt", "day")
        .agg(
            count("*").alias("dau"),
            count_if(gap_days.isNull()).alias("new_devices"),
            count_if(gap_days == 1).alias("retained"),
            count_if(gap_days > 1).alias("returned"),
        )
    )
    return (
        with_previous_day_value(daily_counts, "dau", "before")
        .withColumn("lapsed", coalesce("before", lit(0)) - col("retained"))
        .drop("day", "before")
    )


def retention(device_days: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by first active day and channel."""
    first_activity = first(struct("dt", "day", "ch")).over(_device_window())
    cohort_size = F.max("devices").over(Window.partitionBy("cohort_dt", "ch"))
    return (
        device_days.withColumn("origin", first_activity)
        .groupBy(
            col("origin.dt").alias("cohort_dt"),
            col("origin.ch").alias("ch"),
            (col("day") - col("origin.day")).alias("day_offset"),
        )
        .agg(count("*").alias("devices"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("devices") / col("cohort_size"))
    )


def streaks(device_days: DataFrame) -> DataFrame:
    """Return each device's active days, streak count and longest streak (earliest on ties)."""
    device_streaks = (
        device_days.withColumn("run", col("day") - row_number().over(_device_window()))
        .groupBy("mid", "run")
        .agg(
            count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .withColumn("shortness", -col("length"))
    )
    longest_streaks = first_per_key(
        device_streaks,
        ["mid"],
        ["shortness", "start"],
        active_days=F.sum("length"),
        streaks=count("*"),
        last_day=F.max("end"),
    )
    return longest_streaks.select(
        "mid",
        "active_days",
        "streaks",
        col("length").alias("longest_days"),
        format_epoch_day("start").alias("longest_from"),
        format_epoch_day("last_day").alias("last_dt"),
    )


def version_periods(device_days: DataFrame) -> DataFrame:
    """Build each device's app version history as validity periods without gaps or overlaps."""
    window = _device_window()
    next_row_number = coalesce(lead("place").over(window), col("places") + 1)
    return (
        device_days.filter(col("vc").isNotNull())
        .withColumns(
            {
                "previous_vc": lag("vc").over(window),
                "place": row_number().over(window),
                "places": count("*").over(Window.partitionBy("mid")),
            }
        )
        .filter(~col("vc").eqNullSafe(col("previous_vc")))
        .select(
            "mid",
            col("dt").alias("valid_from"),
            lead("dt").over(window).alias("valid_to"),
            "vc",
            "previous_vc",
            (next_row_number - col("place")).alias("active_days"),
        )
    )
