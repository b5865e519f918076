"""Week-ahead forecast of daily active devices per channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    median,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from firstlight.functions.clock import day_number, format_epoch_day
from firstlight.models.holdout import in_week_after, is_known_at
from firstlight.operators.engagement import WEEK_DAYS
from firstlight.workspace import materialize

_SEASONALITY_DAYS = 4 * WEEK_DAYS


def _weekday() -> Column:
    return pmod("day", lit(WEEK_DAYS)).alias("weekday")


def _weekly_seasonality(daily_counts: DataFrame, cutoff: int) -> DataFrame:
    """Return a seasonal ``factor`` per weekday (7 rows), pooled across channels to reduce noise."""
    weeks_ago = floor((cutoff - col("day")) / WEEK_DAYS)
    weekly_mean = avg("devices").over(Window.partitionBy(weeks_ago))
    return (
        daily_counts.filter(col("day").between(cutoff - _SEASONALITY_DAYS + 1, cutoff))
        .groupBy("day")
        .agg(F.sum("devices").alias("devices"))
        .select(_weekday(), (col("devices") / weekly_mean).alias("ratio"))
        .groupBy("weekday")
        .agg(median("ratio").alias("factor"))
    )


def forecast_week(index: DataFrame, cutoff: int) -> DataFrame:
    """Return daily ``forecast``, ``naive`` and ``actual`` per channel for the week after cutoff.

    The forecast is the channel's level times the weekday's seasonal factor. The level is the last
    known week's deseasonalized mean, trimmed of its highest and lowest day so a campaign or an
    outage isn't carried forward. The naive forecast repeats that week unchanged.
    """
    # Collapse older days into one; they are only needed to establish that a channel exists.
    day = greatest(day_number("dt"), lit(cutoff - _SEASONALITY_DAYS))
    daily_counts = materialize(
        index.filter(
            col("ch").isNotNull() & (is_known_at(cutoff) | in_week_after(cutoff))
        )
        .groupBy("ch", day.alias("day"))
        .agg(
            count_distinct(when(day > cutoff - _SEASONALITY_DAYS, col("mid"))).alias(
                "devices"
            )
        )
    )

    def get_device_count(epoch_day: Column) -> Column:
        return coalesce(try_element_at("by_day", epoch_day), lit(0))

    deseasonalized = col("naive") / col("factor")
    window = Window.partitionBy("ch")
    total, lowest, highest = (
        agg_fn(deseasonalized).over(window) for agg_fn in (F.sum, F.min, F.max)
    )
    level = greatest(total - lowest - highest, lit(0.0)) / (WEEK_DAYS - 2)
    return (
        daily_counts.groupBy("ch")
        .agg(map_from_entries(collect_list(struct("day", "devices"))).alias("by_day"))
        .filter(array_min(map_keys("by_day")) <= cutoff)
        .withColumn("day", explode(sequence(lit(cutoff + 1), lit(cutoff + WEEK_DAYS))))
        .withColumn("weekday", _weekday())
        .join(broadcast(_weekly_seasonality(daily_counts, cutoff)), "weekday", "left")
        .fillna(1.0, ["factor"])
        .withColumn("naive", get_device_count(col("day") - WEEK_DAYS))
        .select(
            "ch",
            format_epoch_day("day").alias("dt"),
            F.round(level * col("factor"), 3).alias("forecast"),
            "naive",
            get_device_count(col("day")).alias("actual"),
        )
    )


def errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and naive baseline, and the actual total."""
    summary = forecasts.agg(
        F.sum("actual").alias("actual"),
        F.sum(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        F.sum(F.abs(col("naive") - col("actual"))).alias("naive_error"),
    )
    return summary.first().asDict()
