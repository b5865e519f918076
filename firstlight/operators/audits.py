"""Reconcile the stored daily-active indexes with each other and with the seen sets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from firstlight.functions.clock import day_number
from firstlight.operators.activity import index_day_range
from firstlight.schemas import DEVICE_DAY_KEY


def seen_mismatches(seen: DataFrame, index: DataFrame) -> DataFrame:
    """Find device-days missing from the index (``no_document``) or the seen sets (``not_seen``).

    ``not_seen`` is reported only for the latest index day and the day before, as older sets expire.
    """
    latest_day = index_day_range(index)[1]
    is_recent = day_number("dt").between(latest_day - 1, latest_day)
    # Collects at most one value per day. Filtering on these avoids shuffling the full history.
    seen_dates = seen.agg(collect_set("dt")).first()[0]
    stored = index.filter(is_recent | col("dt").isin(seen_dates))
    mismatch_type = when(bool_and("is_seen"), "no_document").when(
        ~bool_or("is_seen") & is_recent, "not_seen"
    )
    return (
        seen.select(*DEVICE_DAY_KEY, lit(True).alias("is_seen"))
        .unionByName(stored.select(*DEVICE_DAY_KEY, lit(False).alias("is_seen")))
        .groupBy(*DEVICE_DAY_KEY)
        .agg(mismatch_type.alias("problem"))
        .filter(col("problem").isNotNull())
    )


def index_drift(index: DataFrame) -> DataFrame:
    """Compare each index's document count, split by event date, with the index day's true DAU."""
    dt, index_date = col("dt"), col("index_date")
    is_first = index_date == F.min(index_date).over(Window.partitionBy(*DEVICE_DAY_KEY))
    is_index_date = col("subject") == index_date
    is_event_date = col("subject") == dt
    metrics = {
        "documents": (is_index_date, col("stored")),
        "same_day": (is_index_date & (dt == index_date), col("stored")),
        "earlier_day": (is_index_date & (dt < index_date), col("stored")),
        "later_day": (is_index_date & (dt > index_date), col("stored")),
        "stored_before": (is_index_date, col("stored") - col("firsts")),
        "true_dau": (is_event_date, col("firsts")),
    }
    # Explode so that each count is aggregated under both its index date and its event date.
    return (
        index.select(index_date, dt, is_first.alias("is_first"))
        .groupBy(index_date, dt)
        .agg(count("*").alias("stored"), count_if("is_first").alias("firsts"))
        .withColumn("subject", explode(array_distinct(array(index_date, dt))))
        .groupBy("subject")
        .agg(
            *(
                F.sum(when(*spec).otherwise(0)).alias(name)
                for name, spec in metrics.items()
            )
        )
        .filter(col("documents") > 0)
        .withColumnRenamed("subject", "index_date")
        .withColumn("drift", col("documents") - col("true_dau"))
    )
