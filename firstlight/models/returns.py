"""Predict the probability that a recently active device returns within a week."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from firstlight.functions.clock import day_number
from firstlight.models.holdout import in_week_after, is_known_at
from firstlight.operators.engagement import WEEK_DAYS
from firstlight.workspace import materialize

RECENT_DAYS = 28
# All are day counts up to RECENT_DAYS, so there are fewer than 200,000 distinct combinations.
_ACTIVITY_FEATURES = ("idle_days", "week_days", "recent_days", "age_days")


def device_activity_features(index: DataFrame, cutoff: int) -> DataFrame:
    """Return each recently active device's features as of the cutoff and its ``returned`` label."""
    days_ago = when(is_known_at(cutoff), cutoff - day_number("dt"))
    day_bit = when(days_ago < RECENT_DAYS, call_function("shiftleft", lit(1), days_ago))
    activity_bitmap = bit_or(day_bit)
    return (
        index.groupBy("mid")
        .agg(
            F.min(days_ago).alias("idle_days"),
            bit_count(activity_bitmap.bitwiseAND(2**WEEK_DAYS - 1)).alias("week_days"),
            bit_count(activity_bitmap).alias("recent_days"),
            least(F.max(days_ago) + 1, lit(RECENT_DAYS)).alias("age_days"),
            bool_or(in_week_after(cutoff)).alias("returned"),
        )
        .filter(col("idle_days") < RECENT_DAYS)
    )


def _with_features(activity: DataFrame) -> DataFrame:
    idle = col("idle_days")
    activity_rate = col("recent_days") / (col("age_days") - idle + 2)
    # Inactivity is a stronger churn signal for a daily user than for an occasional one.
    missed_days = idle * activity_rate
    features = [log1p(idle), log1p(missed_days), log("recent_days"), log1p("week_days")]
    return activity.withColumn("features", array_to_vector(array(*features)))


def train(index: DataFrame, cutoff: int) -> LogisticRegressionModel:
    """Train on the last complete week available at the cutoff.

    Devices with the same features and label are aggregated into one weighted example. The training
    set stays small for any number of devices, and sorting it makes the fit bitwise reproducible.
    """
    activity = device_activity_features(
        index.filter(is_known_at(cutoff)), cutoff - WEEK_DAYS
    )
    # A pseudocount of 0.5 per class keeps the fit defined when a class is missing from the week.
    prior = index.sparkSession.range(2, numPartitions=1).select(
        lit(0), lit(1), lit(1), lit(1), col("id") == 1, lit(0.5)
    )
    examples = materialize(
        activity.groupBy(*_ACTIVITY_FEATURES, "returned")
        .agg(count("*").cast("double").alias("devices"))
        .union(prior)
        .repartition(1)
        .sortWithinPartitions(*_ACTIVITY_FEATURES, "returned", "devices")
    )
    estimator = LogisticRegression(
        weightCol="devices", family="binomial", regParam=0.001, tol=1e-4
    )
    return estimator.fit(
        _with_features(examples).withColumn("label", col("returned").cast("int"))
    )


def score(model: LogisticRegressionModel, activity: DataFrame) -> DataFrame:
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(_with_features(activity)).select(
        "mid", probability, "returned"
    )


def quality(scores: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration; the global window has only one row per distinct score."""
    n_pos, n_neg = col("came"), col("left")
    negatives_below = F.sum(n_neg).over(Window.orderBy("probability")) - n_neg / 2
    n_devices = F.sum(n_pos + n_neg)
    summary = (
        scores.groupBy("probability")
        .agg(
            count_if("returned").alias("came"), count_if(~col("returned")).alias("left")
        )
        .withColumn("wins", n_pos * negatives_below)
        .agg(
            n_devices.alias("devices"),
            try_divide(F.sum("wins"), F.sum(n_pos).cast("double") * F.sum(n_neg)).alias(
                "roc_area"
            ),
            try_divide(F.sum((n_pos + n_neg) * col("probability")), n_devices).alias(
                "predicted"
            ),
            try_divide(F.sum(n_pos), n_devices).alias("returned"),
        )
    )
    return summary.first().asDict()
