"""Classify devices as normal, clone, script or crash loop, using reviewer verdicts as labels.

Travel, heavy use and a single restart are all normal, so no one count separates the classes. A
random forest combines features for the apparent number of handsets, timing regularity and restart
rate. A device may be anomalous on only one collector, so features are computed per collector.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    log,
    log1p,
    pmod,
    stddev,
    xxhash64,
)

from firstlight.operators.grouping import last_per_key

KINDS = ["normal", "clone", "script", "crash_loop"]

_TRACE_KEY = ["mid", "collector"]
_IDENTITY_COLUMNS = ("sender_id", "uid", "ar", "ch", "vc", "handset")
_MINUTE_MS = 60_000
# A longer gap between log lines starts a new session.
_SESSION_GAP_MS = 10 * _MINUTE_MS


def held_out() -> Column:
    """Check whether a device is in the 20% holdout set, which is used only for evaluation."""
    return pmod(xxhash64("mid"), lit(5)) == 0


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    labeled = reviews.filter(col("verdict").isin(KINDS))
    return last_per_key(labeled, ["mid"], ["reviewed_at", "review_id"]).select(
        "mid", "verdict"
    )


def device_features(logs: DataFrame) -> DataFrame:
    """Build ``features`` per ``mid`` from valid log lines with ``collector`` and ``handset``.

    ``logs`` is scanned twice, so callers should cache it.
    """
    signals = _identity_features(logs).join(_timing_features(logs), _TRACE_KEY)
    min_max_aggs = (
        coalesce(agg_fn(name).cast("double"), lit(-1.0))
        for name in signals.columns[len(_TRACE_KEY) :]
        for agg_fn in (F.min, F.max)
    )
    return signals.groupBy("mid").agg(array(*min_max_aggs).alias("features"))


def _identity_features(logs: DataFrame) -> DataFrame:
    """Count each identity column's distinct values and measure their overlap in time."""
    identifiers = logs.select(
        *_TRACE_KEY, "ts", *(col(name).cast("string") for name in _IDENTITY_COLUMNS)
    )
    overlap = F.sum(col("last") - col("first")) - (F.max("last") - F.min("first"))
    return (
        identifiers.unpivot(
            [*_TRACE_KEY, "ts"], list(_IDENTITY_COLUMNS), "mark", "value"
        )
        .filter(col("value") != "")
        .groupBy(*_TRACE_KEY, "mark", "value")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .groupBy(*_TRACE_KEY)
        .pivot("mark", list(_IDENTITY_COLUMNS))
        .agg(count("value").alias("values"), overlap.alias("overlap"))
    )


def _timing_features(logs: DataFrame) -> DataFrame:
    """Compute session features, pre-aggregating logs by minute before the per-device sort."""
    trace_window = Window.partitionBy(*_TRACE_KEY).orderBy("first")
    gap = col("first") - lag("last").over(trace_window)
    totals = [F.sum(name).alias(name) for name in ("lines", "startups")]
    time_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    sessions = (
        logs.select(
            *_TRACE_KEY, col("ts").alias("first"), col("ts").alias("last"), "is_startup"
        )
        .distinct()
        .withColumns({"lines": lit(1), "startups": col("is_startup").cast("int")})
        .groupBy(*_TRACE_KEY, floor(col("first") / _MINUTE_MS))
        .agg(*time_bounds, *totals)
        .withColumn("opens", gap > _SESSION_GAP_MS)
        .withColumn("visit", count_if("opens").over(trace_window))
        .groupBy(*_TRACE_KEY, "visit")
        .agg(*time_bounds, *totals, F.max("startups").alias("startups_in_a_minute"))
        .withColumn("pause", gap)
    )
    return sessions.groupBy(*_TRACE_KEY).agg(
        count("*").alias("visits"),
        avg("lines").alias("lines_per_visit"),
        F.max("startups").alias("startups_in_a_visit"),
        F.max("startups_in_a_minute").alias("startups_in_a_minute"),
        F.max(2 * col("startups") - col("lines")).alias("startups_without_events"),
        stddev(log("pause")).alias("spread_of_pauses"),
        stddev(log("lines")).alias("spread_of_lines"),
        stddev(log1p(col("last") - col("first"))).alias("spread_of_durations"),
    )


def train(devices: DataFrame) -> RandomForestClassificationModel | None:
    """Train on non-holdout devices that have a ``verdict``; return None if there are none."""
    label = array_position(lit(KINDS), col("verdict")) - 1
    examples = devices.filter(col("verdict").isNotNull() & ~held_out()).select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
    )
    if examples.isEmpty():
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=1).fit(examples)


def predict(
    model: RandomForestClassificationModel | None, devices: DataFrame
) -> DataFrame:
    """Predict each device's ``kind`` and its ``probability``; default to normal without a model."""
    kind = lit(KINDS[0])
    probability = lit(None).cast("double")
    if model:
        devices = model.transform(
            devices.withColumn("features", array_to_vector("features"))
        )
        kind = lit(KINDS)[col("prediction").cast("int")]
        probability = array_max(vector_to_array("probability"))
    return devices.select(
        "mid",
        kind.alias("kind"),
        probability.alias("probability"),
        "verdict",
        held_out().alias("held_out"),
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return per-class recall on the labeled holdout devices."""
    holdout = predictions.filter(col("held_out") & col("verdict").isNotNull())
    is_correct = (col("kind") == col("verdict")).cast("double")
    return dict(sorted(holdout.groupBy("verdict").agg(avg(is_correct)).collect()))
