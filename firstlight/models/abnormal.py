"""Anomaly detection for devices that behave like clones, scripts or crash loops.

Detection is unsupervised, so baselines are fitted to the population: each signal is compared,
on a log scale, with its median and spread across all devices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    log1p,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from firstlight.functions.clock import HOUR_SECONDS, floor_time

# Signals that indicate each kind of anomaly.
SIGNALS_BY_KIND = {
    "clone": ("senders", "accounts", "installs"),
    "script": ("lines_per_day", "hours_per_day"),
    "crash_loop": ("peak_startups", "startups_per_event"),
}
SIGNALS = tuple(signal for signals in SIGNALS_BY_KIND.values() for signal in signals)
THRESHOLD = 3.5

# Z-score of the 95th percentile of a normal distribution.
_P95_DEVIATIONS = 1.645
# Floor for near-constant signals, so that a second account or network is not an outlier.
_MIN_SPREAD = 0.25


def device_signals(logs: DataFrame, index: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for each device with valid log lines, which must include ``ingest_dt``.

    Account and install (area and channel pair) counts also include the history. ``logs`` is
    scanned twice, so callers should cache it.
    """
    traffic = (
        logs.groupBy("mid", "ingest_dt", floor_time("received_at", HOUR_SECONDS))
        .agg(count("*").alias("lines"), count_if("is_startup").alias("startups"))
        .groupBy("mid")
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("lines") / count_distinct("ingest_dt")).alias("lines_per_day"),
            (count("*") / count_distinct("ingest_dt")).alias("hours_per_day"),
            F.max("startups").alias("peak_startups"),
            F.max(col("startups") / (col("lines") - col("startups") + 1)).alias(
                "startups_per_event"
            ),
        )
    )
    identifiers = create_map(
        lit("senders"),
        col("sender_id").cast("string"),
        lit("accounts"),
        nullif("uid", lit("")),
        lit("installs"),
        concat("ar", lit("/"), "ch"),
    )
    identity_counts = (
        logs.select("mid", "uid", "ar", "ch", "sender_id")
        .unionByName(index.select("mid", "uid", "ar", "ch"), allowMissingColumns=True)
        .select("mid", explode(identifiers).alias("signal", "value"))
        .filter(col("value").isNotNull())
        .distinct()
        .groupBy("mid")
        .agg(
            *(
                count_if(col("signal") == name).alias(name)
                for name in SIGNALS_BY_KIND["clone"]
            )
        )
    )
    return traffic.join(identity_counts, "mid").select("mid", "line_count", *SIGNALS)


def fit_baselines(signals: DataFrame) -> dict[str, dict[str, float]]:
    """Estimate each signal's ``median`` and ``spread`` from percentiles, which resist outliers."""
    quantiles = signals.agg(
        *(percentile_approx(log1p(name), [0.5, 0.95]) for name in SIGNALS)
    )
    baselines = {}
    for name, percentiles in zip(SIGNALS, quantiles.first()):
        median, p95 = percentiles or (0.0, 0.0)
        spread = max((p95 - median) / _P95_DEVIATIONS, _MIN_SPREAD)
        baselines[name] = {"median": median, "spread": spread}
    return baselines


def score_devices(
    signals: DataFrame,
    baselines: dict[str, dict[str, float]],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add per-kind scores, their maximum as ``score``, and kinds above ``threshold`` as ``signs``.

    A kind's score is the root mean square of its signals' robust z-scores, floored at zero. An
    arithmetic mean would hide a clone that is anomalous in only one signal.

    ``suspicion`` is the highest-scoring flagged kind, except that clone takes precedence: the
    combined traffic of its many handsets also resembles a script and a crash loop.
    """

    def clipped_z_score(name: str) -> Column:
        z_score = (log1p(name) - baselines[name]["median"]) / baselines[name]["spread"]
        return greatest(z_score, lit(0.0))

    def score_struct(kind: str) -> Column:
        return struct(col(f"{kind}_score").alias("score"), lit(kind).alias("kind"))

    scores = {
        kind: sqrt(sum(clipped_z_score(name) ** 2 for name in names) / len(names))
        for kind, names in SIGNALS_BY_KIND.items()
    }
    top_anomaly = greatest(*map(score_struct, SIGNALS_BY_KIND))
    flags = array(
        *(when(col(f"{kind}_score") > threshold, kind) for kind in SIGNALS_BY_KIND)
    )
    suspected_kind = when(array_contains("signs", "clone"), "clone").when(
        col("score") > threshold, top_anomaly["kind"]
    )
    return (
        signals.withColumns(
            {f"{kind}_score": F.round(score, 4) for kind, score in scores.items()}
        )
        .withColumns({"score": top_anomaly["score"], "signs": array_compact(flags)})
        .withColumn("suspicion", suspected_kind)
    )
