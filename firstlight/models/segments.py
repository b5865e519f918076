"""Cluster devices by the time of day at which they first open the app."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    floor,
)

from firstlight.workspace import materialize, run_concurrently

# Six-hour buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
SEGMENTS = 4
MIN_DAYS = 5
_RESTARTS = 4


def day_part_shares(daily_activity: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return the share of active days starting in each day part, per device with enough days."""
    bucket = floor(col("hr").cast("int") / 6)
    total = count("*")
    shares = (
        (count_if(bucket == i) / total).alias(name) for i, name in enumerate(DAY_PARTS)
    )
    device_shares = daily_activity.groupBy("mid").agg(total.alias("days"), *shares)
    return device_shares.filter(col("days") >= min_days).drop("days")


def fit_centroids(shares: DataFrame, n_segments: int = SEGMENTS) -> list[list[float]]:
    """Fit the segment centroids, ordered from the earliest time of day to the latest.

    K-means runs on the distinct points, weighted by device count. If there are no more points
    than segments, each point is a centroid.
    """
    points = materialize(shares.groupBy(*DAY_PARTS).agg(count("*").alias("devices")))
    centroids = [
        list(point) for point in points.select(*DAY_PARTS).take(n_segments + 1)
    ]
    if len(centroids) > n_segments:
        centroids = _fit_best_k_means(points, n_segments)
    return sorted(
        centroids,
        key=lambda centroid: sum(i * share for i, share in enumerate(centroid)),
    )


def _fit_best_k_means(points: DataFrame, n_segments: int) -> list[list[float]]:
    features = points.select(
        array_to_vector(array(*DAY_PARTS)).alias("features"), "devices"
    )
    estimators = (
        KMeans(k=n_segments, weightCol="devices", seed=seed, maxIter=100)
        for seed in range(_RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def with_segment(shares: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid."""
    distances = array(
        *(
            sum((col(part) - x) ** 2 for part, x in zip(DAY_PARTS, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    nearest = array_position(distances, array_min(distances)) - 1
    return shares.withColumn("segment", nearest.cast("int"))
