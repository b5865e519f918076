"""SparkSession helpers and default tuning configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SMALL_BATCH_CONF = {
    # Spread small shuffles across all cores; a single task would write date partitions serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Let AQE coalesce small cached results to avoid a task and output file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Performance tuning only; none of these settings affect results.
TUNING_CONF = {
    **SMALL_BATCH_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce planning and codegen overhead, since every micro-batch rebuilds the same plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = RLock()


def build_session(
    app_name: str = "firstlight",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_local_mode_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core in local mode, or an empty dict otherwise.

    With Spark's default, a streaming query would open 200 state stores.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with ``spark``'s config plus ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
