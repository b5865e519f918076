"""Sessionize device activity and match startups to their first event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, floor, struct

from firstlight.operators.grouping import with_run_start
from firstlight.operators.skew import with_salt

SESSION_GAP_MS = 30 * 60 * 1000
FIRST_EVENT_WINDOW_MS = 60 * 1000


def time_bucket(width_ms: int) -> Column:
    """Return the index of the ``width_ms``-wide time bucket that contains ``ts``."""
    return floor(col("ts") / width_ms)


def build_partial_sessions(logs: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate logs into one partial session per device and time bucket.

    Buckets are ``gap_ms`` wide, so all of a device's lines in a bucket belong to one session. This
    leaves at most a few dozen rows per device per day, regardless of log volume.
    """
    return (
        logs.groupBy("mid", time_bucket(gap_ms).alias("slot"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("line_count"),
            count_if("is_startup").alias("startups"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each device's partial or complete sessions that are at most ``gap_ms`` apart."""
    return (
        with_run_start(sessions, ["mid"], "start_ts", "end_ts", gap_ms)
        .groupBy("mid", col("run_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("line_count").alias("line_count"),
            F.sum("startups").alias("startups"),
        )
    )


def with_first_event(
    startups: DataFrame, events: DataFrame, tolerance_ms: int = FIRST_EVENT_WINDOW_MS
) -> DataFrame:
    """Add the device's next event within ``tolerance_ms``, and ``wait_ms``, to each startup.

    This is a forward as-of join that avoids generating startup-event pairs: both sides are unioned
    and sorted per device and time bucket, and each startup takes the nearest following event. Rows
    are first deduplicated by timestamp, so a bucket's size is bounded by its width in milliseconds.
    """
    salted = with_salt(startups, ["log_id"])
    bucket = time_bucket(tolerance_ms)
    startup_keys = (
        salted.select("mid", "ts", "_salt").distinct().withColumn("_slot", bucket)
    )
    candidate_events = (
        events.groupBy("mid", "ts")
        .agg(F.min("log_id").alias("log_id"))
        .select("mid", "ts", struct("ts", "log_id").alias("event"))
        .withColumn("_slot", explode(array(bucket, bucket - 1)))
    )
    lookahead_window = Window.partitionBy("mid", "_slot").orderBy(col("ts").desc())
    wait = col("event.ts") - col("ts")
    matches = (
        startup_keys.unionByName(candidate_events, allowMissingColumns=True)
        .withColumn("event", F.min("event").over(lookahead_window))
        .filter(col("_salt").isNotNull() & (wait <= tolerance_ms))
        .select(
            "mid",
            "ts",
            "_salt",
            col("event.log_id").alias("event_log_id"),
            wait.alias("wait_ms"),
        )
    )
    joined = salted.join(matches, ["mid", "ts", "_salt"], "left")
    return joined.select(*startups.columns, "event_log_id", "wait_ms")
