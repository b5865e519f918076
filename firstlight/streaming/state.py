"""State store helpers that keep one row per key, so batch cost scales only with the affected keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    struct,
    timestamp_seconds,
)

from firstlight.functions.clock import DAY_SECONDS, day_number
from firstlight.operators.grouping import first_per_key
from firstlight.schemas import ARRIVAL_ORDER
from firstlight.session import SMALL_BATCH_CONF

# Use RocksDB because many days' worth of keys will not fit in executor heap memory.
ROCKSDB_STATE_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STATE_RETENTION_DAYS = 31

_AGGREGATE_COLUMN = "_folded"


def stream_first_per_key(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """In update mode, emit the first row so far by ``order_by`` for each key in a batch.

    ``is_new`` flags keys not seen in an earlier batch; ``is_changed`` flags rows not seen in one.
    """
    # In a streaming query this is the batch timestamp, which is stable across replays.
    batch_time = current_timestamp()
    timestamped = stream.withColumn("_came", batch_time)
    first_rows = first_per_key(
        timestamped, key, [*order_by, "_came"], _key_came=F.min("_came")
    )
    flags = {
        "is_new": col("_key_came") == batch_time,
        "is_changed": col("_came") == batch_time,
    }
    return first_rows.withColumns(flags).drop("_came", "_key_came")


def stream_first_per_recent_day(
    lines: DataFrame, records: DataFrame, key: str
) -> DataFrame:
    """Apply ``stream_first_per_key`` to ``lines`` by arrival order, per ``dt`` and ``key``.

    A date is evicted from state after ``STATE_RETENTION_DAYS``, measured in the broker time of the
    source ``records``. Its lines then produce no output, so the caller must look up those keys in
    its own table.
    """
    # Only this empty branch advances the watermark, so device clock skew cannot affect it.
    watermark_df = records.select(col("appended_at").alias("_day"))
    watermark_df = watermark_df.withWatermark(
        "_day", f"{STATE_RETENTION_DAYS} days"
    ).filter(col("_day").isNull())
    event_day = timestamp_seconds(day_number("dt").cast("bigint") * DAY_SECONDS)
    watermarked = watermark_df.unionByName(
        lines.withColumn("_day", event_day), allowMissingColumns=True
    )
    return stream_first_per_key(watermarked, ["_day", key], ARRIVAL_ORDER).drop("_day")


def find_evicted_days(lines: DataFrame, aggregates: DataFrame) -> list[str]:
    """Return the dates in ``lines`` that ``stream_first_per_recent_day`` has evicted from state.

    All keys of a date are evicted together, so this compares only dates and avoids shuffling keys.
    """
    days = lines.select("dt", lit(False).alias("known")).union(
        aggregates.select("dt", lit(True))
    )
    return [
        day
        for day, in_state in days.groupBy("dt").agg(F.max("known")).collect()
        if not in_state
    ]


def union_with_aggregates(rows: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Union input rows with their aggregates into one stream, so each batch receives both."""
    aggregate_structs = aggregates.select(struct("*").alias(_AGGREGATE_COLUMN))
    return rows.unionByName(aggregate_structs, allowMissingColumns=True)


def get_input_rows(batch: DataFrame) -> DataFrame:
    return batch.filter(col(_AGGREGATE_COLUMN).isNull()).drop(_AGGREGATE_COLUMN)


def get_aggregate_rows(batch: DataFrame) -> DataFrame:
    return batch.filter(col(_AGGREGATE_COLUMN).isNotNull()).select(
        f"{_AGGREGATE_COLUMN}.*"
    )


def count_rows(batch: DataFrame) -> tuple[int, int]:
    """Return a batch's input row count and aggregate row count."""
    aggregate_count = (
        count(_AGGREGATE_COLUMN) if _AGGREGATE_COLUMN in batch.columns else lit(0)
    )
    return batch.agg(count("*") - aggregate_count, aggregate_count).collect()[0]
