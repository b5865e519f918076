"""Joins and rankings that handle data skew caused by hot keys."""

import math
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from firstlight.workspace import cached, materialize

BROADCAST_SETTING = "spark.firstlight.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row and per-field broadcast overhead, excluding variable-length data.
_ROW_BYTES = 48
_FIELD_BYTES = 16
# There can be no more hot keys than shuffle partitions. Above this limit, the least skewed keys
# are left to adaptive query execution.
_MAX_HOT_KEYS = 1000
_PARTS_PER_TASK = 8


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``rows`` in bytes."""
    lengths = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType | BooleanType | TimestampType)
    )
    row_overhead = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns))
    return coalesce(F.sum(sum(lengths, row_overhead)), lit(0))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_salt(rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add a ``_salt`` column with as many buckets as there are shuffle partitions.

    The salt is a hash rather than a random number, so it is deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_salt", pmod(xxhash64(*salt_by), lit(num_buckets)))


class LookupTable:
    """A narrow table with few rows per key, materialized and sized once for reuse in joins."""

    def __init__(
        self, rows: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialize
    ):
        observation = Observation()
        metrics = estimate_broadcast_bytes(rows).alias("bytes"), F.count("*").alias(
            "rows"
        )
        self.rows = persist(rows.observe(observation, *metrics))
        self.count: int = observation.get["rows"]
        self.is_small = fits_broadcast(rows.sparkSession, observation.get["bytes"])

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, broadcasting it if small and shuffling otherwise.

        If ``rows`` may be skewed, pass columns that distinguish rows within a key as ``salt_by``.
        Only keys with more rows than an average shuffle partition are salted, and their lookup
        rows are replicated to each salt bucket.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), list(on), how)
        key_hash = xxhash64(
            *(col(name).cast(rows.schema[name].dataType) for name in on)
        )
        splits = (
            _estimate_hot_key_splits(rows.select(key_hash.alias("key")))
            if salt_by
            else {}
        )
        if not splits:
            return rows.join(self.rows, list(on), how)
        num_buckets = coalesce(
            create_map(*map(lit, chain(*splits.items())))[key_hash], lit(1)
        )
        salt_col = unique_column_name(rows, "salt")
        salted = rows.withColumn(salt_col, pmod(F.hash(*salt_by), num_buckets))
        replicated = self.rows.withColumn(
            salt_col, explode(sequence(lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def _estimate_hot_key_splits(keys: DataFrame) -> dict[int, int]:
    """Return the salt bucket count per hot ``key``, using a sketch to avoid shuffling the rows."""
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    k = min(num_partitions, _MAX_HOT_KEYS)
    top_k = call_function("approx_top_k", col("key"), lit(k), lit(16 * k))
    total_rows, key_counts = keys.agg(F.count("*"), top_k).first()
    return {
        key: _PARTS_PER_TASK * math.ceil(count * num_partitions / total_rows)
        for key, count in key_counts
        if count * num_partitions > total_rows
    }


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a single-use ``lookup``. See ``LookupTable.join``."""
    return LookupTable(lookup).join(rows, on, how, salt_by)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a ``row_number`` column for groups too large for a single task.

    An empty ``partition_by`` numbers all rows globally. Rows are range-partitioned evenly and
    sorted, so the window only runs over per-partition counts. The sorted result is materialized
    because the sampled range boundaries would change if it were recomputed.
    """
    sort_keys = [*map(col, partition_by), *order_by]
    position_cols = {
        "_chunk": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    with cached(rows):
        sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        partitioned = materialize(sorted_rows.withColumns(position_cols))
    running_total = F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy("_chunk")
    )
    offset = running_total - col("_last_place")
    offsets = (
        partitioned.groupBy(*partition_by, "_chunk")
        .agg(F.count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .select(*partition_by, "_chunk", offset.alias("_shift"))
    )
    joined = partitioned.join(offsets, [*partition_by, "_chunk"])
    return joined.select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )
