"""Run expensive per-row work, such as parsing, only once and across all cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input's partitions would use fewer than half of them."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def with_columns_computed_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, but cannot do so
    through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in exprs]
    return rows.withColumns(exprs).select(
        *passthrough_cols, inline(array(struct(*exprs)))
    )
