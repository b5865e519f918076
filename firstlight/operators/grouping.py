"""Select and merge rows within groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first full row per key by ``order_by``, along with any named aggregates.

    Uses an aggregate instead of a window, so each task shuffles one row per key, even for hot keys.
    """
    return _select_row_per_key(min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row by ``order_by``."""
    return _select_row_per_key(max_by, df, keys, order_by, aggs)


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            selector(struct(*value_cols), struct(*order_by)).alias("_row"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .select(*keys, "_row.*", *aggs)
    )


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Group each key's intervals at most ``max_gap`` apart into runs, and add ``run_start``.

    One task processes all intervals for a key, so pre-aggregate events into time buckets first.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(
        prev_max_end.isNull() | (col(start_col) - prev_max_end > max_gap),
        col(start_col),
    )
    return (
        intervals.withColumn("_opening", new_run_start)
        .withColumn("run_start", F.max("_opening").over(window))
        .drop("_opening")
    )


def with_previous_day_value(
    df: DataFrame, value_col: str, output_col: str, *keys: str
) -> DataFrame:
    """Add the previous calendar day's ``value_col`` as ``output_col``, or null if there is none.

    Expects one row per ``day`` and ``keys``. Each row is also copied to the next day's window
    partition, so a partition holds at most two rows.
    """
    day = col("day")
    partition_day = col("_filed_under")
    previous_value = F.max(when(day < partition_day, col(value_col)))
    return (
        df.withColumn("_filed_under", explode(array(day, day + 1)))
        .withColumn(
            output_col, previous_value.over(Window.partitionBy(*keys, partition_day))
        )
        .filter(day == partition_day)
        .drop("_filed_under")
    )
