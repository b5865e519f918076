"""Time-based split into a holdout week and the data available before it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from firstlight.functions.clock import format_epoch_day
from firstlight.operators.activity import index_day_range
from firstlight.operators.engagement import WEEK_DAYS


def last_cutoff(index: DataFrame) -> int:
    """Return the last epoch day followed by a full week; the latest index counts as incomplete."""
    return index_day_range(index)[1] - WEEK_DAYS - 1


def is_known_at(cutoff: int) -> Column:
    """Check whether a row was both stored and dated on or before the cutoff."""
    cutoff_date = format_epoch_day(lit(cutoff))
    return (col("index_date") <= cutoff_date) & (col("dt") <= cutoff_date)


def in_week_after(cutoff: int) -> Column:
    return col("dt").between(
        format_epoch_day(lit(cutoff + 1)), format_epoch_day(lit(cutoff + WEEK_DAYS))
    )
