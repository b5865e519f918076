"""Tokenization, hashing and numeric parsing for text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    unhex,
    when,
)

# Exclusive upper bound for device timestamps in epoch millis. Larger values imply another unit.
MAX_EPOCH_MILLIS = 10**13


def distinct_tokens(text: Column | str) -> Column:
    """Split text into distinct lowercase alphanumeric tokens. Return null for null input."""
    normalized = regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    return array_except(split(lower(normalized), " "), array(lit("")))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, so texts can be compared without shuffling them."""
    return unhex(sha2(text, 256))


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch millis, truncating any fraction. Return null if non-numeric or out of range."""
    as_double = text.try_cast("double")
    as_decimal = text.try_cast("decimal(38, 24)")
    # Check the double first to rule out exponents too extreme to convert to a decimal.
    truncated_millis = (
        when(~as_double.between(0, MAX_EPOCH_MILLIS), None)
        .when(as_double < 1, 0)
        .when(as_decimal < MAX_EPOCH_MILLIS, as_decimal.cast("bigint"))
    )
    return when(text.rlike(r"\A[0-9]{1,13}\z"), text.cast("bigint")).when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"), truncated_millis
    )
