"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def _local_epoch_seconds(ts: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(ts, zone))


def day_number(day: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` date to days since 1970-01-01."""
    return unix_date(to_date(day))


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return date_from_unix_date(epoch_day).cast("string")


def local_epoch_day(ts: Column | str, zone: str) -> Column:
    return floor(_local_epoch_seconds(ts, zone) / DAY_SECONDS).cast("int")


def local_day(ts: Column | str, zone: str) -> Column:
    """Return the timestamp's date in ``zone`` as ``yyyy-MM-dd``."""
    return format_epoch_day(local_epoch_day(ts, zone))


def hour_text(hour: Column) -> Column:
    return lpad(hour.cast("string"), 2, "0")


def local_hour(ts: Column | str, zone: str) -> Column:
    """Return the timestamp's hour in ``zone``, from ``00`` to ``23``."""
    return hour_text(
        floor(pmod(_local_epoch_seconds(ts, zone), DAY_SECONDS) / HOUR_SECONDS)
    )


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def plus_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * 1_000_000)
