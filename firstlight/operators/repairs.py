"""Recover active devices missing from the counts because of invalid timestamps or a job failure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    timestamp_millis,
    unix_millis,
    when,
)

from firstlight.defaults import ZONE
from firstlight.functions.clock import local_day
from firstlight.functions.json_text import get_json_field
from firstlight.functions.text import parse_epoch_millis
from firstlight.operators.first_seen import get_first_arrivals
from firstlight.operators.logs import filter_valid
from firstlight.operators.skew import join_lookup
from firstlight.schemas import (
    ARRIVAL_ORDER,
    DAU_COLUMNS,
    DEVICE_DAY_KEY,
    POSITION_COLUMNS,
)
from firstlight.workspace import materialize

_GROUPED_DIGITS_PATTERN = r"\A[0-9]{1,3}(,[0-9]{3}){4}\z"
_MICROSECONDS_PATTERN = r"\A([0-9]{13})[0-9]{3}\z"


def repair_timestamps(records: DataFrame, zone: str = ZONE) -> DataFrame:
    """Infer a timestamp for parsed ``records`` rejected only for a missing or invalid ``ts``.

    ``repair`` names the strategy used. ``adds_device`` is true if the device has no valid record
    on the resulting day.
    """
    is_missing_ts = col("reason") == "no_ts"
    raw_ts = when(is_missing_ts, get_json_field(col("record_value"), "ts")).alias(
        "given"
    )
    projected = materialize(
        records.select(*ARRIVAL_ORDER, *DEVICE_DAY_KEY, "reason", raw_ts)
    )
    digits = replace(regexp_extract("given", _GROUPED_DIGITS_PATTERN, 0), lit(","))
    ts_candidates = {
        "grouped_digits": parse_epoch_millis(digits),
        "microseconds": parse_epoch_millis(
            regexp_extract("given", _MICROSECONDS_PATTERN, 1)
        ),
        "arrival_time": unix_millis("appended_at"),
    }
    strategy = coalesce(
        *(when(ts.isNotNull(), name) for name, ts in ts_candidates.items())
    )
    repaired = (
        projected.filter(is_missing_ts)
        .select(
            *POSITION_COLUMNS,
            "mid",
            coalesce(*ts_candidates.values()).alias("ts"),
            strategy.alias("repair")
        )
        .distinct()
        .withColumn("dt", local_day(timestamp_millis("ts"), zone))
    )
    counted = (
        filter_valid(projected)
        .select(*DEVICE_DAY_KEY, lit(True).alias("is_counted"))
        .distinct()
    )
    return join_lookup(
        repaired, counted, DEVICE_DAY_KEY, salt_by=POSITION_COLUMNS, how="left"
    ).select(
        *POSITION_COLUMNS,
        *DEVICE_DAY_KEY,
        "ts",
        "repair",
        col("is_counted").isNull().alias("adds_device")
    )


def rebuild_lost_documents(
    seen: DataFrame, index: DataFrame, startups: DataFrame
) -> DataFrame:
    """Return the first startup to arrive for each device-day in ``seen`` but not in ``index``."""
    missing_keys = seen.join(index, list(DEVICE_DAY_KEY), "left_anti")
    candidates = startups.select(*DAU_COLUMNS, *ARRIVAL_ORDER)
    matched = join_lookup(
        candidates, missing_keys, DEVICE_DAY_KEY, salt_by=POSITION_COLUMNS
    )
    return get_first_arrivals(matched).select(*DAU_COLUMNS, *POSITION_COLUMNS)
