"""Find each device's first startup of the day and maintain the daily sets of seen devices.

``startups`` are valid lines as returned by ``logs.parse_lines`` and may contain duplicate rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from firstlight.defaults import BATCH_SECONDS, SEEN_SET_SECONDS, ZONE
from firstlight.functions.clock import day_number, floor_time, local_day, plus_seconds
from firstlight.operators.grouping import first_per_key
from firstlight.operators.logs import filter_valid
from firstlight.operators.skew import with_salt
from firstlight.schemas import (
    ARRIVAL_ORDER,
    DAU_COLUMNS,
    DEVICE_DAY_KEY,
    POSITION_COLUMNS,
)
from firstlight.workspace import materialize


def get_first_arrivals(startups: DataFrame) -> DataFrame:
    """Return the DAU record of the first startup to arrive for each day and device."""
    return first_per_key(
        startups.select(*DAU_COLUMNS, *ARRIVAL_ORDER), DEVICE_DAY_KEY, ARRIVAL_ORDER
    )


def get_first_arrival_offsets(startups: DataFrame) -> DataFrame:
    """Like ``get_first_arrivals``, but with only key and arrival columns to reduce shuffle size."""
    return first_per_key(
        startups.select(*DEVICE_DAY_KEY, *ARRIVAL_ORDER), DEVICE_DAY_KEY, ARRIVAL_ORDER
    )


def get_earliest_startups(lines: DataFrame) -> DataFrame:
    """Return the earliest startup by event time and the startup count per day and device."""
    startups = lines.filter("is_startup").select(*DAU_COLUMNS, "log_id")
    earliest = first_per_key(
        startups, DEVICE_DAY_KEY, ["ts", "log_id"], startups=count("*")
    )
    return earliest.select(*DAU_COLUMNS, "log_id", "startups")


def backfill(history: DataFrame, startups: DataFrame) -> DataFrame:
    """Merge replayed startups into stored records, keeping the earliest by event time.

    Ties prefer the stored record. ``action`` is ``kept``, ``replaced`` or ``inserted``.
    """
    index_date = col("index_date" if "index_date" in history.columns else "dt")
    existing = history.select(
        *DAU_COLUMNS, index_date.alias("index_date"), lit(False).alias("replayed")
    )
    replayed = startups.select(
        *DAU_COLUMNS, *ARRIVAL_ORDER, lit(True).alias("replayed")
    )
    merged = first_per_key(
        existing.unionByName(replayed, allowMissingColumns=True),
        DEVICE_DAY_KEY,
        ["ts", "replayed", "index_date", *ARRIVAL_ORDER],
        never_stored=bool_and("replayed"),
    )
    action = when(col("never_stored"), "inserted").when(col("replayed"), "replaced")
    return merged.select(*DAU_COLUMNS, action.otherwise("kept").alias("action"))


def classify_startups(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Set each record's ``status``: ``seen`` if in the stored sets, else ``new`` or ``repeat``.

    Device state is computed on one row per salt and joined back with a salted key, so records
    from a hot device are distributed across all tasks.
    """
    records = with_salt(
        materialize(startups.select(*DEVICE_DAY_KEY, *ARRIVAL_ORDER)), POSITION_COLUMNS
    )
    arrival = struct(*ARRIVAL_ORDER)
    device_state = (
        records.groupBy(*DEVICE_DAY_KEY, "_salt")
        .agg(F.min(arrival).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy(*DEVICE_DAY_KEY)))
        .join(
            seen.select(*DEVICE_DAY_KEY, lit(True).alias("stored")),
            list(DEVICE_DAY_KEY),
            "left",
        )
    )
    status = when(col("stored"), "seen").when(arrival == col("first"), "new")
    # Duplicate rows have the same salt, so the join has already co-located them.
    joined = records.join(device_state, [*DEVICE_DAY_KEY, "_salt"]).distinct()
    return joined.select(
        *POSITION_COLUMNS, *DEVICE_DAY_KEY, status.otherwise("repeat").alias("status")
    )


def merge_seen_sets(
    seen: DataFrame, startups: DataFrame, ttl_seconds: int = SEEN_SET_SECONDS
) -> DataFrame:
    """Merge startup devices into the seen sets, with an ``added`` flag and per-set ``expires_at``.

    Every record refreshes the TTL of its day's entire set. ``seen`` may be a previous result.
    """
    new_expiry = plus_seconds("appended_at", ttl_seconds).alias("expires_at")
    members = (
        seen.withColumn("added", lit(False))
        .unionByName(
            startups.select(*DEVICE_DAY_KEY, new_expiry, lit(True).alias("added")),
            allowMissingColumns=True,
        )
        .groupBy(*DEVICE_DAY_KEY)
        .agg(bool_and("added").alias("added"), F.max("expires_at").alias("expires_at"))
    )
    members = materialize(members)
    # Safe to broadcast: one row per calendar day.
    expiry_by_day = members.groupBy("dt").agg(F.max("expires_at").alias("expires_at"))
    return members.drop("expires_at").join(broadcast(expiry_by_day), "dt")


def compute_batch_counts(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute offset ranges and input, rejected and kept counts per batch interval and partition.

    ``records`` are parsed topic records, including rejects. They are read twice, so cache them.
    """
    batch_key = [
        floor_time("appended_at", batch_seconds).alias("batch_start"),
        "partition_id",
    ]
    input_counts = (
        records.select(*ARRIVAL_ORDER, col("reason").isNotNull().alias("is_rejected"))
        .distinct()
        .groupBy(*batch_key)
        .agg(
            F.min("record_offset").alias("from_offset"),
            (F.max("record_offset") + 1).alias("until_offset"),
            count("*").alias("records_in"),
            count_if("is_rejected").alias("rejected"),
        )
    )
    output_counts = (
        get_first_arrival_offsets(filter_valid(records))
        .groupBy(*batch_key)
        .agg(count("*").alias("kept"))
    )
    return input_counts.join(
        output_counts, ["batch_start", "partition_id"], "left"
    ).fillna(0, ["kept"])


def summarize_lateness(startups: DataFrame, zone: str = ZONE) -> DataFrame:
    """Count records, and those that first marked a device active, by arrival day and days late."""
    first_arrival_day = F.min("arrival_dt").over(Window.partitionBy(*DEVICE_DAY_KEY))
    return (
        startups.select(
            *DEVICE_DAY_KEY,
            *POSITION_COLUMNS,
            local_day("appended_at", zone).alias("arrival_dt")
        )
        .distinct()
        .groupBy(*DEVICE_DAY_KEY, "arrival_dt")
        .agg(count("*").alias("records"))
        .withColumn("is_first", col("arrival_dt") == first_arrival_day)
        .groupBy(
            "arrival_dt",
            (day_number("arrival_dt") - day_number("dt")).alias("days_late"),
        )
        .agg(
            F.sum("records").alias("records"), count_if("is_first").alias("first_seen")
        )
    )
