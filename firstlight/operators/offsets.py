"""Consumer offset tracking: consumed ranges, restart offsets and consumer group lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
)

from firstlight.functions.clock import HOUR_SECONDS, floor_time
from firstlight.operators.grouping import last_per_key
from firstlight.operators.skew import join_lookup
from firstlight.workspace import materialize

CONSUMER_KEY = ("topic", "group_id")
PARTITION_KEY = ("topic", "partition_id")
ASSIGNMENT_KEY = (*CONSUMER_KEY, "partition_id")

_CHUNK_BITS = 16


def _offset_bound_aggs(start_alias: str, end_alias: str) -> list[Column]:
    return [
        F.min("record_offset").alias(start_alias),
        (F.max("record_offset") + 1).alias(end_alias),
    ]


def get_offset_ranges(records: DataFrame) -> DataFrame:
    """Return a batch's offset range, distinct record count and rejected count per partition."""
    return (
        records.select(*PARTITION_KEY, "record_offset", "reason")
        .distinct()
        .groupBy(*PARTITION_KEY)
        .agg(
            *_offset_bound_aggs("from_offset", "until_offset"),
            count("*").alias("records"),
            count("reason").alias("rejected"),
        )
    )


def get_replay_ranges(first_arrivals: DataFrame) -> DataFrame:
    """Return the offset range covering the devices' first arrivals for each day and partition."""
    return first_arrivals.groupBy("dt", "partition_id").agg(
        *_offset_bound_aggs("from_offset", "until_offset"), count("*").alias("devices")
    )


def get_latest_commits(ledger: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, which may not be its highest offset."""
    commits = ledger.select(*ASSIGNMENT_KEY, "batch_id", "until_offset", "saved_at")
    return last_per_key(commits, ASSIGNMENT_KEY, ["batch_id"])


def get_partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` and exclusive ``end_offset``."""
    return records.groupBy(*PARTITION_KEY).agg(
        *_offset_bound_aggs("first_offset", "end_offset")
    )


def resolve_start_offsets(assignments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Resolve start offsets for ``assignments``: ``get_partition_bounds`` rows with a ``group_id``.

    ``start_mode`` is ``saved`` if the broker still retains the committed offset. If it doesn't
    (``reset``), or nothing was committed (``latest``), the group starts at the partition's end.
    """
    commits = get_latest_commits(ledger).select(
        *ASSIGNMENT_KEY, col("until_offset").alias("saved_offset")
    )
    committed_offset = col("saved_offset")
    is_retained = committed_offset.between(col("first_offset"), col("end_offset"))
    mode = (
        when(committed_offset.isNull(), "latest")
        .when(is_retained, "saved")
        .otherwise("reset")
    )
    return assignments.join(commits, list(ASSIGNMENT_KEY), "left").select(
        *ASSIGNMENT_KEY,
        committed_offset,
        mode.alias("start_mode"),
        when(is_retained, committed_offset)
        .otherwise(col("end_offset"))
        .alias("start_offset"),
    )


def count_pending_records(
    records: DataFrame, group_offsets: DataFrame, offset_col: str
) -> DataFrame:
    """Add each partition's total ``records`` and ``pending`` counts to ``group_offsets``.

    Records at or after ``offset_col`` are pending. If it is null, all records are pending.
    """
    record_offsets = records.select(*PARTITION_KEY, "record_offset").distinct()
    is_pending = coalesce(col("record_offset") >= col(offset_col), lit(True))
    return (
        join_lookup(
            record_offsets, group_offsets, PARTITION_KEY, salt_by=["record_offset"]
        )
        .groupBy(*group_offsets.columns)
        .agg(count("*").alias("records"), count_if(is_pending).alias("pending"))
    )


def build_restart_plan(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each group's start offsets, with the pending and skipped counts for a restart."""
    consumers = ledger.select(*CONSUMER_KEY).distinct()
    start_offsets = resolve_start_offsets(
        get_partition_bounds(records).join(consumers, "topic"), ledger
    )
    skipped = when(col("start_mode") == "saved", 0).otherwise(col("records"))
    counts = count_pending_records(records, start_offsets, "start_offset")
    return counts.select(*start_offsets.columns, "pending", skipped.alias("skipped"))


def compute_hourly_lag(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each group's lag at the end of every hour in which its topic received records.

    Both inputs are pre-aggregated by partition and hour before any join.
    """
    hourly_bounds = materialize(
        records.groupBy(
            *PARTITION_KEY, floor_time("appended_at", HOUR_SECONDS).alias("hour_start")
        ).agg(*_offset_bound_aggs("first_offset", "end_offset"))
    )
    hourly_commits = materialize(
        ledger.groupBy(
            *ASSIGNMENT_KEY, floor_time("saved_at", HOUR_SECONDS).alias("hour_start")
        ).agg(F.max(struct("batch_id", "until_offset")).alias("save"))
    )
    hourly_grid = (
        hourly_bounds.groupBy(*PARTITION_KEY)
        .agg(F.min("first_offset").alias("first_offset"))
        .join(hourly_bounds.select("topic", "hour_start").distinct(), "topic")
        .join(
            hourly_bounds.drop("first_offset"), [*PARTITION_KEY, "hour_start"], "left"
        )
        .join(hourly_commits.select(*CONSUMER_KEY).distinct(), "topic")
    )
    running_window = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("hour_start")
    position = coalesce(
        F.max("save").over(running_window)["until_offset"], col("first_offset")
    )
    lag = greatest("behind", lit(0))
    return (
        hourly_grid.unionByName(hourly_commits, allowMissingColumns=True)
        .withColumn("behind", F.max("end_offset").over(running_window) - position)
        .filter(col("first_offset").isNotNull() & col("behind").isNotNull())
        .groupBy(*CONSUMER_KEY, "hour_start")
        .agg(
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
            count_if(lag > 0).alias("lagging_partitions"),
        )
    )


def find_ledger_discontinuities(
    ledger: DataFrame, chunk_bits: int = _CHUNK_BITS
) -> DataFrame:
    """Find batches that don't start at the previous batch's end offset: a ``gap`` or a ``replay``.

    A partition's history is compared in chunks of at most ``2 ** chunk_bits`` batches. A second
    pass uses only the first and last batch of each chunk to compare across chunk boundaries.
    """
    chunk_window = Window.partitionBy(*ASSIGNMENT_KEY, "chunk").orderBy("batch_id")
    previous_end = F.lag("until_offset").over(chunk_window)
    expected = col("expected_offset")
    start = col("from_offset")
    is_boundary = expected.isNull() | col("is_last")
    return (
        ledger.select(*ASSIGNMENT_KEY, "batch_id", "from_offset", "until_offset")
        .distinct()
        .withColumn("chunk", shiftright("batch_id", chunk_bits))
        .withColumns(
            {
                "expected_offset": previous_end,
                "is_last": lead("batch_id").over(chunk_window).isNull(),
            }
        )
        .filter(is_boundary | (start != expected))
        .withColumn("chunk", when(~is_boundary, col("chunk")))
        .withColumn("expected_offset", coalesce(expected, previous_end))
        .filter(start != expected)
        .select(
            *ASSIGNMENT_KEY,
            "batch_id",
            expected,
            start,
            when(start > expected, "gap").otherwise("replay").alias("kind"),
            F.abs(start - expected).alias("offset_count"),
        )
    )


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Compute load, missing offsets and duplicate deliveries for each partition."""
    mean_load = avg("records").over(Window.partitionBy("topic"))
    missing_offsets = col("end_offset") - col("first_offset") - col("records")
    size_bytes = coalesce(octet_length("record_value"), lit(0))
    return (
        records.groupBy(*PARTITION_KEY, "record_offset")
        .agg(count("*").alias("copies"), F.max(size_bytes).alias("size"))
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("records"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *_offset_bound_aggs("first_offset", "end_offset"),
            F.sum("size").alias("value_bytes"),
        )
        .select(
            *PARTITION_KEY,
            "records",
            "repeated_rows",
            "first_offset",
            "end_offset",
            missing_offsets.alias("missing_offsets"),
            "value_bytes",
            (col("records") / mean_load).alias("load_ratio"),
        )
    )
