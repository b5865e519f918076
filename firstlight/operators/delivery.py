"""Audit the delivery of log lines to topics and of records to consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftleft,
    when,
)

from firstlight.defaults import BATCH_SECONDS, EVENT_TOPIC, STARTUP_TOPIC
from firstlight.functions.clock import plus_seconds
from firstlight.functions.text import digest
from firstlight.operators.logs import is_routable, route_lines
from firstlight.operators.offsets import (
    ASSIGNMENT_KEY,
    CONSUMER_KEY,
    PARTITION_KEY,
    count_pending_records,
)
from firstlight.operators.skew import join_lookup

# A block at level n spans 32 ** n consecutive offsets.
_LEVEL_BITS = 5


def _block_id(offset: Column, level: Column) -> Column:
    return call_function("shiftright", offset, least(level * _LEVEL_BITS, lit(63)))


def _with_levels(df: DataFrame, num_levels: int) -> DataFrame:
    return df.withColumn("level", explode(lit(list(range(num_levels)))))


def _split_into_blocks(ranges: DataFrame, num_levels: int) -> DataFrame:
    """Split each offset range into the largest aligned blocks it fully contains."""

    def block_bounds(level: Column) -> tuple[Column, Column]:
        return _block_id(col("from_offset") - 1, level) + 1, _block_id(
            col("until_offset"), level
        )

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    start, stop = block_bounds(col("level"))
    parent_start, parent_stop = block_bounds(col("level") + 1)
    boundary_blocks = concat(
        block_range(start, shiftleft(parent_start, _LEVEL_BITS)),
        block_range(shiftleft(parent_stop, _LEVEL_BITS), stop),
    )
    blocks = when(parent_start < parent_stop, boundary_blocks).otherwise(
        block_range(start, stop)
    )
    return _with_levels(ranges, num_levels).withColumn("block", explode(blocks))


def record_reads(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``reads`` and ``confirmed_at`` for each record and consumer group that read it.

    Implements a range join as an equi-join. Ranges are split into aligned blocks and aggregated by
    block, then each record is joined to its containing block at each level. The cost per record is
    logarithmic in the longest range, regardless of how many ranges overlap.
    """
    length = col("until_offset") - col("from_offset")
    max_length = max(ledger.agg(F.max(length)).first()[0] or 1, 1)
    num_levels = (max_length.bit_length() - 1) // _LEVEL_BITS + 1
    blocks = (
        _split_into_blocks(ledger.filter(length > 0).distinct(), num_levels)
        .groupBy(*ASSIGNMENT_KEY, "level", "block")
        .agg(count("*").alias("reads"), F.min("saved_at").alias("confirmed_at"))
    )
    distinct_records = records.select(
        *PARTITION_KEY, "record_offset", "appended_at"
    ).distinct()
    return (
        _with_levels(distinct_records, num_levels)
        .withColumn("block", _block_id(col("record_offset"), col("level")))
        .join(blocks, [*PARTITION_KEY, "level", "block"])
        .groupBy(*ASSIGNMENT_KEY, "record_offset", "appended_at")
        .agg(F.sum("reads").alias("reads"), F.min("confirmed_at").alias("confirmed_at"))
    )


def delivery_audit(
    records: DataFrame, ledger: DataFrame, deadline_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count read-once, reread, skipped, pending and slow records per group and partition."""
    is_slow = col("confirmed_at") > plus_seconds("appended_at", deadline_seconds)
    read_counts = (
        record_reads(records, ledger)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            count_if(col("reads") == 1).alias("read_once"),
            count_if(col("reads") > 1).alias("read_again"),
            count_if(is_slow).alias("slow"),
        )
    )
    max_offsets = ledger.groupBy(*ASSIGNMENT_KEY).agg(
        F.max("until_offset").alias("furthest")
    )
    group_offsets = (
        ledger.select(*CONSUMER_KEY)
        .distinct()
        .join(records.select(*PARTITION_KEY).distinct(), "topic")
        .join(max_offsets, list(ASSIGNMENT_KEY), "left")
    )
    skipped = col("records") - col("pending") - col("read_once") - col("read_again")
    return (
        count_pending_records(records, group_offsets, "furthest")
        .join(read_counts, list(ASSIGNMENT_KEY), "left")
        .fillna(0, ["read_once", "read_again", "slow"])
        .select(
            *ASSIGNMENT_KEY,
            "read_once",
            "read_again",
            skipped.alias("skipped"),
            "pending",
            "slow"
        )
    )


def undelivered_lines(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Return collected lines missing from their topic, with ``topic`` and ``status``.

    A line is ``lost`` if its topic has received a record since, otherwise ``pending``. Records are
    deduplicated by payload digest, which is then used as the join key.
    """
    records = records.withColumnRenamed("topic", "route").filter(is_routable())
    sent_digests = records.groupBy(digest("record_value").alias("digest")).agg(
        bool_or(col("route") == STARTUP_TOPIC).alias("as_startup"),
        bool_or(col("route") == EVENT_TOPIC).alias("as_event"),
    )
    lines = logs.withColumn("digest", digest("body"))
    lines = route_lines(
        join_lookup(lines, sent_digests, ["digest"], salt_by=["log_id"], how="left")
    )
    is_delivered = when(col("route") == STARTUP_TOPIC, col("as_startup"))
    # Safe to broadcast: one row for each of the two topics.
    latest_appends = records.groupBy("route").agg(F.max("appended_at").alias("newest"))
    status = when(col("received_at") <= col("newest"), "lost").otherwise("pending")
    return (
        lines.filter(
            is_routable() & ~is_delivered.otherwise(col("as_event")).eqNullSafe(True)
        )
        .join(broadcast(latest_appends), "route", "left")
        .select("log_id", col("route").alias("topic"), status.alias("status"), "body")
    )
