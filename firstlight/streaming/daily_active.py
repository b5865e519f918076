"""Daily active users (DAU) job: one document per device and day, from the first startup to arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
)

from firstlight.defaults import DAU_GROUP, ZONE
from firstlight.operators.first_seen import get_first_arrivals
from firstlight.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    DAU_COLUMNS,
    DAU_RECORD_SCHEMA,
    DEVICE_DAY_KEY,
)
from firstlight.sinks.services import SearchIndexSink
from firstlight.streaming.consumer import AggregatingConsumer
from firstlight.streaming.job import Report
from firstlight.streaming.state import stream_first_per_recent_day, find_evicted_days
from firstlight.workspace import run_concurrently


class DailyActive(AggregatingConsumer):
    """Maintains the ``dau`` table, partitioned by event date, and an optional search index.

    The state store tracks the last month of devices, measured in broker time. It is committed
    with the batch, so a failure cannot mark a device as seen and lose its document. There is no
    lateness limit: records for evicted dates are deduplicated against their table partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = ZONE,
        group: str = DAU_GROUP,
        search_index: SearchIndexSink | None = None,
    ):
        super().__init__(spark, folder, zone, group)
        self.search_index = search_index
        self.table = self.keyed_table(
            "dau", f"{DAU_RECORD_SCHEMA}, {ARRIVAL_SCHEMA}", DEVICE_DAY_KEY, ["dt"]
        )
        # Bitmaps of consumed offsets, so a record delivered in several batches is counted once.
        self.marks = self.log_table(
            "marks", "partition_id bigint, bucket bigint, offsets binary"
        )

    def fold(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        return stream_first_per_recent_day(lines, records, "mid")

    def consume(self, records: DataFrame, batch_id: int) -> Report:
        offset = col("record_offset")
        offset_bitmaps = records.groupBy(
            "partition_id", bitmap_bucket_number(offset).alias("bucket")
        ).agg(bitmap_construct_agg(bitmap_bit_position(offset)).alias("offsets"))
        actions = (
            partial(super().consume, records, batch_id),
            partial(self.marks.append, offset_bitmaps, batch_id),
        )
        return run_concurrently(self.spark, *actions)[0]

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        upserts = self.folded.filter("is_changed").select(*self.table.columns, "is_new")
        if evicted_days := find_evicted_days(lines, self.folded):
            first_arrivals = self.hold(
                get_first_arrivals(lines.filter(col("dt").isin(evicted_days)))
            )
            late_upserts = self.table.earlier_than_stored(
                first_arrivals, ARRIVAL_ORDER, batch_id
            )
            late_upserts = late_upserts.select(
                *self.table.columns, col("stored").isNull()
            )
            upserts = upserts.union(self.hold(late_upserts))
        kept_counts = upserts.filter("is_new").groupBy("partition_id").count()
        report = self.side_by_side(
            kept_by_partition=lambda: dict(sorted(kept_counts.collect())),
            written=lambda: self.table.upsert(upserts, batch_id),
        )
        if self.search_index:
            report["indexed"] = self.search_index.write(upserts.select(*DAU_COLUMNS))
        return {"kept": sum(report["kept_by_partition"].values())} | report

    def documents(self) -> DataFrame:
        return self.table.read().select(*DAU_COLUMNS)

    def accounts(self) -> DataFrame:
        """Return each partition's record counts by outcome, computed from the job's own tables."""
        saved_offset = F.max("until_offset").alias("saved_offset")
        end_offsets = self.ledger.read().groupBy("partition_id").agg(saved_offset)
        consumed_counts = (
            self.marks.read()
            .groupBy("partition_id", "bucket")
            .agg(bitmap_count(bitmap_or_agg("offsets")).alias("records"))
            .groupBy("partition_id")
            .agg(F.sum("records").alias("records"))
            .join(end_offsets, "partition_id")
        )
        kept_counts = (
            self.table.read().groupBy("partition_id").agg(count("*").alias("kept"))
        )
        rejected_counts = (
            self.rejects().groupBy("partition_id").agg(count("*").alias("rejected"))
        )
        return (
            consumed_counts.join(kept_counts, "partition_id", "left")
            .join(rejected_counts, "partition_id", "left")
            .fillna(0, ["kept", "rejected"])
            .withColumn("suppressed", col("records") - col("rejected") - col("kept"))
            .select(
                "partition_id",
                "records",
                "rejected",
                "suppressed",
                "kept",
                "saved_offset",
            )
        )
