"""Jobs with bounded state that fits in Spark's state store regardless of history length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_seconds,
    when,
)

from firstlight.defaults import ZONE
from firstlight.functions.clock import DAY_SECONDS, day_number, local_epoch_day
from firstlight.operators.grouping import first_per_key
from firstlight.operators.logs import parse_lines, filter_rejected, filter_valid
from firstlight.operators.sketches import SKETCH_BITS
from firstlight.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    DEVICE_DAY_KEY,
    POSITION_COLUMNS,
)
from firstlight.sinks.tables import rebalance_for_write
from firstlight.streaming.job import Report, StreamJob
from firstlight.streaming.state import (
    ROCKSDB_STATE_CONF,
    union_with_aggregates,
    stream_first_per_key,
    get_aggregate_rows,
    get_input_rows,
)


class BoundedDedup(StreamJob):
    """Deduplicates by day and device into ``first_seen``, evicting state for expired days.

    A record is on time if its event day is within ``tolerance_days`` of its arrival day. Late,
    future-dated and invalid records go to ``diverted`` with reason ``late``, ``ahead`` or their
    validation error. They advance the watermark by arrival day only, so clock skew can't expire a
    day early.

    A partition may lag another by ``grace_days``. Beyond that, the state for its records has been
    evicted, so they are deduplicated against the stored tables instead.
    """

    tolerance_days = 1
    output_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(
        self, spark: SparkSession, folder: str, zone: str = ZONE, grace_days: int = 1
    ):
        super().__init__(spark, folder, zone)
        self.grace_days = grace_days
        self.first_seen = self.log_table(
            "first_seen", "dt string, mid string, ts bigint", ["dt"]
        )
        self.diverted = self.log_table(
            "diverted", f"{ARRIVAL_SCHEMA}, reason string, record_value string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_day = day_number("dt")
        arrival_day = local_epoch_day("appended_at", self.zone)
        timing_reason = when(
            event_day < arrival_day - self.tolerance_days, "late"
        ).when(event_day > arrival_day + self.tolerance_days, "ahead")
        on_time = col("reason").isNull()
        watermark_day = when(on_time, event_day).otherwise(arrival_day).cast("bigint")
        # Once a record for day D + 2 * tolerance + 1 is on time, no record for day D can be.
        delay_days = 2 * self.tolerance_days + 1 + self.grace_days
        records_df = (
            parse_lines(stream_df, "record_value", self.zone)
            .withColumn("reason", coalesce("reason", timing_reason))
            .select(
                *DEVICE_DAY_KEY,
                *ARRIVAL_ORDER,
                "ts",
                "reason",
                when(~on_time, col("record_value")).alias("record_value"),
                struct(
                    *DEVICE_DAY_KEY, when(~on_time, struct(*POSITION_COLUMNS))
                ).alias("key"),
                timestamp_seconds(watermark_day * DAY_SECONDS).alias("day"),
            )
        )
        watermarked_df = records_df.withWatermark("day", f"{delay_days} days")
        earliest_df = stream_first_per_key(
            watermarked_df, ["day", "key"], ARRIVAL_ORDER
        )
        return union_with_aggregates(records_df.drop("day"), earliest_df.drop("day"))

    def process(self, batch_df: DataFrame, batch_id: int) -> Report:
        input_df = get_input_rows(batch_df)
        state_df = get_aggregate_rows(batch_df)
        new_df = state_df.filter("is_new").select(input_df.columns)
        expired_df = first_per_key(input_df, ["key"], ARRIVAL_ORDER).join(
            state_df, "key", "left_anti"
        )
        expired_df = self.hold(expired_df)
        if not expired_df.isEmpty():
            new_df = new_df.unionByName(self._not_stored(expired_df, batch_id))
        valid_df = rebalance_for_write(
            filter_valid(new_df).select(*DEVICE_DAY_KEY, "ts"), ["dt"]
        )
        return self.side_by_side(
            kept=lambda: self.first_seen.append(valid_df, batch_id),
            diverted=lambda: self.diverted.append(filter_rejected(new_df), batch_id),
        )

    def _not_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        days = filter_valid(df).select("dt").distinct().collect()
        first_seen_df = self.first_seen.load(self.first_seen.parts(batch_id, days))
        diverted_df = self.diverted.load(self.diverted.parts(batch_id))
        return (
            filter_valid(df)
            .join(first_seen_df, [*DEVICE_DAY_KEY], "left_anti")
            .unionByName(
                filter_rejected(df).join(diverted_df, [*POSITION_COLUMNS], "left_anti")
            )
        )


class DailyEstimates(StreamJob):
    """Maintains approximate daily active devices in ``estimates``, using one sketch per day.

    A theta sketch retains a fixed number of the smallest device hashes. Its estimate is unaffected
    by input order or duplicates, and is exact until the sketch reaches capacity.
    """

    output_mode = "update"

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.estimates = self.keyed_table(
            "estimates", "dt string, dau_estimate bigint", ["dt"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        estimate = theta_sketch_estimate(theta_sketch_agg("mid", SKETCH_BITS))
        startups_df = filter_valid(parse_lines(stream_df, "record_value", self.zone))
        return startups_df.groupBy("dt").agg(estimate.alias("dau_estimate"))

    def process(self, batch_df: DataFrame, batch_id: int) -> Report:
        return {"written": self.estimates.upsert(batch_df, batch_id)}
