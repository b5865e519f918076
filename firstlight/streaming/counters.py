"""Exact real-time device counts. Each batch writes only the counters it changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, lit

from firstlight.functions.clock import floor_time, local_day, plus_seconds
from firstlight.operators.activity import with_running_total
from firstlight.operators.grouping import first_per_key
from firstlight.operators.logs import parse_lines, filter_valid
from firstlight.schemas import ARRIVAL_ORDER, ARRIVAL_SCHEMA, DEVICE_DAY_KEY
from firstlight.streaming.consumer import AggregatingConsumer
from firstlight.streaming.job import Report, StreamJob
from firstlight.streaming.state import (
    union_with_aggregates,
    stream_first_per_key,
    stream_first_per_recent_day,
    get_aggregate_rows,
    get_input_rows,
)

_WINDOW_DEVICE_KEY = ["window_start", "mid"]


class HourlyCounters(AggregatingConsumer):
    """Maintains ``counters`` of devices first seen in each hour, with a daily running total."""

    columns = (*DEVICE_DAY_KEY, "hr")

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.counted = self.keyed_table(
            "counted",
            f"dt string, mid string, hr string, {ARRIVAL_SCHEMA}",
            DEVICE_DAY_KEY,
            ["dt"],
        )
        self.counters = self.keyed_table(
            "counters",
            "dt string, hr string, devices bigint, devices_so_far bigint",
            ["dt", "hr"],
        )

    def fold(self, valid_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        earliest_df = stream_first_per_recent_day(valid_df.drop("hr"), raw_df, "mid")
        return earliest_df.select(*DEVICE_DAY_KEY, "is_new", "is_changed")

    def store(self, valid_df: DataFrame, batch_id: int) -> Report:
        earliest_df = first_per_key(valid_df, DEVICE_DAY_KEY, ARRIVAL_ORDER)
        earliest_df = self.hold(
            earliest_df.join(self.folded, [*DEVICE_DAY_KEY], "left")
        )
        # A table lookup is needed for a superseded startup's hour and for days evicted from state.
        unresolved_df = earliest_df.filter(
            coalesce(col("is_changed") & ~col("is_new"), lit(True))
        )
        resolved_df = self.counted.earlier_than_stored(
            unresolved_df, [*ARRIVAL_ORDER, "hr"], batch_id
        )
        upserts_df = self.hold(
            resolved_df.unionByName(
                earliest_df.filter("is_new"), allowMissingColumns=True
            )
        )
        increments_df = upserts_df.select("dt", "hr", lit(1).alias("devices"))
        decrements_df = upserts_df.filter(col("stored").isNotNull()).select(
            "dt", "stored.hr", lit(-1)
        )
        existing_df = self.counters.matching(
            upserts_df.select("dt").distinct(), batch_id, on=["dt"]
        )
        hourly_df = (
            increments_df.union(decrements_df)
            .union(existing_df.select(*increments_df.columns))
            .groupBy("dt", "hr")
            .agg(F.sum("devices").alias("devices"))
            .filter(col("devices") > 0)
        )
        return self.side_by_side(
            counters=lambda: self.counters.replace(
                existing_df, with_running_total(hourly_df), batch_id
            ),
            kept=lambda: self.counted.upsert(upserts_df, batch_id),
        )


class SlidingActives(StreamJob):
    """Maintains device and line counts in ``windows`` for 1-hour windows sliding by 15 minutes.

    The state store tracks window membership for the last day, but windows never close. Active
    devices are also stored per 15-minute step in ``present``, which is used for late-data lookups.
    """

    output_mode = "update"
    settings = AggregatingConsumer.settings
    step_seconds = 15 * 60
    steps_per_window = 4

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.present = self.keyed_table(
            "present",
            "dt string, step timestamp, mid string",
            ["dt", "step", "mid"],
            ["dt"],
        )
        self.windows = self.keyed_table(
            "windows",
            "window_start timestamp, devices bigint, line_count bigint",
            ["window_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        step = floor_time("received_at", self.step_seconds).alias("step")
        valid_df = filter_valid(parse_lines(stream_df, "body", self.zone)).select(
            step, "mid"
        )
        windowed_df = self._in_windows(valid_df).withWatermark("window_start", "1 day")
        return union_with_aggregates(
            valid_df, stream_first_per_key(windowed_df, _WINDOW_DEVICE_KEY, ["step"])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> Report:
        steps_df = (
            get_input_rows(batch_df)
            .groupBy("step", "mid")
            .agg(count("*").alias("line_count"))
        )
        steps_df = self.hold(self._with_day(steps_df))
        windowed_df = self.hold(
            self._in_windows(steps_df)
            .groupBy(_WINDOW_DEVICE_KEY)
            .agg(F.sum("line_count").alias("line_count"))
            .join(
                get_aggregate_rows(batch_df).select(*_WINDOW_DEVICE_KEY, "is_new"),
                _WINDOW_DEVICE_KEY,
                "left",
            )
        )
        window_steps = self._steps("window_start", 1).alias("step")
        expired_df = self._with_day(
            windowed_df.filter(col("is_new").isNull()).select("mid", window_steps)
        )
        existing_df = self._in_windows(self.present.matching(expired_df, batch_id))
        is_new = coalesce("is_new", col("count").isNull())
        increments_df = self.hold(
            windowed_df.join(
                existing_df.groupBy(_WINDOW_DEVICE_KEY).count(),
                _WINDOW_DEVICE_KEY,
                "left",
            )
            .groupBy("window_start")
            .agg(
                count_if(is_new).alias("devices"),
                F.sum("line_count").alias("line_count"),
            )
        )
        totals_df = (
            increments_df.unionByName(self.windows.matching(increments_df, batch_id))
            .groupBy("window_start")
            .agg(
                F.sum("devices").alias("devices"),
                F.sum("line_count").alias("line_count"),
            )
        )
        return self.side_by_side(
            windows=lambda: self.windows.upsert(totals_df, batch_id),
            present=lambda: self.present.upsert(steps_df, batch_id),
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("dt", local_day("step", self.zone))

    def _in_windows(self, df: DataFrame) -> DataFrame:
        return df.withColumn("window_start", self._steps("step", -1))

    def _steps(self, start_col: str, direction: int) -> Column:
        """Explode to one timestamp per window step, forwards or backwards from ``start_col``."""
        offsets = (
            direction * n * self.step_seconds for n in range(self.steps_per_window)
        )
        return explode(
            array(*(plus_seconds(start_col, seconds) for seconds in offsets))
        )
