"""Jobs that maintain one row per device, bootstrapped from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct, when

from firstlight.functions.clock import day_number
from firstlight.schemas import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from firstlight.streaming.consumer import AggregatingConsumer
from firstlight.streaming.job import Report
from firstlight.streaming.state import stream_first_per_key


class _DeviceJob(AggregatingConsumer):
    """Base job that seeds its state in the first batch from ``history``, a stream of stored documents."""

    def __init__(self, *args, history: DataFrame | None = None, **options):
        super().__init__(*args, **options)
        self.history = history

    def after_history(self, lines: DataFrame, *columns: str) -> DataFrame:
        if self.history is None:
            return lines
        return lines.unionByName(
            self.history.select(*columns), allowMissingColumns=True
        )


class NewDevices(_DeviceJob):
    """Writes the first startup of each device not found in the history to ``new_devices``."""

    columns = ("mid", "ch", "vc", "dt", "ts")

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.announced = self.keyed_table(
            "new_devices",
            f"mid string, ch string, vc string, dt string, ts bigint, {ARRIVAL_SCHEMA}",
            ["mid"],
        )

    def fold(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        # Historical rows have no arrival time, so they sort before all incoming records.
        first_arrivals = stream_first_per_key(
            self.after_history(lines, "mid"), ["mid"], ARRIVAL_ORDER
        )
        return first_arrivals.filter(col("is_changed") & col("appended_at").isNotNull())

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        return {"written": self.announced.upsert(self.folded, batch_id)}

    def devices(self) -> DataFrame:
        return self.announced.read().select(*self.columns)


class DeviceProfiles(_DeviceJob):
    """Maintains ``profiles``: each device's first and last seen times, active days and latest version.

    Every aggregate is a minimum, a maximum or a set of dates, so merging records is idempotent and
    order-independent.
    """

    columns = ("mid", "vc", "dt", "ts")

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.table = self.keyed_table(
            "profiles",
            "mid string, first_ts bigint, last_ts bigint, days array<int>, "
            "version struct<ts: bigint, vc: string>",
            ["mid"],
        )

    def fold(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        return _aggregate_profiles(self.after_history(lines, *self.columns))

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        return {"written": self.table.upsert(self.folded, batch_id)}

    def profiles(self) -> DataFrame:
        return self.table.read().select(
            "mid",
            "first_ts",
            "last_ts",
            size("days").cast("bigint").alias("active_days"),
            col("version.vc").alias("last_vc"),
        )


def _aggregate_profiles(device_activity: DataFrame) -> DataFrame:
    return device_activity.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        collect_set(day_number("dt")).alias("days"),
        F.max(when(col("vc").isNotNull(), struct("ts", "vc"))).alias("version"),
    )
