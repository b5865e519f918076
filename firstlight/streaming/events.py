"""Jobs for post-startup device activity: event landing, sessionization and time to first event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, timestamp_millis, when

from firstlight.functions.clock import day_number, format_epoch_day, local_day
from firstlight.functions.text import digest
from firstlight.operators.grouping import first_per_key
from firstlight.operators.logs import parse_lines, filter_valid
from firstlight.operators.per_row import ensure_parallelism
from firstlight.operators.visits import (
    FIRST_EVENT_WINDOW_MS,
    merge_sessions,
    build_partial_sessions,
    time_bucket,
    with_first_event,
)
from firstlight.schemas import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from firstlight.streaming.consumer import AggregatingConsumer
from firstlight.streaming.job import Report, StreamJob
from firstlight.streaming.state import stream_first_per_recent_day

_LONG_SESSION_MS = 12 * 3600 * 1000
_LONG_SESSION_PARTITION = "long"


class EventLanding(AggregatingConsumer):
    """Maintains ``events``, partitioned by date and hour: the first record of each distinct log line."""

    columns = ("dt", "hr", "mid", "ts", "record_value")

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.events = self.keyed_table(
            "events",
            "dt string, hr string, digest binary, mid string, ts bigint, record_value string, "
            + ARRIVAL_SCHEMA,
            key=["dt", "hr", "digest"],
            partition_by=["dt", "hr"],
        )

    def fold(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        digests = lines.select(
            "dt", digest("record_value").alias("digest"), *ARRIVAL_ORDER
        )
        return stream_first_per_recent_day(digests, records, "digest").select(
            "digest", "is_changed"
        )

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        lines = lines.withColumn("digest", digest("record_value"))
        first_arrivals = first_per_key(lines, ["digest"], ARRIVAL_ORDER)
        first_arrivals = self.hold(first_arrivals.join(self.folded, "digest", "left"))
        missing_from_state = first_arrivals.filter(col("is_changed").isNull())
        late_upserts = self.events.earlier_than_stored(
            missing_from_state, ARRIVAL_ORDER, batch_id
        )
        upserts = first_arrivals.filter("is_changed").unionByName(
            late_upserts.drop("stored")
        )
        return {"written": self.events.upsert(upserts, batch_id)}


class Sessions(StreamJob):
    """Maintains ``sessions`` with a 30-minute inactivity gap; late log lines may extend or merge them.

    Sessions are partitioned by start date, with a separate partition for the rare long ones. A log
    line can therefore affect only four partitions: its date, both adjacent dates and ``long``.
    """

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.counted = self.keyed_table(
            "counted_lines", "dt string, digest binary", ["dt", "digest"], ["dt"]
        )
        self.table = self.keyed_table(
            "sessions",
            "shelf string, mid string, start_ts bigint, end_ts bigint, line_count bigint, "
            "startups bigint",
            key=["shelf", "mid", "start_ts"],
            partition_by=["shelf"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("body")

    def prepare(self, batch: DataFrame) -> DataFrame:
        lines = filter_valid(parse_lines(ensure_parallelism(batch), "body", self.zone))
        lines = lines.withColumn("digest", digest("body"))
        return lines.select("dt", "digest", "mid", "ts", "is_startup").distinct()

    def process(self, rows: DataFrame, batch_id: int) -> Report:
        new_lines = self.hold(self.counted.absent(rows, batch_id))
        candidate_days = (
            format_epoch_day(day_number("dt") + offset) for offset in (-1, 0, 1)
        )
        partitions = explode(
            array(*candidate_days, lit(_LONG_SESSION_PARTITION))
        ).alias("shelf")
        lookup_keys = new_lines.select("mid", "dt").distinct().select("mid", partitions)
        existing = self.table.matching(lookup_keys, batch_id, on=["shelf", "mid"])
        merged = merge_sessions(
            build_partial_sessions(new_lines).unionByName(existing.drop("shelf"))
        )
        is_long = col("end_ts") - col("start_ts") > _LONG_SESSION_MS
        start_date = local_day(timestamp_millis("start_ts"), self.zone)
        updated = merged.withColumn(
            "shelf", when(is_long, _LONG_SESSION_PARTITION).otherwise(start_date)
        )
        return self.side_by_side(
            sessions=lambda: self.table.replace(existing, updated, batch_id),
            new_lines=lambda: self.counted.upsert(new_lines, batch_id),
        )

    def sessions(self) -> DataFrame:
        return self.table.read().drop("shelf")


class FirstEvents(StreamJob):
    """Maintains ``pairs``: each startup with its device's first event within a minute, if any.

    A startup is stored immediately, matched or not, and is matched again whenever an event arrives
    for the same minute or the next. Unlike a stream-stream join, this needs no lateness limit.
    """

    _NEAR = ("dt", "mid", "slot")

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        line_schema = "dt string, mid string, slot bigint, ts bigint, log_id bigint"
        self.events = self.keyed_table("events", line_schema, ["dt", "log_id"], ["dt"])
        self.table = self.keyed_table(
            "pairs",
            f"{line_schema}, event_log_id bigint, wait_ms bigint",
            ["dt", "log_id"],
            ["dt"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("log_id", "body")

    def prepare(self, batch: DataFrame) -> DataFrame:
        lines = filter_valid(parse_lines(ensure_parallelism(batch), "body", self.zone))
        bucketed = lines.withColumn("slot", time_bucket(FIRST_EVENT_WINDOW_MS))
        return bucketed.select(*self.events.columns, "is_startup")

    def process(self, rows: DataFrame, batch_id: int) -> Report:
        new_startups = rows.filter("is_startup").drop("is_startup")
        new_events = rows.filter(~col("is_startup")).drop("is_startup")
        stored_pairs = self.table.matching(
            self._slots(new_events, -1), batch_id, on=self._NEAR
        )
        startups = new_startups.unionByName(stored_pairs.select(*self.events.columns))
        stored_events = self.events.matching(
            self._slots(startups, 1), batch_id, on=self._NEAR
        )
        updated_pairs = with_first_event(
            startups, new_events.unionByName(stored_events)
        )
        return self.side_by_side(
            pairs=lambda: self.table.replace(stored_pairs, updated_pairs, batch_id),
            events=lambda: self.events.upsert(new_events, batch_id),
        )

    def pairs(self) -> DataFrame:
        return self.table.read().select(
            "log_id", "mid", "ts", "event_log_id", "wait_ms"
        )

    def _slots(self, lines: DataFrame, offset: int) -> DataFrame:
        """Return each device's time buckets in ``lines``, plus the previous (-1) or next (1) ones."""
        bucket = col("slot")
        device_buckets = lines.select(
            "mid", explode(array(bucket, bucket + offset)).alias("slot")
        )
        return device_buckets.distinct().withColumn("dt", self._day_of(bucket))

    def _day_of(self, bucket: Column) -> Column:
        return local_day(timestamp_millis(bucket * FIRST_EVENT_WINDOW_MS), self.zone)
