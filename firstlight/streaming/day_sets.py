"""Jobs that deduplicate startups against a per-day set of seen devices.

Records are ordered by ``appended_at``. The broker guarantees that order only within a partition, so
a later batch may reveal an emitted startup to be a duplicate. It and its effects are then retracted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, row_number, unix_micros

from firstlight.defaults import SEEN_SET_SECONDS
from firstlight.functions.clock import floor_time, local_day
from firstlight.operators.first_seen import get_first_arrivals
from firstlight.operators.grouping import first_per_key, last_per_key, with_run_start
from firstlight.schemas import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    DAU_COLUMNS,
    DAU_INDEX_SCHEMA,
    DAU_RECORD_SCHEMA,
    DEVICE_DAY_KEY,
    POSITION_COLUMNS,
    SEEN_DEVICES_SCHEMA,
)
from firstlight.sinks.keyed_table import TOMBSTONE_COLUMN
from firstlight.sinks.services import SearchIndexSink
from firstlight.sources.tables import literal_dataframe
from firstlight.streaming.consumer import LogConsumer
from firstlight.streaming.job import Report, StreamJob
from firstlight.workspace import materialize, scratch_space, run_concurrently

_DOCUMENT_KEY = ["index_date", "mid"]
_SETS_SCHEMA = "dt string, opened_us bigint, renewed_us bigint"


class ArrivalDayIndexes:
    """Maintains the ``indexes`` table: one index per arrival date, with one document per device.

    The document is the device's latest accepted startup, regardless of event date. ``writes`` also
    retains earlier versions, so a document can be restored if its replacement is retracted.
    """

    def __init__(self, job: StreamJob, search_index: SearchIndexSink | None = None):
        self.job = job
        self.search_index = search_index
        self.table = job.keyed_table(
            "indexes", DAU_INDEX_SCHEMA, _DOCUMENT_KEY, ["index_date"]
        )
        self.writes = job.keyed_table(
            "writes",
            f"{DAU_INDEX_SCHEMA}, {ARRIVAL_SCHEMA}",
            [*_DOCUMENT_KEY, *POSITION_COLUMNS],
            ["index_date"],
        )

    def revise(self, accepted: DataFrame, retracted: DataFrame, batch_id: int) -> int:
        """Index the ``accepted`` startups and remove the ``retracted`` ones."""
        index_date = local_day("appended_at", self.job.zone).alias("index_date")
        accepted = accepted.select(index_date, *DAU_COLUMNS, *ARRIVAL_ORDER)
        retracted = retracted.select(index_date, "mid", *POSITION_COLUMNS)
        affected_keys = accepted.select(_DOCUMENT_KEY).union(
            retracted.select(_DOCUMENT_KEY)
        )
        documents, stored_writes = run_concurrently(
            self.job.spark,
            lambda: self.table.matching(affected_keys, batch_id),
            lambda: self.writes.matching(affected_keys, batch_id, on=_DOCUMENT_KEY),
        )
        # Documents seeded from a previous job have no arrival time, so they sort before all writes.
        seeded = documents.join(stored_writes, _DOCUMENT_KEY, "left_anti").withColumns(
            dict.fromkeys(POSITION_COLUMNS, lit(-1))
        )
        changes = (
            accepted.unionByName(seeded, allowMissingColumns=True)
            .withColumn(TOMBSTONE_COLUMN, lit(False))
            .unionByName(
                retracted.withColumn(TOMBSTONE_COLUMN, lit(True)),
                allowMissingColumns=True,
            )
        )
        remaining_writes = stored_writes.join(retracted, self.writes.key, "left_anti")
        writes = changes.unionByName(
            remaining_writes.withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        # A tombstone sorts last, and so deletes the document, only if no live write remains.
        latest_writes = last_per_key(
            writes.withColumn("stands", ~col(TOMBSTONE_COLUMN)),
            _DOCUMENT_KEY,
            ["stands", *ARRIVAL_ORDER],
        )
        num_written, _ = run_concurrently(
            self.job.spark,
            lambda: self.table.apply(latest_writes, batch_id),
            lambda: self.writes.apply(changes, batch_id),
        )
        if self.search_index:
            self.search_index.write(
                latest_writes.filter("stands").select(self.table.columns)
            )
            self.search_index.delete(
                latest_writes.filter(TOMBSTONE_COLUMN).select(_DOCUMENT_KEY)
            )
        return num_written


class ResumedIndexer(LogConsumer):
    """Resumes from a previous job's arrival-date indexes and seen sets. The sets never expire."""

    def __init__(self, *args, search_index: SearchIndexSink | None = None, **options):
        super().__init__(*args, **options)
        self.indexes = ArrivalDayIndexes(self, search_index)
        seen_schema = f"{SEEN_DEVICES_SCHEMA}, {ARRIVAL_SCHEMA}"
        self.seen = self.keyed_table("seen", seen_schema, DEVICE_DAY_KEY, ["dt"])

    def take_over(self, index: DataFrame, seen: DataFrame) -> None:
        """Seed this job's tables from the previous job's. No-op after the first start.

        Seeded devices have no arrival time, so they sort before all incoming records.
        """
        seen_devices = seen.unionByName(
            self.seen.versions.load([]), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.indexes.table.seed(index, rebalance=False),
            lambda: self.seen.seed(seen_devices, rebalance=False),
        )

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        first_arrivals = self.hold(get_first_arrivals(lines))
        with scratch_space(self.spark):
            accepted = materialize(
                self.seen.earlier_than_stored(first_arrivals, ARRIVAL_ORDER, batch_id)
            )
            retracted = accepted.filter(col("stored").isNotNull()).select(
                "mid", "stored.*"
            )
            return self.side_by_side(
                written=lambda: self.indexes.revise(accepted, retracted, batch_id),
                kept=lambda: self.seen.upsert(accepted, batch_id),
            )


class ExpiringDedup(LogConsumer):
    """Writes deduplicated startups to ``emitted``. A seen set expires after a day of inactivity.

    State lives in ``sets``: one row per set, with its open and last renewal times. Its members are
    the ``emitted`` rows that arrived in that interval, so a day's devices never accumulate under a
    single state key, and an expired set stores none. A late record may merge two sets. Merging can
    only retract emitted rows, so suppressed records do not need to be stored.
    """

    lifetime_seconds = SEEN_SET_SECONDS

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.sets = self.keyed_table("sets", _SETS_SCHEMA, ["dt", "opened_us"])
        self.emitted = self.keyed_table(
            "emitted",
            f"{DAU_RECORD_SCHEMA}, {ARRIVAL_SCHEMA}",
            [*DEVICE_DAY_KEY, *POSITION_COLUMNS],
            ["dt"],
        )

    def store(self, lines: DataFrame, batch_id: int) -> Report:
        stored_sets = self.sets.read(before=batch_id)
        # Safe to collect: at most one row per event date and arrival date, regardless of volume.
        set_rows = self._sets_after(lines, stored_sets).collect()
        updated_sets = literal_dataframe(
            self.spark, _SETS_SCHEMA, [row[:-1] for row in set_rows]
        )
        first_arrivals = self.hold(self._first_in_each_set(lines, updated_sets))
        existing = self.emitted.matching(first_arrivals, batch_id, on=DEVICE_DAY_KEY)
        if merged_days := {(row.dt,) for row in set_rows if row.formerly > 1}:
            day_keys = literal_dataframe(self.spark, "dt string", merged_days)
            existing = existing.unionByName(
                self.emitted.matching(day_keys, batch_id, on=["dt"])
            ).distinct()
        deduplicated = self._first_in_each_set(
            first_arrivals.unionByName(existing), updated_sets
        )
        report, sets_changed = run_concurrently(
            self.spark,
            lambda: self.emit(
                self.emitted.difference(existing, deduplicated), batch_id
            ),
            lambda: self.sets.replace(stored_sets, updated_sets, batch_id),
        )
        return report | {"sets_changed": sets_changed}

    def emit(self, changes: DataFrame, batch_id: int) -> Report:
        """Upsert accepted startups and delete retracted ones."""
        return {"kept": self.emitted.apply(changes, batch_id)}

    def emissions(self) -> DataFrame:
        """Return the emitted records with an ``emission`` sequence number per device and day."""
        emission = row_number().over(
            Window.partitionBy(*DEVICE_DAY_KEY).orderBy(*ARRIVAL_ORDER)
        )
        return self.emitted.read().withColumn("emission", emission)

    def open_sets(self) -> DataFrame:
        """Return the sets that have not expired as of the latest record's arrival time."""
        sets = self.sets.read()
        latest_arrival_us = sets.agg(F.max("renewed_us")).scalar()
        return sets.filter(latest_arrival_us - col("renewed_us") <= self._lifetime_us)

    def _sets_after(self, lines: DataFrame, stored_sets: DataFrame) -> DataFrame:
        """Return all sets after this batch; ``formerly`` counts the stored sets merged into each."""
        arrival_us = unix_micros("appended_at")
        # A set cannot expire within a TTL-sized time bucket, so whole buckets are assigned to sets.
        buckets = lines.groupBy(
            "dt", floor_time("appended_at", self.lifetime_seconds)
        ).agg(
            F.min(arrival_us).alias("opened_us"), F.max(arrival_us).alias("renewed_us")
        )
        intervals = buckets.unionByName(
            stored_sets.withColumn("known", lit(True)), allowMissingColumns=True
        )
        return (
            with_run_start(
                intervals, ["dt"], "opened_us", "renewed_us", self._lifetime_us
            )
            .groupBy("dt", col("run_start").alias("opened_us"))
            .agg(
                F.max("renewed_us").alias("renewed_us"),
                count("known").alias("formerly"),
            )
        )

    def _first_in_each_set(self, startups: DataFrame, sets: DataFrame) -> DataFrame:
        arrival_us = unix_micros("appended_at")
        in_set_interval = arrival_us.between(col("opened_us"), col("renewed_us"))
        members = startups.join(broadcast(sets), "dt").filter(in_set_interval)
        members = members.select(*self.emitted.columns, "opened_us")
        return first_per_key(
            members, [*DEVICE_DAY_KEY, "opened_us"], ARRIVAL_ORDER
        ).drop("opened_us")

    @property
    def _lifetime_us(self) -> int:
        return self.lifetime_seconds * 1_000_000


class ExpiringIndexer(ExpiringDedup):
    """Deduplicates startups with expiring seen sets and writes them to arrival-date indexes."""

    def __init__(self, *args, search_index: SearchIndexSink | None = None, **options):
        super().__init__(*args, **options)
        self.indexes = ArrivalDayIndexes(self, search_index)

    def emit(self, changes: DataFrame, batch_id: int) -> Report:
        with scratch_space(self.spark):
            # Materialize the changes so their query plan is not repeated in every downstream step.
            changes, is_tombstone = materialize(changes), col(TOMBSTONE_COLUMN)
            accepted = changes.filter(~is_tombstone)
            retracted = changes.filter(is_tombstone)
            return self.side_by_side(
                kept=lambda: self.emitted.apply(changes, batch_id),
                written=lambda: self.indexes.revise(accepted, retracted, batch_id),
            )
