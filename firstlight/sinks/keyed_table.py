"""Upserts on a plain Parquet table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
)

from firstlight import files
from firstlight.operators.grouping import last_per_key
from firstlight.operators.skew import fits_broadcast, estimate_broadcast_bytes
from firstlight.sinks.tables import (
    BATCH_ID_COLUMN,
    SEED_BATCH_ID,
    Table,
    find_parts_to_compact,
    rebalance_for_write,
)

TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A merge-on-read table with one row per ``key``.

    Each batch appends only the rows it changes, and reads return the latest version of each key.
    A batch reads the snapshot from before that batch, so a replay produces the same changes.

    ``key`` columns must be non-null. ``partition_by`` must be string columns of the key; lookups
    are pruned to the partitions that their rows fall in.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.versions = Table(
            spark, path, f"{schema}, {TOMBSTONE_COLUMN} boolean", partition_by
        )
        self.columns = self.versions.columns[:-1]
        self.key = list(key)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        A partition produced by a single write has no duplicate keys and is read without a shuffle.
        """
        parts = self.versions.parts(before)
        uncompacted_parts = find_parts_to_compact(parts)
        df = self.versions.load(sorted(set(parts) - set(uncompacted_parts)))
        if uncompacted_parts:
            df = df.unionByName(self._newest(self.versions.load(uncompacted_parts)))
        return _drop_tombstones(df)

    def matching(
        self,
        lookup_df: DataFrame,
        batch_id: int,
        on: Sequence[str] | None = None,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows that match ``lookup_df`` in the snapshot before ``batch_id``.

        The join columns ``on`` default to the key and must be immutable for a given key. If
        ``only`` is given, just those columns and the key are read.
        """
        versions = self._lookup(lookup_df, batch_id, list(on or self.key))
        if only is not None:
            versions = versions.select(
                *self.key, *only, TOMBSTONE_COLUMN, BATCH_ID_COLUMN
            )
        return _drop_tombstones(self._newest(versions))

    def with_stored(
        self, df: DataFrame, columns: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Add the existing values of ``columns`` to ``df`` (unique by key) as a ``stored`` struct."""
        stored = self.matching(df, batch_id, only=columns)
        stored_structs = stored.select(*self.key, struct(*columns).alias("stored"))
        return df.join(stored_structs, self.key, "left")

    def absent(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of ``df`` whose key was not written by any earlier batch."""
        return df.join(self._lookup(df, batch_id, self.key), self.key, "left_anti")

    def earlier_than_stored(
        self, df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Return rows of ``df`` (unique by key) that are new or sort before the ``stored`` row."""
        joined = self.with_stored(df, order_by, batch_id)
        return joined.filter(
            col("stored").isNull() | (struct(*order_by) < col("stored"))
        )

    def upsert(self, df: DataFrame, batch_id: int) -> int:
        """Insert or replace whole rows from ``df`` (unique by key) and return the row count."""
        return self.apply(df.withColumn(TOMBSTONE_COLUMN, lit(False)), batch_id)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> int:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the changes."""
        return self.apply(self.difference(old_df, new_df), batch_id)

    def difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return inserted and updated rows, plus deleted rows flagged with ``TOMBSTONE_COLUMN``."""
        old_structs = old_df.select(*self.key, struct(*self.columns).alias("was"))
        new_structs = new_df.select(*self.key, struct(*self.columns).alias("now"))
        changes = (
            old_structs.join(new_structs, self.key, "full")
            .filter(~col("was").eqNullSafe(col("now")))
            .select(
                coalesce("now", "was").alias("row"),
                col("now").isNull().alias(TOMBSTONE_COLUMN),
            )
        )
        return changes.select("row.*", TOMBSTONE_COLUMN)

    def apply(self, changes: DataFrame, batch_id: int) -> int:
        """Write a change set, as produced by ``difference``, and return its row count."""
        return self.versions.append(
            rebalance_for_write(changes, self.versions.partition_by), batch_id
        )

    def seed(self, df: DataFrame, rebalance: bool = True) -> None:
        """Load the table's initial rows, unless an earlier run already did.

        ``rebalance`` can be disabled when copying a table that is already clustered by partition.
        """
        append = self.apply if rebalance else self.versions.append
        append(df.withColumn(TOMBSTONE_COLUMN, lit(False)), SEED_BATCH_ID)

    def merge(
        self, initial_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the table and read it back. A new table starts from ``initial_df``."""
        if self.versions.parts():
            current = self.read()
            self.replace(current, transform(current), self.next_batch_id())
        else:
            self.seed(transform(initial_df))
        return self.read()

    def next_batch_id(self) -> int:
        return self.versions.next_batch_id()

    def compact(self, since: int, before: int) -> None:
        """Compact the changes from a range of batches without reading earlier batches."""
        self.versions.compact(since, before, self._newest)

    def rewrite(self, since: int, before: int) -> None:
        """Fully rewrite the modified partitions, dropping superseded row versions.

        Tombstones from batch ``since`` onward are kept, so a partition they emptied is replaced too.
        """
        should_retain = ~col(TOMBSTONE_COLUMN) | (col(BATCH_ID_COLUMN) >= since)
        self.versions.compact(
            SEED_BATCH_ID, before, lambda df: self._newest(df).filter(should_retain)
        )

    def _lookup(self, lookup_df: DataFrame, batch_id: int, on: list[str]) -> DataFrame:
        """Return all versions of matching rows, broadcasting small key sets to avoid a shuffle."""
        if not files.exists(self.versions.spark, self.versions.path):
            return self.versions.load([])
        keys = lookup_df.select(*on)
        partition_values = collect_set(array(*self.versions.partition_by))
        partitions, size_bytes = keys.agg(
            partition_values, estimate_broadcast_bytes(keys)
        ).collect()[0]
        stored = self.versions.load(
            self.versions.parts(batch_id, [*map(tuple, partitions)])
        )
        if fits_broadcast(self.versions.spark, size_bytes):
            return stored.join(broadcast(keys), on, "left_semi")
        return stored.join(keys.distinct(), on, "left_semi")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.key, [BATCH_ID_COLUMN]).select(
            *versions.columns
        )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(
        TOMBSTONE_COLUMN, BATCH_ID_COLUMN
    )
