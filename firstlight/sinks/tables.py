"""Partitioned Parquet and text tables with idempotent writes for batch replays and reruns."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from firstlight import files

BATCH_ID_COLUMN = "_batch_id"
# Batch ID of a table's seed data; streaming batch IDs start at 0.
SEED_BATCH_ID = -1

_WRITE_COLUMN = "write"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """The output directory of one write in one partition, and the batch range it covers."""

    partition: tuple[str, ...]
    first_batch: int
    last_batch: int
    path: str


class Table:
    """A single-writer table stored in directories like ``<path>/dt=2024-03-11/write=7_7_<random>``.

    Files are immutable. Each write creates its own directories, named after the first and last
    batch they cover, and supersedes the partition's other directories for those batches. A write
    in progress has a marker in ``_unfinished``; a failed write keeps its marker and is never read.

    The ``partition_by`` columns must be non-null strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._notices = f"{path}/_unfinished"
        self._own = files.ManagedDirectories(spark)
        self._last_appended = math.inf

    def append(self, rows: DataFrame, batch_id: int) -> int:
        """Append a batch unless it is already committed, and return its row count."""
        may_be_replay, self._last_appended = batch_id <= self._last_appended, batch_id
        if may_be_replay:
            existing_parts = [
                part for part in self.parts() if part.first_batch == batch_id
            ]
            if existing_parts:
                return self.load(existing_parts).count()
        return self._write(rows, batch_id, batch_id)

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows``, and return the number of rows written."""
        return self._write(rows, SEED_BATCH_ID, self.next_batch_id())

    def supersede(
        self,
        parts: Sequence[Part],
        rows: DataFrame,
        validate: Callable[[list[Part]], None],
    ) -> None:
        """Replace ``parts``, which must cover whole partitions, with ``rows``.

        ``validate`` receives the new parts before they are visible to readers, and can raise to
        abort the write. Later batches are not affected.
        """
        first_batch = min(part.first_batch for part in parts)
        last_batch = max(part.last_batch for part in parts)
        self._write(rows, first_batch - 1, last_batch, validate)
        for part in parts:
            self._own.discard(part.path)

    def compact(
        self,
        since: int,
        before: int,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each partition's directories for a batch range into one with fewer files.

        Superseded directories are not deleted until the next call, so readers have time to finish.
        """
        for directory in self.outdated_folders():
            self._own.discard(directory)
        parts = find_parts_to_compact(
            [part for part in self.parts(before) if part.first_batch >= since]
        )
        if parts:
            df = transform(self.load(parts)) if transform else self.load(parts)
            self._write(df.hint("rebalance", *self.partition_by), since, before - 1)

    def read(self) -> DataFrame:
        return self.load(self.parts()).drop(BATCH_ID_COLUMN)

    def load(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts``, adding each part's last batch ID as ``BATCH_ID_COLUMN``."""
        if not parts:
            return empty_dataframe(
                self.spark, f"{self.schema}, {BATCH_ID_COLUMN} bigint"
            )
        reader = self.spark.read.schema(
            f"{self.schema}, {_WRITE_COLUMN} string"
        ).format(self.file_format)
        paths = [files.escape_glob(part.path) for part in parts]
        df = reader.load(paths, basePath=self.path, lineSep="\n")
        if any("" in part.partition for part in parts):
            df = df.fillna("", self.partition_by)
        batch_id_expr = (
            f"CAST(split_part({_WRITE_COLUMN}, '_', 2) AS bigint) AS {BATCH_ID_COLUMN}"
        )
        return df.selectExpr(*self.columns, batch_id_expr)

    def parts(
        self,
        before: float = math.inf,
        partitions: Collection[tuple[str, ...]] | None = None,
    ) -> list[Part]:
        """Return the table's active parts, optionally as of just before batch ``before``.

        If ``partitions`` is given, all other partitions are pruned from the directory listing.
        """
        active_parts, covered_from = [], {}
        committed_parts = self._finished(partitions)
        for part in sorted(
            committed_parts, key=lambda p: (-p.last_batch, p.first_batch)
        ):
            if part.last_batch < covered_from.get(part.partition, before):
                covered_from[part.partition] = part.first_batch
                active_parts.append(part)
        return active_parts

    def outdated_folders(self) -> list[str]:
        """Return superseded directories. The table's owner must delete those from earlier runs."""
        active_parts = set(self.parts())
        return [part.path for part in self._finished() if part not in active_parts]

    def next_batch_id(self) -> int:
        return (
            max((part.last_batch for part in self._finished()), default=SEED_BATCH_ID)
            + 1
        )

    def _finished(
        self, partitions: Collection[tuple[str, ...]] | None = None
    ) -> list[Part]:
        # Check markers before and after listing: a write that commits in between may be incomplete
        # in the listing.
        uncommitted = files.find(self.spark, self._notices)
        listed_parts = self._list(f"{_WRITE_COLUMN}=*", partitions)
        uncommitted += files.find(self.spark, self._notices)
        return [
            part
            for part in listed_parts
            if part.path.rpartition("/")[2] not in uncommitted
        ]

    def _list(
        self, name_pattern: str, partitions: Collection[tuple[str, ...]] | None = None
    ) -> list[Part]:
        if partitions is None:
            globs = [[f"{column}=*" for column in self.partition_by]]
        else:
            globs = [
                map(self._folder_pattern, self.partition_by, values)
                for values in partitions
            ]
        parts = []
        for segments in globs:
            for subdir in files.find(
                self.spark, self.path, "/".join([*segments, name_pattern])
            ):
                *partition, write_id = map(_parse_partition_value, subdir.split("/"))
                first, last, _ = write_id.split("_")
                parts.append(
                    Part(
                        tuple(partition), int(first), int(last), f"{self.path}/{subdir}"
                    )
                )
        return parts

    def _folder_pattern(self, column: str, value: str) -> str:
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return files.escape_glob(catalog_utils.getPartitionPathString(column, value))

    def _write(
        self,
        rows: DataFrame,
        first_batch: int,
        last_batch: int,
        validate: Callable[[list[Part]], None] | None = None,
    ) -> int:
        dir_name = self._own.new_name(f"{_WRITE_COLUMN}={first_batch}_{last_batch}_")

        def save(df: DataFrame) -> None:
            if self.partition_by:
                output_df = df.withColumn(
                    _WRITE_COLUMN, lit(_parse_partition_value(dir_name))
                )
                writer = output_df.write.mode("append").partitionBy(
                    *self.partition_by, _WRITE_COLUMN
                )
                writer.save(self.path, self.file_format)
            else:
                df.write.save(f"{self.path}/{dir_name}", self.file_format)

        marker_path = files.make_directory(self.spark, f"{self._notices}/{dir_name}")
        row_count = write_and_count(rows.selectExpr(*self.columns), save)
        if validate:
            validate(self._list(dir_name))
        self._own.discard(marker_path)
        return row_count


def _parse_partition_value(name: str) -> str:
    value = name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def find_parts_to_compact(parts: Sequence[Part]) -> list[Part]:
    """Return the ``parts`` whose partition contains more than one part."""
    parts_per_partition = Counter(part.partition for part in parts)
    return [part for part in parts if parts_per_partition[part.partition] > 1]


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the row count without a second scan."""
    observation = Observation()
    write(rows.observe(observation, expr("count(*) AS rows")))
    return observation.get["rows"]


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by ``partition_by``; Spark splits large partitions and coalesces small ones."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the partitions present in a job's output, and return the full table.

    ``rebalance`` adds a shuffle to improve file sizes, which isn't worth it for few partitions.
    """
    table = Table(
        rows.sparkSession, path, rows.schema.toDDL(), partition_by, file_format
    )
    table.replace_partitions(
        rebalance_for_write(rows, partition_by) if rebalance else rows
    )
    return table.read()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
