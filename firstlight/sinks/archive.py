"""The raw log archive: text files partitioned by ingest day."""

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    split,
    struct,
    substring,
    xxhash64,
)

from firstlight import files
from firstlight.defaults import ZONE
from firstlight.functions.clock import local_hour
from firstlight.operators.skew import join_lookup, get_shuffle_partitions
from firstlight.sinks.tables import Part, Table, empty_dataframe
from firstlight.workspace import materialize

TARGET_FILE_BYTES = 64 * 2**20

_INGEST_DT_PATH_PATTERN = r"/ingest_dt=([^/]*)/[^/]*/[^/]*$"


def open_log_archive(spark: SparkSession, path: str) -> Table:
    """Open the archive table, which stores each request body verbatim, followed by a line feed."""
    return Table(spark, path, "body string, ingest_dt string", ["ingest_dt"], "text")


def filter_archivable(lines: DataFrame) -> DataFrame:
    """Return the requests with a non-null body, including malformed ones."""
    return lines.filter(col("body").isNotNull())


def repartition_by_hour(lines: DataFrame, zone: str = ZONE) -> DataFrame:
    """Repartition requests so that each task, and thus each output file, covers one local hour."""
    partitions_per_hour = max(1, get_shuffle_partitions(lines.sparkSession) // 24)
    hour = local_hour("received_at", zone).cast("int")
    partition_id = hour * partitions_per_hour + pmod(
        F.hash("log_id"), partitions_per_hour
    )
    return lines.repartitionById(24 * partitions_per_hour, partition_id)


def read_archived_lines(archive: Table) -> DataFrame:
    """Read one ``body`` per line, splitting only on line feeds, including those within a body.

    Spark's reader strips a leading byte-order mark (BOM). Affected files are detected by their size
    exceeding that of their lines by exactly the BOM length, and the BOM is restored on their first
    line.
    """
    lines = _read(archive, archive.parts(), "text", "value").select(
        "*", monotonically_increasing_id().alias("line")
    )
    bom_lines = (
        lines.groupBy("file", "file_bytes")
        .agg(
            min_by("line", struct("split", "line")).alias("line"),
            F.sum(octet_length("value") + 1).alias("line_bytes"),
        )
        .filter(col("file_bytes") == col("line_bytes") + len(codecs.BOM_UTF8))
        .select("line", lit(codecs.BOM_UTF8.decode()).alias("mark"))
    )
    restored = join_lookup(lines, bom_lines, ["line"], how="left")
    return restored.select(concat_ws("", "mark", "value").alias("body"), "ingest_dt")


def compact_archive(archive: Table, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each closed day into at most ``ceil(byte_count / file_bytes)`` files.

    Every day except the latest is ``closed``. Files are concatenated whole so that no body is
    split; each must fit in a task's memory. The new files are committed only after they are
    verified to contain the same lines, so the job is safe to interrupt. Days already within the
    limit are skipped. Returns ``compute_daily_stats`` after compaction, with ``files_before``.
    """
    parts = archive.parts()
    is_closed = col("ingest_dt") < max(
        (part.partition[0] for part in parts), default=""
    )
    stats_before = materialize(compute_daily_stats(archive, parts))
    days_to_compact = stats_before.filter(
        is_closed & (col("files") > ceil(col("byte_count") / file_bytes))
    )
    # Safe to collect: only one row per calendar day.
    expected_stats = set(days_to_compact.drop("files").collect())
    partitions = {(row.ingest_dt,) for row in expected_stats}
    old_parts = [part for part in parts if part.partition in partitions]

    def verify_compaction(new_parts: Sequence[Part]) -> None:
        if (
            set(compute_daily_stats(archive, new_parts).drop("files").collect())
            != expected_stats
        ):
            raise RuntimeError(
                f"the merged files in {archive.path} differ; the old ones stay"
            )

    if old_parts:
        archive.supersede(
            old_parts,
            _in_merged_files(archive, old_parts, file_bytes),
            verify_compaction,
        )
    stats_after = (
        compute_daily_stats(archive, archive.parts()) if old_parts else stats_before
    )
    file_counts_before = stats_before.select(
        "ingest_dt", col("files").alias("files_before")
    )
    return stats_after.join(file_counts_before, "ingest_dt").select(
        "ingest_dt",
        is_closed.alias("closed"),
        "line_count",
        "byte_count",
        "checksum",
        "files_before",
        col("files").alias("files_after"),
    )


def compute_daily_stats(archive: Table, parts: Sequence[Part]) -> DataFrame:
    """Compute each day's file, line and byte counts, and a checksum (sum of per-line CRC-32s)."""
    lines = posexplode(split("body", "\n")).alias("place", "line")
    return (
        _read_whole_files(archive, parts)
        .select("ingest_dt", lines)
        .groupBy("ingest_dt")
        .agg(
            count_if(col("place") == 0).alias("files"),
            count("*").alias("line_count"),
            F.sum(octet_length("line") + 1).alias("byte_count"),
            F.sum(crc32("line")).alias("checksum"),
        )
    )


def _read(
    archive: Table, parts: Sequence[Part], file_format: str, content_column: str
) -> DataFrame:
    """Read ``parts``, returning ``content_column`` as ``value`` along with source file metadata."""
    if not parts:
        schema = "value string, file string, file_bytes bigint, split bigint, ingest_dt string"
        return empty_dataframe(archive.spark, schema)
    reader = archive.spark.read.options(lineSep="\n", recursiveFileLookup=True)
    file_path = col("_metadata.file_path")
    return reader.load(
        [files.escape_glob(part.path) for part in parts], file_format
    ).select(
        col(content_column).cast("string").alias("value"),
        file_path.alias("file"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("split"),
        regexp_extract(file_path, _INGEST_DT_PATH_PATTERN, 1).alias("ingest_dt"),
    )


def _read_whole_files(archive: Table, parts: Sequence[Part]) -> DataFrame:
    """Read each file as a single ``body``, stripping the trailing line feed."""
    body = substring(col("value").cast("binary"), 1, octet_length("value") - 1)
    return _read(archive, parts, "binaryFile", "content").withColumn(
        "body", body.cast("string")
    )


def _in_merged_files(
    archive: Table, parts: Sequence[Part], file_bytes: int
) -> DataFrame:
    """Repartition whole files into ``file_bytes`` bins by starting byte offset within their day."""
    contents = _read_whole_files(archive, parts)
    end_offset = F.sum("file_bytes").over(
        Window.partitionBy("ingest_dt").orderBy("file")
    )
    bin_id = floor((end_offset - col("file_bytes")) / file_bytes)
    assignments = materialize(
        contents.select("file", xxhash64("ingest_dt", bin_id).alias("target"))
    )
    # Use more partitions than bins so that few bins hash to the same task.
    num_partitions = 4 * assignments.select("target").distinct().count()
    return join_lookup(contents, assignments, ["file"]).repartition(
        num_partitions, "target"
    )
