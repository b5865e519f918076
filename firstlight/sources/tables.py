"""Readers for input tables, each stored as a Parquet file or directory ``<name>.parquet``."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from firstlight import files
from firstlight.operators.skew import get_shuffle_partitions
from firstlight.schemas import TABLE_SCHEMAS

_BATCH_BYTES_PER_TASK = 256 * 2**20
# Spark's minimum file split size.
_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: int | bool
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema).options(**options)
    # The file source rejects a single-file path, but accepts a glob that matches one file.
    parent, _, name = path.rpartition("/")
    return reader.parquet(
        f"{parent}/{{{name}}}" if files.is_file(spark, path) else path
    )


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores for expensive processing if the file is too small to split."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.is_file(spark, path) and files.size(spark, path) < cores * _SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    """Return the option that limits micro-batch size, scaled to the cluster by default."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    options = batch_limit_options(spark, files_per_batch)
    return stream_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **options
    )


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of strings, integers and timestamps, inlined in the query plan."""
    columns = StructType.fromDDL(schema).names
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    json_literal = lit(json.dumps(records, default=datetime.isoformat))
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(from_json(json_literal, f"array<struct<{schema}>>"))
    )
