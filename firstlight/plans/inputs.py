"""Parsed and deduplicated views of the input tables, shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.defaults import STARTUP_TOPIC
from firstlight.operators.activity import active_days, device_days
from firstlight.operators.logs import parse_lines, with_ingest_day
from firstlight.operators.per_row import ensure_parallelism
from firstlight.schemas import ARRIVAL_ORDER
from firstlight.sources.tables import read_table
from firstlight.sources.topics import open_retained_topic


def read_parsed_logs(
    spark: SparkSession, data_dir: str, zone: str, *extra_fields: str
) -> DataFrame:
    logs_df = ensure_parallelism(read_table(spark, data_dir, "app_logs"))
    return with_ingest_day(parse_lines(logs_df, "body", zone, *extra_fields), zone)


def read_parsed_startup_topic(
    spark: SparkSession, data_dir: str, zone: str
) -> DataFrame:
    """Parse the startup topic on read, so later shuffles move a few fields instead of raw lines."""
    records_df = (
        open_retained_topic(data_dir, STARTUP_TOPIC)
        .read(spark)
        .select(*ARRIVAL_ORDER, "record_value")
    )
    return parse_lines(ensure_parallelism(records_df), "record_value", zone)


def read_device_days(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read one DAU history row per device and day, pruning the scan to the keys and ``columns``."""
    index_df = read_table(spark, data_dir, "dau_index")
    return device_days(index_df.select("index_date", "dt", "mid", *columns))


def read_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_days(read_table(spark, data_dir, "dau_index"))
