"""Collector traffic profiling: duplicate payloads, per-sender volume and field usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    octet_length,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from firstlight.defaults import ZONE
from firstlight.functions import json_text
from firstlight.functions.clock import local_day
from firstlight.functions.text import digest
from firstlight.operators.per_row import with_columns_computed_once


def find_duplicate_bodies(logs: DataFrame) -> DataFrame:
    """Return one row per duplicated non-empty body. Digests are shuffled instead of bodies."""
    span_micros = unix_micros(F.max("received_at")) - unix_micros(F.min("received_at"))
    return (
        logs.filter(col("body") != "")
        .groupBy(digest("body").alias("digest"))
        .agg(
            F.min(struct("received_at", "log_id"))["log_id"].alias("first_log_id"),
            count("*").alias("copies"),
            count_distinct("sender_id").alias("senders"),
            floor(span_micros / 1000).alias("span_ms"),
        )
        .filter(col("copies") > 1)
        .drop("digest")
    )


def compute_sender_totals(parsed_logs: DataFrame) -> DataFrame:
    """Count lines, bytes, invalid lines and distinct devices per ``ingest_dt`` and sender."""
    is_unroutable = col("reason").isin(json_text.BAD_JSON, json_text.NOT_OBJECT)
    return parsed_logs.groupBy("ingest_dt", "sender_id").agg(
        count("*").alias("line_count"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("byte_count"),
        count_if(is_unroutable).alias("unroutable"),
        count_if(~is_unroutable).alias("incomplete"),
        count_distinct(when(col("reason").isNull(), col("mid"))).alias("devices"),
    )


def profile_fields(logs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Profile the field names and JSON types at the top level of each body and under ``common``."""
    top_level = col("top")
    common = try_element_at(top_level, lit("common")).try_cast(json_text.OBJECT_SCHEMA)
    scopes = create_map(lit("top"), top_level, lit("common"), common)
    parsed_body = json_text.parse_json_as(
        logs.sparkSession, col("body"), json_text.OBJECT_SCHEMA
    )
    json_type = json_text.json_type(json_text.variant_kind(col("value")))
    return (
        with_columns_computed_once(logs, top=parsed_body)
        .select("received_at", explode(scopes).alias("scope", "members"))
        .select("received_at", "scope", explode("members").alias("field_name", "value"))
        .groupBy("scope", "field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            local_day(F.min("received_at"), zone).alias("first_dt"),
            local_day(F.max("received_at"), zone).alias("last_dt"),
        )
    )
