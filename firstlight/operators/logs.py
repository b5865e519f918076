"""Route, validate and parse JSON log lines. All operators also support streaming DataFrames.

A line is *valid* if it is a JSON object with a non-empty ``common.mid`` and a numeric ``ts``.
"""

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_filter,
    timestamp_millis,
    to_json,
    when,
)

from firstlight.defaults import EVENT_TOPIC, STARTUP_TOPIC, ZONE
from firstlight.functions import json_text
from firstlight.functions.clock import local_day, local_hour
from firstlight.functions.text import parse_epoch_millis
from firstlight.operators.per_row import with_columns_computed_once
from firstlight.schemas import COMMON_FIELDS


def _string_fields_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _has_start(parsed: Column) -> Column:
    return coalesce(parsed["start"] != "", lit(False))


def with_ingest_day(logs: DataFrame, zone: str = ZONE) -> DataFrame:
    return logs.withColumn("ingest_dt", local_day("received_at", zone))


def route_lines(lines: DataFrame, column: str = "body") -> DataFrame:
    """Add ``route``: the line's topic, or ``bad_json`` or ``not_object`` if it is unroutable.

    A line is a startup if its top-level ``start`` is neither missing, null nor the empty string.
    """
    text, parsed = col(column), col("_reading")
    topic = when(_has_start(parsed), STARTUP_TOPIC).otherwise(EVENT_TOPIC)
    route = coalesce(json_text.json_parse_error(text, parsed), topic)
    parsed_lines = lines.withColumn(
        "_reading", json_text.parse_json_fields(text, "start string")
    )
    return with_columns_computed_once(parsed_lines, route=route).drop("_reading")


def is_routable() -> Column:
    return col("route").isin(STARTUP_TOPIC, EVENT_TOPIC)


def parse_lines(
    lines: DataFrame, column: str, zone: str = ZONE, *also: str
) -> DataFrame:
    """Add the DAU columns, ``is_startup``, and a rejection ``reason`` for invalid lines.

    The reason is the first match among ``bad_json``, ``not_object``, ``no_common``,
    ``no_mid`` and ``no_ts``. If it is set, the other added columns are undefined. Top-level
    fields named in ``also`` are added as strings.
    """
    parsed, reparsed, fields, derived_cols = _build_parse_expressions(
        column, zone, also
    )
    parsed_lines = lines.withColumn("_reading", parsed).withColumn(
        "_rereading", reparsed
    )
    return (
        with_columns_computed_once(parsed_lines, **fields)
        .drop("_reading", "_rereading")
        .withColumns(derived_cols)
    )


@cache
def _build_parse_expressions(
    column: str, zone: str, also: tuple[str, ...]
) -> tuple[Column, Column, dict[str, Column], dict[str, Column]]:
    """Build the parse expressions, cached to avoid noticeable overhead on every micro-batch."""
    text, parsed = col(column), col("_reading")
    common = parsed["common"]
    # If "common" is duplicated and its last value isn't an object, the parser keeps an earlier one.
    last_is_object = json_text.has_object_prefix(
        json_text.get_json_field(text, "common")
    )
    has_common = common.isNotNull() & (
        json_text.is_clean_parse(text, parsed) | last_is_object
    )
    rejection_reason = coalesce(
        json_text.json_parse_error(text, parsed),
        when(~has_common, "no_common").when(
            coalesce(common["mid"], lit("")) == "", "no_mid"
        ),
    )
    # Spark's parser reformats and rounds decimals, so reparse the few lines that contain them.
    exact = col("_rereading")
    scalars = parsed["ts"], *(common[name] for name in COMMON_FIELDS)
    common_schema = f"common struct<{_string_fields_ddl(COMMON_FIELDS)}>"
    reparsed = when(
        reduce(operator.or_, map(json_text.may_be_respelled, scalars)),
        from_json(json_text.quote_decimals(text), f"ts string, {common_schema}"),
    )

    def get_exact_value(name: str) -> Column:
        is_number = exact.isNotNull() & json_text.may_be_respelled(common[name])
        return when(is_number, exact["common"][name]).otherwise(common[name])

    fields = {
        **{name: get_exact_value(name) for name in COMMON_FIELDS},
        **{name: parsed[name] for name in also},
        "ts": parse_epoch_millis(coalesce(exact["ts"], parsed["ts"])),
        "is_startup": _has_start(parsed),
        "reason": rejection_reason,
    }
    event_time = timestamp_millis("ts")
    derived_cols = {
        "reason": coalesce("reason", when(col("ts").isNull(), "no_ts")),
        "dt": local_day(event_time, zone),
        "hr": local_hour(event_time, zone),
        "mi": lit("00"),
    }
    top_level_schema = _string_fields_ddl(sorted({"start", "ts", *also}))
    schema = f"{common_schema}, {top_level_schema}"
    return json_text.parse_json_fields(text, schema), reparsed, fields, derived_cols


def filter_valid(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reason").isNull())


def filter_rejected(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter(col("reason").isNotNull())


def with_enriched_json(
    parsed_lines: DataFrame, column: str, output_col: str = "doc"
) -> DataFrame:
    """Add each valid line's JSON, enriched with the top-level fields ``dt`` and ``hr``.

    The fields are appended to the raw string to preserve its formatting. Only lines that already
    contain either field are parsed and reserialized.
    """
    text = col(column)
    may_conflict = (
        text.contains('"dt"') | text.contains('"hr"') | text.contains("\\u00")
    )
    has_conflict = may_conflict & arrays_overlap(
        json_object_keys(text), lit(["dt", "hr"])
    )
    fields = json_text.parse_json_as(
        parsed_lines.sparkSession, text, json_text.OBJECT_SCHEMA
    )
    stripped_json = to_json(map_filter(fields, lambda key, _: ~key.isin("dt", "hr")))
    new_fields = concat(lit('"dt":"'), "dt", lit('","hr":"'), "hr", lit('"'))
    return parsed_lines.withColumn(
        output_col, when(has_conflict, stripped_json).otherwise(text)
    ).withColumn(output_col, json_text.append_json_fields(col(output_col), new_fields))
