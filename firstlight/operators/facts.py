"""Extract page views, actions and errors as typed rows, so analysts don't need to parse JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    timestamp_millis,
    transform,
    when,
)

from firstlight.defaults import ZONE
from firstlight.functions.clock import local_day
from firstlight.functions.json_text import quote_decimals
from firstlight.functions.text import digest, parse_epoch_millis
from firstlight.operators.grouping import first_per_key
from firstlight.operators.per_row import with_columns_computed_once

_COMMON_COLUMNS = ("log_id", "fact", "item_number", "mid", "dt", "ts", "page_name")
FACT_COLUMNS = {
    "page": (*_COMMON_COLUMNS, "stay_ms"),
    "action": (*_COMMON_COLUMNS, "action_kind", "action_target"),
    "error": (*_COMMON_COLUMNS, "error_code", "error_trace"),
}

_BODY_SCHEMA = "page string, err string, actions string"
_PAGE_SCHEMA = "name string, stay_ms string"
_ERROR_SCHEMA = "code string, trace string"
_ACTION_SCHEMA = "kind string, target string, ts string"
_QUOTE_BEFORE_BRACKET = r'"(?=[{\[]|\\u00[57][bB])'


def extract_log_facts(lines: DataFrame, zone: str = ZONE) -> DataFrame:
    """Return one row per ``page`` object, ``err`` object and ``actions`` entry of each valid line.

    Lines are deduplicated by body, keeping the lowest ``log_id``. Actions are numbered by array
    position and use their own timestamp if it is valid. Columns of other fact types are null.
    """
    # With a string schema, an object is indistinguishable from a string containing its JSON. For
    # the second parse, prefix such strings with a space and quote decimals to preserve precision.
    marked_body = regexp_replace(
        quote_decimals(col("body")), _QUOTE_BEFORE_BRACKET, '" '
    )
    parsed = with_columns_computed_once(
        lines.select("log_id", "mid", "ts", "body"),
        texts=from_json("body", _BODY_SCHEMA),
        shapes=from_json(marked_body, _BODY_SCHEMA),
    )
    deduplicated = first_per_key(
        parsed.withColumn("body", digest("body")), ["body"], ["log_id"]
    )
    page = from_json("texts.page", _PAGE_SCHEMA)
    error = from_json("texts.err", _ERROR_SCHEMA)
    stay_ms = parse_epoch_millis(from_json("shapes.page", _PAGE_SCHEMA)["stay_ms"])
    has_page, has_error = (_is_object(col("shapes")[name]) for name in ("page", "err"))
    page_and_error_facts = array(
        when(has_page, _build_fact_struct("page", stay_ms=stay_ms)),
        when(
            has_error,
            _build_fact_struct(
                "error", error_code=error["code"], error_trace=error["trace"]
            ),
        ),
    )
    event_ts = coalesce("own_ts", "ts")
    return (
        deduplicated.withColumn("page_name", when(has_page, page["name"]))
        .select(
            "*", inline(array_compact(concat(page_and_error_facts, _parse_actions())))
        )
        .withColumns(
            {"ts": event_ts, "dt": local_day(timestamp_millis(event_ts), zone)}
        )
        .drop("body", "texts", "shapes", "own_ts")
    )


def _is_object(marked_json: Column) -> Column:
    return marked_json.startswith("{")


def _build_fact_struct(fact_type: str, **overrides: Column) -> Column:
    string_fields = ("action_kind", "action_target", "error_code", "error_trace")
    fields = {
        "fact": lit(fact_type),
        "item_number": lit(0),
        **dict.fromkeys(("own_ts", "stay_ms"), lit(None).cast("bigint")),
        **dict.fromkeys(string_fields, lit(None).cast("string")),
        **overrides,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _parse_actions() -> Column:
    def parse_action(element: Column, index: Column) -> Column:
        fields = from_json(element["texts"], _ACTION_SCHEMA)
        fact = _build_fact_struct(
            "action",
            item_number=index + 1,
            own_ts=parse_epoch_millis(
                from_json(element["shapes"], _ACTION_SCHEMA)["ts"]
            ),
            action_kind=fields["kind"],
            action_target=fields["target"],
        )
        return when(_is_object(element["shapes"]), fact)

    parsed_arrays = (
        from_json(f"{name}.actions", "array<string>").alias(name)
        for name in ("texts", "shapes")
    )
    zipped_actions = when(
        col("shapes.actions").startswith("["), arrays_zip(*parsed_arrays)
    )
    return coalesce(transform(zipped_actions, parse_action), array())
