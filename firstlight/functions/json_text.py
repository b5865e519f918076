"""Strict JSON parsing on top of Spark's lenient parsers.

Spark stops parsing after the first JSON value, so it accepts ``{"a":1} junk`` as an object. To
detect trailing content, these functions append a checksum of the input and verify that the parser
reached it. An input cannot contain its own hash, so it cannot spoof the checksum.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
# Schema for an arbitrary JSON object, keyed by field name.
OBJECT_SCHEMA = "map<string, variant>"
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_DECIMAL_PATTERN = r"(?<![\w.+-])(?:-?\d++[.eE][\d.eE+-]*+|-0(?!\d))"
# Maps Spark variant types to JSON types. All unlisted variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return concat(lit("["), text, lit(","), _seal(text), lit("]"))


def has_object_prefix(text: Column) -> Column:
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{")


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, ignoring whitespace. Never returns null."""
    tail = F.slice(
        from_json(_wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS),
        2,
        2,
    )
    return tail.eqNullSafe(array(_seal(text)))


def json_object_error(text: Column) -> Column:
    """Return ``bad_json`` or ``not_object``, or null if ``text`` is a valid JSON object."""
    return when(~is_json(text), BAD_JSON).when(~has_object_prefix(text), NOT_OBJECT)


def append_json_fields(text: Column, fields: Column) -> Column:
    """Append ``fields``, such as ``"a":1``, to a non-empty JSON object string."""
    # Slicing bytes is much cheaper than a regex, which is only needed for trailing whitespace.
    without_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    unclosed = when(text.endswith("}"), without_last_byte).otherwise(
        regexp_extract(text, rf"(?s)\A(.*)\}}{_WHITESPACE_PATTERN}\z", 1)
    )
    return concat(unclosed, lit(","), fields, lit("}"))


def parse_json_fields(text: Column, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl`` from a JSON object and validate its syntax in one pass.

    The parsed fields are valid only where ``json_parse_error`` returns null for the result.
    """
    with_checksum = append_json_fields(text, concat(lit('"_seal":'), _seal(text)))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_damaged"}
    return from_json(
        with_checksum, f"{fields_ddl}, _seal bigint, _damaged string", options
    )


def is_clean_parse(text: Column, parsed: Column) -> Column:
    """Check whether ``parse_json_fields`` completed without a syntax error or type mismatch."""
    return parsed["_damaged"].isNull() & parsed["_seal"].eqNullSafe(xxhash64(text))


def json_parse_error(text: Column, parsed: Column) -> Column:
    """Like ``json_object_error``, but reparse only the few rows that did not parse cleanly."""
    return when(~is_clean_parse(text, parsed), json_object_error(text))


def get_json_field(text: Column, name: str) -> Column:
    """Extract a top-level field as a string, using the last value if the key is duplicated."""
    return from_json(text, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]


def may_be_respelled(member: Column) -> Column:
    """Check whether a field parsed as a string looks like a number reformatted via a double."""
    return member.rlike(r"\A(?:-?\d+\.\d+(?:E-?\d+)?|\"-?Infinity\"|0)\z")


def quote_decimals(text: Column) -> Column:
    """Quote all JSON numbers except plain integers so parsing preserves their original text."""
    skip_pattern = rf'"(?:[^"\\]++|\\.)*+"|(?!{_DECIMAL_PATTERN})[^"]'
    return regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({_DECIMAL_PATTERN})", '$1"$2"'
    )


def parse_json_as(spark: SparkSession, text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, or return null if it is not exactly one JSON value.

    Variants preserve their JSON types, and duplicate keys resolve to the last value. Spark only
    allows duplicate keys through a session-wide setting, so ``spark`` must have
    ``ALLOW_DUPLICATE_KEYS_CONF`` set. Jobs use ``clone_session`` to avoid modifying the caller's
    session.
    """
    if any(
        spark.conf.get(key) != value for key, value in ALLOW_DUPLICATE_KEYS_CONF.items()
    ):
        raise RuntimeError(
            f"reading JSON with its types needs the settings {ALLOW_DUPLICATE_KEYS_CONF}"
        )

    def verify_and_unwrap(wrapped: Column) -> Column:
        checksum_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
        return when(checksum_matches, try_variant_get(wrapped, "$[0]", data_type))

    return transform(
        array(try_parse_json(_wrap_with_checksum(text))), verify_and_unwrap
    )[0]


def variant_kind(value: Column) -> Column:
    """Return a variant's top-level Spark type name, such as ``BIGINT`` or ``OBJECT``."""
    return substring_index(schema_of_variant(value), "<", 1)


def json_type(variant_type: Column) -> Column:
    """Map a ``variant_kind`` result to its JSON type name."""
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(try_element_at(type_map, variant_type), lit("number"))
