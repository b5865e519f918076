"""Validate full-document writes and upsert them into the movie index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)

from firstlight.functions import json_text
from firstlight.operators.grouping import last_per_key
from firstlight.operators.per_row import with_columns_computed_once

MOVIE_COLUMNS = ("doc_id", "movie_id", "movie_name", "score", "actor_list")

# Parse fields as variants first, because a cast would coerce "7" to a number and 7 to a string.
_MOVIE_SCHEMA = "struct<id: variant, name: variant, score: variant, actorList: variant>"
_ACTOR_SCHEMA = "struct<id: variant, name: variant>"


def _missing_id_reason() -> Column:
    return when(coalesce("doc_id", lit("")) == "", "no_id")


def validate_writes(writes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid writes: ``no_id``, ``bad_json`` or ``not_object``."""
    reason = coalesce(_missing_id_reason(), json_text.json_object_error(col("doc")))
    return with_columns_computed_once(writes, reason=reason)


def _as_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _as_double(value: Column) -> Column:
    is_number = json_text.json_type(json_text.variant_kind(value)) == "number"
    return when(is_number, value.try_cast("double"))


def _parse_actor(given: Column) -> Column:
    actor_id = _as_integer(given["id"])
    actor_name = _as_string(given["name"])
    fields = struct(actor_id.alias("actor_id"), actor_name.alias("actor_name"))
    return when(given.isNotNull(), fields)


def _is_mistyped(value: Column, typed_value: Column) -> Column:
    return typed_value.isNull() & value.isNotNull() & ~is_variant_null(value)


def _is_mistyped_actor(value: Column, actor: Column) -> Column:
    raw_actor = value.try_cast(_ACTOR_SCHEMA)
    return (
        _is_mistyped(value, actor)
        | _is_mistyped(raw_actor["id"], actor.actor_id)
        | _is_mistyped(raw_actor["name"], actor.actor_name)
    )


def parse_movies(writes: DataFrame) -> DataFrame:
    """Parse each write's ``doc`` into movie columns and add ``reason`` as in ``validate_writes``.

    Fields with the wrong JSON type become null, and ``mistyped`` names the first such field.
    """
    doc, raw_movie = col("doc"), col("_given")
    actors = raw_movie["actorList"]
    parse_error = coalesce(json_text.json_object_error(doc), lit(json_text.BAD_JSON))
    typed_cols = {
        "reason": coalesce(_missing_id_reason(), when(raw_movie.isNull(), parse_error)),
        "movie_id": _as_integer(raw_movie["id"]),
        "movie_name": _as_string(raw_movie["name"]),
        "score": _as_double(raw_movie["score"]),
        "actor_list": transform(
            actors.try_cast(f"array<{_ACTOR_SCHEMA}>"), _parse_actor
        ),
    }
    actor_mismatches = zip_with(
        actors.try_cast("array<variant>"), "actor_list", _is_mistyped_actor
    )
    has_mistyped_actors = _is_mistyped(actors, col("actor_list")) | array_contains(
        actor_mismatches, True
    )
    mistyped_field = (
        when(_is_mistyped(raw_movie["id"], col("movie_id")), "id")
        .when(_is_mistyped(raw_movie["name"], col("movie_name")), "name")
        .when(_is_mistyped(raw_movie["score"], col("score")), "score")
        .when(has_mistyped_actors, "actorList")
    )
    raw_fields = json_text.parse_json_as(writes.sparkSession, doc, _MOVIE_SCHEMA)
    parsed = with_columns_computed_once(writes, _given=raw_fields)
    return (
        with_columns_computed_once(parsed, **typed_cols)
        .withColumn("mistyped", mistyped_field)
        .drop("_given")
    )


def validate_movies(writes: DataFrame) -> DataFrame:
    """Like ``parse_movies``, but also report type mismatches in ``reason``, e.g. ``bad_score``."""
    reason = coalesce("reason", concat(lit("bad_"), "mistyped"))
    return parse_movies(writes).withColumn("reason", reason).drop("mistyped")


def upsert_movies(movies: DataFrame, valid_writes: DataFrame) -> DataFrame:
    """Upsert the latest valid write per ID into the index, recording the outcome in ``action``."""
    latest_writes = last_per_key(
        valid_writes.select(*MOVIE_COLUMNS, "write_id"), ["doc_id"], ["write_id"]
    )
    existing = movies.select("doc_id", struct(*MOVIE_COLUMNS).alias("stored"))
    updates = latest_writes.select("doc_id", struct(*MOVIE_COLUMNS).alias("written"))
    action = when(col("written").isNull(), "kept").when(
        col("stored").isNull(), "inserted"
    )
    return (
        existing.join(updates, "doc_id", "full")
        .withColumn("movie", coalesce("written", "stored"))
        .select("movie.*", action.otherwise("replaced").alias("action"))
    )
