"""Column expressions that format documents as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from firstlight.schemas import DAU_COLUMNS


def _format_nullable(value: Column) -> Column:
    return coalesce(value.cast("string"), lit("null"))


def _format_actor(actor: Column) -> Column:
    text = format_string(
        "{id=%s, name=%s}", *map(_format_nullable, [actor.actor_id, actor.actor_name])
    )
    return _format_nullable(when(actor.isNotNull(), text))


def format_movie() -> Column:
    """Format a movie as comma-separated ``key -> value`` pairs.

    Keys are sorted, and nothing is quoted or escaped.
    """
    actors = array_join(transform("actor_list", _format_actor), ", ")
    fields = {
        "actorList": concat(lit("["), actors, lit("]")),
        "id": col("movie_id"),
        "name": col("movie_name"),
        "score": when(col("score").isNotNull(), format_string("%.1f", "score")),
    }
    pairs = (
        concat(lit(f"{key} -> "), _format_nullable(value))
        for key, value in fields.items()
    )
    return concat_ws(",", *pairs)


def format_dau_json() -> Column:
    """Serialize a DAU record as single-line JSON, omitting null fields."""
    return to_json(struct(*DAU_COLUMNS), {"ignoreNullFields": "true"})
