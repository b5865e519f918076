"""Filtered, sorted and paginated searches over the movie index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
)

from firstlight.defaults import PAGE_SIZE
from firstlight.functions.text import distinct_tokens
from firstlight.operators.per_row import with_columns_computed_once
from firstlight.operators.skew import LookupTable, join_lookup, with_row_number
from firstlight.workspace import materialize

# Pages up to this depth use a per-partition top-N; deeper pages need a full sort.
MAX_SHALLOW_HITS = 10_000
_SCORE_BANDS = 1000


def hit_order() -> list[Column]:
    """Return sort keys: score descending, nulls last, then ``doc_id`` for stable pagination."""
    return [col("score").desc_nulls_last(), col("doc_id").asc()]


def matching_tokens(query_text: str) -> Column:
    """Return the tokens of ``query_text`` that appear in the movie title."""
    return array_intersect(
        distinct_tokens(lit(query_text)), distinct_tokens("movie_name")
    )


def cast_position(actor: str) -> Column:
    """Return the actor's first 1-based position in the cast list, or 0 or null if absent."""
    return array_position("actor_list.actor_name", actor).cast("int")


# Wildcard term for queries without filters. Every movie is indexed under it.
_MATCH_ALL_TERM = "*"


@dataclass(frozen=True)
class SearchQuery:
    """Filters combined with AND: any of the title ``words``, an id, an exact ``actor`` name."""

    words: str | None = None
    movie_id: int | None = None
    actor: str | None = None

    def hits(self, movies: DataFrame) -> DataFrame:
        if self.movie_id is not None:
            movies = movies.filter(col("movie_id") == self.movie_id)
        if self.actor is not None:
            movies = movies.filter(cast_position(self.actor) > 0)
        if self.words is not None:
            movies = movies.filter(size(matching_tokens(self.words)) > 0)
        return movies


def rank_hits(hits: DataFrame) -> DataFrame:
    """Add a 1-based ``hit_rank`` using a distributed sort that scales to any number of hits."""
    return with_row_number(hits, "hit_rank", [], hit_order())


def paginate_hits(
    hits: DataFrame,
    page_from: int = 0,
    page_size: int = PAGE_SIZE,
    max_shallow_hits: int = MAX_SHALLOW_HITS,
) -> DataFrame:
    """Skip the top ``page_from`` hits and return the next ``page_size`` with their ``hit_rank``."""
    if page_from < 0 or page_size < 0:
        raise ValueError("a page's start and size cannot be negative")
    page_end = page_from + page_size
    if page_end <= max_shallow_hits:
        rank = row_number().over(Window.orderBy(*hit_order())).cast("bigint")
        ranked = hits.orderBy(*hit_order()).limit(page_end).withColumn("hit_rank", rank)
    else:
        ranked = rank_hits(hits)
    page_hits = ranked.filter(col("hit_rank").between(page_from + 1, page_end))
    return page_hits.select("hit_rank", *hits.columns).orderBy("hit_rank")


def compute_actor_facets(hits: DataFrame) -> DataFrame:
    """Compute the hit count, average score and top-ranked document for each actor."""
    sort_key = struct(col("score").isNull(), -col("score"), col("doc_id"))
    actor_names = array_distinct("actor_list.actor_name")
    return (
        hits.select("doc_id", "score", explode(actor_names).alias("actor_name"))
        .filter(col("actor_name").isNotNull())
        .groupBy("actor_name")
        .agg(
            count("*").alias("hits"),
            avg("score").alias("avg_score"),
            F.min(sort_key)["doc_id"].alias("best_doc_id"),
        )
    )


def index_requests(requests: DataFrame) -> LookupTable:
    """Index each saved search by the terms of its most selective filter."""
    exact_term = coalesce(col("match_id").cast("string"), "actor_name")
    return LookupTable(
        requests.withColumn("_words", distinct_tokens("match_text"))
        .select("request_id", "match_id", "actor_name", "_words")
        .withColumn("_by_words", exact_term.isNull() & col("_words").isNotNull())
        .withColumn("_term", array(coalesce(exact_term, lit(_MATCH_ALL_TERM))))
        .withColumn("_term", explode(expr("IF(_by_words, _words, _term)")))
    )


def match_requests(movies: DataFrame, request_index: LookupTable) -> DataFrame:
    """Return one row per movie and matching saved search, with the search's ``request_id``.

    Movies are exploded into one posting per term. An equi-join on the term finds the candidates,
    which are then checked against all filters.
    """
    query_id, query_actor, query_tokens = map(col, ["match_id", "actor_name", "_words"])
    match_all = lit(_MATCH_ALL_TERM)
    indexed_by_tokens = col("_by_words")
    title_tokens = col("_title")
    actors = col("_actors")
    terms = concat(
        array(match_all, col("movie_id").cast("string")), actors, title_tokens
    )
    postings = with_columns_computed_once(
        movies,
        _title=coalesce(distinct_tokens("movie_name"), array()),
        _actors=coalesce("actor_list.actor_name", array()),
    ).withColumn("_term", explode(array_distinct(terms)))

    # Deduplicate titles that match several query tokens by keeping only the first match.
    first_match = get(array_intersect(query_tokens, title_tokens), 0)
    return (
        request_index.join(postings, ["_term"], salt_by=["doc_id"])
        .filter(query_id.isNull() | (query_id == col("movie_id")))
        .filter(query_actor.isNull() | array_contains(actors, query_actor))
        .filter(query_tokens.isNull() | arrays_overlap(query_tokens, title_tokens))
        .filter(~indexed_by_tokens | (col("_term") == first_match))
        .select("request_id", *movies.columns)
    )


def execute_requests(movies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested page of each saved search, with ``hit_rank`` and ``total_hits``.

    Hits are first counted per search and score band. The counts show which bands overlap the page
    and how many hits precede them, so only the hits in those bands are shuffled and sorted.
    """
    offset = coalesce("page_from", lit(0)).cast("bigint")
    limit = coalesce("page_size", lit(PAGE_SIZE))
    requests = requests.filter((offset >= 0) & (limit > 0))
    page_bounds = requests.select(
        "request_id", offset.alias("skip"), (offset + limit).alias("end")
    )

    clipped_score = least(greatest("score", lit(0.0)), lit(10.0))
    band = floor(clipped_score * (_SCORE_BANDS / 10)).alias("band")
    matches = match_requests(movies, index_requests(requests))
    hits = materialize(matches.select("request_id", "doc_id", "score", band))

    window = Window.partitionBy("request_id")
    running_total = F.sum("count").over(window.orderBy(col("band").desc()))
    page_bands = (
        hits.groupBy("request_id", "band")
        .count()
        .withColumns(
            {
                "before": running_total - col("count"),
                "total_hits": F.sum("count").over(window),
            }
        )
        .join(page_bounds, "request_id")
        .filter(col("before") < col("end"))
        .filter(col("before") + col("count") > col("skip"))
    )
    candidates = join_lookup(
        hits, page_bands, ["request_id", "band"], salt_by=["doc_id"]
    )
    return (
        with_row_number(candidates, "place", ["request_id", "band"], hit_order())
        .withColumn("hit_rank", col("before") + col("place"))
        .filter(col("hit_rank").between(col("skip") + 1, col("end")))
        .select("request_id", "hit_rank", "doc_id", "score", "total_hits")
    )
