"""Jobs that write to the document store and search its movie index."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from firstlight.defaults import MOVIE_INDEX, PAGE_SIZE
from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.functions.rendering import format_movie
from firstlight.operators import documents, search
from firstlight.operators.logs import filter_rejected, filter_valid
from firstlight.operators.per_row import ensure_parallelism
from firstlight.operators.search import SearchQuery
from firstlight.schemas import MOVIES_SCHEMA
from firstlight.session import clone_session
from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sinks.services import SearchIndexSink
from firstlight.sinks.tables import publish
from firstlight.sources.tables import read_table, stream_table, table_path
from firstlight.streaming.documents import DocumentWriter, SearchAlerts
from firstlight.streaming.job import CATCH_UP, Pace
from firstlight.workspace import resolve_job_folder, materialize, scratch_space

# Default query terms for the search jobs.
DEFAULT_WORDS = "red"
DEFAULT_ACTOR = "zeph oru tallo"


def doc_bulk_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    search_nodes: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert a stream of bulk writes into named indexes, replacing whole documents by id.

    Writes that lack an id or a JSON object are quarantined. Returns one row per index and id, with
    the body of the valid write with the highest ``write_id``, regardless of arrival order;
    ``doc_version`` counts the valid writes. If ``search_nodes`` is set, the documents are also
    written to the search indexes of the same names.
    """
    search_index = SearchIndexSink(search_nodes) if search_nodes else None
    job_dir = resolve_job_folder(spark, "document-writer", out_dir)
    job = DocumentWriter(spark, job_dir, search_index=search_index)
    job.run(stream_table(spark, data_dir, "doc_writes", pace.files_per_batch), pace)
    return job.documents.read()


def movie_index_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate documents against the movie schema and upsert valid ones into a copy of the index.

    Fields may be missing or null, but a write with a field of the wrong JSON type is quarantined.
    The latest valid write for an id replaces the whole movie. Returns the copy, where ``action``
    marks each movie as ``kept``, ``replaced`` or ``inserted``.
    """
    job_dir = resolve_job_folder(spark, "movie-merge", out_dir)
    movies_table = KeyedTable(
        spark, f"{job_dir}/movies", f"{MOVIES_SCHEMA}, action string", ["doc_id"]
    )
    writes_df = read_table(
        clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), data_dir, "doc_writes"
    )
    writes_df = writes_df.filter(col("index_name") == MOVIE_INDEX)
    with scratch_space(spark):
        validated_df = materialize(
            documents.validate_movies(ensure_parallelism(writes_df)), reader=spark
        )
        rejected_df = (
            filter_rejected(validated_df)
            .select(*writes_df.columns, "reason")
            .distinct()
        )
        publish(rejected_df, f"{job_dir}/quarantine")
        return movies_table.merge(
            read_table(spark, data_dir, "movies"),
            lambda existing_df: documents.upsert_movies(
                existing_df, filter_valid(validated_df)
            ),
        )


def movie_search(
    spark: SparkSession,
    data_dir: str,
    *,
    index: str = "movies",
    words: str | None = DEFAULT_WORDS,
    actor: str | None = DEFAULT_ACTOR,
    page_from: int = 0,
    page_size: int = PAGE_SIZE,
    quiet: bool = False,
) -> DataFrame:
    """Search by title words and exact actor name, and return one page sorted by descending score.

    Null scores sort last, and ``doc_id`` breaks ties. Unless ``quiet`` is set, each hit is also
    printed to stderr as comma-separated ``key -> value`` pairs.
    """
    movies_df = spark.read.schema(MOVIES_SCHEMA).parquet(table_path(data_dir, index))
    page_df = search.paginate_hits(
        SearchQuery(words, actor=actor).hits(movies_df), page_from, page_size
    )
    if quiet:
        return page_df
    page_df = materialize(page_df)
    for _, line in sorted(page_df.select("hit_rank", format_movie()).collect()):
        print(line, file=sys.stderr)
    return page_df


def search_match(
    spark: SparkSession, data_dir: str, *, words: str = "Red operation"
) -> DataFrame:
    """Return all movies whose title matches any query token, with the number of tokens matched.

    Tokens are sequences of letters and numbers, compared in lowercase without stemming or accent
    folding.
    """
    match_count = size(search.matching_tokens(words)).alias("matched_tokens")
    return _search_movies(spark, data_dir, SearchQuery(words)).select(
        "doc_id", "movie_name", match_count
    )


def search_match_id(
    spark: SparkSession,
    data_dir: str,
    *,
    words: str = DEFAULT_WORDS,
    movie_id: int = 1,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Return the movies that match a title word, a numeric id and an exact actor name.

    The id is a non-unique field of the movie, so several movies may match.
    """
    return _search_movies(spark, data_dir, SearchQuery(words, movie_id, actor)).drop(
        "actor_list"
    )


def search_nested_term(
    spark: SparkSession, data_dir: str, *, actor: str = DEFAULT_ACTOR
) -> DataFrame:
    """Return all movies whose cast contains the exact actor name, with the actor's position.

    Matching is case- and whitespace-sensitive. ``cast_position`` is the 1-based position of the
    first match.
    """
    position = search.cast_position(actor).alias("cast_position")
    return _search_movies(spark, data_dir, SearchQuery(actor=actor)).select(
        "doc_id", "movie_name", position
    )


def search_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    words: str = DEFAULT_WORDS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rank and paginate a full search result so that each hit appears on exactly one page.

    Returns one row per hit, with its ``hit_rank`` and its page's offset as ``page_from``.
    """
    hits_df = _search_movies(spark, data_dir, SearchQuery(words)).select(
        "doc_id", "score"
    )
    hit_offset = col("hit_rank") - 1
    return search.rank_hits(hits_df).withColumn(
        "page_from", hit_offset - hit_offset % page_size
    )


def render_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Write all of an actor's movies to text files as comma-separated ``key -> value`` pairs.

    Keys are sorted, scores have one decimal place, and nothing is quoted. Returns each ``doc_id``
    with its rendered text.
    """
    hits_df = _search_movies(spark, data_dir, SearchQuery(actor=actor))
    rendered_df = hits_df.select("doc_id", format_movie().alias("rendered"))
    path = f"{resolve_job_folder(spark, 'rendered-hits', out_dir)}/hits"
    publish(rendered_df.select("rendered"), path, file_format="text")
    return rendered_df


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute a table of saved searches, each with its own filters and pagination.

    Filters are combined with AND, so a search without any matches every movie. Returns one row per
    search and hit on the requested page, with ``total_hits`` counted before pagination. Negative
    pagination values produce an empty page.
    """
    requests_df = read_table(spark, data_dir, "search_requests")
    with scratch_space(spark) as persist_result:
        return persist_result(
            search.execute_requests(
                ensure_parallelism(read_table(spark, data_dir, "movies")), requests_df
            )
        )


def search_actor_facets(
    spark: SparkSession, data_dir: str, *, words: str = DEFAULT_WORDS
) -> DataFrame:
    """Compute actor facets for a title search, with hit counts and scores.

    Returns one row per actor name in the hits. A movie counts once even if it lists an actor twice.
    """
    return search.compute_actor_facets(
        _search_movies(spark, data_dir, SearchQuery(words))
    )


def search_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Match incoming movie documents against all saved searches, alerting once for each pair.

    Returns one row per search and document, with the first matching write; later writes never
    retract an alert. A field of the wrong type fails only the filter on that field.
    """
    requests_df = read_table(spark, data_dir, "search_requests")
    job = SearchAlerts(
        spark, resolve_job_folder(spark, "search-alerts", out_dir), requests_df
    )
    job.run(stream_table(spark, data_dir, "doc_writes", pace.files_per_batch), pace)
    return job.alerts.read()


def _search_movies(
    spark: SparkSession, data_dir: str, conditions: SearchQuery
) -> DataFrame:
    return conditions.hits(read_table(spark, data_dir, "movies"))
