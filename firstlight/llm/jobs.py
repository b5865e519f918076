"""Predefined jobs, each of which applies one operator to a full table in ``data_dir``.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``, ``embedding``). When an operator's
output is large, the job reports counts and SHA-256 digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from firstlight.llm import bpe, mixing, neighbours, toxicity
from firstlight.llm.columns import doc_text, words
from firstlight.llm.near_duplicates import group_near_duplicates
from firstlight.llm.pii import pseudonymize
from firstlight.llm.quality import judge_documents
from firstlight.llm.repeats import remove_repeats
from firstlight.llm.secret_scan import STRONG_PATTERNS, WEAK_PATTERNS, scan_secrets
from firstlight.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from firstlight.sources.tables import (
    literal_dataframe,
    repartition_small_file,
    table_path,
)
from firstlight.workspace import materialize

PII_KEY_SETTING = "spark.firstlight.pii.secret"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
MIX_OPTIONS = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2.0}
TOXICITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    return repartition_small_file(df, path) if table_name == "documents" else df


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.train(read_corpus(spark, data_dir), labels)


def load_tokenizer_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Load BPE ranks from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return bpe.load_vocabulary(spark, f"{vocab_dir}/{RANK_FILE}")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _to_report_spans(secrets: Column) -> Column:
    """Return spans sorted by start and kind: full matches for strong patterns, values for weak."""
    kinds = lit([pattern.kind for pattern in (*STRONG_PATTERNS, *WEAK_PATTERNS)])

    def to_report_span(span: Column) -> Column:
        rank = array_position(kinds, span["kind"])
        start = when(rank <= len(STRONG_PATTERNS), span["match_start"]).otherwise(
            span["start"]
        )
        other_fields = (span[name].alias(name) for name in ("end", "kind"))
        return struct(start.alias("start"), rank.alias("rank"), *other_fields)

    return sort_array(transform(secrets, to_report_span))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document, including those detectable only by combining matches.

    ``spans`` lists them as ``kind:start:end``, using zero-based code point offsets. Strong patterns
    span the full match, including the variable name in an assignment. The per-kind counts and
    ``base_sha256``, a digest of the formatted spans, cover only strong matches. Weak patterns span
    only their values and are counted in ``n_linked``.
    """
    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    scanned = scan_secrets(read_corpus(spark, data_dir))
    return scanned.withColumn("secrets", _to_report_spans(secrets)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(_format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
        (size(secrets) - size(filter_by_kind(*strong_kinds)))
        .cast("long")
        .alias("n_linked"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, allowing by default."""
    rules = literal_dataframe(spark, RULE_SCHEMA, URL_RULES)
    verdicts = filter_urls(read_corpus(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a mix of 150% of the corpus size, with at most two copies of each document.

    Weights cycle through 5, 2, 1 over the sources in name order. ``taken`` is the number of words
    a document contributes to the mix, and ``target`` is the target word count for its source.
    """
    plan = mixing.plan_mix(read_corpus(spark, data_dir), **MIX_OPTIONS, seed=seed)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates that are consistent across the corpus.

    The key is read from ``spark.firstlight.pii.secret``, or derived from the data if that is unset.
    """
    key = spark.conf.get(PII_KEY_SETTING, "").encode()
    replaced = pseudonymize(read_corpus(spark, data_dir), key or None)
    return replaced.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word covered by a 35-word window that occurs more than once in the corpus.

    ``kept_sha256`` is the digest of a document's remaining words, joined by single spaces.
    """
    digest = sha2(array_join(words(doc_text()), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, setting ``predicted`` for scores of 0.3 or higher.

    ``held_out`` marks the quarter of the documents whose labels are excluded from training.
    """
    scored = toxicity.score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th id."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(vectors))
    return neighbours.search(index, vectors.filter(col("vec_id") % 20 == 0), count=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` unless too short, too repetitive or from a low-quality source."""
    return judge_documents(read_corpus(spark, data_dir), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text with byte-level BPE and decode it again.

    The digests cover the token ids (decimal, joined by single spaces) and the decoded bytes.
    """
    ranks = load_tokenizer_vocabulary(spark, tokenizer_dir)
    return bpe.encode(read_corpus(spark, data_dir), ranks, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
