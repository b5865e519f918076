"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from firstlight.operators.skew import LookupTable, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def decodable_text() -> Column:
    """Replace invalid UTF-8 with U+FFFD, as JVM regexes do, so Python can decode the text."""
    return make_valid_utf8(doc_text())


def extract_matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    return extract_matches(text, WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def short_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 digest, enough to make collisions negligible."""
    return unhex(substring(sha2(text, 256), 1, 32))


def doc_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(doc_text()).alias("text_hash"),
    )


def annotate_documents(
    docs: DataFrame,
    annotations_df: DataFrame,
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame],
    candidate_filter: Column | None = None,
) -> DataFrame:
    """Left-join annotations on ``doc_key() == doc`` and add their ``note`` as ``output_col``.

    Unmatched documents get null. No text is shuffled if ``annotations_df`` is small. Otherwise,
    ``candidate_filter`` limits which documents are shuffled; it must be true for every document
    that has an annotation.
    """
    key_col = unique_column_name(docs, "doc")
    note_col = unique_column_name(docs, "note")
    lookup = LookupTable(
        annotations_df.select(col("doc").alias(key_col), col("note").alias(note_col)),
        materialize_fn,
    )
    keyed_df = docs.withColumn(key_col, doc_key())
    if lookup.is_small or candidate_filter is None:
        annotated_df = lookup.join(keyed_df, [key_col], "left")
    else:
        annotated_df = lookup.join(
            keyed_df.filter(candidate_filter), [key_col], "left"
        ).unionByName(keyed_df.filter(~candidate_filter), allowMissingColumns=True)
    return annotated_df.withColumn(output_col, col(note_col)).drop(key_col, note_col)
