"""Find and remove long repeated passages using a partitioned suffix tree.

A repeat is an internal node of the corpus's word-level suffix tree. As in ERa (Mansour et al.,
VLDB 2011), prefixes are extended until the suffixes sharing each one fit in memory, and each
subtree is built independently. Two lossless pruning steps run first:

1. Identical windows have the same *minimizer*, the word n-gram with the smallest hash, so only
   *passages* with repeated minimizers can contain a repeat. These are deduplicated and counted.
2. A maximal repeat starts where its occurrences follow different words. Only those suffixes become
   leaves, each truncated to the length needed to cover the windows up to the next leaf.

Hashes are only used to select candidates; the subtrees compare the actual words.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from firstlight.llm.batches import (
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix_hashes,
    text_slices,
    word_hashes,
)
from firstlight.llm.columns import (
    WORD_PATTERN,
    annotate_documents,
    decodable_text,
    doc_key,
    doc_text,
    short_digest,
    words,
)
from firstlight.llm.repeated_keys import Entries, find_repeated_keys
from firstlight.llm.suffix_tree import deepest_nodes
from firstlight.operators.skew import LookupTable, join_lookup
from firstlight.workspace import materialize, scratch_space

SUBTREE_BYTES = 16 * 2**20

# Maximum number of windows per leaf, which bounds the depth of the tree.
_LEAF_WINDOWS = 1024
_BYTES_PER_WORD = 6
_OUTPUT_ROWS = 10_000


def find_repeats(
    docs: DataFrame, min_words: int = 35, subtree_bytes: int = SUBTREE_BYTES
) -> DataFrame:
    """Return spans that together cover every repeated window of ``min_words`` words.

    Each row has the ``doc_id``, zero-based ``start`` and ``end`` word offsets, and a ``repeat_id``
    shared by identical word sequences. Each span is a maximal repeat, except that a repeat is split
    into overlapping spans if it is very long or another starts inside it. Words are compared
    exactly, and occurrences may be in the same document or even overlap.

    Texts that are null, empty or shorter than ``min_words`` have no repeats. Each input row is a
    separate document regardless of ``doc_id``, so duplicate rows count as repeats.
    ``subtree_bytes`` is the approximate limit on the suffix data a task holds in memory.
    """
    with scratch_space(docs.sparkSession) as persist:
        occurrences, repeats = _repeats_in_passages(docs, min_words, subtree_bytes)
        doc_repeats = _to_document_offsets(occurrences, repeats)
        return persist(doc_repeats.select("doc.doc_id", "start", "end", "repeat_id"))


def remove_repeats(
    docs: DataFrame, min_words: int = 35, subtree_bytes: int = SUBTREE_BYTES
) -> DataFrame:
    """Remove every span found by ``find_repeats`` from ``text``, including first occurrences.

    Adds ``n_words`` (original word count), ``removed`` (removed word spans) and ``n_removed``
    (removed word count). Each span is removed with its trailing whitespace; the remaining text is
    unchanged. Null texts stay null.
    """
    with scratch_space(docs.sparkSession) as persist:
        occurrences, repeats = _repeats_in_passages(docs, min_words, subtree_bytes)
        spans = _merge_spans(
            _to_document_offsets(occurrences, _merge_spans(repeats, "passage")), "doc"
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("note")
        annotated = annotate_documents(
            docs, spans.groupBy("doc").agg(sorted_spans), "removed", persist
        )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [spans and _remove_spans(text, spans) for text, spans in pairs], pa.string()
        )

    removed = col("removed")
    empty_spans = array().cast("array<struct<start int, end int>>")
    cleaned_text = remove_spans_udf(
        when(removed.isNotNull(), decodable_text()), removed
    )
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return annotated.withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "removed": coalesce(removed, empty_spans),
            "n_words": size(words(doc_text())).cast("long"),
            "n_removed": coalesce(n_removed, lit(0)).cast("long"),
        }
    )


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    starts = [*(word.start() for word in re.finditer(WORD_PATTERN, text)), len(text)]
    boundaries = [
        0,
        *(starts[span[bound]] for span in spans for bound in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``key``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _to_document_offsets(occurrences: DataFrame, spans: DataFrame) -> DataFrame:
    joined = join_lookup(occurrences, spans, ["passage"], salt_by=["doc"])
    return joined.withColumns(
        {bound: col("offset") + col(bound) for bound in ("start", "end")}
    )


def _repeats_in_passages(
    docs: DataFrame, min_words: int, subtree_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document offsets of each ``passage`` and the repeat spans within each passage."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(doc_key().alias("doc"), decodable_text().alias("text"))
    candidate_spans = _find_candidate_spans(texts, min_words)
    passages = _extract_excerpts(texts, candidate_spans, "doc").withColumn(
        "passage", short_digest("text")
    )
    passages = materialize(passages)
    unique_passages = materialize(
        passages.groupBy("passage").agg(
            F.first("text").alias("text"), count("*").alias("copies")
        )
    )
    suffixes = materialize(
        _extract_excerpts(
            unique_passages, _find_leaf_spans(unique_passages, min_words), "passage"
        ).withColumn("leaf", short_digest("text"))
    )
    leaves = suffixes.groupBy("leaf").agg(
        F.first("text").alias("text"), F.sum("copies").alias("copies")
    )
    nodes = _deep_nodes(
        _partition_by_prefix(leaves, min_words, subtree_bytes), min_words
    )
    starts = suffixes.select("leaf", "passage", col("offset").alias("start"))
    repeats = join_lookup(starts, nodes, ["leaf"], salt_by=["passage", "start"]).select(
        "passage", "start", (col("start") + col("depth")).alias("end"), "repeat_id"
    )
    return passages.select("doc", "offset", "passage"), repeats


def _ngram_size(min_words: int) -> int:
    """Choose the n-gram size: longer gives fewer chance matches, shorter gives sparser minimizers."""
    return min_words // 2 + 1


def _window_positions(
    word_counts: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, word offset in that text and word position in the batch."""
    window_counts = np.maximum(word_counts - min_words + 1, 0)
    text_starts = lengths_to_offsets(word_counts)
    text_indices = parent_indices(window_counts)
    positions = concat_ranges(text_starts[:-1], window_counts)
    return text_indices, positions - text_starts[text_indices], positions


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` values, comparing only the upper 32 bits."""
    packed = values >> np.uint64(32) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed.astype(np.uint32)


def _find_candidate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, per document, the merged spans of windows whose minimizer is also one elsewhere."""
    ngram_size = _ngram_size(min_words)
    ngrams_per_window = min_words - ngram_size + 1

    def extract_minimizers(batch: pa.RecordBatch) -> Entries:
        hashes, word_counts = word_hashes(batch["text"])
        ngrams = ngram_hashes(hashes, ngram_size)
        text_indices, offsets, positions = _window_positions(word_counts, min_words)
        minimizers = _sliding_argmin(ngrams, ngrams_per_window)[positions]
        run_offsets = run_starts(minimizers)
        return {
            "key": mix_hashes(ngrams[minimizers[run_offsets]]),
            "locator": batch["locator"].to_numpy()[text_indices[run_offsets]],
            "start": offsets[run_offsets],
            "windows": np.diff(run_offsets, append=len(minimizers)),
        }

    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    repeated_minimizers = find_repeated_keys(
        texts.select(_short_key("doc"), "text"),
        extract_minimizers,
        {"locator": np.int64, "start": np.int32, "windows": np.int32},
        expected_entries=2 * estimated_words / (ngrams_per_window + 1),
    )
    end = col("start") + col("windows") + (min_words - 1)
    return _merge_spans(repeated_minimizers.withColumn("end", end), "locator")


def _short_key(key: str) -> Column:
    """Hash a text's key to a compact join key. Collisions only produce extra excerpts."""
    return xxhash64(key).alias("locator")


def _extract_excerpts(texts: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Return one row per span of each text, with its ``offset`` and its words as ``text``.

    Every word is followed by one space, so a byte prefix ending in a space is also a word prefix.
    Other columns are passed through.
    """
    span_lists = spans.groupBy("locator").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    joined = join_lookup(
        texts.select("*", _short_key(key)), span_lists, ["locator"]
    ).drop("locator")
    schema = f"{joined.drop('spans', 'text').schema.toDDL()}, offset int, text string"

    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["spans", "text"])
            for rows, offsets, excerpts in _to_column_batches(
                _cut_spans(batch["text"], batch["spans"])
            ):
                yield (
                    passthrough.take(pa.array(rows))
                    .append_column("offset", pa.array(offsets, pa.int32()))
                    .append_column("text", pa.array(excerpts, pa.string()))
                )

    return joined.mapInArrow(explode_spans, schema)


def _cut_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    for row, (text, text_spans) in enumerate(zip(texts.cast(pa.large_binary()), spans)):
        tokens = text.as_py().split()
        for start, end in text_spans.as_py():
            yield row, start, b" ".join([*tokens[start:end], b""])


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[tuple[tuple, ...]]:
    while batch := list(islice(rows, _OUTPUT_ROWS)):
        yield tuple(zip(*batch))


def _find_leaf_spans(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of the suffixes at which a maximal repeat can start.

    Selection depends only on a suffix's first n-gram, so it is consistent across all occurrences of
    a window. Each occurrence therefore has the same offset in its leaf and is fully covered by it.
    """
    ngram_size = _ngram_size(min_words)

    def extract_leading_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                hashes, word_counts = word_hashes(batch["text"][rows])
                text_indices, offsets, positions = _window_positions(
                    word_counts, min_words
                )
                columns = {
                    "locator": batch["locator"][rows].take(text_indices),
                    "start": offsets.astype(np.int32),
                    "head": ngram_hashes(hashes, ngram_size)[positions].view(np.int64),
                    "before": hashes[positions - 1].view(np.int64),
                    "windows": (word_counts[text_indices] - min_words + 1).astype(
                        np.int32
                    ),
                }
                yield pa.record_batch(columns)

    leading_ngrams = passages.select(_short_key("passage"), "text").mapInArrow(
        extract_leading_ngrams,
        "locator long, start int, head long, before long, windows int",
    )
    is_left_diverse = (F.min("before") < F.max("before")) | (F.min("start") == 0)
    diverse_ngrams = (
        leading_ngrams.groupBy("head")
        .agg(is_left_diverse.alias("diverse"))
        .filter("diverse")
        .select("head")
    )
    next_start = lead("start").over(Window.partitionBy("locator").orderBy("start"))
    start, stop = col("start"), col("stop")
    return (
        join_lookup(
            leading_ngrams, diverse_ngrams, ["head"], salt_by=["locator", "start"]
        )
        .withColumn("stop", coalesce(next_start, "windows"))
        .filter(start < stop)
        .withColumn("start", explode(sequence(start, stop - 1, lit(_LEAF_WINDOWS))))
        .withColumn("end", least(start + _LEAF_WINDOWS, stop) + (min_words - 1))
    )


def _partition_by_prefix(
    leaves: DataFrame, min_words: int, subtree_bytes: int
) -> DataFrame:
    """Assign each leaf its subtree's ``prefix`` and the depth of that subtree's parent (``trunk``).

    The prefix of an oversized subtree is extended past the node where its leaves branch. It may
    also be doubled, up to ``min_words``, since the skipped nodes are too shallow to be repeats.
    """
    prefix = xxhash64(expr("substring_index(text, ' ', prefix_words)"))
    pending = leaves.withColumns({"prefix_words": lit(1), "trunk": lit(0)})
    assigned = []
    while True:
        pending = materialize(pending.withColumn("prefix", prefix))
        oversized_prefixes = LookupTable(
            pending.groupBy("prefix")
            .agg(F.sum(octet_length("text")).alias("bytes"), count("*").alias("leaves"))
            .filter((col("bytes") > subtree_bytes) & (col("leaves") > 1))
            .select("prefix")
        )
        if not oversized_prefixes.count:
            return reduce(DataFrame.unionByName, assigned, pending)
        assigned.append(
            oversized_prefixes.join(pending, ["prefix"], "left_anti", salt_by=["leaf"])
        )
        to_split = oversized_prefixes.join(
            pending, ["prefix"], "left_semi", salt_by=["leaf"]
        )
        first = words(F.min("text"))
        last = words(F.max("text"))
        words_equal = zip_with(first, last, lambda left, right: left.eqNullSafe(right))
        branch_depths = to_split.groupBy("prefix").agg(
            (array_position(words_equal, False) - 1).cast("int").alias("trunk")
        )
        doubled_length = least(2 * col("prefix_words"), lit(min_words))
        pending = join_lookup(
            to_split.drop("trunk"), branch_depths, ["prefix"], ["leaf"]
        ).withColumn("prefix_words", greatest(col("trunk") + 1, doubled_length))


def _deep_nodes(leaves: DataFrame, min_words: int) -> DataFrame:
    """Return each ``leaf`` whose parent is at least ``min_words`` deep, with that depth and ID."""
    schema = pa.schema(
        {"leaf": pa.binary(), "depth": pa.int32(), "repeat_id": pa.int64()}
    )

    def find_parent_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, root_depth), subtree in groupby(rows, itemgetter(0, 1)):
            *_, texts, counts, leaf_ids = zip(*subtree)
            for index, depth, repeat_id in deepest_nodes(
                texts, counts, root_depth, min_words
            ):
                yield leaf_ids[index], depth, repeat_id

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema)
            for columns in _to_column_batches(find_parent_nodes(batches))
        )

    return (
        leaves.select("prefix", "trunk", col("text").cast("binary"), "copies", "leaf")
        .repartition("prefix")
        .sortWithinPartitions("prefix", "trunk", "text")
        .mapInArrow(process_partition, "leaf binary, depth int, repeat_id long")
    )
