"""Near-duplicate grouping via an exact Jaccard self-join on word shingles, using parity sketches.

1. Exact duplicates are excluded, leaving one representative document per text.
2. Each text's sketch is split into blocks, some of which must match between similar texts. Blocks
   are joined within set-size bands. A text probes with only its rarest shared blocks, as many as
   the pigeonhole principle requires, so boilerplate generates no candidates.
3. Texts that share a probe key join the *neighbourhood* of the most central one, the pivot. Pairs
   in a neighbourhood are pruned by Hamming distance, then verified on shingles. A neighbourhood too
   large for one task is split into tiles; only texts not yet connected are compared across tiles.
4. The resulting edges give the same connected components as all similar pairs would, without
   enumerating those pairs. Use ``similar_texts`` to get the pairs themselves.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from firstlight.llm.batches import text_slices
from firstlight.llm.columns import WORD_PATTERN, doc_text, short_digest
from firstlight.llm.parity_sketch import (
    ShingleSets,
    block_keys,
    merge_similar_groups,
    verified_pairs,
)
from firstlight.llm.repeated_keys import Entries, find_repeated_keys
from firstlight.operators.components import connected_components
from firstlight.operators.skew import LookupTable, join_lookup, unique_column_name
from firstlight.workspace import materialize, scratch_space

TILE_BYTES = 2 * 2**20

_TEXT_BYTES_PER_BLOCK = 7
# Shorter texts are counted at this size, which bounds the number of pairs per tile.
_MIN_TEXT_BYTES = 2048


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    A text's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter
    text is one shingle. Two texts match if their Jaccard similarity is at least ``percent`` / 100.
    Shingles are compared by 64-bit hashes. A task holds about twice ``tile_bytes`` of text.

    Null texts and texts without words have no shingles and never match. Rows with the same
    ``doc_id`` count as one document; if their texts differ, the one with the lowest SHA-256 is
    used. Rows with a null id never match and get a null ``component_id``.
    """
    with scratch_space(docs.sparkSession) as persist:
        labels = _component_ids(docs, _document_stats(docs), width, percent, tile_bytes)
        label_col = unique_column_name(docs, "least")
        labelled = LookupTable(labels.toDF("doc_id", label_col), persist).join(
            docs, ["doc_id"], "left"
        )

    @arrow_udf("long")
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.array(ShingleSets.of(texts[rows], width).sizes, pa.int64())

    output_cols = {
        "n_shingles": count_shingles(doc_text()),
        "component_id": coalesce(label_col, "doc_id"),
    }
    return labelled.withColumns(output_cols).drop(label_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the minimum ``doc_id``.

    Documents without words and all null-id rows are kept. Other duplicate rows are kept only once.
    """
    drop_col = unique_column_name(docs, "goes")
    with scratch_space(docs.sparkSession) as persist:
        stats = _document_stats(docs)
        near_duplicates = _component_ids(docs, stats, width, percent, tile_bytes)
        duplicate_ids = stats.filter(col("rows") > 1)
        flags = near_duplicates.select("doc_id", lit(True).alias(drop_col)).union(
            duplicate_ids.select("doc_id", lit(False))
        )
        lookup = LookupTable(
            flags.groupBy("doc_id").agg(F.max(drop_col).alias(drop_col)), persist
        )
    flagged = lookup.join(docs, ["doc_id"], "left")
    deduplicated = flagged.filter(col(drop_col).isNull())
    if not lookup.rows.filter(~col(drop_col)).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(_text_digest())
        )
        ranked = flagged.filter(~col(drop_col)).withColumn(drop_col, row_number > 1)
        deduplicated = deduplicated.union(ranked.filter(~col(drop_col)))
    return deduplicated.drop(drop_col)


class SimilarTexts(NamedTuple):
    """Similar pairs of distinct texts, and the exact duplicates excluded from those pairs.

    ``pairs`` has the ids ``a`` < ``b``, the ``shared`` shingle count and Jaccard ``similarity``.
    ``copies`` maps each excluded ``doc_id`` to the ``original`` that represents it.
    """

    pairs: DataFrame
    copies: DataFrame


def similar_texts(
    docs: DataFrame, width: int = 5, percent: int = 75, tile_bytes: int = TILE_BYTES
) -> SimilarTexts:
    """Return all pairs behind ``group_near_duplicates``, using the minimum id for exact duplicates.

    Useful for explaining groups and evaluating thresholds. The output is quadratic in the number of
    mutual near duplicates, so use the groups for deduplication.
    Null ids and texts without words are excluded from both tables. Duplicate rows count once.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"].combine_chunks(), width)
        matches = verified_pairs(sets, tile["side"].to_numpy(), percent)
        left, right, shared = np.fromiter(matches, (np.int64, 3)).T.copy()
        a, b = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
        similarity = shared / (sets.sizes[left] + sets.sizes[right] - shared)
        return pa.table({"a": a, "b": b, "shared": shared, "similarity": similarity})

    with scratch_space(docs.sparkSession) as persist:
        stats = _document_stats(docs)
        duplicates = _find_exact_duplicates(stats)
        members, _ = _tiled_neighbourhoods(
            docs, stats, duplicates, width, percent, tile_bytes
        )
        # Each bucket pair is a tile with one side per bucket, or one per text for a self-join.
        bucket = _hash_bucket(col("tiles"))
        other_bucket = col("other")
        tiles = members.withColumn("other", explode(_all_buckets(col("tiles")))).select(
            "pivot",
            sort_array(array(bucket, other_bucket)).alias("tile"),
            when(bucket == other_bucket, col("doc_id")).otherwise(bucket).alias("side"),
            "doc_id",
            "text",
        )
        pairs = tiles.groupBy("pivot", "tile").applyInArrow(
            find_tile_pairs, "a long, b long, shared long, similarity double"
        )
        return SimilarTexts(
            persist(pairs.filter(col("a") < col("b")).distinct()), persist(duplicates)
        )


def _text_digest() -> Column:
    return short_digest(doc_text())


def _document_stats(docs: DataFrame) -> DataFrame:
    """Return the row count, text size and digest (null if no words) for each ``doc_id``."""
    return materialize(
        docs.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("long").alias("doc_id"),
            when(doc_text().rlike(WORD_PATTERN), _text_digest()).alias("digest"),
            octet_length(doc_text()).alias("bytes"),
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            F.min("digest").alias("digest"),
            F.max("bytes").alias("bytes"),
        )
    )


def _component_ids(
    docs: DataFrame, stats: DataFrame, width: int, percent: int, tile_bytes: int
) -> DataFrame:
    """Map each ``doc_id`` to its group's minimum id as ``component_id``, omitting self-mappings."""
    duplicates = _find_exact_duplicates(stats)
    members, any_split = _tiled_neighbourhoods(
        docs, stats, duplicates, width, percent, tile_bytes
    )
    edges = _build_similarity_edges(members, any_split, width, percent)
    components = connected_components(
        edges.union(duplicates.select("original", "doc_id"))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return (
        join_lookup(components, min_ids, ["component"], salt_by=["node"])
        .select(col("node").alias("doc_id"), "component_id")
        .filter(col("doc_id") != col("component_id"))
    )


def _find_exact_duplicates(stats: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``doc_id`` to ``original``, the minimum id with the same text."""
    digests = stats.filter(col("digest").isNotNull()).select("doc_id", "digest")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("documents"))
        .filter(col("documents") > 1)
    )
    joined = join_lookup(
        digests, originals.drop("documents"), ["digest"], salt_by=["doc_id"]
    )
    return materialize(joined.filter(col("doc_id") != col("original")).drop("digest"))


def _distinct_texts(
    docs: DataFrame, stats: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` without ``duplicates``. Identical rows may still repeat."""
    empty_digest = lit(b"")
    selected_digests = (
        duplicates.select("doc_id", empty_digest.alias("chosen"))
        .union(
            stats.filter(col("rows") > 1).select(
                "doc_id", coalesce("digest", empty_digest)
            )
        )
        .groupBy("doc_id")
        .agg(F.min("chosen").alias("chosen"))
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), doc_text().alias("text")
    )
    return (
        join_lookup(
            texts.filter(col("doc_id").isNotNull()),
            selected_digests,
            ["doc_id"],
            how="left",
        )
        .filter(col("chosen").isNull() | (col("chosen") == _text_digest()))
        .drop("chosen")
    )


def _select_probe_keys(
    texts: DataFrame, width: int, percent: int, expected_blocks: float
) -> DataFrame:
    """Return each text's probe keys (``key``) and its centrality score (``central``).

    This is prefix filtering: similar texts share at least ``need`` blocks, so both retain the
    rarest shared block after each drops its ``need - 1`` most frequent ones.
    """

    def build_entries(batch: pa.RecordBatch) -> Entries:
        bands = list(block_keys(ShingleSets.of(batch["text"], width), percent))
        entries = {
            name: np.concatenate([band[name] for band in bands]) for name in bands[0]
        }
        return {**entries, "doc_id": batch["doc_id"].to_numpy()[entries["set"]]}

    payload = {"doc_id": np.int64, "band": np.int8, "need": np.int32}
    rank_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), desc("key")
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        find_repeated_keys(texts, build_entries, payload, expected_blocks)
        .withColumn("place", dense_rank().over(rank_window))
        .filter(col("place") >= col("need"))
        .select("key", "doc_id", count("*").over(full_window).alias("central"))
    )


def _build_neighbourhoods(probes: DataFrame) -> DataFrame:
    """Return (``pivot``, ``doc_id``) pairs such that texts sharing a probe key share a pivot."""
    most_central = max_by("doc_id", struct("central", "doc_id"))
    pivots = (
        probes.groupBy("key")
        .agg(
            most_central.alias("pivot"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    members = join_lookup(probes, pivots, ["key"], salt_by=["doc_id"])
    return members.select("pivot", "doc_id").distinct()


def _tiled_neighbourhoods(
    docs: DataFrame,
    stats: DataFrame,
    duplicates: DataFrame,
    width: int,
    percent: int,
    tile_bytes: int,
) -> tuple[DataFrame, bool]:
    """Return each ``pivot``'s texts and tile count, and whether any needs multiple ``tiles``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = _distinct_texts(docs, stats, duplicates)
    expected_blocks = (
        stats.agg(F.sum("bytes")).first()[0] or 0
    ) / _TEXT_BYTES_PER_BLOCK
    members = _build_neighbourhoods(
        _select_probe_keys(texts, width, percent, expected_blocks)
    )
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)) / tile_bytes
    members = materialize(
        join_lookup(texts, members, ["doc_id"]).withColumn("weight", weight)
    )
    oversized = LookupTable(_count_tiles(members, "tiles").filter(col("tiles") > 1))
    tiled = oversized.join(members, ["pivot"], "left", salt_by=["doc_id"]).fillna(
        {"tiles": 1}
    )
    return tiled, oversized.count > 0


def _build_similarity_edges(
    tiled: DataFrame, any_split: bool, width: int, percent: int
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all similar texts in each neighbourhood."""
    # Replicate the pivot to every tile, which connects most near duplicates in the first pass.
    is_pivot = col("doc_id") == col("pivot")
    n_tiles = col("tiles")
    tile_ids = when(is_pivot, _all_buckets(n_tiles)).otherwise(
        array(_hash_bucket(n_tiles))
    )
    initial_tiles = tiled.withColumn("tile", explode(tile_ids)).withColumns(
        {"group": col("doc_id"), "active": lit(True)}
    )
    edges = materialize(_link_tiles(initial_tiles, width, percent))
    if not any_split:
        return edges
    residual_tiles = _build_residual_tiles(
        tiled.filter(n_tiles > 1), connected_components(edges)
    )
    return edges.union(_link_tiles(residual_tiles, width, percent))


def _count_tiles(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("pivot").agg(
        ceil(F.sum("weight")).cast("int").alias(output_col)
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(F.hash("doc_id"), n_buckets)


def _all_buckets(n_buckets: Column) -> Column:
    return sequence(lit(0), n_buckets - 1)


def _build_residual_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair texts outside a neighbourhood's largest group with all its texts."""
    groups = components.select(col("node").alias("doc_id"), "component")
    members = join_lookup(members, groups, ["doc_id"], how="left").withColumn(
        "group", coalesce("component", "doc_id")
    )
    largest_groups = (
        members.groupBy("pivot", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            max_by("group", struct("weight", "group")).alias("largest"),
            ceil(F.sum("weight") - F.max("weight")).cast("int").alias("stray_tiles"),
        )
        .filter(col("stray_tiles") > 0)
    )
    members = join_lookup(members, largest_groups, ["pivot"], salt_by=["doc_id"])
    grid_rows = col("stray_tiles")
    grid_cols = col("tiles")
    residual_members = (
        members.filter(col("group") != col("largest"))
        .withColumn("other", explode(_all_buckets(grid_cols)))
        .withColumns(
            {"tile": array(_hash_bucket(grid_rows), "other"), "active": lit(True)}
        )
    )
    all_members = members.withColumn(
        "other", explode(_all_buckets(grid_rows))
    ).withColumns(
        {"tile": array("other", _hash_bucket(grid_cols)), "active": lit(False)}
    )
    return residual_members.unionByName(all_members)


def _link_tiles(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare each tile's ``active`` texts with all its texts; emit edges between merged groups."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("active", "descending"), ("is_pivot", "descending")])
        sets = ShingleSets.of(tile["text"].combine_chunks(), width)
        old_groups = tile["group"].to_numpy()
        n_active = tile["active"].to_numpy().sum()
        new_groups = merge_similar_groups(sets, old_groups, n_active, percent)
        _, first_idx = np.unique(old_groups, return_index=True)
        merged_idx = first_idx[new_groups[first_idx] != old_groups[first_idx]]
        return pa.table({"a": new_groups[merged_idx], "b": old_groups[merged_idx]})

    is_pivot = (col("doc_id") == col("pivot")).alias("is_pivot")
    return (
        tiles.select("pivot", "tile", "group", "active", is_pivot, "text")
        .groupBy("pivot", "tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )
