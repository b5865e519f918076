"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum of expected copy counts, starting at a random offset, assigns each
document an interval. The document is emitted once per integer in that interval, so its copy count
is the expected value rounded down or up. Rounding errors of adjacent documents cancel instead of
accumulating as they do with independent sampling. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from firstlight.llm.columns import doc_text, words
from firstlight.operators.skew import join_lookup, unique_column_name, with_row_number
from firstlight.workspace import materialize, scratch_space

Weights = Mapping[str, float] | Sequence[float]

# Sums of decimals are exact, so they don't depend on the order in which Spark adds them.
_COPIES_TYPE = "decimal(20, 12)"
_SIZE_CLASSES_PER_DOUBLING = 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    blocks: int = 1024,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` to each document.

    A budget of ``volume`` times the total word count is allocated to sources by weight. Each target
    is capped at ``max_epochs`` times the source size, and any excess is redistributed to the other
    sources up to their caps. ``weights`` maps sources to weights, defaulting to 0. A sequence of
    weights is instead assigned cyclically to the sources in code-point order.

    Null is treated as its own source and sorts last. Null and empty texts have size 0 and are
    sampled normally, but a source with no words gets no copies. Duplicate rows are each sampled.
    The result depends on the rows and ``seed``, not on row order or partitioning.

    Documents are ordered by size class, so sampled word counts are within about one document of the
    target. Each class is split into ``blocks`` to keep a large source's prefix sum distributed.
    """
    block_col, hash_col, share_col = (
        unique_column_name(docs, hint) for hint in ("block", "turn", "share")
    )
    size_class = floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    block_key = struct(
        col("source").cast("string").alias("source"),
        size_class.alias("size_class"),
        pmod(hash_col, blocks).alias("number"),
    )
    size = F.size(words(doc_text())).cast("long")
    doc_hash = xxhash64(lit(seed), "doc_id", doc_text())
    keyed = docs.withColumns({"size": size, hash_col: doc_hash}).withColumn(
        block_col, block_key
    )

    with scratch_space(docs.sparkSession) as persist:
        totals = materialize(
            keyed.groupBy(col(block_col).alias("block"))
            .agg(count("*").alias("documents"), F.sum("size").alias("size"))
            .withColumn("origin", struct("block.source"))
        )
        sources = totals.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = _with_target(_with_weight(sources, weights), volume, max_epochs)
        shares = _block_shares(join_lookup(totals, targets, ["origin"]), seed)
        shares = persist(shares.toDF(block_col, share_col))

    block_window = Window.partitionBy(block_col).orderBy("size", hash_col)
    expected = col(share_col)["expected"]
    end = col(share_col)["start"] + F.sum(expected).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_cols = {
        "source_size": col(share_col)["source_size"],
        "target": col(share_col)["target"],
        "copies": (floor(end) - floor(end - expected)).cast("int"),
    }
    return (
        keyed.join(shares, block_col, "left")
        .withColumns(output_cols)
        .drop(block_col, hash_col, share_col)
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return one row per copy sampled by ``plan_mix``, numbered in the ``copy`` column."""
    sampled = plan_mix(docs, weights, **options).filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        entries = chain(*((name, float(weight)) for name, weight in weights.items()))
        weight = coalesce(create_map(*map(lit, entries))[source], lit(0.0))
    else:
        sources = with_row_number(sources, "rank", [], [source.asc_nulls_last()])
        weight = lit([*map(float, weights)])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
    return materialize(sources.select("origin", "source_size", weight.alias("weight")))


def _with_target(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling, redistributing excess words to uncapped sources."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * volume - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _random_offset(seed: int) -> Column:
    """Return a seeded pseudorandom offset in [0, 1) for each source."""
    return (pmod(xxhash64(lit(seed), "origin"), 2**30) / 2**30).cast(_COPIES_TYPE)


def _block_shares(totals: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offset and expected copies per document.

    The prefix sum runs over size classes, then blocks within each, to keep window partitions small.
    """

    def count_preceding_docs(partition_col: str, order_col: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(order_col)
        return F.sum("documents").over(window) - col("documents")

    totals = totals.withColumn("stratum", struct("block.source", "block.size_class"))
    strata = (
        totals.groupBy("origin", "stratum")
        .agg(F.sum("documents").alias("documents"))
        .select(
            "stratum",
            count_preceding_docs("origin", "stratum").alias("in_lower_classes"),
        )
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES_TYPE
    )
    n_preceding = col("in_lower_classes") + count_preceding_docs(
        "stratum", "block.number"
    )
    start = _random_offset(seed) + n_preceding.cast("decimal(15, 0)") * expected
    share = struct(
        "source_size",
        "target",
        expected.alias("expected"),
        start.cast("decimal(32, 12)").alias("start"),
    )
    return totals.join(strata, "stratum").select("block", share.alias("share"))
