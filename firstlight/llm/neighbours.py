"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

The index is a regular table, so it can be stored once and searched many times. Each block of
queries is run against every shard, and the per-shard results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from firstlight.llm.batches import lengths_to_offsets, concat_ranges
from firstlight.llm.small_world import NO_NODE, Graph
from firstlight.operators.skew import LookupTable, join_lookup

SHARD_BYTES = 32 * 2**20

# Fewer, larger shards are cheaper to search, but small tables are still split for parallelism.
_PARALLEL_SHARDS = 8
_MIN_SHARD_ROWS = 1000
_ROW_BYTES = 200
_BEAM_SQRT_FACTOR = 2
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    max_degree: int = 16,
    beam_width: int = 100,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index each ``embedding`` by its ``vec_id``, in shards of about ``shard_bytes``.

    Each row is a ``node`` in a ``shard``'s graph, with its ``level`` and a flat array of its
    ``neighbours`` across all layers: ``max_degree`` per layer, and twice that in the base layer.
    Neighbours are selected from the ``beam_width`` nearest candidates. Identical vectors in a shard
    are deduplicated into one node that lists all their ``vec_ids``.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Vectors with different ``dimensions`` go to separate shards.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    shards_for_size = ceil(col("count") * _bytes_per_row() / shard_bytes)
    parallel_shards = least(
        floor(col("count") / _MIN_SHARD_ROWS), lit(_PARALLEL_SHARDS)
    )
    n_shards = greatest(shards_for_size, parallel_shards)
    layout = valid_vectors.groupBy("dimensions").count().withColumn("shards", n_shards)
    sharded = join_lookup(
        valid_vectors, layout, ["dimensions"], salt_by=["vec_id"]
    ).select(
        *valid_vectors.columns,
        pmod(xxhash64("vec_id"), "shards").cast("int").alias("shard")
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        distinct, nodes = np.unique(
            _to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(distinct))
        distinct = distinct[permutation]
        nodes = np.argsort(permutation)[nodes]
        nodes, ids = np.unique(np.stack([nodes, shard["vec_id"].to_numpy()]), axis=1)
        graph, (n_nodes, n_dims) = (
            Graph.build(distinct, max_degree, beam_width),
            distinct.shape,
        )
        columns = {
            "dimensions": shard["dimensions"][:n_nodes],
            "shard": shard["shard"][:n_nodes],
            "node": np.arange(n_nodes, dtype=np.int32),
            "level": graph.levels,
            "neighbours": _to_list_array(graph.offsets, graph.neighbours),
            "vec_ids": _to_list_array(lengths_to_offsets(np.bincount(nodes)), ids),
            "embedding": _to_list_array(
                np.arange(n_nodes + 1) * n_dims, distinct.ravel()
            ),
        }
        return pa.table(columns)

    return sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard,
        "dimensions int, shard int, node int, level int, neighbours array<int>, "
        "vec_ids array<long>, embedding array<double>",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    beam_width: int | None = None,
    exclude_self: bool = True,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each query's top ``count`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``index`` is a stored result of ``build_index``. ``queries`` has ``vec_id`` and ``embedding``;
    rows that ``build_index`` would skip return no results. The score is the exact double-precision
    inner product, with ties broken by the smaller id. A larger ``beam_width`` improves recall. The
    default grows with shard size to reach 90% recall even on unstructured vectors.

    A query is compared only with vectors of the same dimensions, and ``exclude_self`` skips those
    with its own id. Duplicate ids in the queries or the index count once, with their best score.
    """
    queries = _filter_valid_vectors(queries)
    query_counts = queries.groupBy("dimensions").count()
    layout = (
        index.groupBy("dimensions")
        .agg(F.max("shard").alias("last_shard"))
        .join(query_counts, "dimensions")
        .withColumn("blocks", ceil(col("count") * _bytes_per_row() / block_bytes))
    )
    layout = LookupTable(layout)
    group_keys = ["dimensions", "shard", "block"]
    graphs = layout.join(index, ["dimensions"], salt_by=["shard"]).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    query_blocks = (
        layout.join(queries, ["dimensions"], salt_by=["vec_id"])
        .withColumn("shard", explode(sequence(lit(0), "last_shard")))
        .withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _HITS_SCHEMA.empty_table()
        width = max(
            beam_width or int(_BEAM_SQRT_FACTOR * len(shard) ** 0.5) + 2 * count,
            count + 1,
        )
        return _search_shard(shard.sort_by("node"), block, count, width, exclude_self)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        graphs.select(
            *group_keys, "node", "level", "neighbours", "vec_ids", "embedding"
        )
        .groupBy(*group_keys)
        .cogroup(
            query_blocks.select(*group_keys, "vec_id", "embedding").groupBy(*group_keys)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= count)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.select(col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .withColumn("dimensions", size(vector))
    )


def _bytes_per_row() -> Column:
    return 8 * col("dimensions") + _ROW_BYTES


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    """Search one shard's graph and rerank the candidates by exact score."""
    vectors = _to_matrix(shard["embedding"])
    queries = _to_matrix(block["embedding"])
    neighbours, id_lists = (
        shard[name].combine_chunks() for name in ("neighbours", "vec_ids")
    )
    graph = Graph(vectors, shard["level"].to_numpy(), neighbours.flatten().to_numpy())
    ids = id_lists.flatten().to_numpy()
    sizes = id_lists.value_lengths().to_numpy()
    id_offsets = lengths_to_offsets(sizes)
    query_ids = block["vec_id"].to_numpy()
    hits = []
    for rows, candidates in graph.search(queries, beam_width):
        # Sum each inner product separately so identical vectors tie exactly across shards.
        pairs = zip(queries[rows], candidates)
        scores = np.stack(
            [(vectors[nodes] * query).sum(axis=1) for query, nodes in pairs]
        )
        row, column = np.nonzero(candidates != NO_NODE)
        id_counts = np.minimum(sizes[candidates[row, column]], count + 1)
        vec_id = ids[concat_ranges(id_offsets[candidates[row, column]], id_counts)]
        row, score = np.repeat(row, id_counts), np.repeat(
            scores[row, column], id_counts
        )
        order = np.lexsort((vec_id, -score, row))
        if exclude_self:
            order = order[vec_id[order] != query_ids[rows][row[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(row[order], row[order]) < count
        ]
        hits.append(
            pa.table(
                [query_ids[rows][row[top_k]], vec_id[top_k], score[top_k]],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
