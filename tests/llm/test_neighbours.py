import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from firstlight.llm import jobs
from firstlight.llm.neighbours import build_index, search
from firstlight.llm.small_world import Graph
from firstlight.workspace import materialize
from tests.llm.corpus import write_tables
from tests.support import assert_rows_equal, make_df


def make_vectors(kind, num_vectors):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(num_vectors, 48))
    if kind == "clustered":
        vectors = (
            vectors / 8 + rng.normal(size=(20, 48))[rng.integers(20, size=num_vectors)]
        )
    if kind == "of all lengths":
        vectors *= rng.lognormal(size=(num_vectors, 1))
    return vectors.astype(np.float32)


@pytest.mark.parametrize("kind", ["scattered", "clustered", "of all lengths"])
def test_single_graph_recall_is_at_least_90_percent(kind):
    queries, vectors = np.split(make_vectors(kind, 3100), [100])
    approx_neighbours = np.vstack(
        [nodes for _, nodes in Graph.build(vectors, 16, 100).search(queries, 64)]
    )
    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact, approx).mean()
                for exact, approx in zip(exact_neighbours, approx_neighbours)
            ]
        )
        >= 0.9
    )


def test_sharded_search_has_high_recall_with_heavily_duplicated_vector(spark, tmp_path):
    vectors = make_vectors("scattered", 3000)
    vectors[::3] = vectors[0]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    hits_by_query = defaultdict(list)
    for row in jobs.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=table)
    ).collect():
        hits_by_query[row.query_id].append((row["rank"], -row.score, row.vec_id))
    assert sorted(hits_by_query) == list(range(0, len(vectors), 20))
    recalls = []
    for query_id, hits in hits_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ranks, negated_scores, ids = map(
            list, zip(*sorted(hits, key=lambda hit: hit[1:]))
        )
        assert ranks == list(range(1, 21)) and negated_scores == pytest.approx(
            -scores[ids], rel=1e-12
        )
        recalls.append(np.isin(np.argsort(-scores, kind="stable")[:20], ids).mean())
    assert np.mean(recalls) >= 0.95


def test_edge_case_vectors_with_small_shards_and_blocks(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1e100, 1.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
    ]
    rows += [(10, [math.inf, 1.0]), (None, [9.0, 9.0]), (11, [1.0, 1.0, 1.0])]
    vectors_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    index_df = materialize(build_index(vectors_df, shard_bytes=300))
    hits_df = search(
        index_df, vectors_df.filter("vec_id NOT IN (3, 4)"), count=5, block_bytes=300
    )
    assert_rows_equal(
        hits_df,
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e100)]
        + [(2, 1, 3, 4.0), (2, 2, 1, 2.0), (2, 3, 4, -2e100)],
    )
    assert search(build_index(vectors_df.limit(0)), vectors_df).isEmpty()
