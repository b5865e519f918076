import math
import random
from collections import Counter

import pytest

from firstlight.llm import jobs
from firstlight.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_documents_table,
    split_words,
    write_tables,
)
from tests.support import assert_rows_equal


def reference_targets(sizes, weights, volume, max_epochs):
    targets = {}
    remaining_budget = volume * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in pending)
        capped = [
            name for name in pending if scale * weights[name] > max_epochs * sizes[name]
        ]
        for source in capped or pending:
            targets[source] = min(scale * weights[source], max_epochs * sizes[source])
            remaining_budget -= targets[source]
    return targets


@pytest.fixture(scope="module")
def mixed_sources():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uff21", "", None], [9, *[2] * 7], k=3000
    )
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in sources]
    return [*texts, *EDGE_CASE_TEXTS, None], [
        *sources,
        *["a"] * len(EDGE_CASE_TEXTS),
        "wordless",
    ]


def test_each_source_is_within_one_document_of_target(spark, mixed_sources, tmp_path):
    texts, sources = mixed_sources
    data_dir = write_tables(
        tmp_path, documents=make_documents_table(texts, sources=sources)
    )
    rows = collect_sorted(jobs.source_mix(spark, data_dir))
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in rows if row["source"] == source]
        rate = target / (sizes[source] or 1)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, mixed_sources):
    docs_df = documents(spark, mixed_sources[0], sources=mixed_sources[1])
    baseline = collect_sorted(plan_mix(docs_df, [1], seed=1))
    assert collect_sorted(plan_mix(docs_df.repartition(5), [1], seed=1)) == baseline
    assert collect_sorted(plan_mix(docs_df, [1], seed=2)) != baseline


def test_mix_upsamples_rows_and_drops_unweighted_sources(spark):
    docs_df = documents(spark, ["a b"] * 4, [1, 1, None, 4], ["x", "x", "x", "y"])
    mixed_df = mix_sources(docs_df, {"x": 1}, volume=10.0, max_epochs=2.0).select(
        "doc_id", "copy"
    )
    assert_rows_equal(mixed_df, [(1, 1), (1, 2), (1, 1), (1, 2), (None, 1), (None, 2)])
