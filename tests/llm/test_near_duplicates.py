import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstlight.llm import jobs
from firstlight.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_texts,
)
from firstlight.llm.parity_sketch import ShingleSets, bit_sketches, block_keys
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    random_text,
    read_sample_texts,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def are_similar(left, right, percent):
    return bool(left & right) and 100 * len(left & right) >= percent * len(left | right)


def reference_groups(texts, width=5, percent=75):
    shingle_sets = [shingles(text, width) for text in texts]
    labels = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and are_similar(
            shingle_sets[i], shingle_sets[j], percent
        ):
            min_label, max_label = sorted(labels[[i, j]])
            labels[labels == max_label] = min_label
    return list(zip(map(len, shingle_sets), labels.tolist()))


def collect_groups(df):
    return [(row["n_shingles"], row["component_id"]) for row in collect_sorted(df)]


def make_edge_case_texts():
    original = random_text(150, 1)
    boilerplate = random_text(80, 2)
    chain_words = random_text(400, 3).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "x " * 99,
    ]
    texts += [
        apply_random_edits(original, 1 + seed % 6, seed) for seed in range(150)
    ] + [original] * 5
    texts += [f"{boilerplate} {random_text(seed, seed)}" for seed in range(4, 60)]
    # Add a transitive chain with disjoint endpoints, and pairs at and just below the threshold.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        random_text(num_words, seed) for seed in range(100, 130) for num_words in (7, 8)
    ]
    texts += [
        random_text(79, "at"),
        random_text(104, "at"),
        random_text(78, "below"),
        random_text(104, "below"),
    ]
    texts += [
        random_text(60_000, "long"),
        apply_random_edits(random_text(60_000, "long"), 500, 0),
    ]
    random.Random(4).shuffle(texts)
    return texts


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(read_sample_texts(sample_dir))
    assert collect_groups(jobs.near_duplicate_groups(spark, sample_dir)) == expected


def test_tiling_preserves_connected_components(spark, no_broadcasts):
    texts = make_edge_case_texts()
    groups_df = group_near_duplicates(documents(spark, texts), tile_bytes=16_000)
    assert collect_groups(groups_df) == reference_groups(texts)


@pytest.mark.parametrize("width, percent", [(1, 60), (3, 90)])
def test_custom_shingle_width_and_threshold(spark, width, percent):
    texts = make_edge_case_texts()
    groups_df = group_near_duplicates(documents(spark, texts), width, percent)
    assert collect_groups(groups_df) == reference_groups(texts, width, percent)


def test_similar_texts_lists_each_distinct_pair_once(spark):
    texts = make_edge_case_texts()
    canonical_ids = {text: texts.index(text) for text in texts if shingles(text, 5)}
    sets = {doc_id: shingles(text, 5) for text, doc_id in canonical_ids.items()}
    expected_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if are_similar(sets[a], sets[b], 75)
    ]
    expected_copies = [
        (n, canonical_ids[text])
        for n, text in enumerate(texts)
        if canonical_ids.get(text, n) != n
    ]

    docs_df = documents(spark, texts)
    result = similar_texts(
        docs_df.union(docs_df.filter("doc_id < 40")), tile_bytes=64_000
    )
    assert_rows_equal(result.pairs, expected_pairs)
    assert_rows_equal(result.copies, expected_copies)


def test_empty_input_returns_no_pairs(spark):
    assert all(df.isEmpty() for df in similar_texts(documents(spark, [])))


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(100, 5)
    other_text = random_text(100, 6)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (9, text),
        (4, other_text),
        (4, other_text),
    ]
    rows += [(None, text), (5, None), (5, None), (6, "")]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids)).select(
        "doc_id"
    )
    assert_rows_equal(deduplicated_df, [(3,), (4,), (None,), (5,), (6,)])


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.integers(0, 90)] * 3, st.integers(0, 10**6))
def test_sketches_have_no_false_negatives_at_threshold(
    overlap, left_only, right_only, seed
):
    words = [f"w{seed}x{i}" for i in range(left_only + overlap + 1 + right_only)]
    texts = " ".join(words[: len(words) - right_only]), " ".join(words[left_only:])
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    left_sketch, right_sketch = bit_sketches(shingle_sets)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= left_only + right_only

    def is_candidate_pair(band):
        keys = defaultdict(set)
        required_matches = Counter()
        for key, set_index, required in zip(band["key"], band["set"], band["need"]):
            keys[set_index].add(key)
            required_matches[set_index] = required
        return len(keys[0] & keys[1]) >= max(
            required_matches[0], required_matches[1], 1
        )

    percent = 100 * (overlap + 1) // len(words)
    assert not percent or any(map(is_candidate_pair, block_keys(shingle_sets, percent)))
