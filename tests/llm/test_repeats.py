import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstlight.llm import jobs
from firstlight.llm.repeats import find_repeats, remove_repeats
from firstlight.llm.suffix_tree import common_words, deepest_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    random_text,
    read_sample_texts,
    sha256,
    make_documents_table,
    split_words,
    write_tables,
)
from tests.support import assert_rows_equal

LEAVES = st.lists(st.sampled_from([b"a ", b"ab ", b"b "]), min_size=1).map(b"".join)


def reference_remove_repeats(texts, width):
    words_by_doc = [tuple(split_words(text)) for text in texts]
    ngrams_by_doc = [
        [words[start : start + width] for start in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeat_starts = (
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        )
        repeated_positions = {
            i for start in repeat_starts for i in range(start, start + width)
        }
        yield [word for i, word in enumerate(words) if i not in repeated_positions]


def make_edge_case_texts():
    passage = random_text(70, 1)
    long_text = random_text(3000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "c d " * 20_000,
        long_text,
        f"x {long_text}",
    ]
    texts += [
        f"{random_text(n % 40, n)}\n{passage}\t{random_text(n % 7, -n)}"
        for n in range(9, 99)
    ]
    texts += [
        apply_random_edits(random_text(200, 3), seed % 4, seed) for seed in range(60)
    ]
    texts += [
        f"{delimiter} {random_text(n, f'n{n}')} {delimiter}"
        for n in (34, 35, 36)
        for delimiter in "pq"
    ]
    return [
        *texts,
        f"{random_text(50, 4)} between {random_text(50, 4)}",
        passage.upper(),
    ]


def test_repeat_removal_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [*make_edge_case_texts(), *read_sample_texts(sample_dir)]
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    rows = collect_sorted(jobs.repeated_passage_removal(spark, data_dir))
    for row, text, remaining_words in zip(
        rows, texts, reference_remove_repeats(texts, 35), strict=True
    ):
        num_words = len(split_words(text))
        assert tuple(row.values())[1:] == (
            num_words,
            num_words - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )


@pytest.mark.parametrize("width, subtree_bytes", [(35, 4000), (9, 1500), (1, 10**6)])
def test_small_subtrees_do_not_change_result(
    spark, no_broadcasts, width, subtree_bytes
):
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(rng.choices(["a", "a\x01", "b"], k=60)) for _ in range(40)
    ]
    texts = (
        make_edge_case_texts() if width == 35 else repetitive_texts + EDGE_CASE_TEXTS
    )
    rows = collect_sorted(remove_repeats(documents(spark, texts), width, subtree_bytes))
    assert [split_words(row["text"]) for row in rows] == list(
        reference_remove_repeats(texts, width)
    )


def test_repeats_are_maximal_and_identified_by_content(spark):
    passage_a = random_text(50, 6)
    passage_b = random_text(90, 7)
    texts = [f"a b {passage_a} c", f"d {passage_a} e {passage_b}", f"{passage_b} f"]
    spans_by_repeat = defaultdict(set)
    for doc_id, start, end, repeat_id in find_repeats(
        documents(spark, texts)
    ).collect():
        spans_by_repeat[repeat_id].add((doc_id, start, end))
    assert sorted(map(sorted, spans_by_repeat.values())) == [
        [(0, 2, 52), (1, 1, 51)],
        [(1, 52, 142), (2, 0, 90)],
    ]


def test_preserves_whitespace_and_treats_duplicate_rows_as_repeats(spark):
    rows = [
        (1, " a\tb x y z\nc  d"),
        (1, "x y z"),
        (2, "k l m"),
        (2, "k l m"),
        (None, "x y z n"),
    ]
    ids, texts = zip(*rows, (3, None))
    assert_rows_equal(
        remove_repeats(documents(spark, texts, ids), 3).select(
            "doc_id", "text", "n_removed"
        ),
        [
            (1, " a\tb c  d", 3),
            (1, "", 3),
            (2, "", 3),
            (2, "", 3),
            (None, "n", 3),
            (3, None, 0),
        ],
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(LEAVES, st.integers(1, 2)))
def test_deepest_node_depth_equals_longest_common_prefix(counts):
    leaves = sorted(counts)
    nodes = deepest_nodes(leaves, [*map(counts.get, leaves)], 0, 0)
    depths = {i: depth for i, depth, _ in nodes}
    for i, leaf in enumerate(leaves):
        other_leaves = [other for other in leaves if other != leaf or counts[leaf] > 1]
        assert depths[i] == max(
            (common_words(leaf, other) for other in other_leaves), default=0
        )
