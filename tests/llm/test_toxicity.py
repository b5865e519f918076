"""The insults in these tests are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstlight.llm import jobs
from firstlight.llm.lexicon_automaton import LexiconAutomaton, Term
from firstlight.llm.toxicity import score_toxicity, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_text,
    write_tables,
)
from tests.support import make_df

INSULTS = ["idiot", "worthless", "buffoon", "nitwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


_WORDS = st.text("abcé", min_size=1, max_size=6)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.builds(Term, _WORDS, st.integers(0, 2)), max_size=6), st.lists(_WORDS)
)
def test_automaton_finds_nearest_term_within_max_edits(terms, words):
    matches = LexiconAutomaton(terms).scan([" ".join(words).upper()])
    for word, *match in zip(words, matches.edits, matches.terms, strict=True):
        distances = [
            (reference_edit_distance(word, term.text), index)
            for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, index)
            for edits, index in distances
            if edits <= terms[index].max_edits
        ]
        assert tuple(match) == min(candidates, default=(0, -1))


def test_automaton_matches_prefixes_and_obfuscated_terms():
    automaton = LexiconAutomaton([Term("idiot", 1), Term("fool*")])
    matches = automaton.scan(
        ["1d10t id!ot id*ot idiot!!! $idiot$ fools fool foo tomfool"]
    )
    assert matches.terms.tolist() == [0, 0, 0, 0, 0, 1, 1, -1, -1]
    assert matches.edits.tolist()[:5] == [0, 0, 1, 0, 0]


def test_transposition_counts_as_one_edit():
    automaton = LexiconAutomaton([Term("idiot", 1), Term("dolt")], swaps=True)
    matches = automaton.scan(["idiot idoit diiot idito diito dlot"])
    assert matches.terms.tolist() == [0, 0, 0, 0, -1, -1]
    assert matches.edits.tolist()[:4] == [0, 1, 1, 1]


def test_very_long_word_matches_by_prefix():
    matches = LexiconAutomaton([Term("fool*")]).scan([f"fool{'o' * 5_000_000} foo"])
    assert matches.terms.tolist() == [0, -1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    texts = [random_text(40, seed) for seed in range(400)]
    for doc_id in range(60):
        texts[doc_id] += " " + ", ".join(rng.choices(INSULTS, k=rng.randint(2, 4)))
    labels = [(n, int(n < 60)) for n in range(400)] + [(None, 1), (399, None), (0, 0)]
    return train(documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels))


def test_lexicon_is_learned_from_labels(model):
    assert sorted(term.text for term in model.terms) == sorted(INSULTS)


def test_flags_misspelled_abuse_but_not_quotations(spark, model):
    expected = {
        "what a worthless idiot": True,
        "what a worthles idi0t": True,
        "such a bufoon and nittwit": True,
        "you nitwit": True,
        "you nitiwt": True,
        f"{random_text(100_000, 1)} {'you worthless idiot ' * 50}": True,
        "The sign read “worthless idiot” in red": False,
        'He said "you worthless idiot" and left': False,
        '"Go" is fine, worthless idiot, and so is "stop"': True,
        "The word idiot comes from Greek": False,
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
    }
    rows = collect_sorted(score_toxicity(documents(spark, expected), model))
    assert [row["score"] >= jobs.TOXICITY_THRESHOLD for row in rows] == list(
        expected.values()
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    spans = [
        (term["term"], term["start"], term["end"], term["edits"])
        for term in rows[1]["terms"]
    ]
    assert spans == [("worthless", 7, 15, 1), ("idiot", 16, 21, 0)]


def test_training_without_labels_uses_only_known_terms(spark):
    docs_df = documents(spark, ["you utter nitwit", "a worthless idiot"])
    model = train(docs_df, make_df(spark, LABELS_SCHEMA, []), known_terms=["Nitwit"])
    assert [
        row["score"] >= 0.3 for row in collect_sorted(score_toxicity(docs_df, model))
    ] == [True, False]


def test_holdout_f1_meets_threshold_without_label_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = collect_sorted(jobs.toxicity_scores(spark, sample_dir))
    holdout_preds = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    assert set(holdout_preds) == {
        n for n in range(len(rows)) if zlib.crc32(b"%d" % n) % 4 == 2
    }
    pairs = [
        (true_labels[doc_id], holdout_preds[doc_id])
        for doc_id in true_labels.keys() & holdout_preds.keys()
    ]
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= 0.8

    flipped_labels = [
        toxic ^ (doc_id in holdout_preds) for doc_id, toxic in true_labels.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
        labels=pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
    )
    assert collect_sorted(jobs.toxicity_scores(spark, data_dir)) == rows
