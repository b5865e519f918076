"""Toxicity scoring with a lexicon learned from labeled texts.

Training finds candidate words and stems that distinguish toxic texts, selects those needed to
cover them, estimates the reliability of each term's misspellings, and fits a logistic regression
on the strength of the matches in a text. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    log,
    lower,
    sequence,
    xxhash64,
)

from firstlight.llm.batches import lengths_to_offsets, text_slices
from firstlight.llm.columns import decodable_text, extract_matches
from firstlight.llm.lexicon_automaton import Term
from firstlight.llm.term_contexts import TermFinder
from firstlight.operators.skew import unique_column_name
from firstlight.workspace import materialize, scratch_space

_MAX_EDITS = 2
# Minimum term lengths for fuzzy matching with one and two edits.
_EDIT_LENGTH_THRESHOLDS = 5, 9
_TERM_LETTERS, _STEM_LETTERS = (3, 40), (3, 10)
_CANDIDATES_PER_TERM = 5
# Log-likelihood ratio that almost no word in a vocabulary reaches by chance.
_STRONG_EVIDENCE = 18.0
# Minimum marginal gain to select a term, as a fraction of one toxic text.
_MIN_GAIN = 0.2
# Weight multiplier per edit for fuzzy matches; the labels can lower it further.
_DISCOUNT_PER_EDIT = 0.9
_RIDGE = 0.05


class ToxicityModel(NamedTuple):
    """Fitted model. ``weights`` has one row per term and one column per edit distance."""

    terms: list[Term]
    weights: np.ndarray
    coefficients: np.ndarray


class _TermStats(NamedTuple):
    """Term match statistics for the examples: one entry per ``example``, ``term`` and ``edits``."""

    toxic: np.ndarray
    n_words: np.ndarray
    example: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    force: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``toxic``).

    Documents are sampled by a hash of the id. Null labels and ids are dropped, identical texts are
    deduplicated, and conflicting labels resolve to toxic. The lexicon contains ``known_terms`` and
    at most ``max_terms`` learned terms. With no labels, all scores are low.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_space(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", decodable_text().alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        candidates = _find_candidate_terms(examples, _CANDIDATES_PER_TERM * max_terms)
        exact_stats = _collect_term_stats(examples, [*map(Term, candidates)])
        selected = [
            *map(str.lower, known_terms),
            *_select_terms(candidates, exact_stats)[:max_terms],
        ]
        terms = [Term(text, _edits_allowed(text)) for text in dict.fromkeys(selected)]
        stats = _collect_term_stats(examples, terms)
    weights = _term_weights(stats, len(terms))
    strength = weights[stats.term, stats.edits] * stats.force
    features = _build_features(stats.example, strength, stats.n_words)
    return ToxicityModel(terms, weights, _fit_logistic(features, stats.toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the contributing ``terms`` matched in the full ``text``.

    Each match has its ``term``, ``start`` and ``end`` in code points, ``edits`` and ``force`` (the
    term's weight adjusted for context). The score depends only on the text, so duplicate rows get
    the same score. Null and empty texts score like any other text with no matches.
    """
    terms_schema = (
        "array<struct<term string, start long, end long, edits int, force double>>"
    )

    @arrow_udf(f"score double, terms {terms_schema}")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(model.terms)
        term_texts = pa.array([term.text for term in model.terms], pa.string())
        for texts in batches:
            for row_slice in text_slices(texts):
                hits, n_words = finder.find(texts[row_slice].to_pylist())
                strength = model.weights[hits.term, hits.edits] * hits.force
                scores = _sigmoid(
                    _build_features(hits.text, strength, n_words) @ model.coefficients
                )
                matches = pa.StructArray.from_arrays(
                    [
                        term_texts.take(hits.term),
                        hits.start,
                        hits.end,
                        hits.edits,
                        strength,
                    ],
                    ["term", "start", "end", "edits", "force"],
                )
                terms = _group_into_lists(
                    matches.filter(strength > 0), hits.text[strength > 0], len(n_words)
                )
                yield pa.StructArray.from_arrays([scores, terms], ["score", "terms"])

    result_col = unique_column_name(docs, "toxicity")
    return (
        docs.withColumn(result_col, score_batches(decodable_text()))
        .withColumns({name: col(result_col)[name] for name in ("score", "terms")})
        .drop(result_col)
    )


def _group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _edits_allowed(term: str) -> int:
    return (
        0
        if term.endswith("*")
        else sum(len(term) >= min_len for min_len in _EDIT_LENGTH_THRESHOLDS)
    )


def _find_candidate_terms(examples: DataFrame, max_candidates: int) -> dict[str, float]:
    """Return words and stems found mostly in toxic texts, with their log-likelihood ratios."""
    word = col("word")
    toxic_freq = col("toxic")
    doc_freq = col("uses")
    distinct_words = array_distinct(extract_matches(lower("text"), r"[\p{L}\p{N}]+"))
    vocabulary = materialize(
        examples.select("toxic", explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    base_rate = (
        vocabulary.agg((F.sum(toxic_freq) + 1) / (F.sum(doc_freq) + 2)).first()[0]
        or 0.5
    )
    vocabulary = vocabulary.filter(
        word.rlike(r"^\p{{L}}{{{},{}}}$".format(*_TERM_LETTERS))
    )

    min_len, max_len = map(lit, _STEM_LETTERS)
    prefix_lengths = sequence(min_len, least(length(word), max_len))
    stems = (
        vocabulary.withColumn("cut", explode(prefix_lengths))
        .groupBy(concat(left(word, col("cut")), lit("*")).alias("word"))
        .agg(
            F.sum(toxic_freq).alias("toxic"),
            F.sum(doc_freq).alias("uses"),
            count_if(toxic_freq > 0).alias("forms"),
        )
        .filter(col("forms") >= 3)
        .drop("forms")
    )
    top_terms = (
        vocabulary.unionByName(stems)
        .filter((toxic_freq >= 2) & (toxic_freq > doc_freq * (1 + base_rate) / 2))
        .select(
            word,
            _log_likelihood_ratio(toxic_freq, doc_freq, base_rate).alias("evidence"),
        )
        .orderBy(desc("evidence"), desc(length(word)), word)
        .limit(max_candidates)
    )
    # The first matching term wins, so sort high-confidence words first or stems could shadow them.
    return dict(
        sorted(
            top_terms.collect(),
            key=lambda candidate: not _is_high_confidence(*candidate),
        )
    )


def _is_high_confidence(term: str, evidence: float) -> bool:
    return evidence >= _STRONG_EVIDENCE and not term.endswith("*")


def _log_likelihood_ratio(
    successes: Column, trials: Column, base_rate: float
) -> Column:
    def outcome_llr(count: Column, expected_rate: float) -> Column:
        return coalesce(count * log(count / trials / expected_rate), lit(0.0))

    return outcome_llr(successes, base_rate) + outcome_llr(
        trials - successes, 1 - base_rate
    )


def _collect_term_stats(examples: DataFrame, terms: list[Term]) -> _TermStats:
    stride = len(terms) * (_MAX_EDITS + 1) + 1

    @arrow_udf("n_words long, found array<struct<kind long, force double>>")
    def aggregate_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(terms)
        for texts in batches:
            for row_slice in text_slices(texts):
                hits, n_words = finder.find(texts[row_slice].to_pylist())
                hit_keys = (
                    hits.text * stride + hits.term * (_MAX_EDITS + 1) + hits.edits
                )
                keys, inverse_indices = np.unique(hit_keys, return_inverse=True)
                fields = [
                    keys % stride,
                    np.bincount(inverse_indices, hits.force).astype(float),
                ]
                matches = pa.StructArray.from_arrays(fields, ["kind", "force"])
                yield pa.StructArray.from_arrays(
                    [n_words, _group_into_lists(matches, keys // stride, len(n_words))],
                    ["n_words", "found"],
                )

    stats_df = examples.withColumns(
        {"order": xxhash64("text"), "tally": aggregate_matches("text")}
    )
    table = stats_df.select("order", "toxic", "tally.*").toArrow().sort_by("order")
    matches = table["found"].combine_chunks()
    variant_ids, strength = (field.to_numpy() for field in matches.flatten().flatten())
    return _TermStats(
        table["toxic"].to_numpy(),
        table["n_words"].to_numpy(),
        matches.value_parent_indices().to_numpy(),
        *np.divmod(variant_ids, _MAX_EDITS + 1),
        strength,
    )


def _select_terms(candidates: dict[str, float], stats: _TermStats) -> list[str]:
    """Greedily select terms that cover toxic texts not yet well covered by earlier terms.

    This excludes words that only co-occur with abuse, such as those in a toxic text with many
    near-duplicates. High-confidence words are selected first because stems also match benign words.
    """
    term_texts = list(candidates)
    evidence = np.array(list(candidates.values()))
    is_confident = np.array([*map(_is_high_confidence, term_texts, evidence)], bool)
    residual = np.where(stats.toxic, 1.0, 0.0)
    precision = _precision(stats, len(term_texts))[:, 0]
    coverage = 1 - 0.6**stats.force
    selected = []
    for eligible in (is_confident, ~is_confident):
        while eligible.any():
            gain = np.bincount(
                stats.term, residual[stats.example] * coverage, len(term_texts)
            )
            gain = (
                gain
                * eligible
                * precision**2
                * np.minimum(evidence / _STRONG_EVIDENCE, 1) ** 2
            )
            best = gain.argmax()
            if gain[best] < _MIN_GAIN:
                break
            selected.append(term_texts[best])
            eligible[best] = False
            residual[stats.example[stats.term == best]] *= (
                1 - coverage[stats.term == best]
            )
    return selected


def _precision(stats: _TermStats, n_terms: int) -> np.ndarray:
    """Return the smoothed precision per term and edit distance; 1 if there are no matches."""
    total, toxic = np.zeros((2, n_terms, _MAX_EDITS + 1))
    damped_strength = np.sqrt(stats.force)
    np.add.at(total, (stats.term, stats.edits), damped_strength)
    np.add.at(
        toxic, (stats.term, stats.edits), damped_strength * stats.toxic[stats.example]
    )
    return (toxic + 2) / (total + 2)


def _term_weights(stats: _TermStats, n_terms: int) -> np.ndarray:
    """Weight terms by precision. Fuzzy matches that are mostly false positives get zero weight."""
    weights = _precision(stats, n_terms)
    edit_discount = np.maximum(2 * weights[:, 1:] - 1, 0) * _DISCOUNT_PER_EDIT
    weights[:, 1:] = weights[:, :1] * np.cumprod(edit_discount, axis=1)
    return weights


def _build_features(
    text_ids: np.ndarray, strength: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return each text's intercept and log-scaled match strength, in total and per 100 words."""
    total = np.bincount(text_ids, strength, len(n_words))
    density = 100 * total / np.maximum(n_words, 100)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(density)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit with damped Newton steps and a weak prior that texts without matches are non-toxic."""
    prior = np.array([-4.0, 2.0, 2.0])
    coefficients = prior.copy()
    for _ in range(200):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - predicted) - _RIDGE * (coefficients - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(prior)), gradient)
        coefficients += step / max(1, np.abs(step).max())
    return coefficients
