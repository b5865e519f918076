import random
import re
from collections import Counter

import pytest

from firstlight.llm import jobs
from firstlight.llm.quality import host_verdicts, judge_documents, quality_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_text,
    read_sample_texts,
    make_documents_table,
    split_words,
    write_tables,
)


def plain_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    num_duplicate_lines = len(lines) - len(set(lines))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
    )
    return *counts, failed, not failed


def test_signals_match_reference(spark, sample_dir, tmp_path):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n \n \nx\nx \nx\r\n<|>\n",
        "a b c " * 50_000,
    ]
    texts += [
        f"{random_text(5, 1)} {random_text(filler, 2)} {random_text(5, 1)}"
        for filler in (39, 40)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "#\n"], k=60)) for _ in range(100)]
    texts += read_sample_texts(sample_dir)
    rows = collect_sorted(
        jobs.quality_verdicts(
            spark, write_tables(tmp_path, documents=make_documents_table(texts))
        )
    )
    assert [tuple(row.values())[1:] for row in rows] == list(map(plain_signals, texts))


def make_corpus(spark, host_counts):
    """Build documents from per-host (failing, total) counts. Failing ones have excess symbols."""
    rows = [
        (random_text(20, i) + " ###" * (i < num_failing), host)
        for host, (num_failing, total) in host_counts.items()
        for i in range(total)
    ]
    texts, sources = zip(*rows)
    return documents(spark, texts, sources=sources)


def test_blocks_low_quality_host_only_with_enough_documents(spark, no_broadcasts):
    host_counts = {f"site{i}": (i % 4, 40) for i in range(30)}
    host_counts |= {"farm": (90, 100), "tiny": (2, 2), None: (50, 50)}
    rows = judge_documents(make_corpus(spark, host_counts)).collect()
    assert Counter(row.host for row in rows if not row.kept) == {"farm": 100}
    assert len(rows) == sum(total for _, total in host_counts.values())


def test_fitted_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(9)
    host_counts = {
        str(n): (rng.binomialvariate(30, rng.betavariate(4, 16)), 30)
        for n in range(400)
    }
    verdicts_df = host_verdicts(
        quality_signals(make_corpus(spark, host_counts))
    ).filter("rule = 'symbols'")
    for row in verdicts_df.collect():
        assert (row.prior_rate, row.prior_documents) == pytest.approx(
            (0.2, 20), rel=0.25
        )
        low, high = sorted((row.prior_rate, row.failures / row.documents))
        assert low <= row.rate <= high
