"""Document quality rules and host-level blocking.

A host that fails a rule far more often than others is likely a low-quality source, even if some of
its documents pass. Raw failure rates are noisy for small hosts, so each is shrunk towards the
corpus mean using a beta prior fitted to all hosts. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from firstlight.llm.columns import WORD_PATTERN, doc_text, let, words
from firstlight.operators.per_row import with_columns_computed_once
from firstlight.operators.skew import join_lookup
from firstlight.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
_PRIOR_DOCUMENTS = 5.0, 1000.0


def _rule_failures() -> dict[str, Column]:
    """Return each rule's failure predicate. Only the first two reject a document directly."""
    n_words = col("n_words")
    return {
        "too_short": n_words < 10,
        "repetitive": 100 * col("n_repeat_words") > 20 * n_words,
        "symbols": 10 * col("n_symbols") > n_words,
        "repeated_lines": 100 * col("n_dup_lines") > 30 * col("n_lines"),
        "word_length": ~col("word_chars").between(2 * n_words, 12 * n_words),
    }


def judge_documents(
    docs: DataFrame, host: str | Column = "source", tolerance: float = 0.4
) -> DataFrame:
    """Return each row's ``quality_signals`` plus ``base_failed``, ``host_blocked`` and ``kept``.

    ``base_failed`` is true if a document has under 10 words, or over 20% are in repeated windows.
    A document is kept unless that flag is set or ``host_verdicts`` blocks its host for any rule.

    Null and empty texts have no words and fail. Documents with a null host are exempt from host
    blocking. Duplicate rows are all returned, and each counts towards its host's statistics.
    """
    signals = materialize(quality_signals(docs, host))
    verdicts = host_verdicts(signals, tolerance)
    blocked_hosts = verdicts.filter("blocked").select("host", "blocked").distinct()
    failures = _rule_failures()
    return (
        join_lookup(signals, blocked_hosts, ["host"], salt_by=["doc_id"], how="left")
        .select(
            *signals.columns,
            (failures["too_short"] | failures["repetitive"]).alias("base_failed"),
            col("blocked").isNotNull().alias("host_blocked"),
        )
        .withColumn("kept", ~col("base_failed") & ~col("host_blocked"))
    )


def quality_signals(docs: DataFrame, host: str | Column = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and counts over each full text, computed without a shuffle.

    ``word_chars`` counts the code points in the ``n_words`` words. ``n_lines`` counts lines that
    contain a word, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a five-word window that occurs more than once.
    """
    text = col("text")
    tokens = col("words")
    lines = col("lines")
    host = col(host) if isinstance(host, str) else host
    tokenized = with_columns_computed_once(
        docs.select(
            "doc_id", host.cast("string").alias("host"), doc_text().alias("text")
        ),
        words=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_word_windows(tokens), _count_repeated_window_words),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "host", *columns)


def _word_windows(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (WINDOW_WORDS - 1), lit(0))
    )
    return transform(
        start_tokens,
        lambda word, i: concat_ws(
            " ", word, *(tokens[i + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to find duplicates in O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    indexed = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    all_unique = size(array_distinct(windows)) == size(windows)
    return when(all_unique, 0).otherwise(
        let(let(sort_array(indexed), find_repeated_starts), count_covered)
    )


def host_verdicts(signals: DataFrame, tolerance: float = 0.4) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``rate`` and ``blocked`` per host and rule.

    The rate is the posterior mean under a prior of ``prior_documents`` documents failing at the
    corpus-wide ``prior_rate``. A host is blocked if, at its smoothed rate, it fails more than a
    ``tolerance`` fraction of the documents that an average host would pass.
    """
    rules = _rule_failures()
    host_stats = materialize(
        signals.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            *(count_if(failed).alias(rule) for rule, failed in rules.items()),
        )
        .unpivot(["host", "documents"], list(rules), "rule", "failures")
    )
    prior_mean = col("prior_rate")
    prior_weight = col("prior_documents")
    rate = (col("failures") + prior_weight * prior_mean) / (
        col("documents") + prior_weight
    )
    return (
        host_stats.join(broadcast(_fit_beta_priors(host_stats)), "rule")
        .withColumn("rate", rate)
        .withColumn("blocked", col("rate") > prior_mean + tolerance * (1 - prior_mean))
    )


def _fit_beta_priors(host_stats: DataFrame) -> DataFrame:
    """Fit one prior per rule by the beta-binomial method of moments (Kleinman, JASA 1973)."""
    n = col("documents").cast("double")
    k = col("failures").cast("double")
    total, dof = F.sum(n), F.count("*") - 1
    mean = F.sum(k) / total
    chi_squared = try_divide(F.sum(k * k / n) - total * mean * mean, mean * (1 - mean))
    correlation = try_divide(chi_squared - dof, total - F.sum(n * n) / total - dof)
    lower, upper = map(lit, _PRIOR_DOCUMENTS)
    weight = greatest(least(when(correlation > 0, 1 / correlation - 1), upper), lower)
    return host_stats.groupBy("rule").agg(
        mean.alias("prior_rate"), weight.alias("prior_documents")
    )
