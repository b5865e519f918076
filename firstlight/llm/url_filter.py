"""Allow and block lists for URLs, matched in a trie of reversed host labels and path segments."""

import math
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    translate,
    xxhash64,
)

from firstlight.operators.skew import unique_column_name
from firstlight.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Field order defines precedence among matching rules; "block" sorts after "allow" and wins ties.
_MATCH_SCHEMA = "struct<labels int, path_length int, verdict string, rule string>"
# Python memory overhead per trie node, excluding the label text.
_TRIE_NODE_BYTES = 250


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains (any host if it
    has none) when its path is a prefix of the URL's. The longest host wins, then the longest path,
    then block. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a
    verdict other than allow or block are ignored. Pages are not deduplicated.

    If the estimated trie size exceeds ``trie_bytes``, the rules are sharded into several tries,
    which are broadcast and applied sequentially.
    """
    host, path = (
        coalesce(col(name).cast("string"), lit("")) for name in ("host", "path")
    )
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", _ascii_lower(host).alias("host"), path.alias("path")
    )
    n_shards = max(1, math.ceil(_estimate_trie_bytes(rules) / trie_bytes))

    url = coalesce(col("url").cast("string"), lit(""))
    best_col = unique_column_name(pages, "best")
    result = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
            best_col: lit(None).cast(_MATCH_SCHEMA),
        }
    )
    for shard in range(n_shards):
        if shard:
            result = materialize(result)
        match = _longest_match(
            rules.filter(pmod(xxhash64("host", "path"), n_shards) == shard)
        )
        result = result.withColumn(best_col, greatest(best_col, match))
    verdict = coalesce(col(best_col)["verdict"], lit(default))
    return result.withColumns({"rule": col(best_col)["rule"], "verdict": verdict}).drop(
        best_col
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _estimate_trie_bytes(rules: DataFrame) -> int:
    rule = concat("host", "path")
    n_nodes = regexp_count(rule, lit("[./]")) + 3
    return (
        rules.agg(F.sum(n_nodes * _TRIE_NODE_BYTES + 2 * octet_length(rule))).first()[0]
        or 0
    )


def _longest_match(rules: DataFrame) -> Column:
    trie = RuleTrie.of(rules.distinct().collect())
    broadcast_trie = rules.sparkSession.sparkContext.broadcast(
        (trie.steps, trie.endings)
    )

    @arrow_udf(_MATCH_SCHEMA)
    def match_urls(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find_match = RuleTrie(*broadcast_trie.value).longest_match
        int_fields = dict.fromkeys(["labels", "path_length"], pa.int32())
        match_type = pa.struct(
            {**int_fields, "verdict": pa.string(), "rule": pa.string()}
        )
        for hosts, paths in batches:
            yield pa.array(
                list(map(find_match, hosts.to_pylist(), paths.to_pylist())), match_type
            )

    return match_urls("host", "path")


class RuleTrie:
    """Trie of URL rules with integer node ids; ``steps`` maps (node, label) to the child node.

    A rule's key is its reversed host labels, a ``/`` and its complete path segments. At that node,
    ``endings`` stores it under the rest of its path, which is prefix-matched to the URL's segment.
    """

    def __init__(
        self, steps: dict[tuple[int, str], int], endings: dict[int, dict[int, dict]]
    ):
        self.steps, self.endings = steps, endings

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "RuleTrie":
        steps, endings = {}, {}
        for verdict, host, path in rules:
            labels = host.split(".")[::-1] if host else []
            *segments, prefix = path.split("/")
            node = 0
            for label in (*labels, "/", *segments):
                node = steps.setdefault((node, label), len(steps) + 1)
            rules_by_prefix = endings.setdefault(node, {}).setdefault(len(prefix), {})
            match = len(labels), len(path), verdict, host + path
            rules_by_prefix[prefix] = max(match, rules_by_prefix.get(prefix, match))
        return cls(steps, endings)

    def longest_match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        segments = path.split("/")
        matches = [
            rules_by_prefix[segment[:length]]
            for domain in self._walk(0, reversed(host.split(".")))
            for node, segment in zip(
                self._walk(self.steps.get((domain, "/")), segments), segments
            )
            for length, rules_by_prefix in self.endings.get(node, {}).items()
            if segment[:length] in rules_by_prefix
        ]
        return max(matches, default=None)

    def _walk(self, node: int | None, labels: Iterable[str]) -> Iterator[int]:
        """Yield ``node`` and each descendant reached by following ``labels``."""
        labels = iter(labels)
        while node is not None:
            yield node
            node = self.steps.get((node, next(labels, None)))
