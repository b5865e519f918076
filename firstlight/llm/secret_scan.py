"""Detect credentials in text, including multi-part credentials.

*Strong* matches are identified by their format alone. Others are *weak*: a username, host or
random-looking token is harmless by itself, but together they can grant access. A weak match is
reported only if a complementary match is nearby in the same *scope*, a block of text delimited by
blank lines, ``[section]`` headings or ``---`` rules. Only built-in Spark functions are used.
"""

import codecs
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from firstlight.llm.columns import (
    annotate_documents,
    doc_key,
    doc_text,
    let,
    extract_matches,
)
from firstlight.workspace import materialize, scratch_space

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class SecretPattern(NamedTuple):
    """A detection rule. The value is the capture group that ends the pattern, or the whole match."""

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SETTING_PATTERN = rf"""{_ASSIGNMENT_PATTERN}([^\s"',;]+)"""
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# Components of a connection string, as in scheme://user:password@address.
_USER, _PASSWORD, _ADDRESS = r"[^\s/?#@:]{0,256}", r"[^\s/?#@]", r"""[^\s"'<>]+"""

STRONG_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_value=6,
    ),
    SecretPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user_?name|user|login|(?:client|account|app|key)_?s?id){_SETTING_PATTERN}",
        value_group=1,
    ),
    SecretPattern(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|(?:secret|access|private)_?key){_SETTING_PATTERN}",
        value_group=1,
        min_value=4,
    ),
    SecretPattern(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*?[a-z])(?={_TOKEN_CHAR}*?[A-Z])"
        rf"(?={_TOKEN_CHAR}*?[0-9]){_TOKEN_CHAR}+={{0,2}}",
    ),
    SecretPattern(
        "url",
        ENDPOINT,
        rf"(?i)(?<![a-z])[a-z]{{2,12}}://(?!{_USER}:{_PASSWORD}++@){_ADDRESS}",
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host|hostname|server|endpoint){_SETTING_PATTERN}",
        1,
    ),
    SecretPattern("url_user", IDENTIFIER, rf"://({_USER})(?=:{_PASSWORD}++@)", 1),
    SecretPattern("url_password", SECRET, rf":(?<=://{_USER}:)({_PASSWORD}++)(?=@)", 1),
    SecretPattern(
        "url_address",
        ENDPOINT,
        rf"@(?<=://{_USER}:{_PASSWORD}{{1,256}}@)({_ADDRESS})",
        1,
    ),
)
_SCOPE_END = SecretPattern(
    "scope", BOUNDARY, r"\n(?:[ \t\r]*+|\[[^\]\n]{1,80}\]\r?|-{3,}+\r?)(?=\n)"
)
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_END)

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, match_start long>>"


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add a ``secrets`` column listing each text's credentials, ordered by start and then kind.

    Each entry has a ``kind``, the zero-based ``start`` and ``end`` code point offsets of its value,
    and a ``match_start`` that includes any ``name =`` prefix. Matches of each kind are leftmost and
    non-overlapping. All ``STRONG_PATTERNS`` matches are reported. For ``WEAK_PATTERNS``, a secret
    requires an identifier or endpoint within ``reach`` code points in the same scope, and vice
    versa. Overlapping matches, such as a URL and a random ID in its path, do not corroborate each
    other. A connection string with a password yields three matches: user, password and address.

    Null and empty texts get an empty list. Each row's result depends only on its own text, even if
    the row is a duplicate or its ``doc_id`` is null or not unique.
    """
    is_candidate = _may_contain_credentials(doc_text())
    with scratch_space(docs.sparkSession) as persist:
        matches = materialize(_find_matches(docs.filter(is_candidate)))
        is_strong = col("part") < len(STRONG_PATTERNS)
        findings = matches.filter(is_strong).unionByName(
            _filter_linked_matches(matches.filter(~is_strong), matches, reach)
        )
        annotated = annotate_documents(
            docs, _collect_by_document(findings), "secrets", persist, is_candidate
        )
    return annotated.withColumn(
        "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", reach: int = 200
) -> DataFrame:
    """Run ``scan_secrets`` and replace each detected value in ``text`` with ``mask``.

    Overlapping or adjacent values share one mask. Null texts and texts without findings are
    unchanged.
    """
    secrets = col("secrets")
    masked = when(size(secrets) > 0, _mask_spans(doc_text(), secrets, mask)).otherwise(
        col("text")
    )
    return scan_secrets(docs, reach).withColumn("text", masked)


def _may_contain_credentials(text: Column) -> Column:
    """Cheaply filter out most prose: a finding requires a strong match or a ``SECRET`` match."""
    required_rules = (
        rule for rule in _ALL_PATTERNS if rule in STRONG_PATTERNS or rule.role == SECRET
    )
    prefilter = (
        text.contains(":")
        | text.contains("=")
        | text.rlike(f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{20}}")
    )
    return prefilter & reduce(
        operator.or_, (text.rlike(rule.pattern) for rule in required_rules)
    )


def _steps(text: Column, rule_index: int, rule: SecretPattern) -> Column:
    """Return the lengths of each match of ``rule``, its value and the gap since the previous one."""
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        extract_matches(text, rule.pattern).alias("match"),
        extract_matches(text, rule.pattern, rule.value_group).alias("value"),
    )
    lengths = transform(
        segments,
        lambda segment, index: struct(
            lit(rule_index).alias("part"),
            index.alias("place"),
            *(
                F.length(segment[name]).alias(name)
                for name in ("gap", "match", "value")
            ),
        ),
    )
    return when(text.rlike(rule.pattern), lengths).otherwise(array())


def _pattern_attribute(field: str, rule_index: Column) -> Column:
    return lit([getattr(rule, field) for rule in _ALL_PATTERNS])[rule_index]


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match with its position and scope. Shuffles only lengths, never text."""
    lengths = concat(
        *(_steps(doc_text(), index, rule) for index, rule in enumerate(_ALL_PATTERNS))
    )
    rule_window = Window.partitionBy("doc", "part").orderBy("place")
    doc_window = Window.partitionBy("doc").orderBy("start", "part")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_boundary = col("role") == BOUNDARY
    return (
        docs.select(doc_key().alias("doc"), inline(lengths))
        .filter(col("match").isNotNull())
        .distinct()
        .repartition("doc")
        .withColumn("end", F.sum(col("gap") + col("match")).over(rule_window))
        .filter(col("value") >= _pattern_attribute("min_value", col("part")))
        .select(
            "doc",
            "part",
            _pattern_attribute("role", col("part")).alias("role"),
            (col("end") - col("match")).alias("start"),
            "end",
            (col("end") - col("value")).alias("value_start"),
        )
        .withColumn("overlaps", col("start") < F.max("end").over(preceding_window))
        .withColumns(
            {
                "scope": count_if(is_boundary).over(doc_window),
                "clump": count_if(~col("overlaps")).over(doc_window),
            }
        )
        .filter(~is_boundary)
        .drop("overlaps")
    )


def _filter_linked_matches(
    weak_matches: DataFrame, matches: DataFrame, reach: int
) -> DataFrame:
    """Keep weak matches with a complementary match within ``reach``, using a binned range join.

    Matches on the same side (secret or non-secret) that start in the same bin are first merged into
    one interval, so each match joins to only a few intervals however dense its scope is.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach)))

    is_secret = col("role") == SECRET
    intervals = (
        matches.groupBy(
            "doc", "scope", (~is_secret).alias("side"), floor(col("start") / reach)
        )
        .agg(
            (F.min("start") - reach).alias("low"),
            (F.max("end") + reach).alias("high"),
            F.min("clump").alias("first_clump"),
            F.max("clump").alias("last_clump"),
        )
        .withColumn("bin", explode_bins(col("low"), col("high")))
    )
    return (
        weak_matches.withColumn("side", is_secret)
        .withColumn("bin", explode_bins(col("start"), col("end")))
        .join(intervals, ["doc", "scope", "side", "bin"])
        .filter((col("start") <= col("high")) & (col("end") >= col("low")))
        .filter(
            (col("clump") != col("first_clump")) | (col("clump") != col("last_clump"))
        )
        .select(*weak_matches.columns)
        .distinct()
    )


def _collect_by_document(matches: DataFrame) -> DataFrame:
    sorted_matches = sort_array(
        collect_list(struct("value_start", "part", "end", "start"))
    )
    spans = transform(
        sorted_matches,
        lambda span: struct(
            _pattern_attribute("kind", span["part"]).alias("kind"),
            span["value_start"].alias("start"),
            span["end"].alias("end"),
            span["start"].alias("match_start"),
        ),
    )
    return matches.groupBy("doc").agg(spans.alias("note"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # With starts and ends sorted independently, unmasked text runs from an end to the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), lit(0).cast("long")).alias("start"),
        concat(sort_array(spans["start"]), array(F.length(text))).alias("end"),
    )
    unmasked_spans = F.filter(
        gaps,
        lambda gap, index: (gap["start"] < gap["end"]) | index.isin(0, size(spans)),
    )

    # UTF-32 uses four bytes per code point, so slicing does not scan the text from the start.
    def slice_utf32(encoded: Column, gap: Column) -> Column:
        start = 4 * gap["start"] + 1
        length = 4 * (gap["end"] - gap["start"])
        gap_bytes = substring(encoded, start.cast("int"), length.cast("int"))
        return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: array_join(
            transform(unmasked_spans, lambda gap: slice_utf32(encoded, gap)), mask
        ),
    )
