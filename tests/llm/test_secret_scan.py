"""Tests for secret scanning and redaction. All credentials are synthetic."""

import random
import re

import pytest

from firstlight.llm import jobs
from firstlight.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_sample_texts,
    sha256,
    make_documents_table,
    write_tables,
)

AWS_ACCESS_KEY = "AKIA" + "TEST0" * 4
OPAQUE_SECRET = "madeUp/Value0ForThisTest1Only"
HEX_STRING = "0123456789abcdef" * 2
HEURISTIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            HEURISTIC_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_heuristic_rules_match_reference_regex_search(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        *'=" \n😀',
        ": ",
        "abc",
        "AKIA",
        AWS_ACCESS_KEY,
        HEX_STRING,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        HEX_STRING[:23],
        HEX_STRING[:24],
        AWS_ACCESS_KEY[:19],
        AWS_ACCESS_KEY[:20],
    ]
    texts += [
        "".join(rng.choices(fragments, k=40)) for _ in range(200)
    ] + read_sample_texts(sample_dir)
    rows = collect_sorted(
        jobs.secret_spans(
            spark, write_tables(tmp_path, documents=make_documents_table(texts))
        )
    )
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        assert row["base_sha256"] == sha256(",".join(spans))
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith((*HEURISTIC_RULES,))
        ] == spans
        for kind in HEURISTIC_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("token=abcde", "", ""),
        ("token=abcdef", "assign:0:12", "assign:0:12"),
        (
            f'😀 Token = "{HEX_STRING}"',
            "assign:2:43,hex:11:43",
            "assign:2:43,hex:11:43",
        ),
        (
            f"{AWS_ACCESS_KEY} apikey:abcdef",
            "access:0:24,assign:25:38",
            "access:0:24,assign:25:38",
        ),
        ("user=bob secret=abcdef", "assign:9:22", "account:5:8,assign:9:22"),
        (
            "user=bob pwd=token=abcdef",
            "assign:13:25",
            "account:5:8,assign:13:25,passphrase:13:25",
        ),
    ]
    data_dir = write_tables(
        tmp_path, documents=make_documents_table([text for text, *_ in cases])
    )
    rows = collect_sorted(jobs.secret_spans(spark, data_dir))
    expected = [(sha256(base_spans), spans) for _, base_spans, spans in cases]
    assert [(row["base_sha256"], row["spans"]) for row in rows] == expected


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        f"see {OPAQUE_SECRET} here": [],
        "user: alice\nhost: db.example.com": [],
        f"pwd=hunter2 {OPAQUE_SECRET}": [],
        f"https://example.com/watch?v={OPAQUE_SECRET}": [],
        f"{AWS_ACCESS_KEY}\n{OPAQUE_SECRET}": ["access", "opaque"],
        "host=db.example.com;user=alice;pwd=hunter2": ["host", "account", "passphrase"],
        "https://api.example.com token = abcdef1": ["url", "assign"],
        "postgres://alice:hunter2@example.com:5432/x": [
            "url_user",
            "url_password",
            "url_address",
        ],
        "redis://:hunter2@cache.example.com": ["url_password", "url_address"],
        "ssh://alice@example.com:22 http://example.com:80?to=a@example.com 10:30@home": [],
        f"{AWS_ACCESS_KEY}\n\n{OPAQUE_SECRET}": ["access"],
        "user = alice\n[other]\npwd = hunter2": [],
        f"{AWS_ACCESS_KEY}{' ' * 200}{OPAQUE_SECRET}": ["access", "opaque"],
        f"{AWS_ACCESS_KEY}{' ' * 201}{OPAQUE_SECRET}": ["access"],
        f"{OPAQUE_SECRET}{' ' * 200}{AWS_ACCESS_KEY}": ["opaque", "access"],
        f"{OPAQUE_SECRET}{' ' * 201}{AWS_ACCESS_KEY}": ["access"],
    }
    rows = collect_sorted(scan_secrets(documents(spark, expected)))
    assert {
        row["text"]: [span["kind"] for span in row["secrets"]] for row in rows
    } == expected


@pytest.mark.parametrize("large", [False, True])
def test_redacts_only_secret_values_with_duplicate_and_null_ids(spark, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    cases = [
        (1, f'😀 token = "{HEX_STRING}"\ufeff end', '😀 token = "*"\ufeff end'),
        (1, f'😀 token = "{HEX_STRING}"\ufeff end', '😀 token = "*"\ufeff end'),
        (1, f"{AWS_ACCESS_KEY}\ufeff{OPAQUE_SECRET}", "*\ufeff*"),
        (None, f"{HEX_STRING}{AWS_ACCESS_KEY} x", "* x"),
        (2, "use 'amqp://bob:hun:ter2@example.com' now", "use 'amqp://*:*@*' now"),
        *((None, text, text) for text in EDGE_CASE_TEXTS),
    ]
    ids, texts, expected = zip(*cases)
    redacted = (
        redact_secrets(documents(spark, texts, ids), mask="*")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sorted(redacted, key=str) == sorted(expected, key=str)


def test_redacts_long_text_with_many_matches(spark):
    [row] = collect_sorted(
        redact_secrets(documents(spark, ["user=bob pwd=hunter2 " * 20_000]), mask="*")
    )
    assert row["text"] == "user=* pwd=* " * 20_000
