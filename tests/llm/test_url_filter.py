import random

import pyarrow as pa
import pytest

from firstlight.llm import jobs
from firstlight.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import collect_sorted, write_tables
from tests.support import make_df


def test_url_verdicts_applies_default_rules(spark, tmp_path):
    expected = {
        "https://WWW.Example.com/en/1?x=/": (
            ("www.example.com", "/en/1", "www.example.com/en/", "allow")
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.NET:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"a://{'a.' * 50_000}net/es{'/' * 50_000}": (
            f"{'a.' * 50_000}net",
            f"/es{'/' * 50_000}",
            "net/es/",
            "block",
        ),
    }
    pages = pa.table({"page_id": range(len(expected)), "url": list(expected)})
    rows = collect_sorted(
        jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages)), "page_id"
    )
    assert [tuple(row.values())[1:] for row in rows] == list(expected.values())


@pytest.mark.parametrize("trie_bytes", [10**9, 40_000])
def test_trie_lookup_matches_brute_force(spark, trie_bytes):
    rng = random.Random(2)

    def random_host_and_path(max_segments):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, max_segments)))
        return host, "".join(
            rng.choices(["/a", "/b", "/ab", "/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(2)) for _ in range(80)
    ]
    urls = [("http://{}{}".format(*random_host_and_path(3)),) for _ in range(500)]
    invalid_rules = [(None, "a", "/"), ("maybe", "b", None)]
    rules_df = make_df(spark, RULE_SCHEMA, rules + invalid_rules)
    rows = filter_urls(
        make_df(spark, "url string", urls), rules_df, "none", trie_bytes
    ).collect()
    assert len(rows) == len(urls)
    for row in rows:
        matching_rules = [
            (len(host), len(path), verdict, host + path)
            for verdict, host, path in rules
            if (not host or f".{row.host}".endswith(f".{host}"))
            and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "none", None)
        )[2:]
