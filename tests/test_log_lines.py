"""Tests for routing and parsing log lines. All lines, including malformed ones, are synthetic."""

import json
import random
import re

import pytest

from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.operators.logs import (
    parse_lines,
    route_lines,
    filter_valid,
    with_enriched_json,
)
from firstlight.plans.ingest import enrich_startup_json
from firstlight.session import clone_session
from tests.odd_tables import MALFORMED_LINES
from tests.support import assert_rows_equal, millis_at, query_duckdb

VALID_LINE = (
    '{"common":{"mid":"m","uid":12},"start":{"a":[1,true,null]},"ts":1710000000000}'
)


def make_bodies_df(spark, bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def with_clock(ts: str) -> str:
    return f'{{"common":{{"mid":"m"}},"ts":{ts}}}'


def test_routes_to_startup_unless_start_is_missing_null_or_empty_string(spark):
    routes = {
        **{
            f'{{"start":{v}}}': "STARTUP"
            for v in ["{}", "[]", "false", "0", '" "', '"null"']
        },
        **{f'{{"start":{v}}}': "EVENT" for v in ['""', "null", '1,"start":null']},
        **dict.fromkeys([' {"st\\u0061rt":1}\n', '{"start":"","start":1}'], "STARTUP"),
        **dict.fromkeys(["{}", '{"Start":1}', '{"page":{"start":1}}'], "EVENT"),
        **dict.fromkeys(["null", "7", '"start"', '[{"start":1}]'], "not_object"),
        **dict.fromkeys(
            [None, "", "{", '{"start":1},', '{"start":NaN}', "{'a':1}"], "bad_json"
        ),
    }
    assert_rows_equal(route_lines(make_bodies_df(spark, routes)), routes.items())


def test_parses_timestamps_in_all_json_number_formats(spark):
    timestamps = {
        **dict.fromkeys(
            ["1500000000000", '"1500000000000"', "1.5E12", '"15e11"'], 15 * 10**11
        ),
        **dict.fromkeys(["0", "0.9", "1e-400", "-0"], 0),
        **dict.fromkeys(["9999999999999.5", '"9999999999999.99999999"'], 10**13 - 1),
        **dict.fromkeys(["1e13", "1e400", "-1", "-0.5", "true", "[1]", "null"], None),
        **dict.fromkeys(['"1,234"', '""', '"NaN"', '"12d"', '"0x10"'], None),
    }
    parsed_df = parse_lines(make_bodies_df(spark, map(with_clock, timestamps)), "body")
    expected = [
        (with_clock(raw_ts), ts, "no_ts" if ts is None else None)
        for raw_ts, ts in timestamps.items()
    ]
    assert_rows_equal(parsed_df.select("body", "ts", "reason"), expected)


def test_common_fields_are_cast_to_strings(spark):
    body = '{"ts":1,"common":{"mid":5,"uid":"","ar":true,"ch":" \\u00e9","vc":{"b": [1, 2]}}}'
    parsed_df = filter_valid(parse_lines(make_bodies_df(spark, [body]), "body"))
    expected = [("5", "", "true", " é", '{"b":[1,2]}', "00")]
    assert_rows_equal(parsed_df.select("mid", "uid", "ar", "ch", "vc", "mi"), expected)


def test_duplicate_json_keys_use_last_value(spark):
    expected_reasons = {
        '{"common":{"mid":"","mid":"m"},"ts":"x","ts":1}': None,
        '{"common":"x","common":{"mid":"m"},"ts":1}': None,
        '{"common":[1,{"mid":""}],"common":{"mid":"m"},"ts":1}': None,
        '{"common":{"mid":"m"},"common":"x","ts":1}': "no_common",
        '{"common":{"mid":"m"},"common":null,"ts":1}': "no_common",
        '{"common":{"mid":"m"},"common":{},"ts":1}': "no_mid",
        '{"common":{"mid":"m"},"ts":1,"ts":null}': "no_ts",
    }
    parsed_df = parse_lines(make_bodies_df(spark, expected_reasons), "body")
    assert_rows_equal(parsed_df.select("body", "reason"), expected_reasons.items())


def test_accepts_keys_that_collide_with_internal_parser_fields(spark):
    bodies = [
        VALID_LINE.replace('"start"', f'"{name}"') for name in ("_seal", "_damaged")
    ]
    assert filter_valid(parse_lines(make_bodies_df(spark, bodies), "body")).count() == 2


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("+08:00", [("2024-03-09", "23"), ("2024-03-10", "00"), ("2024-03-10", "15")]),
        (
            "America/New_York",
            [("2024-03-09", "10"), ("2024-03-09", "11"), ("2024-03-10", "03")],
        ),
    ],
)
def test_date_and_hour_use_given_time_zone(spark, zone, expected):
    bodies = [
        with_clock(str(ts)) for ts in (millis_at() - 1, millis_at(), millis_at(15))
    ]
    assert_rows_equal(
        parse_lines(make_bodies_df(spark, bodies), "body", zone).select("dt", "hr"),
        expected,
    )


def reference_reject_reason(body: str) -> str | None:
    try:
        line = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(line, dict):
        return "not_object"
    if not isinstance(line.get("common"), dict):
        return "no_common"
    if line["common"].get("mid") in (None, ""):
        return "no_mid"
    is_number = re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", str(line.get("ts")))
    return None if is_number and 0 <= float(line["ts"]) < 1e13 else "no_ts"


def test_reject_reasons_for_fuzzed_lines_match_strict_parser(spark):
    rng = random.Random(7)
    bodies = set(MALFORMED_LINES)
    fragments = [*"{}[]\",:\\ \n\t\x00\x0b0-.eE'/", "", "null", "﻿", VALID_LINE]
    for _ in range(5000):
        body = VALID_LINE
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(body))
            body = (
                body[:pos]
                + rng.choice(fragments)
                + body[pos + rng.choice([0, 0, 1, 9]) :]
            )
        bodies.add(body)
    parsed_df = parse_lines(make_bodies_df(spark, bodies), "body")
    assert_rows_equal(
        parsed_df.select("body", "reason"),
        [(body, reference_reject_reason(body)) for body in bodies],
    )


def test_enrichment_overwrites_date_and_hour_and_preserves_other_fields(spark):
    other_fields = (
        '"common":{"mid":"m","dt":1},"ts":"1710000000000","n":[null,{"x":1e30}]'
    )
    other_fields += f',"big":{10**25 - 1}'
    bodies = [
        f" {{{prefix}{other_fields}}}\n"
        for prefix in ["", '"dt":null,', '"\\u0068r":1,"hr":{},']
    ]
    lines_df = make_bodies_df(clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), bodies)
    for row in with_enriched_json(parse_lines(lines_df, "body"), "body").collect():
        assert json.loads(row.doc) == json.loads(row.body) | {
            "dt": "2024-03-10",
            "hr": "00",
        }
        assert len(json.loads(row.doc, object_pairs_hook=list)) == 6


def test_every_valid_record_is_enriched_once(spark, data_dir):
    valid_records_sql = (
        "SELECT partition_id, record_offset, dt, hr, record_value FROM startups"
    )
    expected = sorted(query_duckdb(valid_records_sql, data_dir))
    enriched = sorted(enrich_startup_json(spark, data_dir).collect())
    assert [row[:4] for row in enriched] == [row[:4] for row in expected]
    for row, (*_, value) in zip(enriched, expected):
        assert json.loads(row.doc) == json.loads(value) | {"dt": row.dt, "hr": row.hr}
