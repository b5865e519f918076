"""Tests for unnesting log lines into facts and preserving the original text of numeric literals."""

from firstlight.operators.logs import parse_lines
from firstlight.plans.ingest import split_log_facts
from firstlight.sinks.tables import Table
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    day,
    millis_at,
    make_df,
)


def test_unquoted_decimals_preserve_precision_and_format(spark):
    expected = {
        '{"common":{"mid":1.50,"ar":12345678.5,"vc":2.10},"ts":1710086399999.9999}': (
            ("1.50", "12345678.5", "2.10", 1710086399999, "2024-03-10")
        ),
        '{"x":"\\":1.0,","common":{"mid":1.5,"ar":-0,"vc":1E400},"ts":9999999999999.9999}': (
            ("1.5", "-0", "1E400", 9999999999999, "2286-11-21")
        ),
        '{"common":{"mid":"a 1.0\\\\","ar":[1,2],"vc":1e-2},"ts":0}': (
            ("a 1.0\\", "[1,2]", "1e-2", 0, "1970-01-01")
        ),
        '{"common":{"mid":{"a":1.5},"ar":[2.5],"vc":2.0},"ts":1}': (
            ('{"a":1.5}', "[2.5]", "2.0", 1, "1970-01-01")
        ),
    }
    parsed_df = parse_lines(make_df(spark, "body string", zip(expected)), "body")
    valid_df = parsed_df.filter("reason IS NULL").select("mid", "ar", "vc", "ts", "dt")
    assert_rows_equal(valid_df, expected.values())


def test_split_log_facts_extracts_only_objects_and_is_idempotent(
    spark, tmp_path, out_dir
):
    prefix = f'{{"common":{{"mid":"a"}},"ts":{millis_at(1)}'
    nested_body = (
        f'{prefix},"page":{{"name":"{{x","stay_ms":"12.9"}},'
        '"err":{"code":7,"trace":{"b": 1, "a": [2]}},'
        f'"actions":[1,{{"kind":"tap","ts":{millis_at(25)}}},'
        '"{}",null,{"target":true,"ts":"soon"}]}'
    )
    stringified_body = (
        f'{prefix},"page":"{{\\"name\\":1}}","err":[],"actions":"[{{}}]"}}'
    )
    bodies = [nested_body, nested_body, stringified_body, "junk"]
    requests = [(9 - n, timestamp_at(), 0, body) for n, body in enumerate(bodies)]
    data_dir = add_file(tmp_path, "app_logs", requests)
    split_log_facts(spark, data_dir, out_dir=out_dir)
    line_ts_fields = ("a", day(0), millis_at(1), "{x")
    action_ts_fields = ("a", day(1), millis_at(25), "{x")
    assert_rows_equal(
        split_log_facts(spark, data_dir, out_dir=out_dir),
        [
            (8, "page", 0, *line_ts_fields, 12, None, None, None, None),
            (8, "error", 0, *line_ts_fields, None, None, None, "7", '{"b":1,"a":[2]}'),
            (8, "action", 2, *action_ts_fields, None, "tap", None, None, None),
            (8, "action", 5, *line_ts_fields, None, None, "true", None, None),
        ],
    )
    quarantine = Table(spark, f"{out_dir}/quarantine", "log_id bigint, reason string")
    assert_rows_equal(quarantine.read(), [(6, "bad_json")])
