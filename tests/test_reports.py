"""Edge-case tests for reports and streaming tables, using hand-computed expected rows."""

from pathlib import Path

import pytest

from firstlight.cli import jobs
from firstlight.sinks.tables import Table
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
    make_dau_row,
)

JOBS = jobs()
# Two Sundays, each with the Monday after it.
D0, D1, D7, D8 = map(day, (0, 1, 7, 8))
OLD, NEW = "v2.9.4", "v2.10.0"
HISTORY = [
    make_dau_row("a", 0, uid="u1", vc=OLD),
    make_dau_row("a", 0, index_date=1, ch="second copy"),
    make_dau_row("a", 1, uid="u1", vc=NEW, hr="10"),
    make_dau_row("a", 7, uid="u2", ch="store", vc=OLD),
    make_dau_row("b", 0, uid="", ch=None, vc=None, hr="23"),
    make_dau_row("b", 8, uid="", ch=None, vc=None),
    make_dau_row("c", 7, uid="u2", ch="store", vc=NEW),
]
EXPECTED = {
    "dau_by_day": [
        (D0, 2, 1, 1, 2),
        (D1, 1, 1, 0, -1),
        (D7, 2, 1, 0, 2),
        (D8, 1, 0, 1, -1),
    ],
    "dau_by_hour": [
        (D0, "09", 1, 1, None),
        (D0, "23", 1, 2, None),
        (D1, "08", 0, 0, 0),
        (D1, "10", 1, 1, 1),
        (D1, "23", 0, 1, 2),
        (D7, "09", 2, 2, None),
        (D8, "09", 1, 1, 2),
    ],
    "dau_by_channel": [
        (D0, "web", 1, 0.5, 1),
        (D0, None, 1, 0.5, 1),
        (D1, "web", 1, 1, 1),
        (D7, "store", 2, 1, 1),
        (D8, None, 1, 1, 1),
    ],
    "dau_cube": [
        (day(-6), 5, None, "web", None, 1, 1),
        (day(-6), 5, None, None, None, 1, 1),
        (day(-6), 7, None, None, None, 2, 2),
        (D1, 5, None, "web", None, 1, 1),
        (D1, 5, None, "store", None, 2, 2),
        (D1, 7, None, None, None, 3, 2),
    ],
    "rolling_actives": [
        (D0, 2, 2, 2, 1),
        (D1, 1, 2, 2, 1 / 2),
        (D7, 2, 2, 3, 2 / 3),
        (D8, 1, 3, 3, 1 / 3),
    ],
    "growth_accounting": [
        (D0, 2, 2, 0, 0, 0),
        (D1, 1, 0, 1, 0, 1),
        (D7, 2, 1, 0, 1, 0),
        (D8, 1, 0, 0, 1, 2),
    ],
    "retention_cohorts": [
        *((D0, "web", offset, 1, 1, 1) for offset in (0, 1, 7)),
        *((D0, None, offset, 1, 1, 1) for offset in (0, 8)),
        (D7, "store", 0, 1, 1, 1),
    ],
    "activity_streaks": [
        ("a", 3, 2, 2, D0, D7),
        ("b", 2, 2, 1, D0, D8),
        ("c", 1, 1, 1, D7, D7),
    ],
    "version_adoption": [
        (D0, OLD, 1, 1, 1),
        (D1, NEW, 1, 1, 1),
        (D7, OLD, 1, 0.5, 1),
        (D7, NEW, 1, 0.5, 0.5),
    ],
    "device_version_history": [
        ("a", D0, D1, OLD, None, 1),
        ("a", D1, D7, NEW, OLD, 1),
        ("a", D7, None, OLD, NEW, 1),
        ("c", D7, None, NEW, None, 1),
    ],
    "dau_anomalies": [("web", D7, 0, 0, "normal"), ("store", D7, 2, 0, "spike")],
    "index_date_drift": [
        (D0, 2, 2, 0, 0, 0, 2, 0),
        (D1, 2, 1, 1, 0, 1, 1, 1),
        (D7, 2, 2, 0, 0, 0, 2, 0),
        (D8, 1, 1, 0, 0, 0, 1, 0),
    ],
    "device_account_groups": [("a", "a", 2, 2), ("b", "b", 1, 0), ("c", "a", 2, 2)],
    "person_dau": [(D0, 2, 2, 2), (D1, 1, 1, 0), (D7, 2, 1, 0), (D8, 1, 1, 0)],
}
RESULT_FILTERS = {
    "dau_by_hour": f"devices > 0 OR dt = '{D1}' AND hr IN ('08', '23')",
    "dau_cube": f"rolled_up IN (5, 7) AND week_start < '{D8}'",
}


def add_lines(data_dir, *lines) -> str:
    """Write log lines for one device from (delay_ms, is_startup) pairs, relative to 23:30."""
    bodies = [
        make_log_line("a", millis_at(23.5) + delay_ms, is_startup)
        for delay_ms, is_startup in lines
    ]
    return add_file(
        data_dir,
        "app_logs",
        [(n, timestamp_at(), 0, body) for n, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    report_df = JOBS[name](spark, add_file(tmp_path, "dau_index", HISTORY))
    assert_rows_equal(
        report_df.filter(RESULT_FILTERS.get(name, "true")), EXPECTED[name]
    )


def test_consumer_lag_is_measured_just_before_hour_end_and_never_negative(
    spark, tmp_path
):
    records = [make_topic_record(10, 0.5, "x"), make_topic_record(11, 1, "x")]
    add_file(
        tmp_path,
        "topic_records",
        [
            *records,
            make_topic_record(0, 0.2, "x", 1),
            make_topic_record(5, 2.5, "x", 1),
        ],
    )
    commits = [
        ("STARTUP", "G", 0, 1, 10, 11, timestamp_at(1)),
        ("STARTUP", "G", 0, 2, 11, 99, timestamp_at(2.1)),
    ]
    lag_df = JOBS["consumer_lag"](spark, add_file(tmp_path, "offset_ledger", commits))
    expected = [
        (timestamp_at(0), 2, 1, 2),
        (timestamp_at(1), 2, 1, 2),
        (timestamp_at(2), 6, 6, 1),
    ]
    assert_rows_equal(lag_df.drop("topic", "group_id"), expected)


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark, tmp_path):
    start, gap = millis_at(23.5), 30 * 60_000
    data_dir = add_lines(
        tmp_path, (0, True), (0, True), (gap, False), (2 * gap + 1, False)
    )
    assert_rows_equal(
        JOBS["app_sessions_stream"](spark, data_dir),
        [
            ("a", start, start + gap, 2, 1),
            ("a", start + 2 * gap + 1, start + 2 * gap + 1, 1, 0),
        ],
    )


def test_first_event_join_includes_one_minute_boundary_and_breaks_ties_by_log_id(
    spark, tmp_path
):
    startups = [(0, True), (1, True), (60_001, True), (60_002, True)]
    data_dir = add_lines(tmp_path, *startups, (60_001, False), (60_001, False))
    pairs_df = JOBS["startup_first_event_stream"](spark, data_dir).drop("mid", "ts")
    assert_rows_equal(
        pairs_df, [(0, None, None), (1, 4, 60_000), (2, 4, 0), (3, None, None)]
    )


def test_rendered_hits_are_written_to_text_files(spark, tmp_path, out_dir):
    actors = [{"actor_id": 1, "actor_name": "x"}]
    data_dir = add_file(
        tmp_path, "movies", [("1", 7, "Red", 8.0, actors), ("2", 8, "Blue", 1.0, [])]
    )
    [hit] = JOBS["render_hits"](spark, data_dir, out_dir=out_dir, actor="x").collect()
    assert "-> Red" in hit.rendered
    output_text = "".join(part.read_text() for part in Path(out_dir).rglob("part-*"))
    assert output_text == f"{hit.rendered}\n"


@pytest.mark.parametrize(
    "name, key, reason",
    [
        ("movie_index_merge", "write_id", "bad_id"),
        ("dau_backfill", "record_offset", "no_common"),
    ],
)
def test_merge_quarantines_rejected_records_once(
    spark, tmp_path, out_dir, name, key, reason
):
    for table in ("movies", "dau_index"):
        add_file(tmp_path, table, [])
    add_file(
        tmp_path,
        "doc_writes",
        [(4, 1, timestamp_at(), "movie_index", "1", '{"id":"1"}')] * 2,
    )
    data_dir = add_file(tmp_path, "topic_records", [make_topic_record(4, 0, "{}")] * 2)
    JOBS[name](spark, data_dir, out_dir=out_dir)
    quarantine = Table(spark, f"{out_dir}/quarantine", f"{key} bigint, reason string")
    assert_rows_equal(quarantine.read(), [(4, reason)])
