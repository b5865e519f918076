"""Tests for the repair jobs and app usage reports, using synthetic log lines."""

import json

import pytest

from firstlight.plans.consumers import day_replay_ranges
from firstlight.plans.ingest import salvage_startups
from firstlight.plans.seen_sets import restore_lost_documents
from firstlight.plans.usage import page_funnel, release_health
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


def add_logs(data_dir, lines: list[dict]) -> str:
    logs = [
        (n, timestamp_at(1), 0, json.dumps(fields)) for n, fields in enumerate(lines)
    ]
    return add_file(data_dir, "app_logs", logs)


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    views_by_device = {
        "through": {0: "a", 1: "other", 2: "b", 5000: "c"},
        "backwards": {0: "c", 1: "b", 5000: "a"},
        "second try": {0: "b", 1: "a", 2: "c", 5000: "b"},
        "overnight": {0: "a", 86_400: "b"},
    }
    views = [
        {
            "common": {"mid": mid},
            "page": {"name": name},
            "ts": millis_at(seconds=second),
        }
        for mid, pages in views_by_device.items()
        for second, name in pages.items()
    ]
    data_dir = add_logs(tmp_path, views)
    expected = [
        (day(0), 1, "a", 4, 1.0),
        (day(0), 2, "b", 2, 0.5),
        (day(0), 3, "c", 1, 0.25),
    ]
    assert_rows_equal(page_funnel(spark, data_dir, pages="a,b,c"), expected)
    with pytest.raises(ValueError):
        page_funnel(spark, data_dir, pages="a,b,a")


def test_release_health_counts_device_with_multiple_errors_once(spark, tmp_path):
    events = [
        ("a", {"start": {"loading_ms": 3000}, "err": {}}),
        ("a", {"err": {"code": 500}}),
        ("b", {"start": {"loading_ms": 2999}, "err": None}),
    ]
    lines = [
        {"common": {"mid": mid, "vc": "v1"}, "ts": 1, **fields}
        for mid, fields in events
    ]
    assert_rows_equal(
        release_health(spark, add_logs(tmp_path, lines)),
        [(day(0), "v1", 2, 2, 1, 2, 0.5)],
    )


def test_timestamps_are_repaired_by_first_matching_rule(spark, tmp_path):
    timestamps = [
        millis_at(1),
        f"{millis_at(2):,}",
        millis_at(25) * 1000 + 999,
        "pending",
    ]
    records = [
        make_topic_record(offset, 49, make_log_line("a", ts))
        for offset, ts in enumerate(timestamps)
    ]
    repaired_df = salvage_startups(spark, add_file(tmp_path, "topic_records", records))
    expected = [
        (millis_at(2), "grouped_digits", False),
        (millis_at(25), "microseconds", True),
        (millis_at(49), "arrival_time", True),
    ]
    assert_rows_equal(repaired_df.select("ts", "repair", "adds_device"), expected)


def test_only_seen_devices_without_any_document_are_restored(spark, tmp_path):
    add_file(
        tmp_path,
        "seen_devices",
        [(day(0), mid) for mid in ("lost", "misfiled", "expired")],
    )
    add_file(tmp_path, "dau_index", [make_dau_row("misfiled", 0, index_date=1)])
    mids = ["unseen", "misfiled", "lost", "lost"]
    records = [
        make_topic_record(n, n, make_log_line(mid, millis_at(9 - n)))
        for n, mid in enumerate(mids)
    ]
    restored_df = restore_lost_documents(
        spark, add_file(tmp_path, "topic_records", records)
    )
    assert_rows_equal(
        restored_df.select("mid", "hr", "record_offset"), [("lost", "07", 2)]
    )


def test_replay_range_extends_for_late_new_device_but_not_late_duplicate(
    spark, tmp_path
):
    events = [(1, "a", 1), (25, "a", 25), (26, "b", 2), (27, "a", 3)]
    records = [
        make_topic_record(n, arrival_hour, make_log_line(mid, millis_at(event_hour)))
        for n, (arrival_hour, mid, event_hour) in enumerate(events)
    ]
    ranges_df = day_replay_ranges(spark, add_file(tmp_path, "topic_records", records))
    assert_rows_equal(ranges_df, [(day(0), 0, 0, 3, 2), (day(1), 0, 1, 2, 1)])
