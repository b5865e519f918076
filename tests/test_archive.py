"""Tests for text archive replay and compaction."""

import zlib
from pathlib import Path

import pytest

from firstlight.plans import ingest
from firstlight.sinks import archive
from firstlight.streaming.job import Pace
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    list_data_files,
    day,
    make_log_line,
)

# Synthetic request bodies that a line-based reader could corrupt.
BODIES = ['\ufeff{"start":1}', "two\nlines", "", "ends in a return\r", "é" * 40, "\n"]


def make_requests(days):
    hours = [
        24 * day_offset + hour for day_offset in days for hour in range(len(BODIES))
    ]
    return [(hour, timestamp_at(hour), 0, BODIES[hour % 24]) for hour in hours]


def read_current_files(spark, archive_dir, day_offset):
    parts = archive.open_log_archive(spark, archive_dir).parts(
        partitions=[(day(day_offset),)]
    )
    return [
        path.read_bytes().decode()
        for part in parts
        for path in Path(part.path).glob("part-*")
    ]


def test_replay_preserves_leading_byte_order_mark(spark, tmp_path):
    data_dir = add_file(
        tmp_path, "app_logs", [(n, timestamp_at(), 0, BODIES[0]) for n in range(20)]
    )
    assert_rows_equal(
        ingest.archive_replay(spark, data_dir), [(day(0), "bad_json", 20, 20 * 14)]
    )


def test_replay_excludes_rows_from_previous_run(spark, tmp_path, out_dir):
    for run_name, body in (("first", "junk"), ("second", make_log_line("a", 1))):
        data_dir = add_file(
            tmp_path / run_name, "app_logs", [(0, timestamp_at(), 0, body)]
        )
        replayed_df = ingest.archive_replay(spark, data_dir, out_dir=out_dir)
    assert_rows_equal(replayed_df.select("route"), [("STARTUP",)])


def test_compaction_merges_closed_day_into_one_file_and_preserves_lines(
    spark, tmp_path
):
    data_dir = add_file(
        tmp_path, "app_logs", [*make_requests([0, 1]), (99, timestamp_at(), 0, None)]
    )
    content = "".join(f"{body}\n" for body in BODIES).encode()
    expected_stats = (
        content.count(b"\n"),
        len(content),
        sum(map(zlib.crc32, content.split(b"\n"))),
    )
    assert_rows_equal(
        ingest.archive_compaction(spark, data_dir),
        [(day(0), True, *expected_stats, 6, 1), (day(1), False, *expected_stats, 6, 6)],
    )


def test_collector_archive_compaction_is_failure_safe_and_idempotent(
    spark, tmp_path, out_dir, monkeypatch
):
    archive_dir = f"{out_dir}/archive"

    def run_collector(days):
        data_dir = add_file(tmp_path, "app_logs", make_requests(days))
        ingest.collect_logs(
            spark, data_dir, out_dir=out_dir, pace=Pace(files_per_batch=1)
        )

    def run_compaction():
        return ingest.archive_compaction(
            spark, "", archive_dir=archive_dir, file_bytes=100
        )

    run_collector([0, 1])
    before = read_current_files(spark, archive_dir, 0)
    open_day_files = list_data_files(f"{archive_dir}/ingest_dt={day(1)}")
    with monkeypatch.context() as patch:
        original_merge = archive._in_merged_files
        patch.setattr(
            archive, "_in_merged_files", lambda *args: original_merge(*args).limit(1)
        )
        with pytest.raises(RuntimeError, match="differ"):
            run_compaction()
    assert read_current_files(spark, archive_dir, 0) == before

    run_compaction()
    after = read_current_files(spark, archive_dir, 0)
    assert len(after) <= 2 < len(before) and sum(map(len, after)) == sum(
        map(len, before)
    )
    assert all(any(original in merged for merged in after) for original in before)
    assert list_data_files(f"{archive_dir}/ingest_dt={day(1)}") == open_day_files
    files_before_rerun = list_data_files(archive_dir)
    run_compaction()
    assert list_data_files(archive_dir) == files_before_rerun

    run_collector([0])
    assert sum(map(len, read_current_files(spark, archive_dir, 0))) == 2 * sum(
        map(len, before)
    )
