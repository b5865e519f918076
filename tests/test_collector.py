"""Tests for the collector's archive, topic and quarantine outputs. All log lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firstlight.plans.daily_active import logs_to_dau
from firstlight.plans.ingest import (
    archive_replay,
    archive_topic_reconcile,
    collect_logs,
)
from firstlight.streaming.collector import Collector
from firstlight.streaming.daily_active import DailyActive
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
)

STARTUP = make_log_line("设备", millis_at(1))
EVENT = make_log_line("b", millis_at(1), start=False)
LOGS = [
    (1, timestamp_at(1), 0, STARTUP),
    (2, timestamp_at(1), 0, EVENT),
    (3, timestamp_at(1), 0, None),
    (4, timestamp_at(24), 0, ' "é"\r\n\n{'),
]


def read_archive_bytes(archive_dir, ingest_dt: str) -> bytes:
    part_files = Path(archive_dir, f"ingest_dt={ingest_dt}").rglob("part-*")
    return b"".join(path.read_bytes() for path in part_files)


def test_lines_are_archived_verbatim_and_routed_by_topic(spark, tmp_path, out_dir):
    archive_dir = str(tmp_path / "archive")
    topics_dir = str(tmp_path / "topics")
    data_dir = add_file(tmp_path, "app_logs", LOGS)
    collect_logs(
        spark, data_dir, out_dir=out_dir, archive_dir=archive_dir, topics_dir=topics_dir
    )
    assert read_archive_bytes(archive_dir, day(1)) == ' "é"\r\n\n{\n'.encode()
    assert_rows_equal(
        spark.read.parquet(f"{topics_dir}/STARTUP").select("record_value"), [(STARTUP,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{topics_dir}/EVENT").select("record_value"), [(EVENT,)]
    )
    (report,) = Collector(spark, out_dir).reports()
    assert (
        report.items()
        >= {"archived": 3, "STARTUP": 1, "EVENT": 1, "quarantined": 2}.items()
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr("firstlight.sources.tables._BATCH_BYTES_PER_TASK", 1)
    add_file(tmp_path, "app_logs", LOGS[:1])
    collect_logs(spark, add_file(tmp_path, "app_logs", LOGS[1:]), out_dir=out_dir)
    assert [report["rows"] for report in Collector(spark, out_dir).reports()] == [1, 3]


def test_no_lines_are_routed_when_archive_write_fails(spark, tmp_path, out_dir):
    invalid_archive_dir = tmp_path / "a file"
    invalid_archive_dir.write_text("")
    data_dir = add_file(tmp_path, "app_logs", LOGS)
    with pytest.raises(StreamingQueryException):
        collect_logs(
            spark, data_dir, out_dir=out_dir, archive_dir=str(invalid_archive_dir)
        )
    assert Collector(spark, out_dir).routed_lines().isEmpty()
    assert collect_logs(spark, data_dir, out_dir=out_dir).count() == len(LOGS)


def test_rejects_archive_owned_by_another_collector(spark, tmp_path):
    data_dir = add_file(tmp_path, "app_logs", LOGS)
    archive_dir = str(tmp_path / "archive")
    collect_logs(spark, data_dir, archive_dir=archive_dir)
    with pytest.raises(FileExistsError):
        collect_logs(spark, data_dir, archive_dir=archive_dir)


def test_replay_totals_match_archive_size(spark, odd_dir, out_dir):
    totals_df = (
        archive_replay(spark, odd_dir, out_dir=out_dir).groupBy("ingest_dt").sum()
    )
    for ingest_dt, line_count, byte_count in totals_df.collect():
        assert line_count + byte_count == len(
            read_archive_bytes(f"{out_dir}/archive", ingest_dt)
        )


def test_chained_stages_resume_from_separate_checkpoints(spark, tmp_path, out_dir):
    logs_to_dau(spark, add_file(tmp_path, "app_logs", LOGS), out_dir=out_dir)
    new_logs = [
        (5, timestamp_at(2), 0, STARTUP),
        (6, timestamp_at(2), 0, make_log_line("b", millis_at(2))),
    ]
    new_logs += [(7, timestamp_at(2), 0, make_log_line("", 1))]
    dau_df = logs_to_dau(
        spark, add_file(tmp_path, "app_logs", new_logs), out_dir=out_dir
    )
    assert_rows_equal(dau_df.select("mid", "log_id"), [("设备", 1), ("b", 6)])
    dau_job = DailyActive(spark, f"{out_dir}/daily_active")
    assert [report["rows"] for report in dau_job.reports()] == [1, 3]
    assert_rows_equal(
        dau_job.rejects().select("record_offset", "reason"), [(7, "no_mid")]
    )


def test_undelivered_lines_are_stored_verbatim_by_topic(spark, tmp_path, out_dir):
    add_file(tmp_path, "app_logs", LOGS)
    data_dir = add_file(
        tmp_path, "topic_records", [make_topic_record(0, 1, EVENT, topic="STARTUP")]
    )
    archive_topic_reconcile(spark, data_dir, out_dir=out_dir)
    (undelivered_dir,) = Path(out_dir).glob("run-*/undelivered")
    undelivered_df = spark.read.parquet(str(undelivered_dir)).select(
        "topic", "status", "body"
    )
    assert_rows_equal(
        undelivered_df, [("STARTUP", "lost", STARTUP), ("EVENT", "pending", EVENT)]
    )
