"""Tests that streaming results are unaffected by micro-batch boundaries, crashes and compaction."""

from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from firstlight.cli import jobs
from firstlight.sinks.tables import Table
from firstlight.streaming.job import Pace, StreamJob
from tests import odd_tables
from tests.support import (
    COLUMNS,
    add_file,
    assert_matches_sql,
    assert_one_on_time_record_per_device_day,
    list_data_files,
    fail_once_in_batch,
)

STREAMS = [
    "collect_logs",
    "event_landing_stream",
    "dau_stream",
    "subscribe_latest",
    "resume_from_offsets",
    "doc_bulk_upsert",
    "search_alerts_stream",
    "dau_counter_stream",
    "new_device_stream",
    "device_profile_stream",
    "sliding_actives_stream",
    "app_sessions_stream",
    "startup_first_event_stream",
]
# These jobs may have to retract rows emitted in an earlier batch.
WITH_SEEN_SETS = ["dau_stream_processing_day", "dau_resume", "dedup_ttl_stream"]
BOUNDED = "dedup_bounded_stream"
STREAMED_TABLES = ("app_logs", "topic_records", "doc_writes")


def write_in_three_files(data_dir, order: str) -> str:
    tables = odd_tables.build(seed=2)
    if order == "by partition":
        tables["topic_records"].sort(key=lambda row: row[1:3])
    for table_name in COLUMNS:
        rows = tables.get(table_name, [])
        num_files = 3 if table_name in STREAMED_TABLES else 1
        for n in range(num_files):
            add_file(
                data_dir,
                table_name,
                rows[n * len(rows) // num_files : (n + 1) * len(rows) // num_files],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, order",
    [
        *product(STREAMS, ["shuffled"]),
        *product([*WITH_SEEN_SETS, BOUNDED], ["shuffled", "by partition"]),
    ],
)
def test_three_batch_stream_recovers_from_crash(
    spark, tmp_path, out_dir, monkeypatch, name, order
):
    data_dir = write_in_three_files(tmp_path, order)
    monkeypatch.setattr(StreamJob, "compact_every", 2)
    fail_once_in_batch(monkeypatch, 1)

    def run_job():
        return jobs()[name](
            spark, data_dir, out_dir=out_dir, pace=Pace(files_per_batch=1)
        )

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_job()
    if name == BOUNDED:
        assert_one_on_time_record_per_device_day(run_job(), data_dir, out_dir)
    else:
        assert_matches_sql(run_job(), name, data_dir)
    files_before_rerun = list_data_files(out_dir)
    run_job()
    assert list_data_files(out_dir) == files_before_rerun


@pytest.mark.parametrize(
    "name, table",
    [
        ("doc_bulk_upsert", "documents"),
        ("new_device_stream", "new_devices"),
        ("device_profile_stream", "profiles"),
    ],
)
def test_batches_do_not_read_target_table(
    spark, tmp_path, out_dir, monkeypatch, name, table
):
    read_paths, original_load = [], Table.load

    def load_spy(self, parts):
        if spark.streams.active:
            read_paths.append(self.path)
        return original_load(self, parts)

    monkeypatch.setattr(Table, "load", load_spy)
    data_dir = write_in_three_files(tmp_path, "shuffled")
    jobs()[name](spark, data_dir, out_dir=out_dir, pace=Pace(files_per_batch=2))
    assert (
        list_data_files(f"{out_dir}/{table}") and f"{out_dir}/{table}" not in read_paths
    )
