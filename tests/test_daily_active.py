"""Tests for the daily-active job, its variants, and the batch jobs that repair its tables."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firstlight.plans import daily_active, seen_sets
from firstlight.sinks.tables import Table
from firstlight.sources.topics import open_retained_topic
from firstlight.streaming.bounded import BoundedDedup
from firstlight.streaming.daily_active import DailyActive
from firstlight.streaming.day_sets import ExpiringDedup, ResumedIndexer
from firstlight.streaming.job import Pace
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_one_on_time_record_per_device_day,
    assert_rows_equal,
    timestamp_at,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
    make_dau_row,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def make_startup_record(offset, arrival_hour, mid, event_hour, partition=0):
    return make_topic_record(
        offset, arrival_hour, make_log_line(mid, millis_at(event_hour)), partition
    )


def add_batches(data_dir, *batches) -> str:
    for batch in batches:
        add_file(data_dir, "topic_records", batch)
    return str(data_dir)


def test_dau_stream_keeps_first_arrival_and_reports_batch_metrics(
    spark, tmp_path, out_dir
):
    data_dir = add_batches(
        tmp_path,
        [make_startup_record(5, 9, "a", 9), make_topic_record(6, 9, "junk")],
        [make_topic_record(0, 9, make_log_line("other topic", 1), topic="EVENT")],
        [
            make_startup_record(7, 900, "a", 8),
            make_startup_record(0, 900, "late", 8, partition=1),
        ],
    )
    dau_df = daily_active.dau_stream(
        spark, data_dir, out_dir=out_dir, group="G", pace=ONE_FILE_PER_BATCH
    )
    assert_rows_equal(
        dau_df.select("mid", "dt", "hr"), [("a", day(0), "09"), ("late", day(0), "08")]
    )
    job = DailyActive(spark, out_dir)
    metric_names = ["batch_id", "rejected", "written", "kept_by_partition", "offsets"]
    assert [[report[name] for name in metric_names] for report in job.reports()] == [
        [0, 1, 1, {"0": 1}, {"0": [5, 7]}],
        [2, 0, 1, {"1": 1}, {"0": [7, 8], "1": [0, 1]}],
    ]
    assert not list(Path(out_dir).rglob("write=1_*"))
    offsets_df = job.ledger.read().select(
        "group_id", "batch_id", "partition_id", "until_offset"
    )
    assert_rows_equal(offsets_df, [("G", 0, 0, 7), ("G", 2, 0, 8), ("G", 2, 1, 1)])


def test_compaction_merges_parts_and_preserves_rows(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(DailyActive, "compact_every", 2)
    batches = [
        [
            make_startup_record(2 * n, n, "again", n),
            make_startup_record(2 * n + 1, n, f"m{n}", n),
        ]
        for n in range(7)
    ]
    data_dir = add_batches(tmp_path, *batches)
    dau_df = daily_active.dau_stream(
        spark, data_dir, out_dir=out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(dau_df, "dau_stream", data_dir)
    job = DailyActive(spark, out_dir)
    batch_ranges = [
        (part.first_batch, part.last_batch) for part in job.table.versions.parts()
    ]
    assert sorted(batch_ranges) == [(-1, 3), (4, 5), (6, 6)]
    assert_rows_equal(job.ledger.read().select("batch_id"), [(n,) for n in range(7)])


def test_offsets_are_not_committed_when_document_write_fails(spark, tmp_path, out_dir):
    Path(out_dir).mkdir()
    Path(out_dir, "dau").write_text("")
    data_dir = add_batches(tmp_path, [make_startup_record(0, 1, "a", 1)])
    with pytest.raises(StreamingQueryException):
        daily_active.dau_stream(spark, data_dir, out_dir=out_dir)
    assert DailyActive(spark, out_dir).ledger.read().isEmpty()


def test_live_job_processes_records_as_they_arrive(spark, tmp_path, out_dir):
    data_dir = add_batches(tmp_path, [make_startup_record(0, 1, "a", 1)])
    job = DailyActive(spark, out_dir)
    stream = open_retained_topic(data_dir, "STARTUP").stream(spark)
    query = job.start(stream, Pace(live=True, batch_seconds=0.2))
    try:
        query.processAllAvailable()
        add_batches(
            tmp_path,
            [make_startup_record(1, 2, "a", 2), make_startup_record(2, 2, "b", 2)],
        )
        deadline = time.monotonic() + 120
        while len(job.reports()) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(job.documents().select("mid", "hr"), [("a", "01"), ("b", "02")])


@pytest.mark.parametrize("fail_at", [0, 1])
def test_crash_recovery_output_is_independent_of_failure_point(
    spark, odd_dir, out_dir, caplog, fail_at
):
    caplog.set_level("INFO", "firstlight")
    options = {"out_dir": out_dir, "batches": 2, "fail_at": fail_at}
    reconciliation_df = daily_active.dau_crash_recovery(spark, odd_dir, **options)
    assert caplog.text.count("failed as planned") == 1
    assert_matches_sql(reconciliation_df, "dau_crash_recovery", odd_dir)
    job = DailyActive(spark, out_dir)
    assert_matches_sql(job.documents(), "dau_stream", odd_dir)
    assert_matches_sql(job.quarantine.read(), "startup_rejects", odd_dir)


def test_resume_reports_offset_resets_and_leaves_other_days_unchanged(
    spark, tmp_path, out_dir
):
    add_file(tmp_path, "dau_index", [make_dau_row("old", -5), make_dau_row("seen", 0)])
    add_file(tmp_path, "seen_devices", [(day(0), "seen")])
    commits = [
        ("STARTUP", "DAU_GROUP", partition, 40, 0, 11, timestamp_at())
        for partition in (0, 1)
    ]
    add_file(tmp_path, "offset_ledger", commits)
    backlog = [
        make_startup_record(10, 1, "read", 1),
        make_startup_record(11, 2, "seen", 2),
        make_startup_record(12, 3, "new", 3),
    ]
    backlog += [
        make_startup_record(50, 3, "expired", 3, partition=1),
        make_startup_record(0, 3, "unsaved", 3, partition=2),
    ]
    index_df = daily_active.dau_resume(
        spark, add_batches(tmp_path, backlog), out_dir=out_dir
    )
    assert_rows_equal(
        index_df.select("mid", "hr"), [("old", "09"), ("seen", "09"), ("new", "03")]
    )
    job = ResumedIndexer(spark, out_dir)
    assert job.subscription()["at_latest"] == [1, 2]
    assert_rows_equal(
        job.seen.read().select("dt", "mid"), [(day(0), "seen"), (day(0), "new")]
    )
    offsets_df = job.ledger.read().select("batch_id", "from_offset", "until_offset")
    empty_ranges = [(batch_id, end, end) for batch_id in (41, 42) for end in (51, 1)]
    assert_rows_equal(offsets_df, [(41, 11, 11), (42, 11, 13), *empty_ranges])
    assert len(list(Path(out_dir, "indexes", f"index_date={day(-5)}").iterdir())) == 1


@pytest.mark.parametrize("pace", [Pace(), ONE_FILE_PER_BATCH])
def test_seen_set_ttl_is_refreshed_by_any_device_and_expires_strictly_after_one_day(
    spark, tmp_path, out_dir, pace
):
    data_dir = add_batches(
        tmp_path,
        [make_startup_record(0, 1, "a", 1), make_startup_record(1, 25, "b", 1)],
        [make_startup_record(2, 49, "a", 1), make_startup_record(3, 73.001, "a", 1)],
        [make_startup_record(4, 100, "a", 100)],
    )
    emitted_df = seen_sets.dedup_ttl_stream(spark, data_dir, out_dir=out_dir, pace=pace)
    assert_rows_equal(
        emitted_df.select("record_offset", "emission"), [(0, 1), (1, 1), (3, 2), (4, 1)]
    )
    assert_rows_equal(
        ExpiringDedup(spark, out_dir).open_sets().select("dt"), [(day(4),)]
    )


def test_bounded_dedup_keeps_one_on_time_record_per_device_day(
    spark, data_dir, out_dir
):
    deduped_df = seen_sets.dedup_bounded_stream(spark, data_dir, out_dir=out_dir)
    assert_one_on_time_record_per_device_day(deduped_df, data_dir, out_dir)


def test_bounded_dedup_handles_restarts_and_clock_skew_and_evicts_state(
    spark, tmp_path, out_dir
):
    def run_batch(batch):
        stream = open_retained_topic(add_batches(tmp_path, batch), "STARTUP").stream(
            spark
        )
        query = BoundedDedup(spark, out_dir).start(stream)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    run_batch(
        [
            make_startup_record(0, 1, "a", 1),
            make_startup_record(1, 1, "a year ahead", 8760),
        ]
    )
    run_batch(
        [
            make_startup_record(2, 47, "a", 2),
            make_startup_record(3, 47, "b", 2),
            make_startup_record(4, 48, "too late", 2),
        ]
    )
    state_metrics = run_batch([make_startup_record(5, 240, "c", 240)])
    assert (
        state_metrics.numRowsTotal == 1
        and "rocksdbGetCount" in state_metrics.customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    job = BoundedDedup(spark, out_dir)
    assert_rows_equal(job.first_seen.read().select("mid"), [("a",), ("b",), ("c",)])
    assert_rows_equal(
        job.diverted.read().select("record_offset", "reason"),
        [(1, "ahead"), (4, "late")],
    )


def test_bounded_dedup_keeps_records_from_partition_lagging_beyond_grace_period(
    spark, tmp_path, out_dir
):
    known_record = make_startup_record(0, 1, "known", 1)
    malformed_record = make_topic_record(1, 1, "junk")
    data_dir = add_batches(
        tmp_path,
        [known_record, malformed_record, make_startup_record(2, 240, "a", 240)],
        [make_startup_record(3, 241, "b", 241)],
        [
            known_record,
            malformed_record,
            make_startup_record(0, 1, "ten days behind", 1, partition=1),
            make_topic_record(1, 1, "junk", 1),
        ],
    )
    deduped_df = seen_sets.dedup_bounded_stream(
        spark, data_dir, out_dir=out_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_rows_equal(
        deduped_df.select("mid"), [("known",), ("a",), ("b",), ("ten days behind",)]
    )
    assert_one_on_time_record_per_device_day(deduped_df, data_dir, out_dir)


def test_reads_only_partitions_for_days_evicted_from_state(
    spark, tmp_path, out_dir, monkeypatch
):
    year_hours = 8760
    data_dir = add_batches(
        tmp_path,
        [
            make_startup_record(0, 5, "a", 5),
            make_startup_record(1, 5, "b", 5),
            make_startup_record(2, 5, "ahead", year_hours + 1),
        ],
        [
            make_startup_record(3, year_hours, "c", year_hours),
            make_startup_record(4, year_hours, "far ahead", 9 * year_hours),
        ],
        [make_startup_record(5, year_hours + 2, "ahead", year_hours + 2)],
        [
            make_startup_record(0, 3, "a", 3, 1),
            make_startup_record(6, year_hours + 3, "b", 7),
            make_startup_record(7, year_hours + 3, "c", year_hours),
        ],
    )
    loaded_partitions = set()
    original_load = Table.load

    def spy_load(table, parts):
        loaded_partitions.update(part.partition for part in parts if part.partition)
        return original_load(table, parts)

    monkeypatch.setattr(Table, "load", spy_load)
    job = DailyActive(spark, out_dir)
    job.run(open_retained_topic(data_dir, "STARTUP", files_per_batch=1).stream(spark))
    assert loaded_partitions == {(day(0),)}
    assert_matches_sql(job.documents(), "dau_stream", data_dir)
    assert [report["kept"] for report in job.reports()] == [3, 2, 0, 0]


def test_redelivered_record_leaves_offset_unchanged_and_is_counted_once(
    spark, tmp_path, out_dir
):
    records = [make_startup_record(offset, 1, f"m{offset}", 1) for offset in range(5)]
    data_dir = add_batches(tmp_path, records, records[:1])
    daily_active.dau_stream(spark, data_dir, out_dir=out_dir, pace=ONE_FILE_PER_BATCH)
    job = DailyActive(spark, out_dir)
    assert_rows_equal(
        job.ledger.read().select("from_offset", "until_offset"), [(0, 5), (5, 5)]
    )
    assert_rows_equal(job.accounts(), [(0, 5, 0, 0, 5, 5)])


def test_document_is_restored_when_overwrite_is_retracted(spark, tmp_path):
    add_file(tmp_path, "dau_index", [make_dau_row("a", 1)])
    add_file(tmp_path, "seen_devices", [])
    commits = [
        ("STARTUP", "DAU_GROUP", partition, 0, 0, 0, timestamp_at())
        for partition in (0, 1)
    ]
    add_file(tmp_path, "offset_ledger", commits)
    data_dir = add_batches(
        tmp_path,
        [make_startup_record(0, 30, "a", 5)],
        [make_startup_record(0, 2, "a", 2, partition=1)],
    )
    index_df = daily_active.dau_resume(spark, data_dir, pace=ONE_FILE_PER_BATCH)
    expected = [(day(0), day(0), "02"), (day(1), day(1), "09")]
    assert_rows_equal(index_df.select("index_date", "dt", "hr"), expected)


def test_out_of_order_record_merges_two_seen_sets_for_all_devices(spark, tmp_path):
    data_dir = add_batches(
        tmp_path,
        [make_startup_record(0, 1, "a", 1), make_startup_record(1, 41, "a", 1)],
        [make_startup_record(0, 20, "b", 1, partition=1)],
    )
    index_df = daily_active.dau_stream_processing_day(
        spark, data_dir, pace=ONE_FILE_PER_BATCH
    )
    assert_rows_equal(
        index_df.select("index_name", "mid"),
        [(f"dau_info_{day(0)}", mid) for mid in "ab"],
    )


def test_live_services_run_until_any_query_stops(spark, tmp_path, out_dir):
    add_file(
        tmp_path,
        "app_logs",
        [(0, timestamp_at(1), 0, make_log_line("collected", millis_at(1)))],
    )
    data_dir = add_batches(tmp_path, [])
    job = DailyActive(spark, f"{out_dir}/daily_active")
    options = {"out_dir": out_dir, "pace": Pace(live=True, batch_seconds=0.2)}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(daily_active.dau_live_services, spark, data_dir, **options)
        deadline = time.monotonic() + 120
        while not job.reports() and not future.done() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert not future.done()
        spark.streams.active[0].stop()
        assert_rows_equal(future.result(120).select("mid"), [("collected",)])
    assert not spark.streams.active


def test_batch_jobs_are_idempotent(spark, odd_dir, tmp_path):
    for name in ["dau_first_seen", "reindex_by_event_day"]:
        job = getattr(daily_active, name)
        out_dir = str(tmp_path / name)
        job(spark, odd_dir, out_dir=out_dir)
        assert_matches_sql(job(spark, odd_dir, out_dir=out_dir), name, odd_dir)


def test_backfill_is_idempotent(spark, odd_dir, out_dir):
    first_run_rows = daily_active.dau_backfill(
        spark, odd_dir, out_dir=out_dir
    ).collect()
    rerun_df = daily_active.dau_backfill(spark, odd_dir, out_dir=out_dir)
    assert_rows_equal(rerun_df, [(*row[:-1], "kept") for row in first_run_rows])


def test_seen_set_merge_is_idempotent(spark, odd_dir, out_dir):
    first_run_rows = seen_sets.seen_set_merge(spark, odd_dir, out_dir=out_dir).collect()
    rerun_df = seen_sets.seen_set_merge(spark, odd_dir, out_dir=out_dir)
    assert_rows_equal(
        rerun_df,
        [(row.set_key, row.mid, False, row.expires_at) for row in first_run_rows],
    )


def test_bulk_export_writes_json_lines_partitioned_by_index(spark, tmp_path, out_dir):
    data_dir = add_file(
        tmp_path, "dau_index", [make_dau_row("é/😀", 0, ch='a"\n\x01', vc="")]
    )
    daily_active.dau_bulk_export(spark, data_dir, out_dir=out_dir)
    (part_file,) = Path(out_dir, "documents", f"index_name=dau_info_{day(0)}").rglob(
        "part-*"
    )
    fields = {"mid": "é/😀", "ar": "001", "ch": 'a"\n\x01', "vc": ""}
    fields |= {"dt": day(0), "hr": "09", "mi": "00", "ts": millis_at(9)}
    expected = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    assert part_file.read_text("utf-8") == f"{expected}\n"
