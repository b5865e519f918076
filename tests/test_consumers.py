"""Tests for topic subscriptions, committed offsets, and delivery and offset audits."""

import random

import pytest

from firstlight.operators.delivery import record_reads
from firstlight.operators.offsets import find_ledger_discontinuities
from firstlight.plans.consumers import (
    offset_store_handover,
    resume_from_offsets,
    subscribe_latest,
)
from firstlight.sinks.offset_store import OffsetStore
from firstlight.sources.tables import read_table
from firstlight.sources.topics import start_offset_filter, open_retained_topic
from firstlight.streaming.consumer import TopicCopy
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    list_data_files,
    make_table_df,
    get_query_plan,
    make_topic_record,
)


def save(partition, batch_id, from_offset, until_offset):
    return (
        "STARTUP",
        "G",
        partition,
        batch_id,
        from_offset,
        until_offset,
        timestamp_at(batch_id),
    )


def test_restart_resumes_from_checkpoint_instead_of_latest(spark, tmp_path, out_dir):
    data_dir = add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(0, 0, "old"), make_topic_record(1, 24, "first")],
    )
    subscribe_latest(spark, data_dir, out_dir=out_dir)
    add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(2, 25, "while down"), make_topic_record(0, 99, None, 1)],
    )
    delivered_df = subscribe_latest(spark, data_dir, out_dir=out_dir)
    assert_rows_equal(
        delivered_df.select("record_value"), [("first",), ("while down",), (None,)]
    )


def test_new_job_resumes_from_previous_job_ledger(spark, tmp_path, out_dir):
    add_file(tmp_path, "offset_ledger", [save(0, 1, 0, 2), save(0, 2, 1, 1)])
    data_dir = add_file(
        tmp_path, "topic_records", [make_topic_record(n, n, "x") for n in range(3)]
    )
    delivered_df = resume_from_offsets(spark, data_dir, out_dir=out_dir, group="G")
    assert_rows_equal(delivered_df.select("record_offset"), [(1,), (2,)])
    add_file(tmp_path, "topic_records", [make_topic_record(3, 3, "x")])
    new_job = TopicCopy(spark, str(tmp_path / "successor"), group="G")
    ledger_df = TopicCopy(spark, out_dir).ledger.read()
    new_job.run(new_job.resume(open_retained_topic(data_dir, "STARTUP"), ledger_df))
    assert_rows_equal(new_job.delivered().select("record_offset"), [(3,)])


def test_new_job_delivers_from_previously_idle_partition(spark, tmp_path, out_dir):
    add_file(tmp_path, "offset_ledger", [save(0, 1, 0, 0), save(1, 1, 0, 1)])
    data_dir = add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(0, 0, "new"), make_topic_record(0, 0, "read", 1)],
    )
    resume_from_offsets(spark, data_dir, out_dir=out_dir, group="G")
    add_file(tmp_path, "topic_records", [make_topic_record(1, 3, "later", 1)])
    new_job = TopicCopy(spark, str(tmp_path / "successor"), group="G")
    ledger_df = TopicCopy(spark, out_dir).ledger.read()
    new_job.run(new_job.resume(open_retained_topic(data_dir, "STARTUP"), ledger_df))
    assert_rows_equal(new_job.delivered().select("record_value"), [("later",)])


def test_runs_sharing_only_offset_store_deliver_exactly_once(spark, tmp_path, out_dir):
    other_group_commit = "STARTUP", "OTHER", 0, 9, 0, 77, timestamp_at()
    add_file(
        tmp_path,
        "offset_ledger",
        [save(0, 1, 0, 1), save(1, 1, 0, 99), other_group_commit],
    )
    records = [
        make_topic_record(0, 0, "read"),
        make_topic_record(1, 30, "a"),
        make_topic_record(1, 30, "a"),
        make_topic_record(2, 1, "b"),
    ]
    records += [
        make_topic_record(3, 30, "c"),
        make_topic_record(5, 0, "idle", 1),
        make_topic_record(0, 30, "added late", 2),
    ]
    data_dir = add_file(tmp_path, "topic_records", records)
    options = {"group": "G", "store_dir": out_dir}
    assert_rows_equal(
        offset_store_handover(spark, data_dir, **options),
        [(1, 0, "saved", 1, 2, 3), (1, 1, "reset", 6, 0, 6)]
        + [
            (2, 0, "saved", 3, 1, 4),
            (2, 1, "saved", 6, 0, 6),
            (2, 2, "latest", 1, 0, 1),
        ],
    )
    third_run_df = offset_store_handover(spark, data_dir, runs=1, **options)
    assert_rows_equal(third_run_df.select("start_mode", "records"), [("saved", 0)] * 3)
    other_group_df = OffsetStore(spark, out_dir).load().filter("group_id = 'OTHER'")
    assert_rows_equal(other_group_df.select("batch_id", "saved_offset"), [(9, 77)])


def test_start_offset_filter_is_pushed_down_and_keeps_unlisted_partitions(
    spark, tmp_path
):
    records = [
        make_topic_record(offset, 0, "x", partition)
        for partition in range(5)
        for offset in (6, 7)
    ]
    topic = open_retained_topic(add_file(tmp_path, "topic_records", records), "STARTUP")
    resumed_df = topic.read(spark).filter(start_offset_filter({1: 7, 3: 8}))
    assert_rows_equal(
        resumed_df.groupBy("partition_id").count(), [(0, 2), (1, 1), (2, 2), (4, 2)]
    )
    [pushed_filters] = (
        line
        for line in get_query_plan(resumed_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "And(EqualTo(partition_id,1),GreaterThanOrEqual(record_offset,7))"
        in pushed_filters
    )


def test_backlog_is_split_into_batches_by_default(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("firstlight.sources.tables._BATCH_BYTES_PER_TASK", 1)
    for offset in range(2):
        data_dir = add_file(
            tmp_path, "topic_records", [make_topic_record(offset, 0, "x")]
        )
    job = TopicCopy(spark, out_dir)
    job.run(open_retained_topic(data_dir, "STARTUP").stream(spark))
    assert [report["delivered"] for report in job.reports()] == [1, 1]


def test_offset_store_updates_only_partitions_with_newer_commits(spark, out_dir):
    store = OffsetStore(spark, out_dir)
    store.save(
        make_table_df(
            spark, "offset_ledger", [save(0, 5, 0, 2**62 + 1), save(1, 5, 0, 9)]
        )
    )
    store.save(
        make_table_df(spark, "offset_ledger", [save(0, 4, 0, 1), save(1, 6, 3, 3)])
    )
    files_before = list_data_files(out_dir)
    assert store.save(make_table_df(spark, "offset_ledger", [])) == 0
    assert list_data_files(out_dir) == files_before
    (entry,) = store.table.read().collect()
    assert entry.offset_key == "offset:STARTUP:G"
    assert entry.offsets == {"0": str(2**62 + 1), "1": "3"}
    assert_rows_equal(
        store.load().select("partition_id", "saved_offset"), [(0, 2**62 + 1), (1, 3)]
    )


@pytest.mark.parametrize("chunk_bits", [0, 14, 30])
def test_finds_ledger_discontinuities_across_chunk_boundaries(
    spark, odd_dir, chunk_bits
):
    discontinuities_df = find_ledger_discontinuities(
        read_table(spark, odd_dir, "offset_ledger"), chunk_bits
    )
    assert_matches_sql(discontinuities_df, "offset_ledger_breaks", odd_dir)


def test_reads_are_counted_for_overlapping_ranges_of_any_length(spark):
    rng = random.Random(3)
    boundary_offsets = [
        base + delta for base in (1, 32, 1024, 32768, 2**32) for delta in range(-1, 35)
    ]
    ranges = [
        (rng.choice(boundary_offsets), rng.choice(boundary_offsets)) for _ in range(150)
    ]
    ledger_df = make_table_df(
        spark,
        "offset_ledger",
        [save(0, n, *offset_range) for n, offset_range in enumerate(ranges)],
    )
    records_df = make_table_df(
        spark,
        "topic_records",
        [make_topic_record(offset, 0, "x") for offset in boundary_offsets],
    )
    expected_counts = {
        offset: sum(start <= offset < end for start, end in ranges)
        for offset in boundary_offsets
    }
    reads_df = record_reads(records_df, ledger_df).select("record_offset", "reads")
    assert_rows_equal(
        reads_df,
        [(offset, count) for offset, count in expected_counts.items() if count],
    )
