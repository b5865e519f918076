"""Tests for table behavior under batch replays, reruns, write failures and compaction."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sinks.tables import Table, publish
from tests.support import (
    assert_rows_equal,
    list_data_files,
    fail_once_in_batch,
    get_query_plan,
    make_df,
)

SCHEMA = "dt string, mid string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def open_table(spark, out_dir):
    return lambda: Table(spark, out_dir, SCHEMA, ["dt"])


@pytest.fixture
def keyed(spark, out_dir):
    return KeyedTable(spark, out_dir, SCHEMA, ["dt", "mid"], ["dt"])


def test_replayed_batch_leaves_files_unchanged(open_table, rows, out_dir):
    batch_df = rows(("a", "x", 1), ("b", "x", 2))
    assert open_table().append(batch_df, 0) == 2
    original_files = list_data_files(out_dir)
    assert open_table().append(batch_df, 0) == 2
    assert list_data_files(out_dir) == original_files


def test_uncommitted_write_is_invisible_to_readers(
    open_table, rows, out_dir, monkeypatch
):
    fail_once_in_batch(monkeypatch, 0)
    with pytest.raises(OSError):
        open_table().append(rows(("a", "x", 1)), 0)
    assert list_data_files(out_dir) and open_table().read().isEmpty()
    open_table().append(rows(("a", "x", 1), ("b", "x", 2)), 0)
    assert_rows_equal(open_table().read(), [("a", "x", 1), ("b", "x", 2)])


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, out_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    source_df = spark.range(60_000, numPartitions=2)
    table = Table(spark, out_dir, "id bigint")
    assert (
        table.append(source_df.mapInArrow(fail_first_attempt, "id bigint"), 0) == 60_000
    )
    assert_rows_equal(table.read(), source_df)


def test_rerun_overwrites_only_affected_partitions_without_deleting_files(
    open_table, rows, out_dir
):
    publish(rows(("a", "x", 1), ("b", "x", 1)), out_dir, ["dt"])
    original_files = list_data_files(out_dir)
    assert_rows_equal(
        publish(rows(("b", "y", 2)), out_dir, ["dt"]), [("a", "x", 1), ("b", "y", 2)]
    )
    assert original_files.items() < list_data_files(out_dir).items()
    assert [Path(folder).parent.name for folder in open_table().outdated_folders()] == [
        "dt=b"
    ]


def test_empty_rerun_clears_unpartitioned_table(rows, out_dir):
    publish(rows(("a", "x", 1)), out_dir)
    assert publish(rows(), out_dir).isEmpty()


def test_partition_values_support_arbitrary_strings(keyed, rows):
    partition_values = [
        "",
        "05",
        "null",
        "a/b=c",
        "%41",
        "*",
        "x}",
        "[1]",
        "a+b c ",
        "设备",
        "_x",
        "a:b",
    ]
    batch_df = rows(*((value, "x", 1) for value in partition_values))
    keyed.upsert(batch_df, 0)
    assert_rows_equal(keyed.read(), batch_df)
    assert_rows_equal(keyed.matching(batch_df, 1), batch_df)


def test_lookup_reads_snapshot_from_before_batch(keyed, rows):
    keyed.seed(rows(("a", "x", 1), ("a", "y", 1)))
    batch_df = rows(("a", "x", 2), ("a", "z", 2))
    keyed.upsert(batch_df, 0)
    assert_rows_equal(keyed.read(), [("a", "x", 2), ("a", "y", 1), ("a", "z", 2)])
    assert_rows_equal(keyed.matching(batch_df, 0), [("a", "x", 1)])
    assert_rows_equal(keyed.absent(batch_df, 0), [("a", "z", 2)])
    assert keyed.absent(batch_df, 1).isEmpty()


def test_lookup_prunes_partitions(keyed, rows):
    keyed.seed(rows(("a", "x", 1), ("b", "x", 1)))
    input_files = keyed.matching(rows(("b", "x", 0)), 0).inputFiles()
    assert input_files and all("dt=b" in path for path in input_files)


def test_lookup_prunes_columns(spark, rows, out_dir):
    table = KeyedTable(spark, out_dir, SCHEMA, ["mid"])
    table.seed(rows(("a", "x", 1)))
    plan = get_query_plan(table.earlier_than_stored(rows(("a", "x", 0)), ["n"], 0))
    assert "ReadSchema: struct<mid:string,n:bigint,_removed:boolean>" in plan


def test_lookup_returns_same_rows_without_broadcast(keyed, rows, no_broadcasts):
    keyed.seed(rows(("a", "x", 5), ("a", "y", 5)))
    batch_df = rows(("a", "x", 4), ("a", "y", 5), ("a", "z", 6))
    earlier_df = keyed.earlier_than_stored(batch_df, ["n"], 0)
    assert_rows_equal(earlier_df.select("mid", "stored.n"), [("x", 5), ("z", None)])


def test_compaction_does_not_rewrite_older_parts(keyed, rows):
    keyed.seed(rows(("a", "x", 1), ("a", "y", 1)))
    (seed_part,) = keyed.versions.parts()
    keyed.replace(rows(("a", "x", 1)), rows(("a", "z", 1)), 0)
    keyed.upsert(rows(("a", "z", 2)), 1)
    keyed.compact(since=0, before=2)
    assert seed_part in keyed.versions.parts() and len(keyed.versions.parts()) == 2
    assert_rows_equal(keyed.read(), [("a", "y", 1), ("a", "z", 2)])


def test_rewrite_preserves_live_rows_and_applies_deletes(keyed, rows):
    keyed.seed(rows(("a", "x", 1), ("a", "y", 1), ("b", "x", 1)))
    assert keyed.replace(keyed.read(), rows(("a", "x", 2), ("a", "y", 1)), 0) == 2
    keyed.rewrite(since=0, before=1)
    assert len(keyed.versions.parts()) == 2
    assert_rows_equal(keyed.read(), [("a", "x", 2), ("a", "y", 1)])
    keyed.upsert(rows(("b", "y", 3)), 1)
    keyed.rewrite(since=1, before=2)
    assert_rows_equal(keyed.read(), [("a", "x", 2), ("a", "y", 1), ("b", "y", 3)])
    assert keyed.versions.read().count() == 3


def test_compaction_deletes_only_files_from_current_run(open_table, rows, out_dir):
    open_table().append(rows(("a", "x", 0)), 0)
    table = open_table()
    table.append(rows(("a", "x", 1)), 1)
    snapshot_df = table.read()
    table.compact(since=0, before=2)
    assert snapshot_df.count() == 2
    table.append(rows(("a", "x", 2)), 2)
    table.compact(since=2, before=3)
    remaining_writes = sorted(
        folder.name.rpartition("_")[0] for folder in Path(out_dir).glob("dt=a/*")
    )
    assert remaining_writes == ["write=0_0", "write=0_1", "write=2_2"]
    assert_rows_equal(table.read(), [("a", "x", n) for n in range(3)])
