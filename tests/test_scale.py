"""Tests for query plans and for large-input code paths, forced on small datasets."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    spark_partition_id,
)

from firstlight import files, workspace
from firstlight.cli import jobs
from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.operators.components import connected_components
from firstlight.operators.delivery import undelivered_lines
from firstlight.operators.search import index_requests, match_requests
from firstlight.operators.skew import join_lookup, with_row_number
from firstlight.sinks.keyed_table import KeyedTable
from firstlight.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    get_query_plan,
    settings,
    make_df,
)

JOBS = jobs()
WITH_LOOKUPS = [
    "archive_topic_reconcile",
    "salvage_startups",
    "seen_set_check",
    "restore_lost_documents",
    "resume_positions",
    "record_delivery_audit",
    "search_batch",
    "device_account_groups",
    "person_dau",
]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(30_000).withColumn("key", expr("IF(id % 3 = 0, 0, id)"))


@pytest.mark.parametrize("name", WITH_LOOKUPS)
def test_results_match_sql_without_broadcast_joins(spark, odd_dir, no_broadcasts, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcasts):
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = join_lookup(skewed, lookup_df, ["key"], ["id"], "left")
        assert "Broadcast" not in get_query_plan(joined_df)
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert joined_pdf["task"].value_counts().max() < 30_000 / 10
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left"))


def test_undelivered_lines_scans_and_shuffles_logs_once(spark, odd_dir, no_broadcasts):
    logs_df, records_df = (
        read_table(spark, odd_dir, name) for name in ("app_logs", "topic_records")
    )
    plan = get_query_plan(undelivered_lines(logs_df, records_df))
    assert plan.count("app_logs.parquet") == 1
    assert len(re.findall(r"\) Exchange\nInput .*\bbody#", plan)) == 1


def test_unfiltered_search_spreads_movies_across_partitions(spark, no_broadcasts):
    movies_df = make_table_df(
        spark, "movies", [(str(n), n, "x", 1.0, []) for n in range(3000)]
    )
    searches = index_requests(
        make_table_df(spark, "search_requests", [(1, None, None, None, 0, 5)])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches_df = match_requests(movies_df, searches)
        partition_counts = matches_df.groupBy(spark_partition_id()).count().toPandas()
    assert (
        partition_counts["count"].sum() == 3000
        and partition_counts["count"].max() < 3000 / 3
    )


def test_lookup_lists_only_matching_partitions(spark, out_dir, monkeypatch):
    schema = "name string, id int"
    names = ["a/*=", "", "untouched"]
    table = KeyedTable(spark, out_dir, schema, ["name", "id"], ["name"])
    table.upsert(make_df(spark, schema, [(name, 1) for name in names]), 0)
    listed_paths, original_find = [], files.find

    def spy_find(*args):
        listed_paths.extend(original_find(*args))
        return original_find(*args)

    monkeypatch.setattr(files, "find", spy_find)
    keys_df = make_df(spark, schema, [(name, 1) for name in names[:2]])
    assert_rows_equal(table.matching(keys_df, 1), keys_df)
    assert len(listed_paths) == 2 and not any(
        "untouched" in path for path in listed_paths
    )


def test_scratch_space_deletes_temp_tables_on_exit_and_keeps_results(spark):
    with workspace.scratch_space(spark) as persist_result:
        scratch_df = workspace.materialize(spark.range(3))
        paths = scratch_df.inputFiles()
        result_df = persist_result(scratch_df)
    assert result_df.count() == 3 and not any(
        files.exists(spark, path) for path in paths
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_startup_json",
        "log_field_profile",
        "movie_index_merge",
        "search_alerts_stream",
    ],
)
def test_jobs_leave_session_conf_unchanged(spark, empty_dir, name):
    original_conf = spark.conf.getAll
    JOBS[name](spark, empty_dir).collect()
    assert (
        spark.conf.getAll == original_conf
        and not original_conf.keys() & ALLOW_DUPLICATE_KEYS_CONF.keys()
    )


def test_lookup_over_byte_limit_is_not_broadcast(spark, skewed, no_broadcasts):
    def is_broadcast(length: int) -> bool:
        lookup_df = make_df(spark, "key bigint, text string", [(0, "x" * length)])
        return "Broadcast" in get_query_plan(
            join_lookup(skewed, lookup_df, ["key"], ["id"])
        )

    with settings(spark, {"spark.firstlight.maxBroadcastBytes": "1000"}):
        assert is_broadcast(10) and not is_broadcast(1000)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_distributed_row_number_matches_window_function(spark, skewed, group):
    order_by = [(col("id") % 7).desc(), col("id")]
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            with_row_number(skewed, "n", group, order_by),
            skewed.withColumn("n", row_number),
        )


def test_connected_components_handles_chain_star_and_cycles(spark):
    node_ids = [f"n{n}" for n in random.Random(5).sample(range(10**6), 1000)]
    chain, star = node_ids[:600], node_ids[600:940]
    cycles = [node_ids[n : n + 3] for n in range(940, 1000, 3)]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(cycle[n - 1], cycle[n]) for cycle in cycles for n in range(3)]
    labels_df = connected_components(make_df(spark, "a string, b string", edges))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_rows_equal(
        components_df.select("nodes"),
        [(sorted(nodes),) for nodes in [chain, star, *cycles]],
    )


@pytest.mark.parametrize(
    "name", ["parse_startups", "late_startups", "day_replay_ranges"]
)
def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert "EqualTo(topic,STARTUP)" in plan and "record_key" not in plan
    assert plan.count("from_json(StructField(common,StructType") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["activity_streaks", "rolling_actives", "retention_cohorts"]
)
def test_history_is_column_pruned_and_shuffled_by_device_once(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert "uid" not in plan
    assert (
        sum(
            "hashpartitioning(" in line and "mid#" in line for line in plan.splitlines()
        )
        == 1
    )


def test_first_search_page_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(JOBS["movie_search"](spark, sample_dir, quiet=True))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_job_folder_uses_configured_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.resolve_job_folder(configured_session, "job").startswith(
        "hdfs:///shared/firstlight/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_job_folder(make_fake_session({}), "job")
