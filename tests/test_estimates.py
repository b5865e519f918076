"""Tests that estimates stay within their error bounds, including when sketches are at capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, when

from firstlight.operators import sketches
from firstlight.plans import ingest, live_metrics, reports, seen_sets
from tests.support import (
    add_file,
    assert_rows_equal,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
    query_duckdb,
)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def devices(spark, start, stop):
    mid = concat(lit("m"), "id").alias("mid")
    return spark.range(start, stop).select(lit(day(0)).alias("dt"), mid)


def test_daily_estimates(spark, data_dir):
    exact = dict(
        query_duckdb(
            "SELECT dt, count(DISTINCT mid) FROM startups GROUP BY dt", data_dir
        )
    )
    assert dict(live_metrics.approx_dau_stream(spark, data_dir).collect()) == close_to(
        exact
    )


def test_high_cardinality_daily_sketch_survives_restarts_and_ignores_duplicates(
    spark, tmp_path, out_dir
):
    def ingest_and_estimate(device_ids):
        startups = [
            make_topic_record(n, 1, make_log_line(f"m{n}", millis_at(1)))
            for n in device_ids
        ]
        data_dir = add_file(tmp_path, "topic_records", startups)
        return (
            live_metrics.approx_dau_stream(spark, data_dir, out_dir=out_dir)
            .first()
            .dau_estimate
        )

    assert ingest_and_estimate(range(40_000)) == close_to(40_000)
    updated_estimate = ingest_and_estimate(range(30_000, 70_000))
    assert updated_estimate == close_to(70_000)
    assert ingest_and_estimate(range(20_000)) == updated_estimate


def test_rolling_estimates(spark, data_dir):
    exact = query_duckdb(
        """SELECT d.dt, d.ch, count(DISTINCT mid) FILTER (d.dt::DATE - i.dt::DATE < 7),
            count(DISTINCT mid)
        FROM (SELECT DISTINCT dt, ch FROM dau_index) d JOIN dau_index i
            ON i.ch IS NOT DISTINCT FROM d.ch AND d.dt::DATE - i.dt::DATE BETWEEN 0 AND 29
        GROUP BY ALL""",
        data_dir,
    )
    estimates = reports.approx_rolling_actives(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: close_to(row[2:]) for row in exact
    }


def test_rolling_estimates_at_high_cardinality(spark):
    next_week_df = devices(spark, 100_000, 300_000).withColumn("dt", lit(day(7)))
    index_df = (
        devices(spark, 0, 200_000).union(next_week_df).withColumn("ch", lit("web"))
    )
    estimates_df = sketches.estimate_rolling_actives(
        sketches.build_daily_channel_sketches(index_df)
    )
    assert max(estimates_df.collect())[2:] == close_to((200_000, 300_000))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    seen = set(query_duckdb("SELECT dt, mid FROM seen_devices", data_dir))
    results = seen_sets.approx_seen_filter(spark, data_dir).collect()
    device_days = query_duckdb("SELECT DISTINCT dt, mid FROM startups", data_dir)
    assert_rows_equal([row[:2] for row in results], device_days)
    assert all(row.maybe_seen for row in results if row[:2] in seen)
    false_positive_flags = [row.maybe_seen for row in results if row[:2] not in seen]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_scales_with_set_size(spark):
    bloom_df = sketches.build_bloom_filter(devices(spark, 0, 100_000))
    assert "mid" not in bloom_df.columns
    members_df = sketches.probe_bloom_filter(devices(spark, 0, 100_000), bloom_df)
    non_members_df = sketches.probe_bloom_filter(
        devices(spark, 100_000, 200_000), bloom_df
    )
    assert members_df.filter("NOT maybe_seen").isEmpty()
    assert non_members_df.filter("maybe_seen").count() < 1000


def assert_heavy_hitters(result_df, exact_counts: Counter):
    totals = Counter()
    for (ingest_dt, _), count in exact_counts.items():
        totals[ingest_dt] += count
    estimates = {row[:2]: row.line_estimate for row in result_df.collect()}
    assert estimates.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.01 * totals[key[0]]
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.005 * totals[key[0]]
            >= abs(estimate - exact_counts[key])
        )


def test_heavy_devices(spark, data_dir):
    lines = query_duckdb(
        "SELECT ingest_dt, mid FROM log_lines WHERE reason IS NULL", data_dir
    )
    assert_heavy_hitters(ingest.heavy_devices(spark, data_dir), Counter(lines))


def test_heavy_devices_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    mid = (
        when(row_id % 100 == 0, "one percent")
        .when(row_id % 201 == 1, "light")
        .when(row_id % 3 == 0, "hot")
    )
    lines_df = spark.range(90_000).select(
        lit(day(0)).alias("ingest_dt"),
        mid.otherwise(row_id.cast("string")).alias("mid"),
    )
    assert_heavy_hitters(
        sketches.find_frequent_devices(lines_df),
        Counter(map(tuple, lines_df.collect())),
    )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    query = """SELECT ingest_dt, epoch_us(received_at) // 1000 - ts AS delay
        FROM log_lines WHERE reason IS NULL"""
    for ingest_dt, delay in sorted(query_duckdb(query, data_dir)):
        delays[ingest_dt].append(delay)
    result = ingest.arrival_delay_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(dt, len(values)) for dt, values in delays.items()],
    )
    for ingest_dt, count, *percentiles in result:
        for quantile, value in zip([0.5, 0.95, 0.99], percentiles):
            min_rank = bisect_left(delays[ingest_dt], value) + 1
            max_rank = bisect_right(delays[ingest_dt], value)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
