"""Tests that models match or beat naive baselines on holdout data, without data leakage."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from firstlight.plans import predictions
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    make_log_line,
    millis_at,
    query_duckdb,
    make_dau_row,
)

CUTOFF_SQL = "(SELECT max(index_date)::DATE - 8 FROM dau_index)"
TRAINING_FILTER = f"greatest(index_date, dt)::DATE <= {CUTOFF_SQL}"
HOLDOUT_FILTER = f"dt::DATE - {CUTOFF_SQL} BETWEEN 1 AND 7"


def read_metrics(out_dir: str, filename: str):
    (path,) = Path(out_dir).glob(f"run-*/{filename}")
    return json.loads(path.read_text())


def roc_area(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    positive = np.array(labels)
    u_statistic = ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    return u_statistic / (positive.sum() * (~positive).sum())


@pytest.fixture
def other_future(sample_dir, tmp_path):
    """Copy the sample history with different post-cutoff data, to check for leakage."""
    training_rows = query_duckdb(
        f"SELECT * FROM dau_index WHERE {TRAINING_FILTER}", sample_dir
    )
    latest_row = max(query_duckdb("SELECT * FROM dau_index", sample_dir))
    return add_file(tmp_path, "dau_index", [latest_row, *reversed(training_rows)])


def test_return_prediction(spark, sample_dir, other_future, out_dir):
    ground_truth = query_duckdb(
        f"""SELECT mid, bool_or({HOLDOUT_FILTER}), max(dt::DATE - {CUTOFF_SQL}) FILTER ({TRAINING_FILTER}) AS recency
        FROM dau_index GROUP BY mid HAVING recency > -28""",
        sample_dir,
    )
    scores = sorted(
        predictions.return_prediction(spark, sample_dir, out_dir=out_dir).collect()
    )
    mids, returned, recency = zip(*sorted(ground_truth))
    assert [(row.mid, row.returned) for row in scores] == list(zip(mids, returned))
    probabilities = [row.probability for row in scores]
    auc = roc_area(probabilities, returned)
    assert auc >= roc_area(recency, returned)
    assert np.mean(probabilities) == pytest.approx(np.mean(returned), abs=0.08)
    assert read_metrics(out_dir, "quality.json")["roc_area"] == pytest.approx(auc)
    leakage_check_df = predictions.return_prediction(spark, other_future).select(
        "mid", "probability"
    )
    assert_rows_equal(leakage_check_df, zip(mids, probabilities))


def test_forecast(spark, sample_dir, other_future, out_dir):
    def query_channel_dau(condition):
        query = f"SELECT ch, dt, count(DISTINCT mid) FROM dau_index WHERE {condition} GROUP BY ALL"
        return {
            (ch, dt): n
            for ch, dt, n in query_duckdb(query, sample_dir)
            if ch is not None
        }

    def predict_seasonal_naive(row):
        return history.get((row.ch, str(date.fromisoformat(row.dt) - timedelta(7))), 0)

    history = query_channel_dau(TRAINING_FILTER)
    actual = query_channel_dau(HOLDOUT_FILTER)
    forecasts = predictions.dau_forecast(spark, sample_dir, out_dir=out_dir).collect()
    expected_keys = {(ch, dt) for ch, _ in history for _, dt in actual}
    assert_rows_equal(
        [(row[:2], row.actual) for row in forecasts],
        [(key, actual.get(key, 0)) for key in expected_keys],
    )
    assert min(row.forecast for row in forecasts) >= 0
    errors = {
        "actual": sum(row.actual for row in forecasts),
        "forecast_error": sum(abs(row.forecast - row.actual) for row in forecasts),
        "naive_error": sum(
            abs(predict_seasonal_naive(row) - row.actual) for row in forecasts
        ),
    }
    assert errors["forecast_error"] <= errors["naive_error"]
    assert read_metrics(out_dir, "errors.json") == pytest.approx(errors)
    leakage_check_df = predictions.dau_forecast(spark, other_future).drop("actual")
    assert_rows_equal(leakage_check_df, [row[:3] for row in forecasts])


def test_segments_are_compact_and_devices_are_assigned_to_nearest_centroid(
    spark, sample_dir, out_dir
):
    features_sql = ", ".join(
        f"count(*) FILTER (hr::INT // 6 = {n}) / count(*)" for n in range(4)
    )
    query = (
        f"SELECT mid, {features_sql} FROM device_days GROUP BY mid HAVING count(*) >= 5"
    )
    result = predictions.device_segments(spark, sample_dir, out_dir=out_dir).collect()
    assert_rows_equal([row[:5] for row in result], query_duckdb(query, sample_dir))
    points = np.array([row[1:5] for row in result])
    segments = np.array([row[5] for row in result])
    means = np.array([points[segments == n].mean(axis=0) for n in range(4)])
    sq_distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert np.isclose(assigned_sq_distances, sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    centroids = [
        list(centroid.values())
        for centroid in read_metrics(out_dir, "centres.json").values()
    ]
    assert np.allclose(centroids, means, atol=0.01)


def test_models_handle_single_device_active_every_day(spark, tmp_path):
    data_dir = add_file(
        tmp_path, "dau_index", [make_dau_row("a", n) for n in range(-40, 1)]
    )
    assert_rows_equal(
        predictions.device_segments(spark, data_dir), [("a", 0, 1, 0, 0, 0)]
    )
    assert predictions.return_prediction(spark, data_dir).first().probability > 0.5
    assert_rows_equal(
        predictions.dau_forecast(spark, data_dir).select("forecast"), [(1,)] * 7
    )


def test_injected_anomalies_are_detected_and_classified(spark, tmp_path):
    # Synthetic (hour, sender, log line) tuples: normal traffic plus four anomalous devices.
    traffic = [
        (
            n % 20 + view / 60,
            n,
            make_log_line(
                f"d{n}", millis_at(1), start=view == 0, uid=n, ar="1", ch="web"
            ),
        )
        for n in range(200)
        for view in range(2 + n % 5)
    ]
    traffic += [
        (1, n, make_log_line("clone", millis_at(1), False, uid=n, ar=n, ch="web"))
        for n in range(30)
    ]
    traffic += [
        (1, 0, make_log_line("one sender", millis_at(1), False, ar=n, ch="web"))
        for n in range(12)
    ]
    traffic += [
        (n / 20, 0, make_log_line("script", millis_at(1), start=False))
        for n in range(480)
    ]
    traffic += [
        (1 + n / 100, 0, make_log_line("crash_loop", millis_at(1))) for n in range(40)
    ]
    add_file(
        tmp_path,
        "app_logs",
        [(n, timestamp_at(hour), *rest) for n, (hour, *rest) in enumerate(traffic)],
    )
    scores_df = predictions.abnormal_device_scores(
        spark, add_file(tmp_path, "dau_index", [])
    )
    assert scores_df.count() == 204
    flagged_df = scores_df.select("mid", "suspicion").dropna()
    injected_anomalies = [(label, label) for label in ("clone", "script", "crash_loop")]
    assert_rows_equal(flagged_df, [*injected_anomalies, ("one sender", "clone")])


def test_cloned_device_in_sample_is_classified_as_clone(spark, sample_dir):
    scores_df = predictions.abnormal_device_scores(spark, sample_dir)
    [clone] = scores_df.where("mid = 'mid_0000000000'").collect()
    assert clone.suspicion == "clone" and "script" in clone.signs


def test_device_classifier_predicts_holdout_labels(spark, sample_dir):
    result_pdf = predictions.device_kind_prediction(spark, sample_dir).toPandas()
    assert result_pdf["mid"].is_unique and result_pdf["probability"].between(0, 1).all()
    holdout_pdf = result_pdf[result_pdf["held_out"] & result_pdf["verdict"].notna()]
    assert (
        holdout_pdf["verdict"].nunique() == 4
        and (holdout_pdf["kind"] == holdout_pdf["verdict"]).mean() >= 0.8
    )
