"""Model training and scoring jobs. Each run saves its model and metrics to a new directory."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object, lit

from firstlight import files
from firstlight.defaults import ZONE
from firstlight.models import abnormal, device_kinds, forecast, returns, segments
from firstlight.models.holdout import last_cutoff
from firstlight.operators.logs import parse_lines, filter_valid
from firstlight.operators.per_row import ensure_parallelism
from firstlight.plans.inputs import read_parsed_logs, read_device_days
from firstlight.schemas import COMMON_FIELDS
from firstlight.sinks.tables import publish
from firstlight.sources.tables import read_table
from firstlight.workspace import cached, resolve_job_folder, new_run_folder

log = logging.getLogger(__name__)


def return_prediction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict which recently active devices return within a week, and evaluate on the last week.

    Returns one row per device active in the 28 days before the last complete week, with its
    predicted ``probability`` and whether it ``returned``. The model is trained only on earlier data.
    Evaluation metrics are written to ``quality.json``.
    """
    run_dir = new_run_folder(resolve_job_folder(spark, "return-model", out_dir))
    index_df = read_table(spark, data_dir, "dau_index")
    cutoff = last_cutoff(index_df)
    returns.train(index_df, cutoff).save(f"{run_dir}/model")
    model = LogisticRegressionModel.load(f"{run_dir}/model")
    scores_df = publish(
        returns.score(model, returns.device_activity_features(index_df, cutoff)),
        f"{run_dir}/scores",
    )
    _report(spark, f"{run_dir}/quality.json", returns.quality(scores_df))
    return scores_df


def device_segments(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Cluster devices into four segments by the time of day at which they first open the app.

    Returns one row per device with at least five active days: the share of those days that began at
    night, in the morning, afternoon and evening, and its ``segment``. The centroids are written to
    ``centres.json``.
    """
    run_dir = new_run_folder(resolve_job_folder(spark, "segments", out_dir))
    device_days_df = read_device_days(spark, data_dir, "hr")
    shares_df = publish(segments.day_part_shares(device_days_df), f"{run_dir}/shares")
    centroids = segments.fit_centroids(shares_df)
    centroids_by_segment = {
        segment: dict(zip(segments.DAY_PARTS, centroid))
        for segment, centroid in enumerate(centroids)
    }
    _report(spark, f"{run_dir}/centres.json", centroids_by_segment)
    return segments.with_segment(shares_df, centroids)


def dau_forecast(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Forecast each channel's active devices a week ahead, and backtest on the last week.

    Returns one row per channel and day of the last complete week, with a ``forecast`` based only on
    earlier data and the ``actual`` count. ``errors.json`` compares the forecast with a seasonal
    naive baseline that repeats the previous week.
    """
    run_dir = new_run_folder(resolve_job_folder(spark, "forecast", out_dir))
    index_df = read_table(spark, data_dir, "dau_index")
    forecast_df = publish(
        forecast.forecast_week(index_df, last_cutoff(index_df)), f"{run_dir}/forecast"
    )
    _report(spark, f"{run_dir}/errors.json", forecast.errors(forecast_df))
    return forecast_df.drop("naive")


def abnormal_device_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = abnormal.THRESHOLD,
    zone: str = ZONE,
) -> DataFrame:
    """Score devices for signs of clones, scripts and crash loops, to exclude them from the counts.

    Returns one row per device with valid lines: its signals, a score per anomaly type, the types
    above ``threshold`` as ``signs``, and its ``suspicion`` score. Baselines are fitted on all
    devices without labels and written to ``norms.json``.
    """
    run_dir = new_run_folder(resolve_job_folder(spark, "abnormal-devices", out_dir))
    required_columns = [
        "mid",
        "uid",
        "ar",
        "ch",
        "sender_id",
        "received_at",
        "ingest_dt",
        "is_startup",
    ]
    with cached(
        filter_valid(read_parsed_logs(spark, data_dir, zone)).select(*required_columns)
    ) as logs_df:
        history_df = read_table(spark, data_dir, "dau_index")
        signals_df = publish(
            abnormal.device_signals(logs_df, history_df), f"{run_dir}/signals"
        )
    baselines = abnormal.fit_baselines(signals_df)
    _report(spark, f"{run_dir}/norms.json", baselines)
    return abnormal.score_devices(signals_df, baselines, threshold)


def device_kind_prediction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a clone, script and crash loop classifier on manual labels, and classify all devices.

    Returns one row per device with valid lines from either collector: its predicted ``kind`` and
    ``probability``, and its latest ``verdict``, if any. Labels of ``held_out`` devices are used only
    for evaluation; per-class recall is written to ``quality.json``.
    """
    run_dir = new_run_folder(resolve_job_folder(spark, "device-kinds", out_dir))
    app_logs_df, edge_logs_df = (
        read_table(spark, data_dir, name).withColumn("collector", lit(name))
        for name in ("app_logs", "edge_logs")
    )
    handset = get_json_object("body", "$.common.model").alias("handset")
    required_columns = [
        *COMMON_FIELDS,
        "collector",
        "sender_id",
        "ts",
        "is_startup",
        handset,
    ]
    with cached(
        filter_valid(
            parse_lines(ensure_parallelism(app_logs_df.union(edge_logs_df)), "body")
        ).select(required_columns)
    ) as logs_df:
        labels_df = device_kinds.latest_verdicts(
            read_table(spark, data_dir, "device_reviews")
        )
        features_df = device_kinds.device_features(logs_df).join(
            labels_df, "mid", "left"
        )
        devices_df = publish(features_df, f"{run_dir}/features")
    model = device_kinds.train(devices_df)
    if model:
        model.save(f"{run_dir}/model")
    predictions_df = publish(
        device_kinds.predict(model, devices_df), f"{run_dir}/kinds"
    )
    _report(spark, f"{run_dir}/quality.json", device_kinds.evaluate(predictions_df))
    return predictions_df


def _report(spark: SparkSession, path: str, figures: dict) -> None:
    files.write_json(spark, path, figures)
    log.info("%s: %s", path, figures)
