"""Jobs over a run's stored hold-out predictions: metrics, intervals, reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headway.operators import evaluation as ev
from headway.operators import network, probabilities
from headway.operators import reports as rp
from headway.session import new_output_dir
from headway.sources import run_store
from headway.sources.tables import Tables


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_run(Tables(spark, data_dir).run_predictions)


def regression_metrics(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.regression_metrics(_latest(spark, data_dir), pred)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_comparison(_latest(spark, data_dir))


def per_line_metrics(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.per_line_metrics(_latest(spark, data_dir), pred)


def residual_quantiles(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.residual_quantiles(_latest(spark, data_dir), pred)


def block_bootstrap_ci(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.block_bootstrap_ci(_latest(spark, data_dir), pred)


def interval_calibration(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.interval_calibration(Tables(spark, data_dir).run_predictions, pred)


def per_line_head_to_head(spark: SparkSession, data_dir: str, pred_a: str = "pred_best", pred_b: str = "pred_naive") -> DataFrame:
    return ev.per_line_head_to_head(_latest(spark, data_dir), pred_a, pred_b)


def residual_histogram(spark: SparkSession, data_dir: str, pred: str = "pred_best", k: int = 50) -> DataFrame:
    return ev.residual_histogram(_latest(spark, data_dir), pred, k)


def status_confusion(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.status_confusion(_latest(spark, data_dir), pred)


def residual_series(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return ev.residual_series(_latest(spark, data_dir), pred)


def run_tables(spark: SparkSession, data_dir: str, run: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store every run's predictions partitioned by run id, export the chosen run
    as CSV, and return that run (default: the latest) as read back."""
    root = out_dir or new_output_dir(spark, "runs")
    preds = Tables(spark, data_dir).run_predictions
    run_store.store_run_table(preds, root)
    run_store.export_run_csv(spark, root, os.path.join(root, "export"), run)
    return run_store.read_run_table(spark, root, run)


def slice_predictions(spark: SparkSession, data_dir: str, lines: list[str] | None = None, start=None, end=None) -> DataFrame:
    return rp.slice_predictions(_latest(spark, data_dir), lines, start, end)


def network_snapshot(spark: SparkSession, data_dir: str, pred: str = "pred_best", at=None) -> DataFrame:
    return rp.network_snapshot(_latest(spark, data_dir), Tables(spark, data_dir).line_info, pred, at)


def snapshot_status_counts(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.snapshot_status_counts(network_snapshot(spark, data_dir, pred))


def station_delays(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.station_delays(network_snapshot(spark, data_dir, pred), Tables(spark, data_dir).line_stations)


def line_summary(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.line_summary(_latest(spark, data_dir), pred)


def line_hour_heatmap(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.line_hour_heatmap(_latest(spark, data_dir), pred)


def hourly_profile(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.hourly_profile(_latest(spark, data_dir), pred)


def recent_error_band(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.recent_error_band(_latest(spark, data_dir), pred)


def line_leaderboard(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    return rp.line_leaderboard(_latest(spark, data_dir), Tables(spark, data_dir).line_info, pred)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.score_scenarios(Tables(spark, data_dir).scenarios, _latest(spark, data_dir))


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.sensitivity_sweep(score_scenarios(spark, data_dir))


def residual_dependence(spark: SparkSession, data_dir: str, pred: str = "pred_best") -> DataFrame:
    """Per timestamp of the latest run: are lines that share stations wrong together?"""
    return network.residual_dependence(_latest(spark, data_dir), Tables(spark, data_dir).line_stations, pred)


def status_probabilities(spark: SparkSession, data_dir: str, pred: str = "pred_best", out_dir: str | None = None) -> DataFrame:
    """Probability of each status for every forecast of the latest run; stores them with
    a report of how often each status followed, by tenth of probability."""
    out = out_dir or new_output_dir(spark, "status_probabilities")
    probabilities.status_probabilities(Tables(spark, data_dir).run_predictions, pred).write.parquet(os.path.join(out, "probabilities"))
    stored = spark.read.parquet(os.path.join(out, "probabilities"))
    probabilities.probability_calibration(stored, _latest(spark, data_dir)).write.parquet(os.path.join(out, "calibration"))
    return stored
