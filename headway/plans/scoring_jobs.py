"""Forecast jobs: validate and score request tables, and score a horizon."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.status import three_band
from headway.operators import evaluation as ev
from headway.operators import features as feat
from headway.operators import linear
from headway.operators import scoring as sc
from headway.operators.split import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from headway.plans import training_jobs
from headway.plans.model_jobs import materialise
from headway.plans.panel_jobs import _clean
from headway.session import new_output_dir
from headway.sources import model_store
from headway.sources.tables import Tables


def validate_requests(spark: SparkSession, data_dir: str, as_of: dt.datetime = sc.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Check every request; the numbers requested, valid and failed are stored beside the result."""
    out = out_dir or new_output_dir(spark, "validation")
    t = Tables(spark, data_dir)
    checked = sc.validate_requests(t.requests, t.line_info, as_of).select("request_id", "line", "target_time", "error")
    checked.write.parquet(os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    sc.request_counts(checked).write.parquet(os.path.join(out, "counts"))
    return checked


def _valid(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    t = Tables(spark, data_dir)
    return sc.validate_requests(t.requests, t.line_info, as_of).filter(F.col("error").isNull())


def history_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = sc.DEFAULT_AS_OF) -> DataFrame:
    panel = _clean(spark, data_dir)
    cad = feat.infer_cadence(feat.positioned(panel))
    return sc.history_as_of(_valid(spark, data_dir, as_of), panel, cad)


def request_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = sc.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = _valid(spark, data_dir, as_of)
    panel = _clean(spark, data_dir)
    cad = feat.infer_cadence(feat.positioned(panel))
    hist = sc.history_as_of(valid, panel, cad)
    return sc.request_features(valid, hist, t.line_info, t.holidays, t.climate_normals)


def train_scoring_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the last-value model on the whole validated panel and store it with the
    latest run's residual quantiles (pred_best)."""
    t = Tables(spark, data_dir)
    values, mean = sc.last_values(_clean(spark, data_dir))
    preds = t.run_predictions
    run = ev.latest_run_id(preds)
    q = ev.residual_quantiles(preds.filter(F.col("run_id") == F.lit(run)), "pred_best")
    fallback = mean.first()["value"]
    m = model_store.StoredModel(
        kind="last_value", numeric_features=list(NUMERIC_FEATURES), categorical_features=list(CATEGORICAL_FEATURES),
        quantiles=q, run_id=run, values=values, fallback=float(fallback) if fallback is not None else 0.0,
    )
    return model_store.save_model(m, path)


def score_requests(spark: SparkSession, data_dir: str, as_of: dt.datetime = sc.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Batch scoring job: validate all requests, store failures with their reason
    and the request counts, load the stored model once and score the valid ones."""
    out = out_dir or new_output_dir(spark, "scoring")
    t = Tables(spark, data_dir)
    model_path = train_scoring_model(spark, data_dir, os.path.join(out, "model"))
    m = model_store.load_model(spark, model_path)
    sc.validate_requests(t.requests, t.line_info, as_of).write.mode("overwrite").parquet(os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    checked.filter(F.col("error").isNotNull()).select("request_id", "line", "requested_for", "error").write.mode("overwrite").parquet(
        os.path.join(out, "failures")
    )
    sc.request_counts(checked).write.mode("overwrite").parquet(os.path.join(out, "counts"))
    valid = checked.filter(F.col("error").isNull()).select("request_id", "line", "target_time")
    scored = sc.score_with_baseline(valid, m.values, m.fallback, m.quantiles, m.run_id)
    return scored.select("request_id", "line", "target_time", "predicted_delay", "lower", "upper", "status", "run_id")


def verify_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verification job: forecast every past request from what was known when it was
    submitted and compare with the delay that followed.  MAE and coverage per hour of
    lead time are stored beside the result (``by_lead``)."""
    out = out_dir or new_output_dir(spark, "verification")
    t = Tables(spark, data_dir)
    valid = sc.validate_requests(t.requests, t.line_info, F.col("submitted_at")).filter(F.col("error").isNull())
    sc.verify_requests(valid, materialise(_clean(spark, data_dir)), t.run_predictions).write.parquet(os.path.join(out, "verified"))
    verified = spark.read.parquet(os.path.join(out, "verified"))
    sc.error_by_lead(verified).write.parquet(os.path.join(out, "by_lead"))
    return verified


def forecast_horizon(
    spark: SparkSession, data_dir: str, now: dt.datetime = sc.DEFAULT_AS_OF, hours: float = 24, interval_minutes: int = 60, out_dir: str | None = None
) -> DataFrame:
    """Every line scored at regular steps after ``now`` with the stored model."""
    out = out_dir or new_output_dir(spark, "horizon")
    t = Tables(spark, data_dir)
    m = model_store.load_model(spark, train_scoring_model(spark, data_dir, os.path.join(out, "model")))
    rows = sc.horizon_rows(t.line_info, now, hours, interval_minutes)
    scored = sc.score_with_baseline(rows, m.values, m.fallback, m.quantiles, m.run_id)
    return scored.select("line", "target_time", "predicted_delay", "lower", "upper", "status")


def score_with_run(
    spark: SparkSession, data_dir: str, run_dir: str, run_id: str, as_of: dt.datetime = sc.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Serving job: forecast every valid request with the ridge and boosted models
    that a training run stored under ``run_dir``; nothing is fitted again.

    Stored beside the result: invalid requests with their reason (``failures``),
    the requests' feature rows (``features``) and the model features that some
    requests lack (``feature_gaps``; they count as 0, as in training).
    """
    out = out_dir or new_output_dir(spark, "serving")
    t = Tables(spark, data_dir)
    models = os.path.join(run_dir, "models", run_id)
    boosted = model_store.load_model(spark, os.path.join(models, "boosted"))
    ridge, _ = training_jobs.load_linear(spark, os.path.join(models, "ridge"))

    sc.validate_requests(t.requests, t.line_info, as_of).write.parquet(os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    checked.filter(F.col("error").isNotNull()).select("request_id", "line", "requested_for", "error").write.parquet(os.path.join(out, "failures"))
    valid = checked.filter(F.col("error").isNull())
    history = sc.history_as_of(valid, _clean(spark, data_dir), feat.Cadence(None, boosted.periods_per_hour))
    sc.request_features(valid, history, t.line_info, t.holidays, t.climate_normals).write.parquet(os.path.join(out, "features"))
    rows = spark.read.parquet(os.path.join(out, "features"))
    names = list(dict.fromkeys(boosted.numeric_features + ridge.columns))
    sc.feature_gaps(rows, names).write.parquet(os.path.join(out, "feature_gaps"))

    rows = rows.select("request_id", "line", "target_time", *[(F.coalesce(c, F.lit(0.0)) if c in rows.columns else F.lit(0.0)).alias(c) for c in names])
    scored = boosted.trees.transform(linear.with_prediction(rows, ridge, "_ridge"))
    best = F.greatest(F.col("prediction"), F.lit(0.0))
    return sc.with_residual_quantiles(scored, boosted.quantiles).select(
        "request_id", "line", "target_time", F.greatest(F.col("_ridge"), F.lit(0.0)).alias("pred_ridge"), best.alias("pred_best"),
        F.greatest(best + F.col("_q025"), F.lit(0.0)).alias("lower"), F.greatest(best + F.col("_q975"), F.lit(0.0)).alias("upper"),
        three_band(best).alias("status"), F.lit(run_id).alias("run_id"),
    )


def score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a run on the collected panel, then serve the requests from it."""
    run_dir, run_id = new_output_dir(spark, "training"), training_jobs.new_run_id()
    training_jobs.train_run(spark, data_dir, run_dir, run_id)
    return score_with_run(spark, data_dir, run_dir, run_id)
