"""Shadow test: a retrained model answers real requests beside the current one before it may replace it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import evaluation as ev
from headway.operators import features as feat
from headway.operators import linear
from headway.operators import models as md
from headway.operators import scoring as sc
from headway.operators import split as sp
from headway.plans import training_jobs
from headway.plans.model_jobs import materialise
from headway.plans.panel_jobs import _clean
from headway.plans.series import with_global_index
from headway.session import new_output_dir
from headway.sources import model_store
from headway.sources.tables import Tables

CURRENT_UNTIL, CANDIDATE_UNTIL = dt.datetime(2025, 3, 21), dt.datetime(2025, 3, 28)


def store_ridge_until(rows: DataFrame, until: dt.datetime, periods_per_hour: float, models: str) -> str:
    """Tune and fit the ridge model on all matrix ``rows`` before ``until`` and store it
    with the quantiles of its errors on them.  Returns its name."""
    train = sp.with_fold_segments(rows.filter(F.col("timestamp") < F.lit(until).cast("timestamp_ntz"))).withColumn("split", F.lit("train"))
    fit = md.tune_ridge(train).fit
    scored = linear.with_prediction(train, fit, "pred_best").select("line", F.col("target").alias("actual"), "pred_best")
    name = f"ridge_{until:%Y%m%d_%H%M%S}"
    training_jobs.save_linear(fit, ev.residual_quantiles(scored, "pred_best"), None, periods_per_hour, os.path.join(models, name))
    return name


def features_at_submission(requests: DataFrame, panel: DataFrame, t: Tables, cadence: feat.Cadence) -> DataFrame:
    """Feature rows of valid requests; the delay history ends where each was submitted."""
    asked = requests.withColumn("target_time", F.col("submitted_at").cast("timestamp_ntz"))
    history = sc.history_as_of(asked, panel, cadence)
    rows = sc.request_features(requests, history, t.line_info, t.holidays, t.climate_normals)
    return rows.fillna(0.0, list(sp.NUMERIC_FEATURES))


def shadow_test(
    spark: SparkSession, data_dir: str, current_until: dt.datetime = CURRENT_UNTIL, candidate_until: dt.datetime = CANDIDATE_UNTIL, out_dir: str | None = None
) -> DataFrame:
    """Answer the requests since ``candidate_until`` with two ridge models: the current one,
    trained on all rows before ``current_until``, and a candidate with the rows up to
    ``candidate_until``.  Requests whose delay is not known yet are left out.

    The candidate is promoted, so that scoring loads it (``model_store.serving_model``),
    only if its mean error is lower.  Stored beside the answers (``answers``): both
    models (``models``), and their errors per line and overall with a 95 % interval of
    the difference (``errors``).
    """
    out = out_dir or new_output_dir(spark, "shadow_test")
    models = os.path.join(out, "models")
    t = Tables(spark, data_dir)
    panel = materialise(_clean(spark, data_dir))
    cadence = feat.infer_cadence(feat.positioned(panel))
    # Ordering rows reads them twice, so the features are stored before it.
    rows = with_global_index(materialise(sp.model_matrix(feat.feature_table(panel, t.line_info, cadence))))
    names = {
        "pred_current": store_ridge_until(rows, current_until, cadence.periods_per_hour, models),
        "pred_candidate": store_ridge_until(rows, candidate_until, cadence.periods_per_hour, models),
    }
    model_store.promote(spark, models, names["pred_current"])

    recent = F.col("submitted_at").cast("timestamp_ntz") >= F.lit(candidate_until).cast("timestamp_ntz")
    valid = sc.validate_requests(t.requests.filter(recent), t.line_info, F.col("submitted_at")).filter(F.col("error").isNull())
    answers = features_at_submission(valid, panel, t, cadence)
    for column, name in names.items():
        fit, _ = training_jobs.load_linear(spark, os.path.join(models, name))
        answers = linear.with_prediction(answers, fit, column).withColumn(column, F.greatest(F.col(column), F.lit(0.0)))
    followed = sc.with_actual(answers.select("request_id", "line", "target_time", *names), panel)
    followed.select("request_id", "line", "target_time", *names, "actual").write.parquet(os.path.join(out, "answers"))
    answers = spark.read.parquet(os.path.join(out, "answers"))

    ev.compare_errors(answers, "pred_current", "pred_candidate").write.parquet(os.path.join(out, "errors"))
    overall = spark.read.parquet(os.path.join(out, "errors")).filter(F.col("line").isNull()).first()
    better = overall is not None and overall["mae_b"] < overall["mae_a"]
    if better:
        model_store.promote(spark, models, names["pred_candidate"])
    return answers.withColumn("promote", F.lit(better))
