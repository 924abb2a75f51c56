"""The training run and the model experiments: explanations, ablation, feature
sets, learning curves and model storage."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators import arima, boosting
from headway.operators import evaluation as ev
from headway.operators import explain as ex
from headway.operators import features as feat
from headway.operators import linear
from headway.operators import models as md
from headway.operators import quality
from headway.operators import split as sp
from headway.operators.scoring import last_values
from headway.plans.model_jobs import matrix_of_split, prepared_matrix, split_panel
from headway.plans.series import with_global_index
from headway.session import new_output_dir
from headway.sources import model_store, run_store
from headway.sources.tables import Tables

# Feature groups removed one at a time by the ablation.
FEATURE_GROUPS = {
    "temporal": ["is_weekend", "hour", "day_of_week", "month", "peak_time", "is_holiday", "hour_sin", "hour_cos", "is_late_night", "is_early_morning"],
    "weather": ["temp_c", "precipitation_mm", "humidity", "temp_delta_1h", "precipitation_delta_1h", "precipitation_x_temp"],
    "network": ["network_avg_delay", "network_delay_volatility", "lines_disrupted_ratio", "is_network_wide_disruption"],
    "historical": ["lag_delay_1", "lag_delay_3", "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate"],
    "line_metadata": ["line_length_km", "n_stations", "n_interchange_stations", "is_deep_tube", "zone_coverage", "trains_per_hour", "service_headway_min", "capacity_pressure", "line"],
}
# The earlier 21-feature list: ten calendar and weather panel columns, history,
# cyclic hour, two interactions, and the line.
REDUCED_FEATURES = [
    "temp_c", "precipitation_mm", "humidity", "crowding_index", "is_weekend", "hour", "day_of_week", "month", "peak_time", "is_holiday",
    "lag_delay_1", "lag_delay_3", "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate",
    "hour_sin", "hour_cos", "crowding_x_peak", "precipitation_x_temp", "line",
]
FULL_FEATURES = list(sp.NUMERIC_FEATURES) + ["line"]
LEARNING_FRACTIONS = [round(0.1 * i, 1) for i in range(1, 11)]
MIN_LEARNING_ROWS = 10


def _fit_ridge(spark: SparkSession, data_dir: str):
    m = prepared_matrix(spark, data_dir)
    return m, md.tune_ridge(m)


# ----------------------------------------------------------- explanations


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    m, res = _fit_ridge(spark, data_dir)
    return ex.feature_attributions(m.filter(F.col("split") == "test"), res.fit)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    m, res = _fit_ridge(spark, data_dir)
    return ex.global_importance(m.filter(F.col("split") == "test"), res.fit)


def local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    m, res = _fit_ridge(spark, data_dir)
    return ex.local_explanations(m.filter(F.col("split") == "test"), res.fit)


def tree_attributions(spark: SparkSession, data_dir: str, background_rows: int = ex.BACKGROUND_ROWS, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Interventional Shapley values of the boosted model for every test row,
    against a seeded background sample of at most ``background_rows`` train rows."""
    m = prepared_matrix(spark, data_dir)
    return _attribute_trees(md.fit_boosted(m.filter(F.col("split") == "train"), seed), m, background_rows, seed)


def _attribute_trees(model: boosting.BoostedTrees, m: DataFrame, background_rows: int, seed: int) -> DataFrame:
    background = m.filter(F.col("split") == "train").orderBy(F.xxhash64(F.lit(seed), "timestamp", "line")).limit(background_rows)
    return ex.tree_attributions(m.filter(F.col("split") == "test"), model, background)


# ------------------------------------------------------------ the training run


def new_run_id(now: dt.datetime | None = None) -> str:
    return "run_" + (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def train_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Whole training job: validate and quarantine the panel, build features,
    split, fit the last-value baseline, tuned ridge and boosted trees; store the
    hold-out predictions, metrics per model, residual quantiles, bootstrap
    intervals, the train and test feature matrix and the fitted models with their
    feature lists under the run id.
    Returns the stored hold-out predictions."""
    out = out_dir or new_output_dir(spark, "training")
    run_id = run_id or new_run_id()
    t = Tables(spark, data_dir)
    res = quality.clean_panel(t.observations, t.line_info)
    res.quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine", run_id))
    res.rule_counts.write.mode("overwrite").parquet(os.path.join(out, "rule_counts", run_id))
    panel = sp.split_with_segments(res.panel)
    cadence = feat.infer_cadence(feat.positioned(panel.select("line", "timestamp")))
    m = matrix_of_split(panel, t.line_info, cadence)

    run_store.store_run_table(m.withColumn("run_id", F.lit(run_id)), out, "features")

    naive = md.last_value_baseline(panel).select("timestamp", "line", F.col("prediction").alias("pred_naive"))
    ridge = md.tune_ridge(m)
    boosted = md.fit_boosted(m.filter(F.col("split") == "train"), seed)
    test = linear.with_prediction(m.filter(F.col("split") == "test"), ridge.fit, "pred_ridge")
    scored = boosted.transform(test).withColumnRenamed("prediction", "pred_best")
    preds = scored.join(naive, ["timestamp", "line"]).select(
        F.lit(run_id).alias("run_id"), "timestamp", "line", F.col("target").alias("actual"), "pred_naive", "pred_ridge", F.col("pred_best").cast("double")
    )
    run_store.store_run_table(preds, out, "predictions")
    stored = run_store.read_run_table(spark, out, run_id, "predictions")
    run_store.store_run_table(ev.model_comparison(stored).withColumn("run_id", F.lit(run_id)), out, "metrics")
    q = ev.residual_quantiles(stored, "pred_best")
    run_store.store_run_table(q.withColumn("run_id", F.lit(run_id)), out, "residual_quantiles")
    q = run_store.read_run_table(spark, out, run_id, "residual_quantiles").drop("run_id")  # each model stores them, too
    boot = ev.block_bootstrap_ci(stored, "pred_best")
    run_store.store_run_table(boot.withColumn("run_id", F.lit(run_id)), out, "bootstrap")
    models = os.path.join(out, "models", run_id)
    model_store.save_model(
        model_store.StoredModel(
            kind="trees", numeric_features=list(sp.NUMERIC_FEATURES), categorical_features=list(sp.CATEGORICAL_FEATURES), quantiles=q,
            run_id=run_id, periods_per_hour=cadence.periods_per_hour, trees=boosted,
        ),
        os.path.join(models, "boosted"),
    )
    save_linear(ridge.fit, q, run_id, cadence.periods_per_hour, os.path.join(models, "ridge"))
    values, mean = last_values(panel.filter(F.col("split") == "train"))
    model_store.save_model(
        model_store.StoredModel(
            kind="last_value", numeric_features=list(sp.NUMERIC_FEATURES), categorical_features=list(sp.CATEGORICAL_FEATURES), quantiles=q,
            run_id=run_id, periods_per_hour=cadence.periods_per_hour, values=values, fallback=float(mean.first()["value"] or 0.0),
        ),
        os.path.join(models, "last_value"),
    )
    return stored.select("timestamp", "line", "actual", "pred_naive", "pred_ridge", "pred_best", "run_id")


def explain_stored_run(spark: SparkSession, run_dir: str, run_id: str, background_rows: int = ex.BACKGROUND_ROWS, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Explanation job: how much each feature drives the ridge and the boosted model of
    a stored run, over its test rows.  Nothing is fitted again; the importances are
    stored with the run.  Means are rounded, so that summing in another order does not
    change a row or its rank."""
    m = run_store.read_run_table(spark, run_dir, run_id, "features")
    models = os.path.join(run_dir, "models", run_id)
    fit, _ = load_linear(spark, os.path.join(models, "ridge"))
    ridge = ex.linear_importance(m.filter(F.col("split") == "test"), fit).select("feature", F.round("importance", 9).alias("ridge_importance"))
    trees = _attribute_trees(model_store.load_model(spark, os.path.join(models, "boosted")).trees, m, background_rows, seed)
    best = trees.groupBy("feature").agg(F.round(F.avg(F.abs("contribution")), 9).alias("best_importance"))
    # One row per feature reaches this window.
    rank = F.row_number().over(Window.orderBy(F.col("best_importance").desc(), "feature")).cast("int").alias("rank")
    rows = ridge.join(best, "feature").select(F.lit(run_id).alias("run_id"), "feature", "ridge_importance", "best_importance", rank)
    run_store.store_run_table(rows, run_dir, "importances")
    return run_store.read_run_table(spark, run_dir, run_id, "importances")


def explain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a run on the collected panel, then explain it from the store."""
    run_dir, run_id = new_output_dir(spark, "training"), new_run_id()
    train_run(spark, data_dir, run_dir, run_id)
    return explain_stored_run(spark, run_dir, run_id)


def save_linear(fit, quantiles: DataFrame, run_id: str | None, periods_per_hour: float | None, path: str) -> str:
    extra = {
        "intercept": float(fit.intercept), "weights": [float(w) for w in fit.weights], "line_coef": fit.line_coef,
        "alpha": float(fit.alpha), "y_mean": float(fit.y_mean), "mean": [float(v) for v in fit.mean],
        "line_share": fit.line_share, "lines": fit.lines,
    }
    m = model_store.StoredModel(
        kind="linear", numeric_features=list(fit.columns), categorical_features=["line"], quantiles=quantiles, run_id=run_id,
        periods_per_hour=periods_per_hour, values=quantiles.sparkSession.createDataFrame([], "line string, value double"), extra=extra,
    )
    return model_store.save_model(m, path)


def load_linear(spark: SparkSession, path: str):
    from headway.operators.linear import LinearFit

    m = model_store.load_model(spark, path)
    e = m.extra
    return LinearFit(
        columns=m.numeric_features, intercept=e["intercept"], weights=np.array(e["weights"]), line_coef=e["line_coef"],
        mean=np.array(e["mean"]), lines=e["lines"], y_mean=e["y_mean"], alpha=e["alpha"], line_share=e["line_share"],
    ), m


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned ridge model with its feature lists and residual quantiles,
    reload it as another job would, and score the test rows with both: the
    reloaded model must give identical predictions."""
    m, res = _fit_ridge(spark, data_dir)
    test = m.filter(F.col("split") == "test")
    scored = linear.with_prediction(test, res.fit)
    q = ev.residual_quantiles(scored.select("line", F.col("target").alias("actual"), F.col("prediction").alias("pred_best")), "pred_best")
    path = save_linear(res.fit, q, None, None, os.path.join(new_output_dir(spark, "model_store"), "ridge"))
    loaded, stored = load_linear(spark, path)
    out = linear.with_prediction(scored, loaded, "reloaded_prediction").select("timestamp", "line", "prediction", "reloaded_prediction")
    return out.withColumn("identical", F.col("prediction") == F.col("reloaded_prediction"))


# ------------------------------------------------------------- experiments


def _boosted_metrics(m: DataFrame, feature_lists: list[list[str]], seed: int) -> list[tuple[float, float, float]]:
    """Test MAE, RMSE and R2 of the boosted configuration on each list of features, fitted side by side."""
    settings = replace(md.BOOSTED, seed=seed)
    models = boosting.fit(m.filter(F.col("split") == "train"), list(sp.NUMERIC_FEATURES), [boosting.Task(settings, features=tuple(f)) for f in feature_lists])
    scored = boosting.with_predictions(m.filter(F.col("split") == "test"), models).select("target", F.posexplode("_predictions").alias("_model", "prediction"))
    found = {r["_model"]: r for r in scored.groupBy("_model").agg(*ev.metric_aggs(F.col("target"), F.col("prediction"))).collect()}  # one row for each list
    return [tuple(float(found[i][c]) for c in ("mae", "rmse", "r2")) for i in range(len(models))]


def feature_ablation(spark: SparkSession, data_dir: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Refit the boosted configuration without each feature group; report test
    metrics and the MAE change against the full model, beside the mean baseline."""
    m = prepared_matrix(spark, data_dir)
    configs = [("full", FULL_FEATURES)]
    for g, cols in FEATURE_GROUPS.items():
        kept = [c for c in FULL_FEATURES if c not in cols]
        if len(kept) < len(FULL_FEATURES):
            configs.append((f"without_{g}", kept))
    metrics = _boosted_metrics(m, [features for _, features in configs], seed)
    results = [(name, len(features), *values) for (name, features), values in zip(configs, metrics)]
    mean = m.filter(F.col("split") == "train").agg(F.avg("target")).first()[0]
    r = m.filter(F.col("split") == "test").agg(*ev.metric_aggs(F.col("target"), F.lit(float(mean)))).first()
    results.append(("mean_baseline", 0, float(r["mae"]), float(r["rmse"]), float(r["r2"])))
    full_mae = results[0][2]
    rows = [(c, n, mae, rmse, r2, mae - full_mae, 0.0 if c == "full" else 100.0 * (mae - full_mae) / full_mae) for c, n, mae, rmse, r2 in results]
    return spark.createDataFrame(rows, "configuration string, n_features int, mae double, rmse double, r2 double, mae_delta double, mae_delta_pct double")


def feature_set_comparison(spark: SparkSession, data_dir: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """The boosted configuration on the earlier 21-feature list and on all 37."""
    red, full = _boosted_metrics(prepared_matrix(spark, data_dir), [REDUCED_FEATURES, FULL_FEATURES], seed)
    pct = 100.0 * (red[0] - full[0]) / red[0] if red[0] else None
    rows = [("reduced", len(REDUCED_FEATURES), *red, pct), ("full", len(FULL_FEATURES), *full, pct)]
    return spark.createDataFrame(rows, "name string, n_features int, mae double, rmse double, r2 double, mae_reduction_pct double")


def learning_sizes(n: int) -> list[int]:
    """Rows in each tenth of ``n`` rows, counted in whole numbers, at least ``MIN_LEARNING_ROWS`` where there are so many."""
    return [min(n, max(MIN_LEARNING_ROWS, i * n // 10)) for i in range(1, 11)]


def learning_curve(spark: SparkSession, data_dir: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Fit the boosted configuration on the earliest 10%, 20% .. 100% of training rows
    (at least 10) and report train and test MAE, convergence and a bias/variance
    diagnosis.  The ten models grow side by side over one set of passes."""
    m = prepared_matrix(spark, data_dir)
    rows = with_global_index(m.drop("row_index"), name="_li")  # training rows come first
    train = rows.filter(F.col("split") == "train")
    sizes = learning_sizes(train.count())
    models = boosting.fit(train, list(sp.NUMERIC_FEATURES), [boosting.Task(replace(md.BOOSTED, seed=seed), until=k) for k in sizes], "_li")
    scored = boosting.with_predictions(rows, models)
    error = lambda i: F.abs(F.col("target") - F.col("_predictions")[i])
    found = scored.agg(
        *[F.avg(F.when((F.col("split") == "train") & (F.col("_li") < k), error(i))).alias(f"train{i}") for i, k in enumerate(sizes)],
        *[F.avg(F.when(F.col("split") == "test", error(i))).alias(f"test{i}") for i in range(len(sizes))],
    ).first()
    points = [(found[f"train{i}"], found[f"test{i}"]) for i in range(len(sizes))]
    rows, converged = [], False
    for i, (f, k, (tr_mae, te_mae)) in enumerate(zip(LEARNING_FRACTIONS, sizes, points)):
        if i > 0 and not converged and te_mae is not None and points[i - 1][1] is not None and abs(te_mae - points[i - 1][1]) < 0.01:
            converged = True
        rows.append([float(f), int(k), tr_mae, te_mae, converged])
    final_tr, final_te = points[-1]
    if final_te is not None and final_tr is not None and final_te - final_tr > 0.5:
        diagnosis = "high_variance"
    elif final_te is not None and final_te > 3:
        diagnosis = "high_bias"
    else:
        diagnosis = "balanced"
    return spark.createDataFrame([tuple(r) + (diagnosis,) for r in rows], "fraction double, n_train bigint, train_mae double, test_mae double, converged boolean, diagnosis string")


def per_series_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal autoregressive baseline per line over the whole test span; a season is one day of rows."""
    rows = split_panel(spark, data_dir).filter(F.col("delay_minutes").isNotNull())
    season = max(2, feat.infer_cadence(feat.positioned(rows.select("line", "timestamp"))).rows(24))
    return arima.forecast(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test"), season)
