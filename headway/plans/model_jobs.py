"""Training and model-evaluation jobs: split, folds, model matrix, fits, tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import backtest, drift
from headway.operators import features as feat
from headway.operators import models as md
from headway.operators import split as sp
from headway.plans.panel_jobs import _clean, build_feature_table
from headway.session import shared_dir
from headway.sources.tables import Tables


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder, so the many
    passes of a fit neither recompute the feature pipeline nor depend on one
    executor's memory."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table rows with ``row_index`` and ``split``."""
    return sp.chronological_split(build_feature_table(spark, data_dir))


def split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated panel rows with ``row_index``, ``split`` and fold segment.

    The feature table keeps exactly the validated rows, so splitting them gives
    the same rows, indices and segments without building any features.
    """
    return sp.split_with_segments(_clean(spark, data_dir))


def prepared_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model matrix with split, row index and fold segment, checkpointed."""
    return matrix_of_split(split_panel(spark, data_dir), Tables(spark, data_dir).line_info)


def matrix_of_split(panel: DataFrame, line_info: DataFrame, cadence: feat.Cadence | None = None) -> DataFrame:
    """``prepared_matrix`` of a panel that is split already.  Ordering rows reads them twice,
    so the narrow panel is ordered and the features are worked out once, after it."""
    return materialise(sp.model_matrix(feat.feature_table(panel, line_info, cadence, keep=sp.SPLIT_COLUMNS), keep=sp.SPLIT_COLUMNS))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_panel(spark, data_dir).select("timestamp", "line", "row_index", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.expanding_folds(split_panel(spark, data_dir).filter(F.col("split") == "train"))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.model_matrix(build_feature_table(spark, data_dir))


def last_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.last_value_baseline(split_panel(spark, data_dir))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.mean_baseline(split_panel(spark, data_dir))


def scale_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.scale_and_encode(prepared_matrix(spark, data_dir))[0]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model features are distributed differently in the test period than in training."""
    return drift.feature_drift(prepared_matrix(spark, data_dir))


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of a model trained once, beside one trained anew each week."""
    return backtest.retrain_backtest(materialise(sp.model_matrix(build_feature_table(spark, data_dir))))


def ridge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = prepared_matrix(spark, data_dir)
    res = md.tune_ridge(m)
    return md.ridge_predictions(m, res.fit)


def boosted_model(spark: SparkSession, data_dir: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    m = prepared_matrix(spark, data_dir)
    model = md.fit_boosted(m.filter(F.col("split") == "train"), seed)
    return md.tree_predictions(model, m)


def forest_model(spark: SparkSession, data_dir: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    m = prepared_matrix(spark, data_dir)
    res = md.tune_forest(m, seed=seed)
    return md.tree_predictions(res.model, m)


def tune_model(spark: SparkSession, data_dir: str, family: str = "ridge") -> DataFrame:
    """Per (candidate, fold): validation MAE, the candidate's mean MAE, and which won."""
    m = prepared_matrix(spark, data_dir)
    if family == "ridge":
        res = md.tune_ridge(m)
        cands = list(md.RIDGE_ALPHAS)
        scores, label = res.scores, (lambda a: f"alpha={a:g}")
    elif family == "forest":
        fr = md.tune_forest(m)
        cands = md.forest_draws()
        scores, label = fr.scores, (lambda c: f"numTrees={c[0]},maxDepth={c[1]}")
    elif family == "boosted":
        scores = md.tune_boosted(m)
        cands, label = md.boosted_candidates(), (lambda c: f"rate={c[0]:g},leaves={c[1]},trees={c[2]}")
    else:
        raise ValueError("family must be 'ridge', 'forest' or 'boosted'")
    best = md.choose(cands, scores)
    rows = []
    for c in cands:
        mine = [s for cc, _, s in scores if cc == c]
        mean = sum(mine) / len(mine) if mine else None
        for cc, f, s in scores:
            if cc == c:
                rows.append((label(c), int(f), float(s), mean, c == best))
    return spark.createDataFrame(rows, "candidate string, fold int, mae double, mean_mae double, chosen boolean")
