"""Error metrics, residual quantiles, bootstrap intervals and calibration.

Inputs are prediction tables with ``actual`` and a prediction column (the
run table has one column per model).  Metrics are single aggregations; the
block bootstrap works on prefix sums so it never copies the rows per replicate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.status import FOUR_BANDS, four_band
from headway.operators.quantiles import exact_quantiles
from headway.plans.series import with_global_index, with_positions

MODEL_COLUMNS = {"naive": "pred_naive", "ridge": "pred_ridge", "best": "pred_best"}
PREDICTION_CHOICES = tuple(MODEL_COLUMNS.values())


def latest_run_id(preds: DataFrame) -> str | None:
    """The greatest run id (run ids sort by time).  One small action, so the
    run filter that follows is a literal that prunes run partitions."""
    return preds.agg(F.max("run_id")).first()[0]


def latest_run(preds: DataFrame) -> DataFrame:
    """Rows of the latest run."""
    return preds.filter(F.col("run_id") == F.lit(latest_run_id(preds)))


def _check_pred(pred: str) -> str:
    if pred not in PREDICTION_CHOICES:
        raise ValueError(f"pred must be one of {PREDICTION_CHOICES}")
    return pred


def metric_aggs(actual: Column, pred: Column) -> list[Column]:
    """n, mae, rmse and r2 = 1 - SSE / SST (SST = 0: 1 for a perfect fit, else 0)."""
    e = actual - pred
    sse = F.sum(e * e)
    sst = F.var_pop(actual) * F.count(e)
    r2 = F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)
    return [
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r2.alias("r2"),
    ]


def regression_metrics(df: DataFrame, pred: str = "pred_best", actual: str = "actual") -> DataFrame:
    """One row: n, MAE, RMSE and R2 of ``pred`` against ``actual``."""
    return df.agg(*metric_aggs(F.col(actual), F.col(pred)))


def long_predictions(df: DataFrame, models: dict[str, str] = MODEL_COLUMNS) -> DataFrame:
    """Unpivot the prediction columns to ``(model, prediction)`` rows."""
    keep = [c for c in ("run_id", "timestamp", "line", "actual") if c in df.columns]
    return df.unpivot(keep, list(models.values()), "_col", "prediction").join(
        F.broadcast(df.sparkSession.createDataFrame([(m, c) for m, c in models.items()], "model string, _col string")), "_col"
    ).drop("_col")


def model_comparison(df: DataFrame, models: dict[str, str] = MODEL_COLUMNS, baseline: str = "naive") -> DataFrame:
    """One row of metrics per model and the percent MAE improvement over the baseline."""
    per = long_predictions(df, models).groupBy("model").agg(*metric_aggs(F.col("actual"), F.col("prediction")))
    base = per.filter(F.col("model") == baseline).select(F.col("mae").alias("_base_mae"))
    imp = F.when(F.col("model") == baseline, F.lit(0.0)).otherwise(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("mae"), F.col("_base_mae"))))
    return per.crossJoin(F.broadcast(base)).select("model", "n", "mae", "rmse", "r2", imp.alias("improvement_pct"))


def per_line_metrics(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Per line: n, MAE, RMSE, R2 (NULL below two rows), rank by MAE and a flag
    for lines worse than the overall MAE."""
    per = df.groupBy("line").agg(*metric_aggs(F.col("actual"), F.col(_check_pred(pred))))
    overall = df.agg(F.avg(F.abs(F.col("actual") - F.col(pred))).alias("_overall"))
    # One row per line reaches the ranking window.
    w = Window.orderBy(F.col("mae").asc(), F.col("line").asc())
    return per.crossJoin(F.broadcast(overall)).select(
        "line", "n", "mae", "rmse", F.when(F.col("n") >= 2, F.col("r2")).alias("r2"),
        F.row_number().over(w).cast("int").alias("rank"), (F.col("mae") > F.col("_overall")).alias("above_overall"),
    )


def residual_quantiles(
    df: DataFrame, pred: str = "pred_best", min_rows: int = 10, lo: float = 0.025, hi: float = 0.975, by: tuple[str, ...] = ()
) -> DataFrame:
    """Interpolated residual quantiles: one overall row (line NULL) and one per line
    with at least ``min_rows`` residuals; with ``by``, the same for each of its groups."""
    e = df.select(*by, "line", (F.col("actual") - F.col(_check_pred(pred))).alias("e"))
    overall = exact_quantiles(e, "e", [lo, hi], by).filter(F.col("n") > 0).withColumn("line", F.lit(None).cast("string"))
    per_line = exact_quantiles(e, "e", [lo, hi], (*by, "line")).filter(F.col("n") >= min_rows)
    return overall.unionByName(per_line).select(*by, "line", "n", F.col("q")[0].alias("q025"), F.col("q")[1].alias("q975"))


def block_bootstrap_ci(
    df: DataFrame, pred: str = "pred_best", n_boot: int = 1000, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Moving-block bootstrap intervals for MAE and RMSE over time-ordered rows.

    Rows are ordered by (timestamp, line); block length ``b = max(1, floor(sqrt n))``;
    each replicate joins ``k = ceil(n / b)`` blocks with hashed starts in 0..n-b,
    the last block cut so the replicate has n rows.  A block's loss is a
    difference of two prefix sums, so the work is about ``n_boot * sqrt(n)``.
    """
    spark = df.sparkSession
    e = F.col("actual") - F.col(_check_pred(pred))
    rows = with_global_index(df.select("timestamp", "line", F.abs(e).alias("_ae"), (e * e).alias("_se")), name="i")
    rows = prefix_sums(rows, "i", ["_ae", "_se"])
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_ae").alias("mae"), F.sqrt(F.avg("_se")).alias("rmse")).first()
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], "metric string, point double, lower double, upper double")
    b = max(1, int(math.floor(math.sqrt(n))))
    k = int(math.ceil(n / b))
    starts = n - b + 1
    blocks = spark.range(n_boot * k).select(
        (F.col("id") / F.lit(k)).cast("long").alias("rep"), F.pmod(F.col("id"), F.lit(k)).alias("j")
    )
    blocks = blocks.withColumns(
        {
            "s": F.pmod(F.xxhash64(F.lit(seed), F.col("rep"), F.col("j")), F.lit(starts)),
            "len": F.when(F.col("j") == k - 1, F.lit(n - (k - 1) * b)).otherwise(F.lit(b)),
        }
    ).withColumn("t", F.col("s") + F.col("len"))
    # Prefix table: P[i] = sum of losses over rows 0..i-1, for i = 0..n.
    pref = rows.select((F.col("i") + 1).alias("i"), F.col("_cum__ae").alias("pa"), F.col("_cum__se").alias("ps")).unionByName(
        spark.createDataFrame([(0, 0.0, 0.0)], "i long, pa double, ps double")
    )
    lo = pref.select(F.col("i").alias("s"), F.col("pa").alias("pa_s"), F.col("ps").alias("ps_s"))
    hi = pref.select(F.col("i").alias("t"), F.col("pa").alias("pa_t"), F.col("ps").alias("ps_t"))
    sums = blocks.join(lo, "s").join(hi, "t").select("rep", (F.col("pa_t") - F.col("pa_s")).alias("a"), (F.col("ps_t") - F.col("ps_s")).alias("q"))
    reps = sums.groupBy("rep").agg((F.sum("a") / F.lit(n)).alias("mae"), F.sqrt(F.sum("q") / F.lit(n)).alias("rmse"))
    alpha = (1.0 - confidence) / 2.0
    qs = reps.agg(
        F.percentile("mae", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("qa"),
        F.percentile("rmse", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("qr"),
    )
    return qs.select(
        F.explode(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.lit(float(stats["mae"])).alias("point"), F.col("qa")[0].alias("lower"), F.col("qa")[1].alias("upper")),
                F.struct(F.lit("rmse").alias("metric"), F.lit(float(stats["rmse"])).alias("point"), F.col("qr")[0].alias("lower"), F.col("qr")[1].alias("upper")),
            )
        ).alias("r")
    ).select("r.*")


def prefix_sums(df: DataFrame, index: str, columns: list[str], bucket_rows: int = 1 << 16) -> DataFrame:
    """Inclusive running sums ``_cum_<c>`` in ``index`` order, computed per block
    of ``bucket_rows`` indices plus the totals of earlier blocks."""
    b = df.withColumn("_pb", F.floor(F.col(index) / F.lit(bucket_rows)))
    totals = b.groupBy("_pb").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    # One row per block of indices: small.
    wk = Window.orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select("_pb", *[F.coalesce(F.sum(f"_t_{c}").over(wk), F.lit(0.0)).alias(f"_o_{c}") for c in columns])
    wb = Window.partitionBy("_pb").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(offs, "_pb").select(
        *[F.col(c) for c in df.columns], *[(F.col(f"_o_{c}") + F.sum(c).over(wb)).alias(f"_cum_{c}") for c in columns]
    )
    return out


CALIBRATION_LEVELS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
CALIBRATION_TOLERANCE = 0.05
NORMAL_95 = 1.96


def interval_calibration(preds: DataFrame, pred: str = "pred_best", levels: tuple[float, ...] = CALIBRATION_LEVELS) -> DataFrame:
    """Coverage of residual-quantile intervals: quantiles from runs before the
    latest, coverage measured on the latest run's rows."""
    spark = preds.sparkSession
    latest = latest_run_id(preds)
    e = F.col("actual") - F.col(_check_pred(pred))
    cal = preds.filter(F.col("run_id") < F.lit(latest)).select(e.alias("e"))
    probs = []
    for lv in levels:
        probs += [(1 - lv) / 2, (1 + lv) / 2]
    q = exact_quantiles(cal, "e", probs)
    lv = spark.createDataFrame([(i, float(x)) for i, x in enumerate(levels)], "i int, level double")
    bounds = lv.crossJoin(q).select("level", F.col("q")[F.col("i") * 2].alias("lo"), F.col("q")[F.col("i") * 2 + 1].alias("hi"))
    ev = preds.filter(F.col("run_id") == F.lit(latest)).select("actual", F.col(pred).alias("p"))
    inside = (F.col("p") + F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("p") + F.col("hi"))
    cov = ev.crossJoin(F.broadcast(bounds)).groupBy("level").agg(F.avg(F.coalesce(inside, F.lit(False)).cast("double")).alias("coverage"))
    cov = cov.withColumn("gap", F.col("coverage") - F.col("level"))
    mean_gap = cov.agg(F.avg("gap").alias("_mg"))
    verdict = F.when(F.col("_mg") < -CALIBRATION_TOLERANCE, "over_confident").when(F.col("_mg") > CALIBRATION_TOLERANCE, "under_confident").otherwise("calibrated")
    return cov.crossJoin(mean_gap).select("level", "coverage", "gap", verdict.alias("verdict"))


def per_line_head_to_head(df: DataFrame, pred_a: str = "pred_best", pred_b: str = "pred_naive") -> DataFrame:
    """Per line MAE and RMSE of two forecasters and the MAE difference (A - B)."""
    a, b = F.col("actual") - F.col(pred_a), F.col("actual") - F.col(pred_b)
    g = df.groupBy("line").agg(
        F.avg(F.abs(a)).alias("mae_a"), F.sqrt(F.avg(a * a)).alias("rmse_a"), F.avg(F.abs(b)).alias("mae_b"), F.sqrt(F.avg(b * b)).alias("rmse_b")
    )
    return g.withColumn("mae_diff", F.col("mae_a") - F.col("mae_b"))


def compare_errors(df: DataFrame, pred_a: str, pred_b: str) -> DataFrame:
    """MAE of two forecasters per line and overall (line NULL), with the difference (B - A)
    and its 95 % interval.

    Errors of one line on one day go together, so the interval counts each line's day as
    one observation; it is NULL where there is only one.  No rows give no rows.
    """
    a, b = F.abs(F.col("actual") - F.col(pred_a)), F.abs(F.col("actual") - F.col(pred_b))
    days = df.groupBy("line", F.to_date("target_time").alias("_day")).agg(F.count("*").alias("_n"), F.sum(a).alias("_a"), F.sum(b).alias("_b"))
    d, n = F.col("_b") - F.col("_a"), F.sum("_n")
    mean = F.sum(d) / n
    # Sum of (d - mean * n_day)^2 over the days
    spread = F.sum(d * d) - 2 * mean * F.sum(d * F.col("_n")) + mean * mean * F.sum(F.col("_n") * F.col("_n"))
    g = F.count("*")
    half = F.when(g > 1, F.lit(NORMAL_95) * F.sqrt(F.greatest(spread, F.lit(0.0)) * g / (g - 1)) / n)
    columns = [n.alias("n"), (F.sum("_a") / n).alias("mae_a"), (F.sum("_b") / n).alias("mae_b"), mean.alias("mae_diff"), (mean - half).alias("lower"), (mean + half).alias("upper")]
    overall = days.agg(*columns).filter(F.col("n") > 0).withColumn("line", F.lit(None).cast("string"))
    return days.groupBy("line").agg(*columns).unionByName(overall)


def residual_histogram(df: DataFrame, pred: str = "pred_best", k: int = 50) -> DataFrame:
    """Equal-width residual histogram over [min, max]: k bins, the last closed;
    one bin with NULL density when all residuals are equal."""
    spark = df.sparkSession
    e = (F.col("actual") - F.col(_check_pred(pred))).alias("e")
    res = df.select(e).filter(F.col("e").isNotNull())
    rng = res.agg(F.min("e").alias("lo"), F.max("e").alias("hi"), F.count(F.lit(1)).alias("n"))
    r = res.crossJoin(F.broadcast(rng))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(k))
    raw_bin = F.floor((F.col("e") - F.col("lo")) / w).cast("int") + 1
    # Settle floating-point edge cases by the bin edges themselves.
    fix = F.when(F.col("e") < F.col("lo") + (F.col("_b") - 1) * F.col("_w"), F.col("_b") - 1).when(
        F.col("e") >= F.col("lo") + F.col("_b") * F.col("_w"), F.col("_b") + 1
    ).otherwise(F.col("_b"))
    r = r.withColumn("_w", w).withColumn("_b", F.when(F.col("_w") > 0, raw_bin).otherwise(F.lit(1)))
    r = r.withColumn("_b", F.when(F.col("_w") > 0, F.least(F.greatest(fix, F.lit(1)), F.lit(k))).otherwise(F.lit(1)))
    counts = r.groupBy("_b").agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("_b")).crossJoin(F.broadcast(rng))
    bins = bins.filter((F.col("hi") > F.col("lo")) | (F.col("_b") == 1)).filter(F.col("n") > 0)
    out = bins.join(counts, "_b", "left").withColumn("_w", (F.col("hi") - F.col("lo")) / F.lit(float(k)))
    center = F.when(F.col("_w") > 0, F.col("lo") + (F.col("_b") - F.lit(0.5)) * F.col("_w")).otherwise(F.col("lo"))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        F.col("_b").alias("bin"), center.alias("center"), cnt.alias("count"), F.when(F.col("_w") > 0, cnt / (F.col("n") * F.col("_w"))).alias("density")
    )


def status_confusion(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Actual against predicted four-band status: all 16 cells, count and row percent."""
    spark = df.sparkSession
    labels = spark.createDataFrame([(a, p) for a in FOUR_BANDS for p in FOUR_BANDS], "actual_status string, predicted_status string")
    c = df.select(four_band(F.col("actual")).alias("actual_status"), four_band(F.col(_check_pred(pred))).alias("predicted_status"))
    counts = c.groupBy("actual_status", "predicted_status").agg(F.count(F.lit(1)).alias("count"))
    out = labels.join(counts, ["actual_status", "predicted_status"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    # At most 16 rows reach this window.
    row_total = F.sum("count").over(Window.partitionBy("actual_status"))
    return out.select(
        "actual_status", "predicted_status", "count", F.coalesce(F.try_divide(F.lit(100.0) * F.col("count"), row_total), F.lit(0.0)).alias("row_pct")
    )


def residual_series(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Signed and absolute error per row and its 1-based position within the line."""
    e = F.col("actual") - F.col(_check_pred(pred))
    pos = with_positions(df.select("timestamp", "line", "actual", F.col(pred).alias("prediction")))
    return pos.select(
        "timestamp", "line", "actual", "prediction", (F.col("actual") - F.col("prediction")).alias("error"),
        F.abs(F.col("actual") - F.col("prediction")).alias("abs_error"), (F.col("_pos") + 1).cast("int").alias("seq"),
    )
