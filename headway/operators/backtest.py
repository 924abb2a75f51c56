"""Backtest of operating the model over the weeks after its training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators import linear
from headway.operators.models import tune_ridge
from headway.operators.split import with_fold_segments
from headway.plans.series import with_global_index

WINDOW_DAYS = 7
ALERT_RATIO = 1.5


def weekly_predictions(matrix: DataFrame) -> DataFrame:
    """Model-matrix rows from week 1 on, with ``week``, the prediction of the model
    fitted on all earlier weeks (``_retrained``) and of the one fitted on week 0 only
    (``_frozen``).  Weeks count seven days each from the first row's date.

    There is one tuned ridge fit per week of data; a week after a stretch without
    rows uses every row before it.
    """
    start = F.to_date(F.lit(matrix.agg(F.min(F.to_date("timestamp"))).first()[0]))
    rows = with_global_index(matrix).withColumn("week", F.floor(F.date_diff(F.to_date("timestamp"), start) / 7).cast("int"))
    weeks = sorted(r[0] for r in rows.select("week").distinct().collect())
    frozen, parts = None, []
    for week in weeks[1:]:
        earlier = with_fold_segments(rows.filter(F.col("week") < week)).withColumn("split", F.lit("train"))
        fit = tune_ridge(earlier).fit
        frozen = frozen or fit
        scored = linear.with_prediction(rows.filter(F.col("week") == week), fit, "_retrained")
        parts.append(linear.with_prediction(scored, frozen, "_frozen"))
    none = rows.limit(0).withColumns({"_retrained": F.lit(0.0), "_frozen": F.lit(0.0)})
    return reduce(DataFrame.unionByName, parts, none)


def retrain_backtest(matrix: DataFrame) -> DataFrame:
    """One row per date from week 1 on: the error of the model trained once
    (``frozen_mae``, and pooled over the last seven days) and of weekly retraining.

    ``alert`` marks dates whose pooled error exceeds ``ALERT_RATIO`` times the model's
    error in its first week of use; it is NULL in that week.
    """
    error = {name: F.abs(F.col("target") - F.col(f"_{name}")) for name in ("frozen", "retrained")}
    daily = weekly_predictions(matrix).groupBy(F.to_date("timestamp").alias("date"), "week").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error["frozen"]).alias("_frozen"), F.sum(error["retrained"]).alias("_retrained")
    )
    # One row per date reaches these windows.
    recent = Window.orderBy(F.unix_date("date")).rangeBetween(1 - WINDOW_DAYS, 0)
    whole = Window.partitionBy(F.lit(1))
    first = F.col("week") == 1
    pooled = F.sum("_frozen").over(recent) / F.sum("n").over(recent)
    first_week = F.sum(F.when(first, F.col("_frozen"))).over(whole) / F.sum(F.when(first, F.col("n"))).over(whole)
    return daily.select(
        "date", "week", "n", (F.col("_frozen") / F.col("n")).alias("frozen_mae"), (F.col("_retrained") / F.col("n")).alias("retrained_mae"),
        pooled.alias("frozen_mae_7d"), F.when(~first, pooled > ALERT_RATIO * first_week).alias("alert"),
    )
