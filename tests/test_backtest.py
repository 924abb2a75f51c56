"""The retraining backtest against a plain recomputation of its predictions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway.operators import backtest
from headway.plans import model_jobs


def test_backtest_days_follow_from_the_predictions(spark, sf0001):
    matrix = model_jobs.materialise(model_jobs.model_matrix(spark, sf0001))
    p = backtest.weekly_predictions(matrix).select("timestamp", "line", "week", "target", "_frozen", "_retrained").toPandas()
    p["date"] = p["timestamp"].dt.date
    p["f"], p["r"] = (p["target"] - p["_frozen"]).abs(), (p["target"] - p["_retrained"]).abs()
    first_week = p.loc[p["week"] == 1, "f"].mean()
    got = {r["date"]: r for r in backtest.retrain_backtest(matrix).collect()}
    assert set(got) == set(p["date"]) and p["week"].min() == 1 and p["week"].max() == 3
    for date, rows in p.groupby("date"):
        r = got[date]
        days = [(date - d).days for d in p["date"]]
        pooled = p.loc[[0 <= d < 7 for d in days], "f"].mean()
        assert (r["n"], r["week"]) == (len(rows), rows["week"].iloc[0])
        assert (r["frozen_mae"], r["retrained_mae"], r["frozen_mae_7d"]) == pytest.approx((rows["f"].mean(), rows["r"].mean(), pooled))
        assert r["alert"] == (None if r["week"] == 1 else pooled > 1.5 * first_week)

    # Later weeks must not reach a model: made-up targets from week 2 on leave these predictions as they are.
    later = F.col("timestamp") >= F.lit(p.loc[p["week"] == 2, "timestamp"].min().to_pydatetime()).cast("timestamp_ntz")
    q = backtest.weekly_predictions(matrix.withColumn("target", F.when(later, 1000.0).otherwise(F.col("target")))).toPandas()
    j = p.merge(q, on=["timestamp", "line"], suffixes=("", "_changed"))
    assert len(j) == len(p)
    assert j["_frozen_changed"].to_numpy() == pytest.approx(j["_frozen"].to_numpy(), abs=1e-6)
    second = j[j["week"] <= 2]
    assert second["_retrained_changed"].to_numpy() == pytest.approx(second["_retrained"].to_numpy(), abs=1e-6)
