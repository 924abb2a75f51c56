"""Seasonal AR baseline: coefficients, stability and forecasts in blocks (made-up series)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.operators import arima

T0 = dt.datetime(2024, 1, 1)


def _rows(spark, delays, n_train, line="A"):
    rows = [(T0 + dt.timedelta(minutes=15 * t), line, float(v), "train" if t < n_train else "test") for t, v in enumerate(delays)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, line string, delay_minutes double, split string")
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def _seasonal(n, seed=1):
    e = np.random.default_rng(seed).normal(size=n)
    d = np.zeros(n)
    for t in range(n):
        d[t] = e[t] + (0.5 * d[t - 1] if t >= 1 else 0) + (0.3 * d[t - 24] if t >= 24 else 0)
    return 20 + d


def test_recovers_seasonal_terms(spark):
    train, _ = _rows(spark, _seasonal(1500), 1500)
    r = arima.fit(train).first()
    assert r["model"] == "seasonal_ar"
    assert abs(r["a"] - 0.5) < 0.1 and abs(r["b"] - 0.3) < 0.1


def test_blocks_match_a_plain_recurrence(spark):
    y = _seasonal(690)
    train, test = _rows(spark, y, 600)
    r = arima.fit(train).first()
    path = list(y[:600] - y[:600].mean())
    for _ in range(90):
        path.append(r["a"] * path[-1] + r["b"] * path[-24])
    for block_rows in (4096, 7):
        got = arima.forecast(train, test, block_rows=block_rows).orderBy("timestamp").collect()
        assert [g["actual"] for g in got] == list(y[600:])
        assert [g["prediction"] for g in got] == pytest.approx([max(0.0, y[:600].mean() + d) for d in path[600:]])


def test_a_growing_series_does_not_run_away(spark):
    y = [1.05**t for t in range(120)]
    train, test = _rows(spark, y + [0.0] * 400, 120)
    got = [r["prediction"] for r in arima.forecast(train, test).orderBy("timestamp").collect()]
    assert max(got) <= max(y) and max(got[-24:]) < 0.9 * max(got[:24])


def test_short_constant_and_unseen_lines(spark):
    train, test = _rows(spark, [4.0, 6.0, 0.0, 0.0], 2)
    flat_train, flat_test = _rows(spark, [3.0] * 60, 58, "flat")
    _, new_test = _rows(spark, [1.0, 1.0], 0, "new")
    got = arima.forecast(train.union(flat_train), test.union(flat_test).union(new_test)).collect()
    by_line = {line: {(r["model"], round(r["prediction"], 6)) for r in got if r["line"] == line} for line in ("A", "flat", "new")}
    assert by_line == {"A": {("mean", 5.0)}, "flat": {("seasonal_ar", 3.0)}, "new": {("mean", round(184 / 60, 6))}}
    assert len(got) == 6
