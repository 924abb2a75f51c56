"""Operator tests on small hand-built tables (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions.status import four_band, three_band
from headway.operators import evaluation as ev
from headway.operators import features as feat
from headway.operators import models as md
from headway.operators import scoring as sc
from headway.operators.split import NUMERIC_FEATURES
from headway.sources.tables import PANEL_DDL

T0 = dt.datetime(2024, 1, 1)


def panel_rows(spark, rows):
    """rows: (minutes after T0, line, status, delay); other columns fixed."""
    data = [
        (T0 + dt.timedelta(minutes=m), line, status, delay, 15.0, 0.0, 60.0, 0.5, 0, (T0 + dt.timedelta(minutes=m)).hour, 0, 1, 0, 0)
        for m, line, status, delay in rows
    ]
    return spark.createDataFrame(data, PANEL_DDL)


def line_table(spark, lines):
    return spark.createDataFrame(
        [(l, l.lower(), 10.0, 10, 1, 0, 2, 24, 12, 1.0, 0.05) for l in lines],
        "line string, feed_id string, line_length_km double, n_stations int, n_interchange_stations int, is_deep_tube int, "
        "zone_coverage int, peak_tph int, offpeak_tph int, base_delay double, crowding_weight double",
    )


def test_golden_metrics(spark):
    actual = [0.6, 17.37, 1.56, 34.41, 0.94, 0.67, 22.64, 35.4, 0.95]
    pred = [0.46, 19.9, 0.14, 30.56, 1.32, 0.75, 43.52, 17.97, 29.06]
    df = spark.createDataFrame(list(zip(actual, pred)), "actual double, pred_naive double")
    r = ev.regression_metrics(df, "pred_naive").first()
    assert r["n"] == 9
    assert r["mae"] == pytest.approx(8.313333, abs=1e-6)
    assert r["rmse"] == pytest.approx(13.137570, abs=1e-6)
    assert r["r2"] == pytest.approx(0.136451, abs=1e-6)


def test_constant_target_r2(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, pred_best double")
    assert ev.regression_metrics(df).first()["r2"] == 1.0
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "actual double, pred_best double")
    assert ev.regression_metrics(df).first()["r2"] == 0.0


def test_leave_one_out_network(spark):
    rows = [(0, "A", "Good Service", 1.0), (0, "B", "Good Service", 2.0), (0, "C", "Minor Delays", 6.0)]
    rows += [(15, l, "Good Service", 1.0) for l in "ABC"]
    panel = panel_rows(spark, rows)
    out = feat.feature_table(panel, line_table(spark, ["A", "B", "C"])).filter(F.col("timestamp") > F.lit(T0))
    got = {r["line"]: (r["network_avg_delay"], r["network_delay_volatility"], r["lines_disrupted_ratio"]) for r in out.collect()}
    assert got["A"][0] == pytest.approx(4.0) and got["A"][1] == pytest.approx(2.0)
    assert got["B"][0] == pytest.approx(3.5) and got["B"][1] == pytest.approx(2.5)
    assert got["C"][0] == pytest.approx(1.5) and got["C"][1] == pytest.approx(0.5)
    assert got["A"][2] == pytest.approx(0.5) and got["C"][2] == pytest.approx(0.0)


def test_step_and_disruption(spark):
    # 50 quarter-hourly rows: 25 at 10 then 25 at 20; cadence 4 rows per hour.
    rows = [(15 * i, "A", "Good Service" if i < 25 else "Minor Delays", 10.0 if i < 25 else 20.0) for i in range(50)]
    out = feat.feature_table(panel_rows(spark, rows), line_table(spark, ["A"])).orderBy("timestamp").collect()
    assert out[0]["rolling_mean_delay_3"] is None
    assert out[25]["rolling_mean_delay_3"] == pytest.approx(10.0)
    assert out[26]["rolling_mean_delay_3"] == pytest.approx(130 / 12)
    assert out[4]["lag_delay_1"] == pytest.approx(10.0) and out[3]["lag_delay_1"] is None
    assert out[26]["recent_disruption_rate"] == pytest.approx(1 / 12)


def test_features_do_not_look_ahead(spark):
    base = [(15 * i, l, "Good Service", float(i % 7)) for i in range(40) for l in "AB"]
    changed = [(m, l, s, d + (100.0 if m >= 15 * 20 else 0.0)) for m, l, s, d in base]
    lines = line_table(spark, ["A", "B"])
    cut = F.col("timestamp") <= F.lit(T0 + dt.timedelta(minutes=15 * 20))
    a = feat.feature_table(panel_rows(spark, base), lines).filter(cut).drop("delay_minutes").orderBy("line", "timestamp").collect()
    b = feat.feature_table(panel_rows(spark, changed), lines).filter(cut).drop("delay_minutes").orderBy("line", "timestamp").collect()
    assert a == b


def test_chunked_windows_match_single_chunk(spark):
    rows = [(15 * i, "A", "Good Service", float((i * 7) % 11)) for i in range(300)]
    pos = feat.positioned(panel_rows(spark, rows))
    cad = feat.Cadence(15.0, 4.0)
    builders = [lambda w: feat.lag_columns(w, cad), lambda w: feat.rolling_std_columns(w, cad), feat.disruption_columns]
    big = feat.windowed(pos, builders, cad).orderBy("timestamp").collect()
    small = feat.windowed(pos, builders, cad, chunk_rows=64).orderBy("timestamp").collect()
    assert big == small


def test_status_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in [None, 1.99, 2.0, 2.99, 3.0, 4.99, 5.0, 9.99, 10.0]], "d double")
    got = df.select(three_band(F.col("d")).alias("a"), four_band(F.col("d")).alias("b")).collect()
    assert [r["a"] for r in got] == [None, "Good Service", "Good Service", "Good Service", "Minor Delays", "Minor Delays", "Minor Delays", "Minor Delays", "Severe Delays"]
    assert [r["b"] for r in got] == [None, "Good Service", "Minor Delays", "Minor Delays", "Minor Delays", "Minor Delays", "Moderate Delays", "Moderate Delays", "Severe Delays"]


def test_bootstrap_constant_error(spark):
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=i), "A", a, p) for i, (a, p) in enumerate([(1.0, 1.5), (2.0, 2.5), (3.0, 3.5)])],
        "timestamp timestamp_ntz, line string, actual double, pred_best double",
    )
    out = {r["metric"]: r for r in ev.block_bootstrap_ci(df, n_boot=50).collect()}
    for m in ("mae", "rmse"):
        assert out[m]["point"] == pytest.approx(0.5)
        assert out[m]["lower"] == pytest.approx(0.5) and out[m]["upper"] == pytest.approx(0.5)


def test_default_interval_and_labels(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "request_id long, line string")
    values = spark.createDataFrame([("A", 4.2), ("B", 1.0), ("C", 15.0)], "line string, value double")
    empty_q = spark.createDataFrame([], "line string, n long, q025 double, q975 double")
    got = {r["request_id"]: r for r in sc.score_with_baseline(rows, values, 0.0, empty_q, "run_x").collect()}
    assert (got[1]["lower"], got[1]["upper"]) == (1.26, 7.14)
    assert [got[i]["status"] for i in (1, 2, 3)] == ["Minor Delays", "Good Service", "Severe Delays"]


def test_last_value_baseline(spark):
    rows = spark.createDataFrame(
        [(T0, "Central", 2.0, "train"), (T0 + dt.timedelta(hours=1), "Central", 8.0, "train"), (T0, "Jubilee", 5.0, "train"),
         (T0 + dt.timedelta(hours=2), "Central", 1.0, "test"), (T0 + dt.timedelta(hours=2), "Jubilee", 1.0, "test"), (T0 + dt.timedelta(hours=2), "Other", 1.0, "test")],
        "timestamp timestamp_ntz, line string, delay_minutes double, split string",
    )
    got = {r["line"]: r["prediction"] for r in md.last_value_baseline(rows).collect()}
    assert got == {"Central": 8.0, "Jubilee": 5.0, "Other": 5.0}


def _numpy_ridge(x, lines, y, alpha, train_lines):
    mu, sd = x.mean(0), x.std(0)
    const = x.max(0) == x.min(0)
    sd = np.where(const | (sd == 0), 1.0, sd)
    z = np.where(const, 0.0, (x - mu) / sd)
    h = np.array([[1.0 if l == t else 0.0 for t in train_lines] for l in lines])
    a = np.hstack([z, h])
    ac, yc = a - a.mean(0), y - y.mean()
    w = np.linalg.solve(ac.T @ ac + alpha * np.eye(a.shape[1]), ac.T @ yc)
    c = y.mean() - a.mean(0) @ w
    return lambda xx, ll: np.hstack([np.where(const, 0.0, (xx - mu) / sd), np.array([[1.0 if l == t else 0.0 for t in train_lines] for l in ll])]) @ w + c


def _brute_force_shap(predict, x, z):
    d = x.shape[0]
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(d - len(s) - 1) / math.factorial(d)
                with_i, without = (np.where(np.isin(np.arange(d), members), x, z) for members in ([*s, i], list(s)))
                phi[i] += w * (predict(with_i) - predict(without))
    return phi
