"""Shadow test of a retrained model, and the comparison of errors it rests on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.operators import evaluation as ev
from headway.operators import features as feat
from headway.operators import scoring as sc
from headway.plans import panel_jobs, shadow_jobs, training_jobs
from headway.session import new_output_dir
from headway.sources import model_store
from headway.sources.tables import Tables


def test_better_model_is_promoted(spark, sf001):
    out = new_output_dir(spark, "test_shadow")
    got = shadow_jobs.shadow_test(spark, sf001, out_dir=out).toPandas()
    assert len(got) and got["request_id"].is_unique and got[["pred_current", "pred_candidate"]].min().min() >= 0
    mae = {c: (got["actual"] - got[c]).abs().mean() for c in ("pred_current", "pred_candidate")}
    assert set(got["promote"]) == {mae["pred_candidate"] < mae["pred_current"]}
    errors = {r.line: r for r in spark.read.parquet(f"{out}/errors").collect()}
    assert errors[None].mae_a == pytest.approx(mae["pred_current"]) and errors[None].lower <= errors[None].mae_diff <= errors[None].upper
    assert set(errors) == {None, *got["line"]}

    # The model that scoring loads gives the answers of the winner again.
    winner = "pred_candidate" if got["promote"][0] else "pred_current"
    fit, stored = training_jobs.load_linear(spark, model_store.serving_model(spark, f"{out}/models"))
    t, panel = Tables(spark, sf001), panel_jobs.clean_observations(spark, sf001)
    valid = sc.validate_requests(t.requests, t.line_info, F.col("submitted_at")).filter("error IS NULL")
    rows = shadow_jobs.features_at_submission(valid, panel, t, feat.Cadence(None, stored.periods_per_hour)).toPandas().set_index("request_id")
    for r in got.itertuples():
        x = rows.loc[r.request_id]
        value = fit.intercept + sum(w * x[c] for w, c in zip(fit.weights, fit.columns)) + fit.line_coef.get(r.line, 0.0)
        assert getattr(r, winner) == pytest.approx(max(0.0, value), abs=1e-6)

    # Of the history only readings before the submission count.
    delays = panel.filter("delay_minutes IS NOT NULL").toPandas().sort_values("timestamp")
    for r in valid.select("request_id", "line", F.col("submitted_at").cast("timestamp_ntz").alias("at")).limit(20).toPandas().itertuples():
        known = delays[(delays["line"] == r.line) & (delays["timestamp"] < r.at)]["delay_minutes"]
        n = max(1, int(stored.periods_per_hour * 3))
        assert rows.loc[r.request_id, "rolling_mean_delay_3"] == pytest.approx(known.tail(n).mean() if len(known) else 2.0)


def test_interval_counts_days_of_lines(spark):
    """Rows made up for the test."""
    rng = np.random.default_rng(2)
    rows = [(line, dt.datetime(2025, 3, 1 + d, 8, m), float(rng.normal(5, 2)), 5.0, 4.0) for line in "AB" for d in range(6) for m in range(1 + d % 3)]
    rows.append(("C", dt.datetime(2025, 3, 1), 5.0, 5.0, 4.0))
    df = spark.createDataFrame(rows, "line string, target_time timestamp_ntz, actual double, a double, b double")
    got = {r.line: r for r in ev.compare_errors(df, "a", "b").collect()}
    days: dict = {}
    for line, at, y, a, b in rows:
        days.setdefault((line, at.date()), []).append(abs(y - b) - abs(y - a))
    mean, n, g = sum(map(sum, days.values())) / len(rows), len(rows), len(days)
    half = 1.96 * (sum((sum(d) - mean * len(d)) ** 2 for d in days.values()) * g / (g - 1)) ** 0.5 / n
    assert (got[None].mae_diff, got[None].lower, got[None].upper) == pytest.approx((mean, mean - half, mean + half))
    assert (got["C"].n, got["C"].mae_diff, got["C"].lower) == (1, 1.0, None)
    assert ev.compare_errors(df.limit(0), "a", "b").isEmpty()
