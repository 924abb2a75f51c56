"""Dependent errors, status probabilities and feed reports on small cases (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.operators import feed_health, network, probabilities

AT = dt.datetime(2025, 3, 3, 8)
RUN = "run_id string, timestamp timestamp_ntz, line string, actual double, pred_best double"


def test_errors_of_neighbours(spark):
    stations = spark.createDataFrame([("A", ["x", "y", "x", None]), ("B", ["x"]), ("C", ["z"]), ("D", None)], "line string, stations array<string>")
    errors = {0: {"A": 2.0, "B": 5.0}, 1: {"A": 1.0, "B": 1.0}, 2: {"A": 1.0, "C": 2.0}, 3: {"D": 1.0}, 4: {"A": 3.0, "B": 3.0, "C": 0.0, "unknown": 9.0}}
    rows = [("r", AT + dt.timedelta(hours=h), line, e, 0.0) for h, lines in errors.items() for line, e in lines.items()]
    got = {r.timestamp.hour - 8: (r.n_lines, r.moran_i, r.expected) for r in network.residual_dependence(spark.createDataFrame(rows, RUN), stations).collect()}
    assert got[0] == (2, pytest.approx(-1), -1)
    assert got[1] == (2, None, -1) and got[2] == (2, None, -1) and got[3] == (1, None, None)
    assert got[4] == (3, pytest.approx(3 / 2 * 2 / 6), -0.5)


def test_probabilities_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    past = {"many": rng.normal(2, 4, 400).round(2), "few": rng.normal(0, 1, 9).round(2)}
    past["many"][:150] = 1.25  # ties, also on the edges for some forecasts
    asked = [("many", p) for p in [*rng.uniform(0, 12, 40).round(2), 1.75, 8.75, 0.0, 1e9]] + [("few", 2.0), ("new", 4.0), ("many", float("nan"))]
    rows = [("r1", AT + dt.timedelta(minutes=i), line, float(e), 0.0) for line, values in past.items() for i, e in enumerate(values)]
    rows.append(("r1", AT - dt.timedelta(days=1), "many", float("nan"), 0.0))
    rows += [("r2", AT + dt.timedelta(minutes=i), line, 1.0, float(p)) for i, (line, p) in enumerate(asked)]
    df = spark.createDataFrame(rows, RUN)
    got = {r.timestamp: r for r in probabilities.status_probabilities(df).collect()}
    assert len(got) == len(asked)
    for i, (line, p) in enumerate(asked):
        r = got[AT + dt.timedelta(minutes=i)]
        if np.isnan(p):
            assert (r.p_good, r.p_minor, r.p_severe) == (None, None, None)
            continue
        delays = (p + (past["many"] if line == "many" else np.concatenate(list(past.values())))).round(6)
        assert (r.p_good, r.p_minor, r.p_severe) == pytest.approx(((delays < 3).mean(), ((delays >= 3) & (delays < 10)).mean(), (delays >= 10).mean()))
    first = probabilities.status_probabilities(df.filter("run_id = 'r1'"))
    assert first.count() == 410 and first.filter("p_good is not null").isEmpty()


def test_calibration_report(spark):
    run = spark.createDataFrame([("r", AT + dt.timedelta(minutes=i), "A", 1.0 if i < 3 else 12.0, 0.0) for i in range(4)], RUN)
    given = run.select("timestamp", "line", F.lit(0.75).alias("p_good"), F.lit(0.0).alias("p_minor"), F.lit(0.25).alias("p_severe"))
    got = {(r.status, r.tenth): (r.n, r.mean_probability, r.share_followed) for r in probabilities.probability_calibration(given, run).collect()}
    assert got == {("Good Service", 7): (4, 0.75, 0.75), ("Minor Delays", 0): (4, 0.0, 0.0), ("Severe Delays", 2): (4, 0.25, 0.25)}


def test_silent_feeds_and_days_appear(spark):
    feed = "polled_at timestamp_ntz, landed_at timestamp_ntz, feed_id string, payload string"
    late = AT + dt.timedelta(days=2)
    status = spark.createDataFrame([(1, AT, late, "a", "[]"), (1, AT, AT, "a", "[]"), (2, late, late, "b", '[{"lineStatuses": []}]')], f"poll_id long, {feed}")
    crowding = spark.createDataFrame([], f"reading_id long, station_id string, {feed}")
    weather = spark.createDataFrame([], f"weather_id long, {feed}").drop("feed_id")
    lines = spark.createDataFrame([("a",), ("c",)], "feed_id string")
    got = {(r.source, r.feed_id, r.date.day): r[3:] for r in feed_health.feed_health(status, crowding, weather, lines).collect()}
    assert len(got) == 3 * (3 + 2 + 1)
    assert got["status", "a", 3] == (1, 1, 0, 96, 2880.0)
    assert got["status", "b", 5] == (1, 0, 1, 95, 0.0)
    assert got["weather", None, 4] == got["crowding", "c", 3] == (0, 0, 0, 96, None)
    assert feed_health.feed_health(status.limit(0), crowding, weather, lines).isEmpty()
