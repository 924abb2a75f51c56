"""Serving from a stored run, and the CSV form of the panel (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from headway.operators import features, scoring
from headway.plans import panel_jobs
from headway.session import new_output_dir
from headway.sources.tables import PANEL_NAMES, RAW_PANEL_DDL, append_csv_panel, read_csv_panel


def test_csv_panel_keeps_every_value(spark):
    texts = [" Circle", "Minor Delays ", 'say "so", twice', "two\nlines", "two\r\nlines", "back\\slash\\", '\\"', "Zürich 駅", "", None, "#1", "\t"]
    rows = [(f"2025-03-03 10:{i:02d}:00", t, t, 0.1 + 0.2 * i, None, float("nan"), 1e-17, 1 / 3, 0, 10, 0, 3, 0, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RAW_PANEL_DDL)
    path = new_output_dir(spark, "test_csv")
    append_csv_panel(df.filter("minute(CAST(timestamp AS TIMESTAMP)) < 5").withColumn("extra", F.lit(1)), path)
    append_csv_panel(df.limit(0), path)
    append_csv_panel(df.filter("minute(CAST(timestamp AS TIMESTAMP)) >= 5"), path)
    assert [r[0] for r in spark.read.text(f"{path}/header").collect()] == [",".join(PANEL_NAMES)]
    got = sorted(tuple(r) for r in read_csv_panel(spark, path).collect())
    assert got == [tuple(None if v != v else v for v in r) for r in rows]
    with pytest.raises(AnalysisException):
        append_csv_panel(df.drop("humidity"), path)


def test_panel_reloaded_from_csv_is_the_same(spark, sf0001):
    want = panel_jobs.clean_observations(spark, sf0001)
    for batches in (1, 3):
        got = panel_jobs.reload_csv_panel(spark, sf0001, batches)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_history_is_told_from_the_readings_in_reach(spark):
    """Lines with many, few and no readings before their first request, and requests amid the readings."""
    start = dt.datetime(2025, 3, 1)
    readings = [(start + dt.timedelta(hours=i), line, float(i * 7 % 11), "Good Service" if i % 3 else "Minor Delays") for line, n in (("long", 400), ("short", 5)) for i in range(n)]
    panel = spark.createDataFrame(readings, "timestamp timestamp_ntz, line string, delay_minutes double, status string")
    hours = [("long", 300), ("long", 301.5), ("long", 900), ("short", 2), ("short", 2.5), ("short", 80), ("silent", 10)]
    asked = [(i, line, start + dt.timedelta(hours=h)) for i, (line, h) in enumerate(hours)]
    requests = spark.createDataFrame(asked, "request_id long, line string, target_time timestamp_ntz")
    cadence = features.Cadence(60.0, 1.0)

    kept = scoring.readings_in_reach(panel, requests, features.lookback_rows(cadence))
    assert {r["line"]: r["n"] for r in kept.groupBy("line").agg(F.count("*").alias("n")).collect()} == {"long": 112, "short": 5}  # from midnight, twelve readings before the first request

    whole = scoring.as_of_join(requests, scoring.history_states(panel, cadence), scoring.HISTORY_NAMES)
    want = {r["request_id"]: tuple(d if r[c] is None else r[c] for c, d in zip(scoring.HISTORY_NAMES, scoring.EMPTY_HISTORY)) for r in whole.collect()}
    got = {r["request_id"]: tuple(r[c] for c in scoring.HISTORY_NAMES) for r in scoring.history_as_of(requests, panel, cadence).collect()}
    assert got == want and len(got) == len(asked)
