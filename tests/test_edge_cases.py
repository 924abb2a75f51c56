"""Inputs at the edges of the rules.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.operators import features, ingest, network, scoring
from headway.plans.training_jobs import learning_sizes


def test_horizon_shorter_than_a_step_has_no_rows(spark):
    lines = spark.createDataFrame([("A",), ("B",)], "line string")
    now = dt.datetime(2025, 1, 1)
    assert scoring.horizon_rows(lines, now, hours=0.5, interval_minutes=60).count() == 0
    assert scoring.horizon_rows(lines, now, hours=2, interval_minutes=60).count() == 4


def test_learning_sizes_are_whole_tenths():
    assert learning_sizes(90) == [10, 18, 27, 36, 45, 54, 63, 72, 81, 90]
    assert learning_sizes(7) == [7] * 10


@pytest.mark.parametrize("payload, want", [
    ('{"percentageOfBaseLine":45}', 0.45), ('{"percentageOfBaseLine":0.5}', 0.005), ('{"percentageOfBaseLine":140.2}', 1.0), ('{"other":1}', 0.0),
    ('{"percentageOfBaseLine":"45"}', None), ('{"percentageOfBaseLine":"NaN"}', None), ('{"percentageOfBaseLine":null}', None), ("{}", None), ("{\"perc", None), (None, None),
])
def test_crowding_counts_numbers_only(spark, payload, want):
    row = spark.createDataFrame([(payload,)], "payload string").select(ingest.crowding_value(F.col("payload")).alias("v")).first()
    assert row.v == want


def test_feature_table_reads_its_input_anew(spark, tmp_path):
    """Replacing the stored panel between two calls gives the new rows, and nothing stays cached."""
    t0 = dt.datetime(2025, 1, 1)
    schema = ("timestamp timestamp_ntz, line string, status string, delay_minutes double, temp_c double, precipitation_mm double, humidity double, "
              "crowding_index double, is_weekend int, hour int, day_of_week int, month int, peak_time int, is_holiday int")
    info = spark.createDataFrame([("A", 1.0, 1, 1, 0, 1, 12, 8, 0.1)], "line string, line_length_km double, n_stations int, n_interchange_stations int, "
                                 "is_deep_tube int, zone_coverage int, peak_tph int, offpeak_tph int, crowding_weight double")
    path = str(tmp_path / "panel")
    for n in (5, 9):
        rows = [(t0 + dt.timedelta(minutes=15 * i), "A", "Good Service", 1.0, 9.0, 0.0, 50.0, 0.1, 0, 0, 2, 1, 0, 0) for i in range(n)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
        assert features.feature_table(spark.read.parquet(path), info).count() == n
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_station_payloads_are_parsed_once(spark):
    feed = spark.range(3).selectExpr("id AS reading_id", "timestamp_ntz'2025-03-03 00:00:00' AS polled_at", "'f' AS feed_id", "'s' AS station_id", "string(id) AS payload")
    stations = spark.createDataFrame([("Amber", ["s"]), ("Birch", ["s"])], "line string, stations array<string>")
    panel = spark.sql("SELECT timestamp_ntz'2025-03-03 00:15:00' AS timestamp, 'Amber' AS line")
    found = network.interchange_crowding(panel, feed, stations)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2  # as fields and as a number
