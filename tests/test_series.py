"""Order of rows over the whole table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from headway.operators import split as sp
from headway.plans import model_jobs
from headway.plans.series import with_global_index, with_positions
from headway.sources.tables import PANEL_NAMES


def test_lines_of_one_timestamp_are_numbered_across_tasks(spark):
    t = F.lit(dt.datetime(2025, 3, 3)).cast("timestamp_ntz")
    lines = spark.range(20_000).select(t.alias("timestamp"), F.format_string("line %05d", F.pmod(F.col("id") * 7919, F.lit(20_000))).alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = with_global_index(lines)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert placed.select(F.spark_partition_id()).distinct().count() > 1
    assert placed.filter(F.col("line") != F.format_string("line %05d", F.col("row_index"))).isEmpty()
    assert placed.select("row_index").distinct().count() == 20_000


def test_an_empty_table_has_no_numbers(spark):
    assert with_global_index(spark.createDataFrame([], "timestamp timestamp_ntz, line string")).collect() == []


def test_rows_are_numbered_in_many_tasks_however_small_the_table(spark, capsys):
    rows = spark.sql("SELECT concat('line ', id % 3) AS line, timestamp_ntz '2025-03-03 00:00:00' + make_dt_interval(0, 0, 15 * id) AS timestamp FROM range(30)")
    numbered = with_positions(rows)
    numbered.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert sorted(r["_pos"] for r in numbered.filter("line = 'line 1'").collect()) == list(range(10))


def test_rows_are_ordered_before_their_features_are_worked_out(spark, sf0001, monkeypatch):
    ordered = []
    monkeypatch.setattr(sp, "with_global_index", lambda df, *order: ordered.append(df.columns) or with_global_index(df, *order))
    matrix = model_jobs.prepared_matrix(spark, sf0001)
    assert ordered == [PANEL_NAMES]
    assert matrix.select("row_index").distinct().count() == matrix.count() > 0
