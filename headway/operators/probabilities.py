"""How likely each delay status is, judged by the errors of earlier forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.status import PANEL_STATUSES, THREE_BAND_EDGES, three_band
from headway.operators.evaluation import latest_run_id

MIN_LINE_ERRORS = 10
PROBABILITIES = ("p_good", "p_minor", "p_severe")
HALF_UNIT = 5e-7
"""Possible delays are rounded to 6 decimals, so those from this much below an edge belong above it."""
RANGES_PER_MINUTE = 64


def status_probabilities(preds: DataFrame, pred: str = "pred_best") -> DataFrame:
    """For each row of the latest run, the shares of possible delays per status.

    A possible delay is the forecast plus an error that an earlier run made on the same
    line, or on any line where its own has fewer than ``MIN_LINE_ERRORS``.  Without
    earlier errors, or where the forecast is not a number, the shares are NULL.

    An edge falls between two errors, so what is wanted is how many errors lie below a
    value.  Equal errors are counted first.  Values are then dealt into short ranges:
    counts of whole ranges add up, and only the range that holds the value is sorted.
    """
    latest = latest_run_id(preds)
    number = lambda c: c.isNotNull() & ~F.isnan(c)
    past = preds.filter(F.col("run_id") < F.lit(latest)).select("line", (F.col("actual") - F.col(pred)).alias("value")).filter(number(F.col("value")))
    of_lines = past.groupBy("line", "value").agg(F.count("*").alias("n"))
    errors = of_lines.unionByName(of_lines.groupBy("value").agg(F.sum("n").alias("n")).withColumn("line", F.lit(None).cast("string")))  # no line: all of them
    totals = errors.groupBy(F.col("line").alias("_of")).agg(F.sum("n").alias("_total"))

    rows = preds.filter(F.col("run_id") == F.lit(latest)).select("timestamp", "line", F.col(pred).alias("_p"))
    enough = totals.filter(F.col("_of").isNotNull() & (F.col("_total") >= MIN_LINE_ERRORS))
    every = totals.filter(F.col("_of").isNull()).agg(F.max("_total").alias("_all"))
    rows = rows.join(enough, F.col("line") == F.col("_of"), "left").crossJoin(F.broadcast(every))
    rows = rows.select("timestamp", "line", "_p", "_of", F.coalesce("_total", "_all").alias("_total"))

    edges = F.array(*(F.struct(F.lit(i).alias("edge"), (F.lit(e - HALF_UNIT) - F.col("_p")).alias("value")) for i, e in enumerate(THREE_BAND_EDGES)))
    asked = rows.filter(number(F.col("_p"))).select("_of", "_p").distinct().select(F.col("_of").alias("line"), "_p", F.inline(edges))
    below = errors_below(errors, asked).groupBy(F.col("line").alias("_line"), F.col("_p").alias("_asked")).agg(
        *(F.max(F.when(F.col("edge") == i, F.col("below"))).alias(f"_below{i}") for i in range(len(THREE_BAND_EDGES)))
    )
    found = rows.join(below, F.col("_of").eqNullSafe(F.col("_line")) & (F.col("_p") == F.col("_asked")), "left")
    counts = (F.col("_below0"), F.col("_below1") - F.col("_below0"), F.col("_total") - F.col("_below1"))
    return found.select("timestamp", "line", *((n / F.col("_total")).alias(name) for n, name in zip(counts, PROBABILITIES)))


def errors_below(errors: DataFrame, asked: DataFrame) -> DataFrame:
    """Add to each (line, value, ...) of ``asked`` how many of the line's ``errors`` (line, value, n) are smaller."""
    points = asked.withColumn("n", F.lit(0).cast("long")).unionByName(errors, allowMissingColumns=True)
    points = points.withColumn("_range", F.floor(F.col("value") * RANGES_PER_MINUTE))
    earlier = Window.partitionBy("line").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    ranges = points.groupBy("line", "_range").agg(F.sum("n").alias("_in_range")).select(
        F.col("line").alias("_l"), F.col("_range").alias("_r"), F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before")
    )
    # Of equal values the asked one comes first (n = 0), so that equal errors are not below it.
    within = Window.partitionBy("line", "_range").orderBy("value", "n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = points.withColumn("_within", F.sum("n").over(within)).filter(F.col("n") == 0)
    joined = counted.join(ranges, F.col("line").eqNullSafe(F.col("_l")) & (F.col("_range") == F.col("_r")))
    return joined.select(*asked.columns, (F.col("_before") + F.col("_within")).alias("below"))


def probability_calibration(probabilities: DataFrame, run: DataFrame) -> DataFrame:
    """For each status and tenth of probability: how many forecasts gave it, the mean
    probability, and how often that status really followed."""
    tenth: Column = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    given = F.inline(F.array(*(F.struct(F.lit(s).alias("status"), F.col(p).alias("probability")) for s, p in zip(PANEL_STATUSES, PROBABILITIES))))
    rows = probabilities.join(run.select("timestamp", "line", three_band(F.col("actual")).alias("_followed")), ["timestamp", "line"])
    rows = rows.select("_followed", given).filter(F.col("probability").isNotNull())
    return rows.groupBy("status", tenth.alias("tenth")).agg(
        F.count("*").alias("n"), F.avg("probability").alias("mean_probability"), F.avg((F.col("_followed") == F.col("status")).cast("int")).alias("share_followed")
    )
