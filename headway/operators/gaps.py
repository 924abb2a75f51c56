"""Collection gaps: consecutive readings of a line further apart than expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import micros_between
from headway.plans.series import PREV_TIME


def collection_gaps(positioned: DataFrame, expected_interval_minutes: float = 15.0, key: str = "line", time: str = "timestamp") -> DataFrame:
    """Per line, each pair of consecutive readings strictly more than twice the
    expected interval apart: ``line, gap_start, gap_end, gap_minutes`` (1 dp).

    ``positioned`` carries each reading's predecessor time (``with_positions``),
    so no whole-series window is needed.
    """
    limit_us = int(round(2 * expected_interval_minutes * 60_000_000))
    diff = micros_between(F.col(PREV_TIME), F.col(time))
    g = positioned.select(key, F.col(PREV_TIME).alias("gap_start"), F.col(time).alias("gap_end"), diff.alias("_gap_us"))
    g = g.filter(F.col("_gap_us") > F.lit(limit_us))
    return g.withColumn("gap_minutes", F.round(F.col("_gap_us") / F.lit(60_000_000.0), 1))


def longest_gaps(positioned: DataFrame, k: int = 5, expected_interval_minutes: float = 15.0) -> DataFrame:
    """The ``k`` longest gaps across the network (unrounded length decides;
    ties by line, then gap end), ranked from 1.  Planned as a top-k, not a sort."""
    g = collection_gaps(positioned, expected_interval_minutes)
    top = g.orderBy(F.col("_gap_us").desc(), F.col("line").asc(), F.col("gap_end").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("_gap_us").desc(), F.col("line").asc(), F.col("gap_end").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line", "gap_start", "gap_end", "gap_minutes")
