"""Exact interpolated quantiles without sorting a table or holding a group's values in one buffer.

A mergeable sketch gives bounds around each wanted place.  One more pass counts the
values below the bounds and keeps those between them, a few thousandths of all, among
which the places are found exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
"""The sketch misses a place by at most this fraction of the values."""
MARGIN = 0.001
"""Share of the values on either side of a wanted place that is kept; ten times what the sketch may miss."""
SMALL_GROUP = 10_000
"""Groups with fewer values keep all of them: there the margin is less than ten values."""


def _same(keys: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return same


def exact_quantiles(df: DataFrame, value: str, probs: list[float], keys: tuple[str, ...] = ()) -> DataFrame:
    """Per group of ``keys``: ``n`` non-NULL values and ``q``, their quantiles at ``probs``.

    Between two neighbouring values the quantile is interpolated linearly.  NaN counts as
    larger than any number.  Without ``keys`` there is always one row (no values: n 0,
    NULL quantiles).
    """
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-MARGIN, MARGIN)]
    groups = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", around, ACCURACY).alias("_near"))
    small = F.col("n") < SMALL_GROUP
    bounds = F.array(*[
        F.struct(
            F.lit(j).alias("j"), F.when(~small, F.col("_near")[2 * j]).alias("low"), F.when(~small, F.col("_near")[2 * j + 1]).alias("high"),
        ) for j in range(len(probs))
    ])
    groups = groups.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "n", bounds.alias("_bounds"))
    # Each value falls below a quantile's bounds (only counted), between them (kept) or beyond.
    met = values.join(groups, _same(keys)).select(*keys, "n", "_v", F.explode("_bounds").alias("_b")).select(*keys, "n", "_v", "_b.*")
    below = F.coalesce(F.col("_v") < F.col("low"), F.lit(False))
    met = met.filter(F.col("high").isNull() | (F.col("_v") <= F.col("high")))
    counts = met.groupBy(*keys, "n", "j", F.when(~below, F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys, "j").orderBy(F.col("_v").asc_nulls_first())
    ends = counts.withColumn("_end", F.sum("_c").over(order))
    prob = F.array(*[F.lit(float(p)) for p in probs])[F.col("j")]
    place = (F.col("n") - 1) * prob
    holds = lambda at: (F.col("_end") - F.col("_c") <= at) & (at < F.col("_end"))
    found = ends.groupBy(*keys, "j").agg(
        F.max("n").alias("n"), F.max(place).alias("_place"), F.max(F.when(holds(F.floor(place)), F.col("_v"))).alias("_low"), F.max(F.when(holds(F.ceil(place)), F.col("_v"))).alias("_high")
    )
    low, high, at = F.col("_low"), F.col("_high"), F.col("_place")
    between = F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)
    out = found.groupBy(*keys).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *[F.max(F.when(F.col("j") == j, between)).alias(f"_q{j}") for j in range(len(probs))])
    return out.select(*keys, "n", F.array(*[F.col(f"_q{j}") for j in range(len(probs))]).alias("q"))
