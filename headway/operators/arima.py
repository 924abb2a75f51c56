"""Per-line seasonal autoregressive baseline, fitted and forecast at scale.

Model per line, on its training delays in time order (rows, not time), with
``d`` a delay's distance from the line's mean and ``s`` the season in rows:

* at least two seasons of rows: ``d_t = a d_{t-1} + b d_{t-s}``;
* at least 3 rows: ``d_t = a d_{t-1}``;
* otherwise the line's mean, or the mean of all training rows for a line
  without any.

Coefficients come from least squares over per-line covariances.  Where
``|a| + |b|`` exceeds ``MOST_PERSISTENCE`` both are scaled down to it, so every
forecast returns to the line's mean and none can run away.

The test span of a line is cut into blocks.  A block needs only the line's
last season of training delays and its own start: the state at the start is a
matrix power of the one-step map, worked out in the block's own task.
Forecasts are clipped at 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.plans.series import past_window, with_positions

SEASON = 24
MOST_PERSISTENCE = 0.98
BLOCK_ROWS = 4096


def fit(train: DataFrame, season: int = SEASON) -> DataFrame:
    """Per line: the model used, its mean, both coefficients and the last
    ``season`` delays as distances from the mean, newest first."""
    pos = with_positions(train.select("timestamp", "line", "delay_minutes"), with_length=True)
    lagged = past_window(pos, lambda w: {"_y1": F.lag("delay_minutes", 1).over(w), "_ys": F.lag("delay_minutes", season).over(w)}, season)
    y, y1, ys = F.col("delay_minutes"), F.col("_y1"), F.col("_ys")
    y1s = F.when(ys.isNotNull(), y1)
    newest = F.when(F.col("_pos") >= F.col("_len") - season, F.struct("_pos", "delay_minutes"))
    sums = lagged.groupBy("line").agg(
        F.count(y).alias("n"), F.avg(y).alias("mean"), F.sort_array(F.collect_list(newest), asc=False)["delay_minutes"].alias("newest"),
        F.covar_pop(y1, y).alias("c01"), F.var_pop(y1).alias("v1"),
        F.covar_pop(y1s, y).alias("s01"), F.covar_pop(ys, y).alias("s0s"), F.covar_pop(y1s, ys).alias("s1s"),
        F.var_pop(y1s).alias("sv1"), F.var_pop(ys).alias("svs"),
    )
    seasonal = F.col("n") >= 2 * season
    det = F.expr("sv1 * svs - s1s * s1s")
    a = F.when(seasonal, F.try_divide(F.expr("s01 * svs - s0s * s1s"), det)).when(F.col("n") >= 3, F.try_divide("c01", "v1"))
    b = F.when(seasonal, F.try_divide(F.expr("s0s * sv1 - s01 * s1s"), det))
    free = sums.withColumns({"a": F.coalesce(a, F.lit(0.0)), "b": F.coalesce(b, F.lit(0.0))})
    shrink = F.lit(MOST_PERSISTENCE) / F.greatest(F.abs("a") + F.abs("b"), F.lit(MOST_PERSISTENCE))
    return free.select(
        "line", F.when(seasonal, "seasonal_ar").when(F.col("n") >= 3, "ar1").otherwise("mean").alias("model"), "mean",
        (F.col("a") * shrink).alias("a"), (F.col("b") * shrink).alias("b"),
        F.transform("newest", lambda v: v - F.col("mean")).alias("recent"),
    )


def forecast(train: DataFrame, test: DataFrame, season: int = SEASON, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Forecast every test row of each line from its training series."""
    rows = with_positions(test.select("timestamp", "line", F.col("delay_minutes").alias("actual")), with_length=True)
    overall = train.agg(F.coalesce(F.avg("delay_minutes"), F.lit(0.0)).alias("_overall"))
    spans = rows.groupBy("line").agg(F.max("_len").alias("_len")).join(fit(train, season), "line", "left").crossJoin(F.broadcast(overall))
    blocks = spans.select(
        "line", F.coalesce("model", F.lit("mean")).alias("model"), F.coalesce("mean", "_overall").alias("mean"),
        F.coalesce("a", F.lit(0.0)).alias("a"), F.coalesce("b", F.lit(0.0)).alias("b"), F.coalesce("recent", F.array().cast("array<double>")).alias("recent"),
        "_len", F.explode(F.sequence(F.lit(0), F.col("_len") - 1, F.lit(block_rows))).alias("_start"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False, name=None):
                line, model, mean, a, b, recent, length, start = r
                step = np.eye(season, k=-1)
                step[0, 0] += a
                step[0, season - 1] += b
                state = np.zeros(season)
                state[: len(recent)] = recent
                path = (np.linalg.matrix_power(step, start) @ state)[::-1].tolist()
                count = min(block_rows, length - start)
                for k in range(count):
                    path.append(a * path[-1] + b * path[k])
                values = np.maximum(mean + np.array(path[season:]), 0.0)
                yield pd.DataFrame({"line": line, "_pos": np.arange(start, start + count), "prediction": values, "model": model})

    paths = blocks.mapInPandas(run, "line string, _pos long, prediction double, model string")
    return rows.join(paths, ["line", "_pos"]).select("timestamp", "line", "actual", "prediction", "model")
