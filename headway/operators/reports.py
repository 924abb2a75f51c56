"""Operational reports over a run's hold-out predictions, for all lines at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.status import FOUR_BANDS, four_band
from headway.functions.time import PEAK_HOURS
from headway.operators.quantiles import exact_quantiles
from headway.plans.series import with_positions


def slice_predictions(df: DataFrame, lines: list[str] | None = None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows of the given lines with start <= date(timestamp) <= end.

    Written as ``timestamp >= start AND timestamp < end + 1 day`` so the range
    reaches the parquet scan.  Missing bounds default to the dates present.
    """
    out = df
    if lines is not None:
        out = out.filter(F.col("line").isin(list(lines)))
    if start is None or end is None:
        r = df.agg(F.to_date(F.min("timestamp")).alias("a"), F.to_date(F.max("timestamp")).alias("b")).first()
        start = r["a"] if start is None else start
        end = r["b"] if end is None else end
    if start is None or end is None:
        return out
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
    return out.filter((F.col("timestamp") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("timestamp") < F.lit(hi).cast("timestamp_ntz")))


def network_snapshot(df: DataFrame, line_info: DataFrame, pred: str = "pred_best", at: dt.datetime | None = None) -> DataFrame:
    """Mean prediction per line at ``at`` (default: the table's latest time); a line
    without rows then gets its all-time mean, and a line without rows at all 0."""
    at_col: Column = F.col("_at") if at is None else F.lit(at).cast("timestamp_ntz")
    latest = df.agg(F.max("timestamp").alias("_at"))
    j = df.crossJoin(F.broadcast(latest)) if at is None else df
    g = j.groupBy("line").agg(F.avg(F.when(F.col("timestamp") == at_col, F.col(pred))).alias("_now"), F.avg(pred).alias("_all"))
    lines = line_info.select("line").distinct()
    out = lines.join(g, "line", "left")
    return out.select(
        "line", F.coalesce("_now", "_all", F.lit(0.0)).alias("predicted"), F.col("_now").isNotNull().alias("at_time")
    )


def _status_grid(spark) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(FOUR_BANDS)], "status string, _order int")


def snapshot_status_counts(snapshot: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Lines of the snapshot per four-band status (all four present) and how many
    are at or above ``threshold`` minutes."""
    c = snapshot.select(four_band(F.col("predicted")).alias("status"), F.col("predicted"))
    counts = c.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    high = c.agg(F.count_if(F.col("predicted") >= threshold).alias("n_at_least_5"))
    out = _status_grid(snapshot.sparkSession).join(counts, "status", "left").crossJoin(high)
    return out.select("status", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.col("n_at_least_5").cast("long"))


def station_delays(snapshot: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Per station: distinct serving lines (sorted), interchange flag, mean of their
    snapshot delays (a line without a snapshot row counts 0) and its status."""
    served = line_stations.select("line", F.explode("stations").alias("station_id")).distinct()
    j = served.join(snapshot.select("line", "predicted"), "line", "left")
    g = j.groupBy("station_id").agg(
        F.array_sort(F.collect_set("line")).alias("lines"), F.avg(F.coalesce("predicted", F.lit(0.0))).alias("mean_delay")
    )
    n = F.size("lines").cast("int")
    return g.select("station_id", "lines", n.alias("n_lines"), (n >= 2).alias("is_interchange"), "mean_delay", four_band(F.col("mean_delay")).alias("status"))


def line_summary(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Per line: mean, median, sample std, min and max of actual and predicted delay."""
    both = df.select("line", F.col("actual").alias("actual"), F.col(pred).alias("pred")).unpivot("line", ["actual", "pred"], "_of", "_v")
    medians = exact_quantiles(both, "_v", [0.5], ("line", "_of")).groupBy("line").agg(
        *[F.max(F.when(F.col("_of") == name, F.col("q")[0])).alias(f"{name}_median") for name in ("actual", "pred")]
    )
    aggs = []
    for name, c in (("actual", "actual"), ("pred", pred)):
        aggs += [
            F.avg(c).alias(f"{name}_mean"), F.stddev_samp(c).alias(f"{name}_std"),
            F.min(c).alias(f"{name}_min"), F.max(c).alias(f"{name}_max"),
        ]
    columns = [f"{name}_{part}" for name in ("actual", "pred") for part in ("mean", "median", "std", "min", "max")]
    return df.groupBy("line").agg(*aggs).join(medians, "line", "left").select("line", *columns)


def line_hour_heatmap(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Mean prediction by line and hour of day, one column per hour (h00..h23)."""
    p = df.select("line", F.hour("timestamp").alias("_h"), F.col(pred).alias("_p"))
    wide = p.groupBy("line").pivot("_h", list(range(24))).agg(F.avg("_p"))
    return wide.select("line", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def hourly_profile(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Mean actual and predicted delay and row count per (line, hour of day)."""
    return df.groupBy("line", F.hour("timestamp").cast("int").alias("hour")).agg(
        F.avg("actual").alias("actual_mean"), F.avg(pred).alias("pred_mean"), F.count(F.lit(1)).alias("n")
    )


def recent_error_band(df: DataFrame, pred: str = "pred_best", k: int = 96) -> DataFrame:
    """Each line's latest ``k`` rows with prediction -/+ the MAE of those rows.

    Uses series positions and lengths rather than a descending window over the
    whole line, so a long line is not sorted in one task.
    """
    pos = with_positions(df.select("timestamp", "line", "actual", F.col(pred).alias("pred")), with_length=True)
    last = pos.filter(F.col("_pos") >= F.col("_len") - F.lit(k))
    mae = last.groupBy("line").agg(F.avg(F.abs(F.col("actual") - F.col("pred"))).alias("_mae"))
    j = last.join(mae, "line")
    return j.select("timestamp", "line", "actual", "pred", (F.col("pred") - F.col("_mae")).alias("lower"), (F.col("pred") + F.col("_mae")).alias("upper"))


def line_leaderboard(df: DataFrame, line_info: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Every described line with mean prediction, mean actual, MAE, n, status, and
    rank by mean prediction (highest first); lines without rows get zeros."""
    g = df.groupBy("line").agg(
        F.avg(pred).alias("pred_mean"), F.avg("actual").alias("actual_mean"), F.avg(F.abs(F.col("actual") - F.col(pred))).alias("mae"),
        F.count(F.lit(1)).alias("n"),
    )
    out = line_info.select("line").distinct().join(g, "line", "left").select(
        "line", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("pred_mean", "actual_mean", "mae")], F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    # One row per line reaches the ranking window.
    w = Window.orderBy(F.col("pred_mean").desc(), F.col("line").asc())
    return out.select("line", "pred_mean", "actual_mean", "mae", "n", four_band(F.col("pred_mean")).alias("status"), F.row_number().over(w).cast("int").alias("rank"))


# Scenario adjustments in minutes.
RAIN_THRESHOLD_MM, RAIN_MINUTES_PER_MM = 5.0, 0.08
TEMP_COMFORT_C, TEMP_MINUTES_PER_DEGREE = 15.0, 0.05
HOT_SCENARIO_C, COLD_SCENARIO_C = 28.0, 2.0
HOLIDAY_RELIEF, WEEKEND_RELIEF = 0.5, 0.3


def scenario_baselines(df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Baseline per (line, hour of day) seen in the predictions, plus each line's
    mean (``hour`` NULL): at a peak hour only rows above the line's median count."""
    medians = exact_quantiles(df, pred, [0.5], ("line",)).select("line", F.col("q")[0].alias("_med"))
    med = df.groupBy("line").agg(F.avg(pred).alias("_line_mean")).join(medians, "line", "left")
    j = df.join(med, "line")
    h = F.hour("timestamp")
    use = F.when(h.isin(*PEAK_HOURS), F.col(pred) > F.col("_med")).otherwise(F.lit(True))
    per = j.groupBy("line", h.cast("int").alias("hour")).agg(F.avg(F.when(use, F.col(pred))).alias("_hour_mean"))
    return per, med


def score_scenarios(scenarios: DataFrame, df: DataFrame, pred: str = "pred_best") -> DataFrame:
    """What-if scores from prediction history: the (line, hour) baseline adjusted
    for rain, temperature extremes, holidays and weekends, floored at 0."""
    per, med = scenario_baselines(df, pred)
    s = scenarios.join(per, ["line", "hour"], "left").join(med.select("line", "_line_mean"), "line", "left")
    base = F.coalesce(F.col("_hour_mean"), F.col("_line_mean"))
    adj = (
        F.when(F.col("precipitation_mm") > RAIN_THRESHOLD_MM, F.lit(RAIN_MINUTES_PER_MM) * F.col("precipitation_mm")).otherwise(0.0)
        + F.when((F.col("temp_c") > HOT_SCENARIO_C) | (F.col("temp_c") < COLD_SCENARIO_C), F.lit(TEMP_MINUTES_PER_DEGREE) * F.abs(F.col("temp_c") - TEMP_COMFORT_C)).otherwise(0.0)
        - F.when(F.col("is_holiday") == 1, HOLIDAY_RELIEF).otherwise(0.0)
        - F.when(F.col("is_weekend") == 1, WEEKEND_RELIEF).otherwise(0.0)
    )
    return s.select("scenario_id", base.alias("baseline"), F.greatest(base + adj, F.lit(0.0)).alias("_p")).select(
        "scenario_id", "baseline", F.when(F.col("baseline").isNotNull(), F.col("_p")).alias("predicted")
    )


RAIN_SWEEP = (0.0, 20.0, 0.5)
TEMP_SWEEP = (-5.0, 35.0, 0.5)


def _sweep(lo: float, hi: float, step: float) -> Column:
    n = int(round((hi - lo) / step))
    return F.transform(F.sequence(F.lit(0), F.lit(n)), lambda i: F.lit(lo) + i * F.lit(step))


def sensitivity_sweep(scored: DataFrame) -> DataFrame:
    """Rain (0..20 mm) and temperature (-5..35 C) sweeps, step 0.5, around each
    scenario's baseline, with no thresholds, floored at 0."""
    b = scored.filter(F.col("baseline").isNotNull())
    rain = b.select("scenario_id", F.lit("rain").alias("factor"), F.explode(_sweep(*RAIN_SWEEP)).alias("x"), "baseline").withColumn(
        "predicted", F.greatest(F.col("baseline") + F.lit(RAIN_MINUTES_PER_MM) * F.col("x"), F.lit(0.0))
    )
    temp = b.select("scenario_id", F.lit("temperature").alias("factor"), F.explode(_sweep(*TEMP_SWEEP)).alias("x"), "baseline").withColumn(
        "predicted", F.greatest(F.col("baseline") + F.lit(TEMP_MINUTES_PER_DEGREE) * F.abs(F.col("x") - TEMP_COMFORT_C), F.lit(0.0))
    )
    return rain.unionByName(temp).select("scenario_id", "factor", F.col("x").cast("double").alias("x"), "predicted")
