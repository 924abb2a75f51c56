"""Scoring forecast requests: validation, as-of history, features, predictions.

Requests are tables, not single calls: every request is validated with its
failure reason kept, history is looked up as of each request's time with
equi-joins only, and scores come from a stored model plus residual quantiles.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.status import is_disrupted, three_band
from headway.functions.time import minutes_between, parse_wallclock
from headway.operators import evaluation as ev
from headway.operators import features as feat
from headway.operators.calendar import with_calendar
from headway.operators.split import NUMERIC_FEATURES
from headway.plans.series import past_window, with_positions
from headway.session import shared_dir

DEFAULT_AS_OF = dt.datetime(2025, 3, 31, 0, 0)
TEMP_LIMITS = (-30.0, 50.0)
PRECIP_LIMITS = (0.0, 200.0)
HUMIDITY_LIMITS = (0.0, 100.0)
REQUEST_CHECKS = ["unknown_line", "bad_time", "past_time", "temperature_range", "precipitation_range", "humidity_range"]

# History used when a line has none before the requested time:
# lags 1 and 3, means over 3 and 12, std over 12, disruption share.
EMPTY_HISTORY = (2.0, 2.0, 2.0, 2.0, 1.0, 0.2)
HISTORY_NAMES = ["lag_delay_1", "lag_delay_3", "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate"]

# Weather for a forecast field left empty, and the crowding prior of requests.
MISSING_TEMP, MISSING_PRECIP, MISSING_HUMIDITY = 12.0, 0.0, 70.0
PEAK_WEEKDAY_CROWDING, MIDDAY_CROWDING, EVENING_CROWDING, OTHER_CROWDING = 0.8, 0.5, 0.6, 0.2
EVENING_HOURS = (19, 21)

# Interval half-width when no residual quantiles exist: 1.96 x 1.5 minutes.
DEFAULT_INTERVAL = 1.96 * 1.5

# A reading stands for the delay at a time at most this long after it.
READING_MINUTES = 15


def _outside(c: Column, lo: float, hi: float) -> Column:
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


def validate_requests(requests: DataFrame, line_info: DataFrame, as_of: dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Every request with its parsed target time and first failing check (NULL if valid).
    ``as_of``, before which a target time is past, may be a column of the requests."""
    now = as_of if isinstance(as_of, Column) else F.lit(as_of)
    lines = line_info.select(F.col("line").alias("_known")).distinct()
    r = requests.join(lines, F.col("line") == F.col("_known"), "left").withColumn("target_time", parse_wallclock(F.col("requested_for")))
    wf = F.col("weather_forecast")
    checks = [
        ("unknown_line", F.col("_known").isNull()),
        ("bad_time", F.col("target_time").isNull()),
        ("past_time", F.col("target_time") < now.cast("timestamp_ntz")),
        ("temperature_range", _outside(wf.getField("temperature"), *TEMP_LIMITS)),
        ("precipitation_range", _outside(wf.getField("precipitation"), *PRECIP_LIMITS)),
        ("humidity_range", _outside(wf.getField("humidity"), *HUMIDITY_LIMITS)),
    ]
    err = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        err = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(err)
    return r.withColumn("error", err).drop("_known")


def request_counts(validated: DataFrame) -> DataFrame:
    """Requested, valid and failed counts."""
    return validated.agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("error").isNull()).alias("valid"), F.count_if(F.col("error").isNotNull()).alias("failed")
    )


def history_states(panel: DataFrame, cadence: feat.Cadence) -> DataFrame:
    """For every panel row with a delay: the history features a request made just
    after that row would see (that row newest).  Chunked window, no whole-line task."""
    h = panel.filter(F.col("delay_minutes").isNotNull()).select("timestamp", "line", "delay_minutes", "status")
    pos = with_positions(h)
    r1, r3, r12 = cadence.rows(1), cadence.rows(3), cadence.rows(12)
    y = "delay_minutes"

    def nth_newest(w, k: int) -> Column:
        return F.col(y) if k == 1 else F.lag(y, k - 1).over(w)

    def cols(w) -> dict[str, Column]:
        return {
            "_l1": nth_newest(w, r1),
            "_l3": nth_newest(w, r3),
            "rolling_mean_delay_3": F.avg(y).over(w.rowsBetween(-(r3 - 1), 0)),
            "rolling_mean_delay_12": F.avg(y).over(w.rowsBetween(-(r12 - 1), 0)),
            "rolling_std_delay_12": F.coalesce(F.stddev_samp(y).over(w.rowsBetween(-(r12 - 1), 0)), F.lit(0.0)),
            "recent_disruption_rate": F.avg(is_disrupted(F.col("status"))).over(w.rowsBetween(-11, 0)).cast("double"),
        }

    win = past_window(pos, cols, max(r1, r3, r12, 12))
    first = pos.filter(F.col("_pos") == 0).select("line", F.col(y).alias("_first"))
    out = win.join(first, "line").select(
        "line", "timestamp",
        F.coalesce("_l1", "_first").alias("lag_delay_1"), F.coalesce("_l3", "_first").alias("lag_delay_3"),
        "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate",
    )
    return out


def as_of_join(requests: DataFrame, states: DataFrame, value_cols: list[str], time: str = "target_time", inclusive: bool = False) -> DataFrame:
    """Add to each request the ``value_cols`` of its line's latest state before
    ``time`` (with ``inclusive`` also at it); NULL where there is none.

    Requests and states are laid in one time order per line and day, and the last
    state is carried forward to the requests, so no request meets more than one
    state.  The first requests of a day take the last state of an earlier day, from
    a table with one row per line and day.
    """
    state, request = F.struct(*value_cols), F.struct(*requests.columns)
    s = states.select("line", F.col("timestamp").alias("_t"), F.lit(1).alias("_order"), state.alias("_state"))
    r = requests.select("line", F.col(time).alias("_t"), F.lit(2 if inclusive else 0).alias("_order"), request.alias("_request"))
    both = s.unionByName(r, allowMissingColumns=True).withColumn("_day", F.to_date("_t"))
    so_far = Window.partitionBy("line", "_day").orderBy("_t", "_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("_same_day", F.last("_state", ignorenulls=True).over(so_far)).filter(F.col("_request").isNotNull())

    days = both.groupBy("line", "_day").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_t"))).alias("_last"))
    before = Window.partitionBy("line").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("line", "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    best = F.coalesce("_same_day", "_earlier")
    return placed.join(earlier, ["line", "_day"], "left").select("_request.*", *[best.getField(c).alias(c) for c in value_cols])


def readings_in_reach(readings: DataFrame, requests: DataFrame, rows: int) -> DataFrame:
    """The readings from which the requests' histories can be told: for each line those since
    the day that its ``rows``-th last reading before its first request fell on."""
    first = requests.groupBy("line").agg(F.min("target_time").alias("_first"))
    day = F.to_date("timestamp")
    days = readings.join(first, "line").groupBy("line", day.alias("_day")).agg(F.count_if(F.col("timestamp") < F.col("_first")).alias("_n"))
    later = Window.partitionBy("line").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = days.withColumn("_later", F.coalesce(F.sum("_n").over(later), F.lit(0))).filter(F.col("_later") < rows)
    return readings.join(needed.groupBy("line").agg(F.min("_day").alias("_since")), "line").filter(day >= F.col("_since")).drop("_since")


def history_as_of(valid: DataFrame, panel: DataFrame, cadence: feat.Cadence) -> DataFrame:
    """Per valid request, the line's delay history strictly before its time;
    an empty history gives the fixed defaults."""
    asked = valid.select("request_id", "line", "target_time")
    shared_dir(panel.sparkSession)
    # Kept, because several steps read them: the panel would be cleaned again for each.
    readings = panel.filter(F.col("delay_minutes").isNotNull()).select("timestamp", "line", "delay_minutes", "status").checkpoint()
    states = history_states(readings_in_reach(readings, asked, feat.lookback_rows(cadence)), cadence)
    j = as_of_join(asked, states, HISTORY_NAMES)
    return j.select("request_id", *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in zip(HISTORY_NAMES, EMPTY_HISTORY)])


def request_weather(valid: DataFrame, climate: DataFrame) -> DataFrame:
    """Forecast weather, or the month's climate normals when no forecast was
    given (January's if the month has none); a forecast with empty fields fills
    them with fixed defaults."""
    cn = climate.select(F.col("month").alias("_cm"), F.col("temp_c").alias("_ct"), F.col("precipitation_mm").alias("_cp"), F.col("humidity").alias("_ch"))
    january = cn.filter(F.col("_cm") == 1).agg(F.max("_ct").alias("_jt"), F.max("_cp").alias("_jp"), F.max("_ch").alias("_jh"))
    j = valid.withColumn("_m", F.month("target_time")).join(cn, F.col("_m") == F.col("_cm"), "left").crossJoin(F.broadcast(january))
    wf = F.col("weather_forecast")
    none = wf.isNull()
    return j.withColumns(
        {
            "temp_c": F.when(none, F.coalesce("_ct", "_jt")).otherwise(F.coalesce(wf.getField("temperature"), F.lit(MISSING_TEMP))),
            "precipitation_mm": F.when(none, F.coalesce("_cp", "_jp")).otherwise(F.coalesce(wf.getField("precipitation"), F.lit(MISSING_PRECIP))),
            "humidity": F.when(none, F.coalesce("_ch", "_jh")).otherwise(F.coalesce(wf.getField("humidity"), F.lit(MISSING_HUMIDITY))),
        }
    ).drop("_m", "_cm", "_ct", "_cp", "_ch", "_jt", "_jp", "_jh")


def request_crowding(hour: Column, is_weekend: Column) -> Column:
    """Crowding prior for a request: weekday peak, midday, evening, or quiet."""
    peak = hour.isin(7, 8, 9, 16, 17, 18) & (is_weekend == 0)
    return (
        F.when(peak, PEAK_WEEKDAY_CROWDING).when(hour.between(10, 15), MIDDAY_CROWDING).when(hour.between(*EVENING_HOURS), EVENING_CROWDING).otherwise(OTHER_CROWDING)
    )


def request_features(valid: DataFrame, history: DataFrame, line_info: DataFrame, holidays: DataFrame, climate: DataFrame) -> DataFrame:
    """The model's numeric feature row for each valid request: calendar from the
    requested time, weather from the forecast or climate, the crowding prior,
    history as of the request, zero deltas and network terms, and line data."""
    r = request_weather(valid, climate)
    r = with_calendar(r, F.col("target_time"), holidays)
    r = r.join(history, "request_id", "left")
    r = r.withColumn("crowding_index", request_crowding(F.col("hour"), F.col("is_weekend")))
    zeros = {c: F.lit(0.0) for c in feat.WEATHER_DELTA_COLUMNS + ["network_avg_delay", "network_delay_volatility", "lines_disrupted_ratio"]}
    zeros["is_network_wide_disruption"] = F.lit(0)
    r = r.withColumns({**zeros, **feat.interaction_columns(), **feat.time_of_day_columns()})
    r = feat.attach_line_features(r, line_info)
    return r.select("request_id", "line", "target_time", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])


def feature_gaps(rows: DataFrame, features: list[str]) -> DataFrame:
    """(feature, requests): the model features that requests lack, and how many lack them."""
    lacking = [F.count_if(F.col(c).isNull() if c in rows.columns else F.lit(True)).alias(c) for c in features]
    return rows.agg(*lacking).unpivot([], features, "feature", "requests").filter(F.col("requests") > 0)


def run_as_of(run_ids: DataFrame, time: Column) -> tuple[DataFrame, Column]:
    """The latest training run stored by ``time``: a one-row table of all run ids (one
    entry per run) to join, and the expression that picks the run from it."""
    runs = run_ids.agg(F.collect_set("run_id").alias("_runs"))
    latest = F.concat(F.lit("run_"), F.date_format(time, "yyyyMMdd_HHmmss"))
    return runs, F.array_max(F.filter("_runs", lambda r: r <= latest))


def with_actual(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``actual``, the delay of the line's latest reading less than ``READING_MINUTES``
    before ``target_time``; rows without one are left out."""
    later = panel.select("line", "timestamp", F.col("timestamp").alias("_read"), F.col("delay_minutes").alias("actual"))
    found = as_of_join(rows, later, ["_read", "actual"], inclusive=True)
    fresh = minutes_between(F.col("_read"), F.col("target_time")) < READING_MINUTES
    return found.filter(fresh & F.col("actual").isNotNull()).drop("_read")


def verify_requests(valid: DataFrame, panel: DataFrame, preds: DataFrame) -> DataFrame:
    """Forecast past requests as they stood at ``submitted_at`` and compare with what followed.

    The forecast is the line's latest delay before submission, with the residual
    quantiles of the latest run stored by then.  ``actual`` is the line's latest reading
    less than ``READING_MINUTES`` before the target time.  Requests without either are left out.
    """
    asked = valid.select("request_id", "line", "target_time", F.col("submitted_at").cast("timestamp_ntz").alias("submitted_at"))
    readings = panel.select("line", "timestamp", F.col("delay_minutes").alias("predicted"))
    rows = as_of_join(asked, readings.filter(F.col("predicted").isNotNull()), ["predicted"], time="submitted_at")
    rows = with_actual(rows, panel).filter(F.col("predicted").isNotNull())

    runs, run_id = run_as_of(preds.select("run_id"), F.col("submitted_at"))
    rows = rows.crossJoin(F.broadcast(runs)).withColumn("run_id", run_id).drop("_runs")
    q = ev.residual_quantiles(preds, "pred_best", by=("run_id",))
    per_line = q.filter(F.col("line").isNotNull()).select("run_id", "line", F.struct("q025", "q975").alias("_line_q"))
    overall = q.filter(F.col("line").isNull()).select("run_id", F.struct("q025", "q975").alias("_run_q"))
    default = F.struct(F.lit(-DEFAULT_INTERVAL).alias("q025"), F.lit(DEFAULT_INTERVAL).alias("q975"))
    rows = rows.join(per_line, ["run_id", "line"], "left").join(overall, "run_id", "left").withColumn("_q", F.coalesce("_line_q", "_run_q", default))
    rows = rows.withColumns({
        "lower": F.greatest(F.col("predicted") + F.col("_q.q025"), F.lit(0.0)), "upper": F.greatest(F.col("predicted") + F.col("_q.q975"), F.lit(0.0)),
        "lead_minutes": F.floor(minutes_between(F.col("submitted_at"), F.col("target_time"))),
    })
    covered = F.col("actual").between(F.col("lower"), F.col("upper")).alias("covered")
    return rows.select("request_id", "line", "target_time", "lead_minutes", "run_id", "predicted", "lower", "upper", "actual", covered)


def error_by_lead(verified: DataFrame) -> DataFrame:
    """Number of requests, MAE and interval coverage per whole hour between submission and target time."""
    return verified.groupBy(F.floor(F.col("lead_minutes") / 60).alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"), F.avg(F.col("covered").cast("double")).alias("coverage")
    )


def with_residual_quantiles(rows: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Add ``_q025`` and ``_q975``: the line's residual quantiles, else the overall
    row's (line NULL), else +/-2.94."""
    per_line = quantiles.filter(F.col("line").isNotNull()).select(F.col("line").alias("_ql"), F.col("q025").alias("_lq025"), F.col("q975").alias("_lq975"))
    overall = quantiles.filter(F.col("line").isNull()).agg(F.max("q025").alias("_gq025"), F.max("q975").alias("_gq975"))
    j = rows.join(per_line, F.col("line") == F.col("_ql"), "left").crossJoin(F.broadcast(overall))
    return j.withColumns(
        {"_q025": F.coalesce("_lq025", "_gq025", F.lit(-DEFAULT_INTERVAL)), "_q975": F.coalesce("_lq975", "_gq975", F.lit(DEFAULT_INTERVAL))}
    ).drop("_ql", "_lq025", "_lq975", "_gq025", "_gq975")


def score_with_baseline(rows: DataFrame, values: DataFrame, fallback: float, quantiles: DataFrame, run_id: str | None) -> DataFrame:
    """Scores from a per-line value model and residual quantiles.

    ``values``: (line, value); lines without one get ``fallback``.  Intervals
    use the line's quantiles, else the overall row (line NULL), else +/-2.94.
    Rounded to 2 decimals.
    """
    v = values.select(F.col("line").alias("_vl"), F.col("value").alias("_v"))
    j = with_residual_quantiles(rows.join(v, F.col("line") == F.col("_vl"), "left"), quantiles)
    p = F.greatest(F.coalesce(F.col("_v"), F.lit(float(fallback))), F.lit(0.0))
    j = j.withColumn("_p", p)
    return j.withColumns(
        {
            "predicted_delay": F.round(F.col("_p"), 2),
            "lower": F.round(F.greatest(F.col("_p") + F.col("_q025"), F.lit(0.0)), 2),
            "upper": F.round(F.greatest(F.col("_p") + F.col("_q975"), F.lit(0.0)), 2),
            "status": three_band(F.col("_p")),
            "run_id": F.lit(run_id).cast("string"),
        }
    ).drop("_vl", "_v", "_q025", "_q975", "_p")


def horizon_rows(line_info: DataFrame, now: dt.datetime, hours: float = 24, interval_minutes: int = 60) -> DataFrame:
    """Each line at now + i * interval for i = 1 .. floor(hours * 60 / interval); no rows if that is 0."""
    steps = int(math.floor(hours * 60 / interval_minutes))
    base = F.lit(now).cast("timestamp_ntz")
    numbers = F.slice(F.sequence(F.lit(0), F.lit(max(steps, 0))), 2, max(steps, 0))
    return line_info.select("line").distinct().select(
        "line", F.explode(numbers).alias("_i")
    ).select("line", F.timestamp_add("MINUTE", F.col("_i") * F.lit(interval_minutes), base).alias("target_time"))


def last_values(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Last-value model on the whole panel: per line its latest non-NULL delay,
    and the mean of all delays as the fallback (a one-row DataFrame)."""
    h = panel.filter(F.col("delay_minutes").isNotNull())
    values = h.groupBy("line").agg(F.max_by("delay_minutes", "timestamp").alias("value"))
    mean = h.agg(F.avg("delay_minutes").alias("value"))
    return values, mean

