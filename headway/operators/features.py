"""Past-only feature engineering over the validated panel.

All frames count rows, not time: hours become rows once, through the
inferred cadence (``rows(h) = max(1, floor(h * periods_per_hour))``), so a lag
reaches further back across a collection gap.  The network features are
leave-one-out statistics over the other lines at the same timestamp, computed
as (total - own) from one per-timestamp aggregate instead of a self-join.

``feature_table`` plans as: one small per-timestamp aggregate joined back,
one chunked window pass per series for every lag and frame, and broadcast
joins to the line table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.status import is_disrupted
from headway.functions.time import minutes_between
from headway.operators.quantiles import exact_quantiles
from headway.plans.series import DEFAULT_CHUNK_ROWS, POS, PREV_TIME, past_window, with_positions
from headway.sources.tables import PANEL_NAMES

KEY, TIME, TARGET = "line", "timestamp", "delay_minutes"
DISRUPTION_ROWS = 12  # fixed row count of the disruption-rate frame
NETWORK_WIDE_SHARE = 0.5

HISTORY_COLUMNS = ["lag_delay_1", "lag_delay_3", "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate"]
WEATHER_DELTA_COLUMNS = ["temp_delta_1h", "precipitation_delta_1h"]
INTERACTION_COLUMNS = ["crowding_x_peak", "precipitation_x_temp"]
NETWORK_COLUMNS = ["network_avg_delay", "network_delay_volatility", "lines_disrupted_ratio", "is_network_wide_disruption"]
TIME_OF_DAY_COLUMNS = ["hour_sin", "hour_cos", "is_late_night", "is_early_morning"]
TOPOLOGY_COLUMNS = ["line_length_km", "n_stations", "n_interchange_stations", "is_deep_tube", "zone_coverage"]
FREQUENCY_COLUMNS = ["trains_per_hour", "service_headway_min", "capacity_pressure"]
DERIVED_COLUMNS = (
    HISTORY_COLUMNS + WEATHER_DELTA_COLUMNS + INTERACTION_COLUMNS + NETWORK_COLUMNS + TIME_OF_DAY_COLUMNS + TOPOLOGY_COLUMNS + FREQUENCY_COLUMNS
)
FEATURE_TABLE_COLUMNS = PANEL_NAMES + DERIVED_COLUMNS

DEFAULT_PEAK_TPH, DEFAULT_OFFPEAK_TPH = 12.0, 8.0  # trains per hour for a line without data


@dataclass(frozen=True)
class Cadence:
    median_step_minutes: float | None
    periods_per_hour: float

    def rows(self, hours: float) -> int:
        """Rows that span ``hours`` at this cadence, at least one."""
        return rows_for(hours, self.periods_per_hour)


def rows_for(hours: float, periods_per_hour: float) -> int:
    return max(1, int(math.floor(hours * periods_per_hour)))


def positioned(panel: DataFrame) -> DataFrame:
    """The panel with series positions (see ``headway.plans.series``)."""
    return with_positions(panel, KEY, TIME)


def cadence_table(pos: DataFrame) -> DataFrame:
    """One row: the pooled median step in minutes over all lines, and periods per hour."""
    steps = pos.select(minutes_between(F.col(PREV_TIME), F.col(TIME)).alias("step")).filter(F.col("step").isNotNull())
    med = exact_quantiles(steps, "step", [0.5]).select(F.col("q")[0].alias("median_step_minutes"))
    m = F.col("median_step_minutes")
    return med.select(m, F.when(m.isNull() | (m == 0), F.lit(1.0)).otherwise(F.lit(60.0) / m).alias("periods_per_hour"))


def infer_cadence(pos: DataFrame) -> Cadence:
    """Collect the cadence (one number) so frames can use literal row bounds."""
    row = cadence_table(pos).first()
    return Cadence(row["median_step_minutes"], float(row["periods_per_hour"]))


# ------------------------------------------------------------- network


def exact_sum(c: Column) -> Column:
    """Sum of doubles that does not depend on the order partial sums merge in.

    Summed as ``decimal(38,18)``, which adds exactly, so every run gives the
    same bits (seeded tree fits downstream then repeat exactly).  Values too
    large for that type fall back to a plain double sum.
    """
    d = c.try_cast("decimal(38,18)")
    return F.when(F.count_if(c.isNotNull() & d.isNull()) == 0, F.sum(d).cast("double")).otherwise(F.sum(c))


def network_stats(panel: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Unlagged leave-one-out network statistics per row, via a per-timestamp aggregate.

    ``counted`` may give the same rows from an earlier step, so that they are not
    worked out again for the aggregate.

    The aggregate is one row per timestamp (partially combined before the
    shuffle); joining it back is a broadcast when small, else a shuffle join
    that adaptive execution splits if one timestamp is hot.
    """
    y = F.col(TARGET)
    dis = is_disrupted(F.col("status"))
    per_ts = (panel if counted is None else counted).groupBy(TIME).agg(
        exact_sum(y).alias("_s"), exact_sum(y * y).alias("_q"), F.count(y).alias("_ny"), F.sum(dis).alias("_d"), F.count(F.lit(1)).alias("_nr")
    )
    j = panel.join(per_ts, TIME)
    m = F.greatest(F.col("_ny") - 1, F.lit(1)).cast("double")
    avg = (F.col("_s") - y) / m
    var = (F.col("_q") - y * y) / m - avg * avg
    vol = F.when(F.col("_ny") <= 2, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))
    mr = F.greatest(F.col("_nr") - 1, F.lit(1)).cast("double")
    ratio = (F.col("_d") - dis) / mr
    return j.withColumns(
        {
            "_net_avg": F.when(y.isNotNull(), avg),
            "_net_vol": F.when(y.isNotNull(), vol),
            "_net_ratio": ratio,
            "_net_wide": F.when(ratio >= NETWORK_WIDE_SHARE, 1).otherwise(0),
        }
    ).drop("_s", "_q", "_ny", "_d", "_nr")


# ------------------------------------------------------ window columns


def lag_columns(w: Window, c: Cadence) -> dict[str, Column]:
    return {"lag_delay_1": F.lag(TARGET, c.rows(1)).over(w), "lag_delay_3": F.lag(TARGET, c.rows(3)).over(w)}


def rolling_mean_columns(w: Window, c: Cadence) -> dict[str, Column]:
    r3, r12 = c.rows(3), c.rows(12)
    return {
        "rolling_mean_delay_3": F.avg(TARGET).over(w.rowsBetween(-r3, -1)),
        "rolling_mean_delay_12": F.avg(TARGET).over(w.rowsBetween(-r12, -1)),
    }


def rolling_std_columns(w: Window, c: Cadence) -> dict[str, Column]:
    return {"rolling_std_delay_12": F.stddev_samp(TARGET).over(w.rowsBetween(-c.rows(12), -1))}


def disruption_columns(w: Window) -> dict[str, Column]:
    return {"recent_disruption_rate": F.avg(is_disrupted(F.col("status"))).over(w.rowsBetween(-DISRUPTION_ROWS, -1)).cast("double")}


def weather_delta_columns(w: Window, c: Cadence) -> dict[str, Column]:
    r1 = c.rows(1)
    return {
        "temp_delta_1h": F.col("temp_c") - F.lag("temp_c", r1).over(w),
        "precipitation_delta_1h": F.col("precipitation_mm") - F.lag("precipitation_mm", r1).over(w),
    }


def lagged_network_columns(w: Window) -> dict[str, Column]:
    return {
        "network_avg_delay": F.lag("_net_avg", 1).over(w),
        "network_delay_volatility": F.lag("_net_vol", 1).over(w),
        "lines_disrupted_ratio": F.lag("_net_ratio", 1).over(w),
        "is_network_wide_disruption": F.lag("_net_wide", 1).over(w).cast("int"),
    }


def lookback_rows(c: Cadence) -> int:
    return max(c.rows(1), c.rows(3), c.rows(12), DISRUPTION_ROWS, 1)


def windowed(pos: DataFrame, builders, c: Cadence, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Apply window column builders in one chunked pass over the positioned panel."""

    def compute(w: Window) -> dict[str, Column]:
        out: dict[str, Column] = {}
        for b in builders:
            out.update(b(w))
        return out

    return past_window(pos, compute, lookback_rows(c), KEY, chunk_rows)


# --------------------------------------------------------- row columns


def interaction_columns() -> dict[str, Column]:
    return {
        "crowding_x_peak": F.col("crowding_index") * F.col("peak_time"),
        "precipitation_x_temp": F.col("precipitation_mm") / (F.abs(F.col("temp_c")) + F.lit(1.0)),
    }


def time_of_day_columns(hour: Column | None = None) -> dict[str, Column]:
    hour = F.col("hour") if hour is None else hour
    angle = F.lit(2.0 * math.pi) * hour / F.lit(24.0)
    return {
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
        "is_late_night": F.when(hour >= 22, 1).otherwise(0),
        "is_early_morning": F.when(hour < 6, 1).otherwise(0),
    }


def line_attributes(line_info: DataFrame) -> DataFrame:
    """Per line: topology attributes as doubles (0 when NULL), both train
    frequencies and the crowding weight, with ``_li_`` names for joining."""
    return line_info.select(
        F.col("line").alias("_li_line"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_li_{c}") for c in TOPOLOGY_COLUMNS],
        F.col("peak_tph").cast("double").alias("_li_peak_tph"),
        F.col("offpeak_tph").cast("double").alias("_li_offpeak_tph"),
        F.col("crowding_weight").alias("_li_crowding_weight"),
    )


def with_line_attributes(df: DataFrame, line_info: DataFrame) -> DataFrame:
    """Left-join line attributes and the network's largest peak frequency.

    The line table has one row per line; the optimizer broadcasts it when its
    size is under the broadcast threshold and shuffles otherwise.  The maximum
    is a one-row aggregate, always broadcast.
    """
    attrs = line_attributes(line_info)
    max_peak = line_info.agg(F.max("peak_tph").cast("double").alias("_max_peak_tph"))
    return df.join(attrs, df[KEY] == attrs["_li_line"], "left").crossJoin(F.broadcast(max_peak))


def topology_columns() -> dict[str, Column]:
    return {c: F.coalesce(F.col(f"_li_{c}"), F.lit(0.0)) for c in TOPOLOGY_COLUMNS}


def frequency_columns(peak: Column | None = None, crowding: Column | None = None) -> dict[str, Column]:
    peak = F.col("peak_time") if peak is None else peak
    crowding = F.col("crowding_index") if crowding is None else crowding
    tph = F.when(peak == 1, F.coalesce(F.col("_li_peak_tph"), F.lit(DEFAULT_PEAK_TPH))).otherwise(
        F.coalesce(F.col("_li_offpeak_tph"), F.lit(DEFAULT_OFFPEAK_TPH))
    )
    return {
        "trains_per_hour": tph,
        "service_headway_min": F.try_divide(F.lit(60.0), tph),
        "capacity_pressure": F.try_divide(crowding * tph, F.col("_max_peak_tph")),
    }


def attach_line_features(df: DataFrame, line_info: DataFrame) -> DataFrame:
    """Topology and frequency columns for each row of ``df``."""
    return with_line_attributes(df, line_info).withColumns({**topology_columns(), **frequency_columns()})


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


# ---------------------------------------------------------- the table


def feature_table(panel: DataFrame, line_info: DataFrame, cadence: Cadence | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 40-column past-only feature table: the 14 panel columns plus 26 features
    (and the panel's ``keep`` columns, such as a split).

    Keeps every panel row and adds none.  ``cadence`` may be passed (for example
    the one stored with a model) to skip inferring it, which is an action.
    """
    pos = positioned(panel)
    if cadence is None:
        cadence = infer_cadence(positioned(panel.select(KEY, TIME)))
    net = network_stats(pos, panel.filter(F.col(KEY).isNotNull() & F.col(TIME).isNotNull()))
    builders = [
        lambda w: lag_columns(w, cadence),
        lambda w: rolling_mean_columns(w, cadence),
        lambda w: rolling_std_columns(w, cadence),
        disruption_columns,
        lambda w: weather_delta_columns(w, cadence),
        lagged_network_columns,
    ]
    hist = windowed(net, builders, cadence, chunk_rows)
    rows = hist.withColumns({**interaction_columns(), **time_of_day_columns()})
    rows = attach_line_features(rows, line_info)
    return rows.select(*FEATURE_TABLE_COLUMNS, *keep)
