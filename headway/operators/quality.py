"""Validation, cleaning and data-quality audits of the collected panel.

The raw panel holds time as text and is dirty: unparsable times, unknown line
and status text, negative delays, out-of-range crowding, NaN, repeated rows and
re-collected keys.  ``validation_flags`` evaluates every rule once per row as
columns; the audits are single aggregations over those columns, and
``clean_panel`` keeps the good rows and one row per (timestamp, line).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.numeric import nan_to_null
from headway.functions.status import PANEL_STATUSES
from headway.functions.time import minutes_between, parse_wallclock
from headway.operators.quantiles import exact_quantiles
from headway.plans.series import BUCKET, with_time_bucket
from headway.sources.tables import PANEL_COLUMNS, PANEL_DOUBLES, PANEL_NAMES

# Validation rules in the order they are reported; the first failing error
# rule is a quarantined row's reason.
RULES: list[tuple[str, str]] = [
    ("bad_time", "error"),
    ("null_line", "error"),
    ("unknown_line", "error"),
    ("null_status", "error"),
    ("unknown_status", "error"),
    ("negative_delay", "error"),
    ("crowding_range", "error"),
    ("temperature_range", "warning"),
]
ERROR_RULES = [r for r, sev in RULES if sev == "error"]
TEMP_RANGE = (-5.0, 35.0)
CROWDING_RANGE = (0.0, 1.0)
HUMIDITY_RANGE = (0.0, 100.0)


class PanelValidationError(ValueError):
    """The panel is unusable as a whole (for example a required column is missing)."""


def require_columns(df: DataFrame, required: list[str] = PANEL_NAMES) -> None:
    """Fail when a required panel column is absent; extra columns are allowed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise PanelValidationError(f"missing required columns: {missing}")


def known_lines(line_info: DataFrame) -> DataFrame:
    return line_info.select(F.col("line").alias("_known_line")).distinct()


def validation_flags(raw: DataFrame, line_info: DataFrame) -> DataFrame:
    """Raw rows with ``_ts`` (parsed time), NaN-free doubles and one boolean per rule."""
    require_columns(raw)
    df = raw.select(
        *[F.col(c) for c in PANEL_NAMES if c != "timestamp"],
        F.col("timestamp").alias("_raw_ts"),
        parse_wallclock(F.col("timestamp").cast("string")).alias("_ts"),
    )
    for c in PANEL_DOUBLES:
        df = df.withColumn(c, nan_to_null(F.col(c)))
    df = df.join(known_lines(line_info), F.col("line") == F.col("_known_line"), "left")
    delay, crowd, temp = F.col("delay_minutes"), F.col("crowding_index"), F.col("temp_c")
    flags = {
        "bad_time": F.col("_ts").isNull(),
        "null_line": F.col("line").isNull(),
        "unknown_line": F.col("line").isNotNull() & F.col("_known_line").isNull(),
        "null_status": F.col("status").isNull(),
        "unknown_status": F.col("status").isNotNull() & ~F.col("status").isin(*PANEL_STATUSES),
        "negative_delay": F.coalesce(delay < 0, F.lit(False)),
        "crowding_range": F.coalesce((crowd < CROWDING_RANGE[0]) | (crowd > CROWDING_RANGE[1]), F.lit(False)),
        "temperature_range": F.coalesce((temp < TEMP_RANGE[0]) | (temp > TEMP_RANGE[1]), F.lit(False)),
    }
    df = df.withColumns({f"_r_{k}": v for k, v in flags.items()})
    reason = F.lit(None).cast("string")
    for rule in reversed(ERROR_RULES):
        reason = F.when(F.col(f"_r_{rule}"), F.lit(rule)).otherwise(reason)
    return df.withColumn("_reason", reason).drop("_known_line")


def rule_counts(flagged: DataFrame) -> DataFrame:
    """``(rule, severity, n)``: rows breaking each rule, every rule present."""
    agg = flagged.agg(*[F.count_if(F.col(f"_r_{r}")).alias(r) for r, _ in RULES])
    stack = ", ".join(f"'{r}', '{sev}', `{r}`" for r, sev in RULES)
    return agg.selectExpr(f"stack({len(RULES)}, {stack}) as (rule, severity, n)")


def validate_observations(raw: DataFrame, line_info: DataFrame) -> DataFrame:
    """Count rows breaking each validation rule, with severity, without raising."""
    return rule_counts(validation_flags(raw, line_info))


def quarantine(flagged: DataFrame) -> DataFrame:
    """Rows failing an error rule, as they arrived, with the first failing rule."""
    return flagged.filter(F.col("_reason").isNotNull()).select(
        F.col("_raw_ts").alias("timestamp"), *[c for c in PANEL_NAMES if c != "timestamp"], F.col("_reason").alias("reason")
    )


def good_rows(flagged: DataFrame) -> DataFrame:
    """Rows passing every error rule, time parsed, one row per raw row."""
    return flagged.filter(F.col("_reason").isNull()).select(F.col("_ts").alias("timestamp"), *[c for c in PANEL_NAMES if c != "timestamp"])


def dedup_keys(good: DataFrame, keys: tuple[str, str] = ("timestamp", "line"), series_layout: bool = False) -> DataFrame:
    """One row per key: the highest delay (NULL lowest); identical rows count once.

    An aggregation (with map-side combine), not a window: ``max`` over a struct
    led by the delay orders NULL first, and the remaining fields make the choice
    deterministic when two different rows share the top delay.
    """
    rest = ["delay_minutes"] + [c for c in PANEL_NAMES if c not in keys and c != "delay_minutes"]
    best = F.max(F.struct(*[F.col(c) for c in rest])).alias("_best")
    if series_layout:
        # One shuffle serves both this de-duplication and the numbering of rows
        # within each series: rows are hash-partitioned by (line, time bucket),
        # and grouping by (line, bucket, timestamp) keeps that partitioning.
        laid = with_time_bucket(good).repartition("line", BUCKET)
        out = laid.groupBy("line", BUCKET, "timestamp").agg(best)
        extra = [F.col(BUCKET)]
    else:
        out = good.groupBy(*keys).agg(best)
        extra = []
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in rest], *extra).select(*PANEL_NAMES, *extra)


@dataclass
class CleanResult:
    panel: DataFrame
    quarantine: DataFrame
    rule_counts: DataFrame


def clean_panel(raw: DataFrame, line_info: DataFrame, series_layout: bool = False) -> CleanResult:
    """Validate and clean the raw panel (see module docs).  With ``series_layout``
    the panel keeps its ``_bucket`` column and its (line, bucket) partitioning
    for the series operators that follow."""
    flagged = validation_flags(raw, line_info)
    return CleanResult(dedup_keys(good_rows(flagged), series_layout=series_layout), quarantine(flagged), rule_counts(flagged))


def clean_observations(raw: DataFrame, line_info: DataFrame, series_layout: bool = False) -> DataFrame:
    """The validated panel: good rows, parsed time, one row per (timestamp, line)."""
    return clean_panel(raw, line_info, series_layout).panel


# ---------------------------------------------------------------- audits


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, NULL (or NaN) count and share of rows."""
    dtypes = [(c, t) for c, t in raw.dtypes if c in PANEL_NAMES]
    counts = []
    for c, t in dtypes:
        miss = F.col(c).isNull()
        if t in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        counts.append(F.count_if(miss).alias(c))
    agg = raw.agg(F.count(F.lit(1)).alias("_total"), *counts)
    stack = ", ".join(f"'{c}', '{t}', `{c}`" for c, t in dtypes)
    return agg.selectExpr(f"stack({len(dtypes)}, {stack}) as (column_name, data_type, null_count)", "_total").select(
        "column_name", "data_type", "null_count", F.try_divide(F.col("null_count").cast("double"), F.col("_total")).alias("null_share")
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys (parsed time, exact line) held by more than one row, every member counted."""
    rows = raw.select(*PANEL_NAMES).withColumn("_ts", parse_wallclock(F.col("timestamp").cast("string"))).filter(F.col("_ts").isNotNull())
    g = rows.groupBy(F.col("_ts").alias("timestamp"), "line").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in PANEL_NAMES])).alias("n_distinct"),
    )
    return g.filter(F.col("n_rows") > 1)


def quality_report(raw: DataFrame) -> DataFrame:
    """Non-raising audit: totals, duplicate-key rows and range counts as ``(metric, value)``."""
    cells = []
    for c, t in raw.select(*PANEL_NAMES).dtypes:
        miss = F.col(c).isNull()
        if t in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        cells.append(miss.cast("long"))
    ts = parse_wallclock(F.col("timestamp").cast("string"))
    delay, crowd, hum = (nan_to_null(F.col(c)) for c in ("delay_minutes", "crowding_index", "humidity"))
    main = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(sum(cells[1:], cells[0])), F.lit(0)).alias("total_nulls"),
        F.count_if(delay < 0).alias("negative_delay"),
        F.count_if((crowd < CROWDING_RANGE[0]) | (crowd > CROWDING_RANGE[1])).alias("crowding_out_of_range"),
        F.count_if((hum < HUMIDITY_RANGE[0]) | (hum > HUMIDITY_RANGE[1])).alias("humidity_out_of_range"),
        F.count_if(ts.isNull()).alias("bad_time"),
    )
    dup = duplicate_keys(raw).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("duplicate_key_rows"))
    both = main.crossJoin(dup)
    names = ["total_rows", "total_nulls", "duplicate_key_rows", "negative_delay", "crowding_out_of_range", "humidity_out_of_range", "bad_time"]
    stack = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in names)
    return both.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")


def status_distribution(raw: DataFrame) -> DataFrame:
    """Rows per exact status text (NULL its own group) and their percent of all rows."""
    g = raw.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return g.select("status", "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


def line_coverage(raw: DataFrame, line_info: DataFrame) -> DataFrame:
    """Rows per expected line (0 when silent) and the ratio to the best-covered line."""
    counts = raw.groupBy("line").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = line_info.select("line").distinct()
    per = expected.join(counts, "line", "left").select("line", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    best = per.agg(F.max("n_rows").alias("_best"))
    return per.crossJoin(best).select(
        "line", "n_rows", F.coalesce(F.try_divide(F.col("n_rows").cast("double"), F.col("_best")), F.lit(0.0)).alias("coverage")
    )


def observation_summary(panel: DataFrame) -> DataFrame:
    """Weather ranges and means, share of rainy rows, and delay mean/median/max/std."""
    p = F.col("precipitation_mm")
    summary = panel.agg(
        F.min("temp_c").alias("temp_min"), F.max("temp_c").alias("temp_max"), F.avg("temp_c").alias("temp_mean"),
        F.min(p).alias("precip_min"), F.max(p).alias("precip_max"), F.avg(p).alias("precip_mean"),
        F.min("humidity").alias("humidity_min"), F.max("humidity").alias("humidity_max"), F.avg("humidity").alias("humidity_mean"),
        (F.lit(100.0) * F.try_divide(F.count_if(p > 0).cast("double"), F.count(p))).alias("rain_pct"),
        F.avg("delay_minutes").alias("delay_mean"), F.max("delay_minutes").alias("delay_max"), F.stddev_samp("delay_minutes").alias("delay_std"),
    )
    median = exact_quantiles(panel, "delay_minutes", [0.5]).select(F.col("q")[0].alias("delay_median"))
    before = summary.columns[: summary.columns.index("delay_max")]
    return summary.crossJoin(median).select(*before, "delay_median", "delay_max", "delay_std")  # one row each


def collection_progress(panel: DataFrame, target: int = 14784, as_of=None) -> DataFrame:
    """Rows toward a target: percent, span and as-of rates, ETA, lines present, liveness.

    ``as_of`` defaults to the latest reading plus ten minutes.
    """
    agg = panel.agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.array_sort(F.collect_set("line")).alias("lines"),
    )
    now = F.col("last_ts") + F.expr("INTERVAL 10 MINUTES") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    agg = agg.withColumn("_now", now)
    span_h = minutes_between(F.col("first_ts"), F.col("last_ts")) / 60.0
    now_h = minutes_between(F.col("first_ts"), F.col("_now")) / 60.0
    n = F.col("n_rows")
    span_rate = F.when(span_h > 0, n / span_h).otherwise(F.lit(0.0))
    out = agg.select(
        n, F.least(F.lit(100.0), F.lit(100.0) * n / F.lit(float(target))).alias("pct_of_target"), "first_ts", "last_ts",
        span_rate.alias("span_rate"), F.when(now_h > 0, n / now_h).otherwise(F.lit(0.0)).alias("now_rate"),
        F.greatest(F.lit(target) - n, F.lit(0)).cast("long").alias("remaining"), "lines", "_now",
    )
    return out.select(
        "n_rows", "pct_of_target", "first_ts", "last_ts", "span_rate", "now_rate", "remaining",
        F.when(F.col("span_rate") > 0, F.col("remaining") / F.col("span_rate")).alias("eta_hours"),
        F.size("lines").cast("long").alias("n_lines"), "lines",
        F.coalesce(minutes_between(F.col("last_ts"), F.col("_now")) < 30, F.lit(False)).alias("active"),
    )


HISTORY_MARKERS = ("lag", "rolling", "recent")


def history_features(columns: list[str]) -> list[str]:
    """Columns whose name marks them as built from earlier rows."""
    return [c for c in columns if any(m in c for m in HISTORY_MARKERS)]


def leakage_audit(features: DataFrame, key: str = "line", time: str = "timestamp") -> DataFrame:
    """Per (line, history feature): its value on the line's earliest row; leaked if non-NULL."""
    hist = history_features(features.columns)
    first = features.groupBy(key).agg(F.min_by(F.struct(*[F.col(c).cast("double").alias(c) for c in hist]), F.col(time)).alias("_f"))
    stack = ", ".join(f"'{c}', `_f`.`{c}`" for c in hist)
    out = first.selectExpr(key, f"stack({len(hist)}, {stack}) as (feature, value_on_first_row)")
    return out.withColumn("leaked", F.col("value_on_first_row").isNotNull())


def missing_dimension_keys(raw: DataFrame, status_feed: DataFrame, line_info: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Keys seen in the panel or feeds (or the line table) that a reference table lacks."""
    obs = raw.select(F.col("line").alias("key")).filter(F.col("key").isNotNull()).distinct()
    a = obs.join(line_info.select(F.col("line").alias("key")), "key", "left_anti").select(
        F.lit("line_info").alias("missing_from"), "key", F.lit("observations").alias("source"))
    feeds = status_feed.select(F.col("feed_id").alias("key")).distinct()
    b = feeds.join(line_info.select(F.col("feed_id").alias("key")), "key", "left_anti").select(
        F.lit("line_info").alias("missing_from"), "key", F.lit("status_feed").alias("source"))
    lines = line_info.select(F.col("line").alias("key")).distinct()
    c = lines.join(line_stations.select(F.col("line").alias("key")), "key", "left_anti").select(
        F.lit("line_stations").alias("missing_from"), "key", F.lit("line_info").alias("source"))
    return a.unionByName(b).unionByName(c)
