"""Disruptions as episodes: runs of consecutive readings without good service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.status import GOOD, SEVERE
from headway.functions.time import minutes_between
from headway.plans.series import POS, PREV_TIME, past_window, with_positions

MAX_STEP_MINUTES = 30
CHUNK_ROWS = 1 << 16


def disruption_episodes(panel: DataFrame) -> DataFrame:
    """One row per episode: its span, readings, worst status, delays and whether service recovered.

    A reading follows the one before it if at most 30 minutes lie between them.
    Every reading is numbered by the episodes begun on its line so far, counted in
    chunks of the series, so that no task needs a whole line.
    """
    bad = F.coalesce(F.col("status") != GOOD, F.lit(True))
    rows = with_positions(panel.select("line", "timestamp", "status", "delay_minutes")).withColumn("_bad", bad)
    rows = past_window(rows, lambda w: {"_bad_before": F.lag("_bad").over(w)}, 1)
    close = F.coalesce(minutes_between(F.col(PREV_TIME), F.col("timestamp")) <= MAX_STEP_MINUTES, F.lit(False))
    follows = close & F.coalesce("_bad_before", F.lit(False))
    rows = rows.withColumns({"_begins": (F.col("_bad") & ~follows).cast("int"), "_recovers": ~F.col("_bad") & follows, "_part": F.floor(F.col(POS) / CHUNK_ROWS)})
    parts = rows.groupBy("line", "_part").agg(F.sum("_begins").alias("_n"))
    before = Window.partitionBy("line").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("line", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    own = Window.partitionBy("line", "_part").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(parts, ["line", "_part"]).withColumn("_episode", F.col("_earlier") + F.sum("_begins").over(own))
    time, delay = (F.when(F.col("_bad"), F.col(c)) for c in ("timestamp", "delay_minutes"))
    episodes = rows.filter("_episode > 0 and (_bad or _recovers)").groupBy("line", "_episode").agg(
        F.min(time).alias("started"), F.max(time).alias("ended"), F.count_if("_bad").alias("n_readings"),
        F.max_by("status", F.when(F.col("_bad"), (F.col("status") == SEVERE).cast("int"))).alias("worst_status"),
        F.max(delay).alias("max_delay"), F.avg(delay).alias("mean_delay"), F.bool_or("_recovers").alias("recovered"),
    )
    return episodes.drop("_episode")
