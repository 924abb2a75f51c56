"""Feed ingestion jobs: landed payloads to panel rows, and panel storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headway.operators import feed_health as health
from headway.operators import ingest, network
from headway.plans.panel_jobs import _clean
from headway.session import new_output_dir
from headway.sources import panel_store
from headway.sources.tables import PANEL_NAMES, Tables


def worst_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.worst_line_status(t.status_feed, t.status_lookup).select(
        "poll_id", "feed_id", "polled_at", "snapshot_time", "raw_status", "status"
    )


def station_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.station_crowding(Tables(spark, data_dir).crowding_feed)


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.weather_readings(Tables(spark, data_dir).weather_feed)


def line_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.line_crowding(t.crowding_feed, t.line_info, t.line_stations)


def delay_estimate_from_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.delay_estimate_from_status(t.status_feed, t.status_lookup, t.weather_feed)


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows built from all landed feed rows of ``data_dir``."""
    t = Tables(spark, data_dir)
    return ingest.collect_snapshots(t.status_feed, t.crowding_feed, t.weather_feed, t.line_info, t.line_stations, t.status_lookup, t.holidays)


def collect_snapshots(spark: SparkSession, data_dir: str, panel_path: str | None = None) -> DataFrame:
    """Batch collection job: append the snapshot rows to the panel table (keys
    already stored are skipped, so a rerun adds nothing) and return the table."""
    path = panel_path or os.path.join(new_output_dir(spark, "collected"), "panel")
    panel_store.append_new_rows(snapshot_rows(spark, data_dir), path)
    return spark.read.parquet(path).select(*PANEL_NAMES)


def write_partitioned_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the validated panel by date and return it as read back."""
    path = path or os.path.join(new_output_dir(spark, "panel_by_date"), "panel")
    panel_store.write_partitioned_panel(_clean(spark, data_dir), path)
    return panel_store.read_partitioned_panel(spark, path)


def repair_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair job: fill gaps of the validated panel from the landed feeds; stores
    the repaired panel and the number of rows per source."""
    out = out_dir or new_output_dir(spark, "repaired")
    ingest.repair_panel(_clean(spark, data_dir), snapshot_rows(spark, data_dir)).write.parquet(os.path.join(out, "panel"))
    repaired = spark.read.parquet(os.path.join(out, "panel"))
    repaired.groupBy("source").count().write.parquet(os.path.join(out, "sources"))
    return repaired


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: readings, copies, usable values, missing quarter-hours and the longest delay."""
    t = Tables(spark, data_dir)
    return health.feed_health(t.status_feed, t.crowding_feed, t.weather_feed, t.line_info)


def interchange_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature: crowding at a line's interchanges just before each row of the validated panel."""
    t = Tables(spark, data_dir)
    return network.interchange_crowding(_clean(spark, data_dir), t.crowding_feed, t.line_stations)
