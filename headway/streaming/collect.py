"""Streaming collection: landed feed files become panel rows as they arrive.

The three feeds are read as file streams from their landing folders and
unioned into one stream of raw landed rows.  Each micro-batch (``foreachBatch``)

1. stores its rows in a landed table, by the date they were polled on and the batch
   (a replayed batch overwrites its own rows, so replays add nothing);
2. advances the completion cutoff: a snapshot is finished once every feed has
   landed rows more than ``lateness`` after its end, since no later row can
   still belong to it (feeds arrive at their own speed, so the slowest decides);
3. builds the finished snapshots of every date that the batch or the new cutoff
   touches with the batch operator (``ingest.collect_snapshots``) and replaces
   these dates in the panel, so a row that lands late still corrects its snapshot.

The stream's checkpoint plus these tables make a restart resume without loss or
duplicates.  ``flush`` emits the snapshots still open when the input has ended
(run-once mode); later rows of such snapshots correct them, too.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators import ingest
from headway.sources import panel_store

STATUS_SCHEMA = "poll_id long, polled_at timestamp_ntz, landed_at timestamp_ntz, feed_id string, payload string"
CROWDING_SCHEMA = "reading_id long, polled_at timestamp_ntz, landed_at timestamp_ntz, feed_id string, station_id string, payload string"
WEATHER_SCHEMA = "weather_id long, polled_at timestamp_ntz, landed_at timestamp_ntz, payload string"
LANDED_SCHEMA = "kind string, id long, polled_at timestamp_ntz, landed_at timestamp_ntz, feed_id string, station_id string, payload string"
FEEDS = ("status", "crowding", "weather")
DEFAULT_LATENESS = dt.timedelta(hours=12)
SNAPSHOT = dt.timedelta(minutes=ingest.SNAPSHOT_MINUTES)


@dataclass
class References:
    line_info: DataFrame
    line_stations: DataFrame
    status_lookup: DataFrame
    holidays: DataFrame


def landed_stream(spark: SparkSession, status_dir: str, crowding_dir: str, weather_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The three landing folders as one stream of raw landed rows."""

    def read(path: str, schema: str) -> DataFrame:
        r = spark.readStream.schema(schema)
        if files_per_trigger:
            r = r.option("maxFilesPerTrigger", files_per_trigger)
        return r.parquet(path)

    s = read(status_dir, STATUS_SCHEMA).select(
        F.lit("status").alias("kind"), F.col("poll_id").alias("id"), "polled_at", "landed_at", "feed_id", F.lit(None).cast("string").alias("station_id"), "payload"
    )
    c = read(crowding_dir, CROWDING_SCHEMA).select(
        F.lit("crowding").alias("kind"), F.col("reading_id").alias("id"), "polled_at", "landed_at", "feed_id", "station_id", "payload"
    )
    w = read(weather_dir, WEATHER_SCHEMA).select(
        F.lit("weather").alias("kind"), F.col("weather_id").alias("id"), "polled_at", "landed_at", F.lit(None).cast("string").alias("feed_id"),
        F.lit(None).cast("string").alias("station_id"), "payload",
    )
    return s.unionByName(c).unionByName(w)


class CollectionSink:
    """The ``foreachBatch`` handler and its tables under ``store``."""

    def __init__(self, spark: SparkSession, refs: References, store: str, lateness: dt.timedelta = DEFAULT_LATENESS):
        self.spark = spark
        self.refs = refs
        self.store = store
        self.lateness = lateness
        self.landed = os.path.join(store, "landed")
        self.progress = os.path.join(store, "progress")
        self.flushed = os.path.join(store, "flushed")
        self.panel = os.path.join(store, "panel")

    # -- state
    def _read(self, path: str, schema: str) -> DataFrame:
        if not panel_store._exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def landed_rows(self) -> DataFrame:
        return self._read(self.landed, LANDED_SCHEMA + ", polled_on date, batch_id long")

    def cutoff(self, batch_id: int | None = None) -> dt.datetime | None:
        """Snapshots starting before this time are finished (with ``batch_id``: were so before that batch)."""
        newest = self._read(self.progress, "kind string, landed_at timestamp_ntz, batch_id long")
        if batch_id is not None:
            newest = newest.filter(F.col("batch_id") < batch_id)
        landed = [r["landed_at"] for r in newest.groupBy("kind").agg(F.max("landed_at").alias("landed_at")).collect()]
        # A snapshot [S, S + 15 min) is complete once rows of every feed landed after S + 15 min + lateness.
        complete = [_floor(min(landed) - self.lateness - SNAPSHOT)] if len(landed) == len(FEEDS) else []
        flushed = self._read(self.flushed, "until timestamp_ntz").agg(F.max("until")).first()[0]
        return max(complete + ([flushed] if flushed else []), default=None)

    # -- work
    def emit(self, dates: Column, until: dt.datetime) -> None:
        """Build the snapshots of ``dates`` that start before ``until`` and replace these dates in the panel."""
        rows = self.landed_rows().filter(dates & (ingest.snapshot_of(F.col("polled_at")) < F.lit(until).cast("timestamp_ntz"))).persist()
        try:
            status = rows.filter(F.col("kind") == "status").select(F.col("id").alias("poll_id"), "polled_at", "landed_at", "feed_id", "payload")
            crowd = rows.filter(F.col("kind") == "crowding").select(F.col("id").alias("reading_id"), "polled_at", "landed_at", "feed_id", "station_id", "payload")
            wx = rows.filter(F.col("kind") == "weather").select(F.col("id").alias("weather_id"), "polled_at", "landed_at", "payload")
            r = self.refs
            snaps = ingest.collect_snapshots(status, crowd, wx, r.line_info, r.line_stations, r.status_lookup, r.holidays)
            panel_store.write_partitioned_panel(snaps, self.panel)
        finally:
            rows.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        before = self.cutoff(batch_id)
        batch.select("*", F.to_date("polled_at").alias("polled_on"), F.lit(batch_id).alias("batch_id")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("polled_on", "batch_id").parquet(self.landed)
        mine = self.landed_rows().filter(F.col("batch_id") == batch_id)
        mine.groupBy("kind").agg(F.max("landed_at").alias("landed_at")).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.progress)
        now = self.cutoff()
        if now is None:
            return
        touched = F.col("polled_on").isin([r[0] for r in mine.select("polled_on").distinct().collect()])
        self.emit(touched | _dates_between(before, now) if now != before else touched, now)

    def flush(self) -> None:
        """End of input: emit every snapshot not yet emitted."""
        last = self.landed_rows().agg(F.max("polled_at")).first()[0]
        if last is None:
            return
        before, until = self.cutoff(), _floor(last) + SNAPSHOT
        self.emit(_dates_between(before, until), until)
        self.spark.createDataFrame([(until,)], "until timestamp_ntz").write.mode("overwrite").parquet(self.flushed)

    def result(self) -> DataFrame:
        return panel_store.read_partitioned_panel(self.spark, self.panel).drop("obs_date")


def _dates_between(start: dt.datetime | None, end: dt.datetime) -> Column:
    upto = F.col("polled_on") <= F.lit(end.date())
    return upto if start is None else upto & (F.col("polled_on") >= F.lit(start.date()))


def _floor(t: dt.datetime) -> dt.datetime:
    m = ingest.SNAPSHOT_MINUTES
    return t.replace(minute=(t.minute // m) * m, second=0, microsecond=0)


def start_collection(
    spark: SparkSession,
    status_dir: str,
    crowding_dir: str,
    weather_dir: str,
    refs: References,
    store: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "15 minutes",
    lateness: dt.timedelta = DEFAULT_LATENESS,
    files_per_trigger: int | None = 1000,
) -> tuple[StreamingQuery, CollectionSink]:
    """Start the collection stream: run once over what has landed, or every ``interval``."""
    sink = CollectionSink(spark, refs, store, lateness)
    w = landed_stream(spark, status_dir, crowding_dir, weather_dir, files_per_trigger).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start(), sink
