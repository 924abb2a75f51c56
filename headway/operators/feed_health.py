"""Operations report on the landed feeds: what arrived, was usable, is missing or late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.time import epoch_micros
from headway.operators.ingest import SNAPSHOT_MINUTES, WEATHER_SCHEMA, crowding_value, snapshot_of, worst_status

SNAPSHOTS_PER_DAY = 24 * 60 // SNAPSHOT_MINUTES
SOURCES = ("status", "crowding", "weather")


def has_weather(payload: Column) -> Column:
    main = F.from_json(payload, WEATHER_SCHEMA).getField("main")
    return main.getField("temp").isNotNull() & main.getField("humidity").isNotNull()


def feed_health(status_feed: DataFrame, crowding_feed: DataFrame, weather_feed: DataFrame, line_info: DataFrame) -> DataFrame:
    """One row per source, feed and day, silent ones included.

    Status and crowding have a feed for each line, weather has one (``feed_id`` NULL).
    Days run from the first to the last reading of all three and go by ``polled_at``,
    however late a reading landed.  Copies of a reading share its id.  Each reading is
    parsed once; only counts are grouped by feed.
    """
    no_feed = F.lit(None).cast("string")
    parts = [
        (status_feed, "poll_id", F.col("feed_id"), worst_status(F.col("payload")).isNotNull()),
        (crowding_feed, "reading_id", F.col("feed_id"), crowding_value(F.col("payload")).isNotNull()),
        (weather_feed, "weather_id", no_feed, has_weather(F.col("payload"))),
    ]
    lag = epoch_micros(F.col("landed_at")) - epoch_micros(F.col("polled_at"))
    landed = reduce(DataFrame.unionByName, [
        df.select(F.lit(source).alias("source"), F.col(key).alias("id"), feed.alias("feed_id"), "polled_at", lag.alias("lag"), usable.alias("usable"))
        for source, (df, key, feed, usable) in zip(SOURCES, parts)
    ])
    readings = landed.groupBy("source", "id").agg(
        F.min("feed_id").alias("feed_id"), F.min("polled_at").alias("polled_at"), F.count("*").alias("copies"), F.max("lag").alias("lag"), F.bool_or("usable").alias("usable")
    )
    snapshots = readings.groupBy("source", "feed_id", snapshot_of(F.col("polled_at")).alias("snapshot")).agg(
        F.count("*").alias("readings"), F.sum("copies").alias("rows"), F.count_if("usable").alias("usable"), F.max("lag").alias("lag")
    )
    days = snapshots.groupBy(F.col("source").alias("_source"), F.col("feed_id").alias("_feed"), F.to_date("snapshot").alias("_date")).agg(
        F.sum("readings").alias("readings"), F.sum("rows").alias("rows"), F.sum("usable").alias("usable"), F.count_if(F.col("usable") > 0).alias("filled"), F.max("lag").alias("lag")
    )
    known = line_info.select(F.explode(F.array(*map(F.lit, SOURCES[:2]))).alias("source"), "feed_id")
    seen = reduce(DataFrame.unionByName, [df.select(F.lit(source).alias("source"), "feed_id") for source, (df, *_) in zip(SOURCES[:2], parts)])
    weather = line_info.sparkSession.range(1).select(F.lit(SOURCES[2]).alias("source"), no_feed.alias("feed_id"))
    feeds = known.unionByName(seen).distinct().unionByName(weather)
    polled = reduce(DataFrame.unionByName, [df.select("polled_at") for df, *_ in parts])
    span = polled.agg(F.sequence(F.to_date(F.min("polled_at")), F.to_date(F.max("polled_at"))).alias("_dates"))
    grid = feeds.crossJoin(F.broadcast(span)).select("source", "feed_id", F.explode("_dates").alias("date"))
    report = grid.join(days, (F.col("source") == F.col("_source")) & F.col("feed_id").eqNullSafe(F.col("_feed")) & (F.col("date") == F.col("_date")), "left")
    count = lambda c: F.coalesce(c, F.lit(0))
    return report.select(
        "source", "feed_id", "date", count(F.col("readings")).alias("n_readings"), count(F.col("rows") - F.col("readings")).alias("n_copies"),
        count(F.col("usable")).alias("n_usable"), (F.lit(SNAPSHOTS_PER_DAY) - count(F.col("filled"))).cast("int").alias("missing_snapshots"),
        (F.col("lag") / 60e6).alias("max_lag_minutes"),
    )
