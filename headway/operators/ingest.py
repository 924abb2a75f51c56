"""Feed ingestion: landed status, crowding and weather payloads to panel rows.

Each landed row holds one raw JSON payload.  Parsing uses ``from_json`` with
explicit schemas (malformed text becomes NULL, never an error), and every
choice is an aggregation or a join, so feeds of any size parse in parallel.
Redelivered copies share their id and collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.numeric import clip
from headway.functions.status import GOOD, MINOR, SEVERE
from headway.functions.time import floor_to_minutes
from headway.operators.calendar import with_calendar
from headway.sources.tables import PANEL_NAMES

SNAPSHOT_MINUTES = 15
MISSING_SEVERITY = 10  # severity assumed for a status entry without one

STATUS_SCHEMA = "array<struct<lineStatuses: array<struct<statusSeverity: int, statusSeverityDescription: string>>>>"
WEATHER_SCHEMA = "struct<main: struct<temp: double, humidity: double>, rain: struct<`1h`: double>, snow: struct<`1h`: double>>"
CROWDING_KEY = "percentageOfBaseLine"

# Typical delay in minutes for each normalised status, and the weather additions.
STATUS_DELAY = {GOOD: 1.0, MINOR: 6.0, SEVERE: 25.0}
HEAVY_RAIN_MM, HEAVY_RAIN_ADD = 10.0, 4.0
LIGHT_RAIN_MM, LIGHT_RAIN_ADD = 2.0, 1.25
COLD_C, HOT_C, TEMP_ADD = 0.0, 30.0, 1.5

# Crowding prior: 5 x the line's crowding weight, plus a time-of-day bump,
# then damped on holidays and weekends.
DEFAULT_CROWDING_WEIGHT = 0.05
PEAK_CROWDING_ADD, MIDDAY_CROWDING_ADD = 0.35, 0.15
MIDDAY_HOURS = (10, 15)
HOLIDAY_CROWDING_FACTOR, WEEKEND_CROWDING_FACTOR = 0.4, 0.6


def snapshot_of(ts: Column) -> Column:
    return floor_to_minutes(ts, SNAPSHOT_MINUTES)


def worst_status(payload: Column) -> Column:
    """The worst raw status in one line's payload (see ``worst_line_status``)."""
    first = F.get(F.from_json(payload, STATUS_SCHEMA), 0)
    statuses = first.getField("lineStatuses")
    ranked = F.transform(
        statuses,
        lambda x, i: F.struct(
            F.coalesce(x.getField("statusSeverity"), F.lit(MISSING_SEVERITY)).alias("sev"), i.alias("pos"), x.getField("statusSeverityDescription").alias("d")
        ),
    )
    worst = F.array_min(ranked)
    return F.when(statuses.isNull(), F.lit(None).cast("string")).when(F.size(statuses) == 0, F.lit(GOOD)).otherwise(F.coalesce(worst.getField("d"), F.lit(GOOD)))


def worst_line_status(status_feed: DataFrame, status_lookup: DataFrame) -> DataFrame:
    """Per distinct poll: the worst raw status of the line and its normalised status.

    Worst = lowest ``statusSeverity`` (missing counts as 10; the earliest entry
    wins ties).  An empty list or a description-less pick is Good Service; a
    NULL, empty or malformed payload, or no first element or list, is NULL.
    Raw text absent from the lookup normalises to Good Service.
    """
    polls = status_feed.dropDuplicates(["poll_id"])
    raw = worst_status(F.col("payload"))
    out = polls.select("poll_id", "feed_id", "polled_at", snapshot_of(F.col("polled_at")).alias("snapshot_time"), raw.alias("raw_status"))
    return normalise_status(out, status_lookup)


def normalise_status(df: DataFrame, status_lookup: DataFrame, raw_col: str = "raw_status") -> DataFrame:
    """Map raw status text to the three panel statuses by exact text; unknown text
    is Good Service and NULL stays NULL.  The lookup is a small fixed table."""
    lk = status_lookup.select(F.col("raw_status").alias("_lk_raw"), F.col("status").alias("_lk_status"))
    j = df.join(F.broadcast(lk), F.col(raw_col) == F.col("_lk_raw"), "left")
    status = F.when(F.col(raw_col).isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(F.col("_lk_status"), F.lit(GOOD)))
    return j.withColumn("status", status).drop("_lk_raw", "_lk_status")


def parsed_crowding(payload: Column) -> tuple[Column, Column]:
    """A station payload as a map of its fields, and with its crowding as a number."""
    # parsed as a number, so that a number in quotes or "NaN" is no value
    number = F.from_json(payload, f"struct<{CROWDING_KEY}: double>", {"allowNonNumericNumbers": "false"})
    return F.from_json(payload, "map<string,string>"), number


def crowding_of(fields: Column, number: Column) -> Column:
    """0..1 crowding from a parsed station payload (see ``station_crowding``)."""
    scaled = F.round(clip(number.getField(CROWDING_KEY) / F.lit(100.0), 0.0, 1.0), 3)
    has_key = F.map_contains_key(fields, F.lit(CROWDING_KEY))
    return F.when(fields.isNull() | (F.size(fields) == 0), F.lit(None).cast("double")).when(has_key, scaled).otherwise(F.lit(0.0))


def crowding_value(payload: Column) -> Column:
    """0..1 crowding from one station payload (see ``station_crowding``)."""
    return crowding_of(*parsed_crowding(payload))


def station_crowding(crowding_feed: DataFrame) -> DataFrame:
    """Per distinct reading: ``percentageOfBaseLine / 100`` clipped to 0..1 (3 dp);
    a non-empty object without the key is 0; unusable payloads or values are NULL."""
    r = crowding_feed.dropDuplicates(["reading_id"])
    fields, number = parsed_crowding(F.col("payload"))
    # Columns of their own, so that a payload is parsed once however often it is looked at.
    parsed = r.select("*", fields.alias("_fields"), number.alias("_number"))
    return parsed.select(
        "reading_id", "feed_id", "station_id", "polled_at", snapshot_of(F.col("polled_at")).alias("snapshot_time"),
        crowding_of(F.col("_fields"), F.col("_number")).alias("crowding"),
    )


def weather_readings(weather_feed: DataFrame) -> DataFrame:
    """Per distinct reading with numeric temperature and humidity: both (2 dp) and
    precipitation = rain + snow in the last hour (absent parts 0; 2 dp)."""
    w = weather_feed.dropDuplicates(["weather_id"])
    p = F.from_json(F.col("payload"), WEATHER_SCHEMA)
    temp, hum = p.getField("main").getField("temp"), p.getField("main").getField("humidity")
    rain = F.coalesce(p.getField("rain").getField("1h"), F.lit(0.0))
    snow = F.coalesce(p.getField("snow").getField("1h"), F.lit(0.0))
    out = w.select(
        "weather_id", "polled_at", snapshot_of(F.col("polled_at")).alias("snapshot_time"),
        F.round(temp, 2).alias("temp_c"), F.round(hum, 2).alias("humidity"), F.round(rain + snow, 2).alias("precipitation_mm"),
    )
    return out.filter(F.col("temp_c").isNotNull() & F.col("humidity").isNotNull())


def latest_weather(readings: DataFrame) -> DataFrame:
    """One weather reading per snapshot: the latest polled (ties: highest id)."""
    best = F.max(F.struct("polled_at", "weather_id", "temp_c", "humidity", "precipitation_mm")).alias("_w")
    g = readings.groupBy("snapshot_time").agg(best)
    return g.select("snapshot_time", *[F.col(f"_w.{c}").alias(c) for c in ("polled_at", "weather_id", "temp_c", "humidity", "precipitation_mm")])


def line_crowding(crowding_feed: DataFrame, line_info: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Mean station crowding per (line, snapshot), NULL below the reporting quorum
    ``max(1, floor(k / 2))`` where k counts the line's listed stations (repeats too)."""
    r = station_crowding(crowding_feed)
    feeds = line_info.select(F.col("feed_id").alias("_feed"), F.col("line"))
    k = line_stations.select(F.col("line").alias("_ls_line"), F.size("stations").alias("_k"))
    j = r.join(feeds, F.col("feed_id") == F.col("_feed")).join(k, F.col("line") == F.col("_ls_line"))
    # Readings have 3 decimals, so their mean often ends exactly on a rounding
    # tie; averaging in decimal keeps it exact (and independent of merge order)
    # before rounding half up.
    g = j.groupBy("line", "snapshot_time").agg(
        F.count("crowding").alias("n_reported"), F.avg(F.col("crowding").cast("decimal(20,3)")).alias("_mean"), F.max("_k").alias("_k")
    )
    quorum = F.greatest(F.lit(1), F.floor(F.col("_k") / 2))
    mean = F.round("_mean", 3).cast("double")
    return g.select("line", "snapshot_time", "n_reported", F.when(F.col("n_reported") >= quorum, mean).alias("crowding_index"))


def delay_from_status(status: Column, precipitation: Column, temp: Column) -> Column:
    """The feed carries no delay figure: derive one from the status and weather (2 dp)."""
    base = F.when(status == GOOD, STATUS_DELAY[GOOD]).when(status == MINOR, STATUS_DELAY[MINOR]).when(status == SEVERE, STATUS_DELAY[SEVERE])
    rain = F.when(precipitation > HEAVY_RAIN_MM, HEAVY_RAIN_ADD).when(precipitation > LIGHT_RAIN_MM, LIGHT_RAIN_ADD).otherwise(0.0)
    heat = F.when((temp < COLD_C) | (temp > HOT_C), TEMP_ADD).otherwise(0.0)
    return F.round(base + F.coalesce(rain, F.lit(0.0)) + F.coalesce(heat, F.lit(0.0)), 2)


def delay_estimate_from_status(status_feed: DataFrame, status_lookup: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Per poll with a status: the derived delay, using that snapshot's latest weather."""
    polls = worst_line_status(status_feed, status_lookup).filter(F.col("status").isNotNull())
    wx = latest_weather(weather_readings(weather_feed)).select(F.col("snapshot_time").alias("_wx_snap"), "temp_c", "precipitation_mm")
    j = polls.join(wx, F.col("snapshot_time") == F.col("_wx_snap"), "left")
    return j.select("poll_id", "feed_id", "snapshot_time", "status", delay_from_status(F.col("status"), F.col("precipitation_mm"), F.col("temp_c")).alias("delay_minutes"))


def crowding_prior(weight: Column, hour: Column, peak: Column, is_weekend: Column, is_holiday: Column) -> Column:
    """Centre of the time-of-day crowding prior, clipped to 0..1 (3 dp)."""
    w = F.coalesce(weight, F.lit(DEFAULT_CROWDING_WEIGHT))
    c = F.lit(5.0) * w + F.when(peak == 1, PEAK_CROWDING_ADD).when(hour.between(*MIDDAY_HOURS), MIDDAY_CROWDING_ADD).otherwise(0.0)
    c = c * F.when(is_holiday == 1, HOLIDAY_CROWDING_FACTOR).when(is_weekend == 1, WEEKEND_CROWDING_FACTOR).otherwise(1.0)
    return F.round(clip(c, 0.0, 1.0), 3)


def fill_missing_crowding(panel: DataFrame, line_info: DataFrame) -> DataFrame:
    """Fill NULL crowding with the prior from the row's own calendar flags."""
    weights = line_info.select(F.col("line").alias("_cw_line"), F.col("crowding_weight").alias("_cw"))
    j = panel.join(weights, F.col("line") == F.col("_cw_line"), "left")
    prior = crowding_prior(F.col("_cw"), F.col("hour"), F.col("peak_time"), F.col("is_weekend"), F.col("is_holiday"))
    missing = F.col("crowding_index").isNull()
    return j.select("timestamp", "line", F.when(missing, prior).otherwise(F.col("crowding_index")).alias("crowding_index"), missing.alias("imputed"))


def collect_snapshots(
    status_feed: DataFrame,
    crowding_feed: DataFrame,
    weather_feed: DataFrame,
    line_info: DataFrame,
    line_stations: DataFrame,
    status_lookup: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Landed feeds to panel rows, one per (line, snapshot).

    Weather: the snapshot's latest reading (no weather, no rows).  Status: the
    latest poll per (feed, snapshot); a NULL status drops the line.  Crowding:
    the line mean under quorum, else the prior.  Delay: derived from status and
    weather.  Calendar from the snapshot time.
    """
    polls = worst_line_status(status_feed, status_lookup)
    latest = polls.groupBy("feed_id", "snapshot_time").agg(F.max(F.struct("polled_at", "poll_id", "status")).alias("_p"))
    latest = latest.select("feed_id", "snapshot_time", F.col("_p.status").alias("status")).filter(F.col("status").isNotNull())
    feeds = line_info.select(F.col("feed_id").alias("_feed"), "line", F.col("crowding_weight").alias("_cw"))
    rows = latest.join(feeds, F.col("feed_id") == F.col("_feed"))
    wx = latest_weather(weather_readings(weather_feed)).select(F.col("snapshot_time").alias("_wx_snap"), "temp_c", "precipitation_mm", "humidity")
    rows = rows.join(wx, F.col("snapshot_time") == F.col("_wx_snap"))
    crowd = line_crowding(crowding_feed, line_info, line_stations).select(
        F.col("line").alias("_lc_line"), F.col("snapshot_time").alias("_lc_snap"), F.col("crowding_index").alias("_lc")
    )
    rows = rows.join(crowd, (F.col("line") == F.col("_lc_line")) & (F.col("snapshot_time") == F.col("_lc_snap")), "left")
    rows = with_calendar(rows, F.col("snapshot_time"), holidays)
    prior = crowding_prior(F.col("_cw"), F.col("hour"), F.col("peak_time"), F.col("is_weekend"), F.col("is_holiday"))
    rows = rows.withColumns(
        {
            "timestamp": F.col("snapshot_time"),
            "crowding_index": F.coalesce(F.col("_lc"), prior),
            "delay_minutes": delay_from_status(F.col("status"), F.col("precipitation_mm"), F.col("temp_c")),
        }
    )
    return rows.select(*PANEL_NAMES)


REPAIRABLE = ["delay_minutes", "temp_c", "precipitation_mm", "humidity", "crowding_index"]


def repair_panel(panel: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The panel with missing values and missing rows taken from feed snapshots.

    A panel row matches the snapshot of its line and quarter-hour.  Values that are
    present stay.  ``source`` tells what a row is: ``panel`` as it was, ``filled``
    where a value was missing, or ``feed`` for an added snapshot.
    """
    p = panel.select(F.struct(*PANEL_NAMES).alias("p"), F.col("line").alias("_pl"), snapshot_of(F.col("timestamp")).alias("_pt"))
    f = snapshots.select(F.struct(*PANEL_NAMES).alias("f"), F.col("line").alias("_fl"), F.col("timestamp").alias("_ft"))
    both = p.join(f, (F.col("_pl") == F.col("_fl")) & (F.col("_pt") == F.col("_ft")), "full")
    added = F.col("_pl").isNull()
    filled = F.lit(False)
    for c in REPAIRABLE:
        filled = filled | (F.col(f"p.{c}").isNull() & F.col(f"f.{c}").isNotNull())
    values = [
        (F.coalesce(f"p.{c}", f"f.{c}") if c in REPAIRABLE else F.when(added, F.col(f"f.{c}")).otherwise(F.col(f"p.{c}"))).alias(c) for c in PANEL_NAMES
    ]
    return both.select(*values, F.when(added, "feed").when(filled, "filled").otherwise("panel").alias("source"))
