"""Effects between lines that share stations: crowded interchanges and errors that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.ingest import SNAPSHOT_MINUTES, snapshot_of, station_crowding


def stations_of_lines(line_stations: DataFrame) -> DataFrame:
    """One row for each (line, station_id), however often the line lists the station."""
    return line_stations.select("line", F.explode("stations").alias("station_id")).filter(F.col("station_id").isNotNull()).distinct()


def interchange_crowding(panel: DataFrame, crowding_feed: DataFrame, line_stations: DataFrame) -> DataFrame:
    """How crowded each line's interchange stations were in the quarter-hour before each panel row.

    An interchange is a station that another line lists too.  It counts once, with the
    mean of its readings, whichever line was polled.  Without readings in just that
    quarter-hour ``n_interchanges`` is 0 and the crowding NULL.
    """
    # Three decimals each: whole numbers add up the same in any order.
    total = F.sum(F.col("crowding").cast("decimal(20,3)")).cast("double")
    mean = (total / F.nullif(F.count("crowding"), F.lit(0))).alias("crowding")
    values = station_crowding(crowding_feed).groupBy("station_id", "snapshot_time").agg(mean).filter(F.col("crowding").isNotNull())
    served = stations_of_lines(line_stations)
    shared = served.groupBy("station_id").agg(F.collect_set("line").alias("lines")).filter(F.size("lines") > 1)
    of_lines = values.join(shared, "station_id").select(F.explode("lines").alias("_line"), "snapshot_time", "crowding")
    found = of_lines.groupBy("_line", "snapshot_time").agg(F.count("*").cast("int").alias("_n"), F.avg("crowding").alias("mean_crowding"), F.max("crowding").alias("max_crowding"))
    before = F.timestamp_add("MINUTE", F.lit(-SNAPSHOT_MINUTES), snapshot_of(F.col("timestamp")))
    rows = panel.select("timestamp", "line", before.alias("_before"))
    joined = rows.join(found, (F.col("line") == F.col("_line")) & (F.col("_before") == F.col("snapshot_time")), "left")
    return joined.select("timestamp", "line", F.coalesce("_n", F.lit(0)).alias("n_interchanges"), "mean_crowding", "max_crowding")


def residual_dependence(run: DataFrame, line_stations: DataFrame, pred: str = "pred_best") -> DataFrame:
    """Moran's I of a run's errors at each timestamp: are lines that share stations wrong together?

    Two lines weigh as many stations as both list.  Their products add up station by
    station: over the lines at one station, the products of all pairs are the square of
    the sum less the sum of squares, so no pairs of lines are formed.  ``moran_i`` is
    NULL where no lines share a station or all errors are equal; ``expected`` is its
    mean for independent errors.  Lines without a row in ``line_stations`` are left out.
    """
    stations = line_stations.select("line", F.array_distinct(F.array_compact("stations")).alias("_stations"))
    errors = run.join(stations, "line").select("timestamp", "_stations", F.round(F.col("actual") - F.col(pred), 6).alias("_e"))
    at_once = Window.partitionBy("timestamp")  # one row for each line
    z = F.when(F.min("_e").over(at_once) == F.max("_e").over(at_once), 0.0).otherwise(F.col("_e") - F.avg("_e").over(at_once))
    rows = errors.select("timestamp", "_stations", z.alias("_z"))
    rows = rows.select("*", F.count("*").over(at_once).alias("_n"), F.sum(F.col("_z") * F.col("_z")).over(at_once).alias("_squares"))
    by_station = rows.select("timestamp", "_n", "_squares", "_z", F.explode_outer("_stations").alias("_station")).groupBy("timestamp", "_station").agg(
        F.first("_n").alias("_n"), F.first("_squares").alias("_squares"), F.count("*").alias("_lines"),
        F.sum("_z").alias("_sum"), F.sum(F.col("_z") * F.col("_z")).alias("_own"),
    )
    listed = F.col("_station").isNotNull()
    pairs = F.sum(F.when(listed, F.col("_lines") * (F.col("_lines") - 1)).otherwise(0))
    # A station of one line has no pairs; its two terms may differ by rounding.
    products = F.sum(F.when(listed & (F.col("_lines") > 1), F.col("_sum") * F.col("_sum") - F.col("_own")).otherwise(0.0))
    n, squares = F.first("_n"), F.first("_squares")
    return by_station.groupBy("timestamp").agg(
        n.alias("n_lines"),
        F.when((pairs > 0) & (squares > 0), n / pairs * products / squares).alias("moran_i"),
        F.when(n > 1, F.lit(-1.0) / (n - 1)).alias("expected"),
    )
