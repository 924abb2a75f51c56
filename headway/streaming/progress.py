"""Streaming collection progress: per-line counts and span kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.time import minutes_between, parse_wallclock
from headway.sources.tables import RAW_PANEL_DDL


def progress_aggregate(rows: DataFrame) -> DataFrame:
    """Per exact line text: row count and first and last parsed time (rows with
    unparsable time ignored, repeats counted)."""
    t = rows.select("line", parse_wallclock(F.col("timestamp")).alias("_ts")).filter(F.col("_ts").isNotNull())
    return t.groupBy("line").agg(F.count(F.lit(1)).alias("n_rows"), F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"))


def with_rate(state: DataFrame) -> DataFrame:
    """Rows per hour between first and last reading (0 for a zero span)."""
    hours = minutes_between(F.col("first_ts"), F.col("last_ts")) / 60.0
    return state.select("line", "n_rows", "first_ts", "last_ts", F.when(hours > 0, F.col("n_rows") / hours).otherwise(F.lit(0.0)).alias("rate_per_hour"))


def start_progress(
    spark: SparkSession, landing_dir: str, state_path: str, checkpoint: str, once: bool = True, interval: str = "1 minute", files_per_trigger: int = 1000
) -> StreamingQuery:
    """Keep ``state_path`` equal to the progress of everything landed so far.

    The per-line aggregate lives in the stream's state store (complete mode),
    so a restart from ``checkpoint`` resumes from the last state; each batch
    rewrites the small state table.
    """
    rows = spark.readStream.schema(RAW_PANEL_DDL).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        with_rate(batch).write.mode("overwrite").parquet(state_path)

    w = progress_aggregate(rows).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start()
