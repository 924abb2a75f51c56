"""Streaming scoring: requests are validated and scored as they land.

The model, quantiles and reference tables are loaded once and joined as
static tables; each request is validated and scored once.  Each micro-batch
writes its scores and failures into folders named by the batch id, so a
replayed batch overwrites its own output and a restart from the checkpoint
neither rescores nor loses requests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators import scoring as sc
from headway.sources.model_store import StoredModel

REQUEST_SCHEMA = "request_id long, submitted_at timestamp_ntz, line string, requested_for string, weather_forecast struct<temperature: double, precipitation: double, humidity: double>"
FAILURE_COLUMNS = ["request_id", "line", "target_time", "error"]
SCORE_COLUMNS = ["request_id", "line", "target_time", "predicted_delay", "lower", "upper", "status", "run_id"]


def start_scoring(
    spark: SparkSession,
    landing_dir: str,
    line_info: DataFrame,
    model: StoredModel,
    out_dir: str,
    checkpoint: str,
    as_of: dt.datetime = sc.DEFAULT_AS_OF,
    once: bool = True,
    interval: str = "1 minute",
    files_per_trigger: int = 1000,
) -> StreamingQuery:
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    checked = sc.validate_requests(requests, line_info, as_of)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.filter(F.col("error").isNotNull()).select(*FAILURE_COLUMNS)
            bad.write.mode("overwrite").parquet(os.path.join(out_dir, "failures", f"batch={batch_id}"))
            ok = batch.filter(F.col("error").isNull()).select("request_id", "line", "target_time")
            scored = sc.score_with_baseline(ok, model.values, model.fallback, model.quantiles, model.run_id).select(*SCORE_COLUMNS)
            scored.write.mode("overwrite").parquet(os.path.join(out_dir, "scores", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    w = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "scores")).select(*SCORE_COLUMNS)


def read_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "failures")).select(*FAILURE_COLUMNS)
