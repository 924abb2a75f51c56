"""Run tables: a training run's predictions (and other tables) stored by run id.

Each table is parquet partitioned by ``run_id``; storing a run overwrites only
that run's partition (dynamic partition overwrite), so reruns replace a run
and never touch the others.  Reading a named run prunes to its partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import PREDICTION_COLUMNS


def store_run_table(df: DataFrame, root: str, table: str = "predictions") -> str:
    """Write ``df`` (with a ``run_id`` column) under ``root/table``, replacing only
    the runs present in ``df``."""
    path = os.path.join(root, table)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    return path


def read_run_table(spark: SparkSession, root: str, run: str | None = None, table: str = "predictions") -> DataFrame:
    """One run's rows (default: the latest run), columns in stored order."""
    path = os.path.join(root, table)
    df = spark.read.parquet(path)
    if run is None:
        run = df.agg(F.max("run_id")).first()[0]
    out = df.filter(F.col("run_id") == F.lit(run))
    cols = PREDICTION_COLUMNS if table == "predictions" else ["run_id"] + [c for c in out.columns if c != "run_id"]
    return out.select(*cols)


def export_run_csv(spark: SparkSession, root: str, dest: str, run: str | None = None, table: str = "predictions") -> str:
    """Export one run's table as headered CSV files under ``dest``."""
    read_run_table(spark, root, run, table).write.mode("overwrite").option("header", True).csv(dest)
    return dest
