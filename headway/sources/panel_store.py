"""Panel storage: idempotent appends and a date-partitioned panel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import PANEL_NAMES


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def append_new_rows(rows: DataFrame, path: str, keys: tuple[str, ...] = ("timestamp", "line")) -> int:
    """Append panel rows in the fixed 14-column order, skipping keys already stored.

    Rerunning the same input therefore adds nothing; an empty input writes no
    file.  Returns the number of rows appended.
    """
    spark = rows.sparkSession
    new = rows.select(*PANEL_NAMES)
    if _exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        new = new.join(stored, list(keys), "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()


def write_partitioned_panel(panel: DataFrame, path: str) -> None:
    """Store the panel partitioned by ``obs_date``, replacing only the dates present.

    Dynamic partition overwrite makes a rewrite of the same days idempotent and
    leaves other days untouched; readers filtering on dates prune partitions.
    """
    out = panel.select(*PANEL_NAMES, F.to_date("timestamp").alias("obs_date"))
    # rebalancing splits a large day over several tasks and files
    out.hint("rebalance", "obs_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("obs_date").parquet(path)


def read_partitioned_panel(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the stored panel, optionally only dates in [start, end] (partition pruned)."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.filter(F.col("obs_date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("obs_date") <= F.lit(end))
    return df.select(*PANEL_NAMES, "obs_date")
