"""Helpers shared by the corpus operators: stored steps, row numbers, global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.session import new_output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared directory and read it back.

    Cuts the lineage at a table that survives the loss of an executor.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_id(df: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that names each row, also rows that repeat or have no key.

    The number is made of the input split and the place in it, and splits depend on
    the cores at hand: it holds for one pass only.  See ``stored_with_row_id``.
    """
    name = free_name(df, "row_id")
    return df.withColumn(name, F.monotonically_increasing_id()), name


def stored_with_row_id(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Number the rows and store them with their numbers, which every later pass then finds the same."""
    numbered, row = with_row_id(df)
    return stored(numbered, name, "zstd"), row  # whole texts or token ids: worth packing tightly


def running_totals(df: DataFrame, order: list[str], name: str, **totals: Column) -> DataFrame:
    """Sort all rows by ``order`` and add, for each total, its sum over all rows before.

    The rows are dealt into ranges of the order; sums within a range are added
    to the sums of the ranges before it, of which there is one row each.
    """
    part = free_name(df, "part")
    df = stored(df.withColumns(totals).repartitionByRange(*order).withColumn(part, F.spark_partition_id()), name)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = df.groupBy(part).agg(*(F.sum(t).alias(t) for t in totals))
    ranges = ranges.select(part, *(F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"{t}_of_ranges") for t in totals))
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({t: F.coalesce(F.sum(t).over(within), F.lit(0)) for t in totals})
    df = df.join(F.broadcast(ranges), part)
    return df.withColumns({t: F.col(t) + F.col(f"{t}_of_ranges") for t in totals}).drop(part, *(f"{t}_of_ranges" for t in totals))
