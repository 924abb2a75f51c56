"""Table names, schemas and readers for a folder of parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 14 panel columns in their fixed order, with Spark types.
PANEL_COLUMNS: list[tuple[str, str]] = [
    ("timestamp", "timestamp_ntz"),
    ("line", "string"),
    ("status", "string"),
    ("delay_minutes", "double"),
    ("temp_c", "double"),
    ("precipitation_mm", "double"),
    ("humidity", "double"),
    ("crowding_index", "double"),
    ("is_weekend", "int"),
    ("hour", "int"),
    ("day_of_week", "int"),
    ("month", "int"),
    ("peak_time", "int"),
    ("is_holiday", "int"),
]
PANEL_NAMES = [n for n, _ in PANEL_COLUMNS]
PANEL_DOUBLES = [n for n, t in PANEL_COLUMNS if t == "double"]
PANEL_DDL = ", ".join(f"`{n}` {t}" for n, t in PANEL_COLUMNS)
# Raw panel as collected: the time is still text.
RAW_PANEL_DDL = PANEL_DDL.replace("`timestamp` timestamp_ntz", "`timestamp` string", 1)

PREDICTION_COLUMNS = ["run_id", "timestamp", "line", "actual", "pred_naive", "pred_ridge", "pred_best"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


# One record per line break outside quotes, white space kept, quotes doubled.
CSV_OPTIONS = {"lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_FILE_ROWS = 1_000_000  # a quoted line break keeps a file from being split, so files stay small


def append_csv_panel(df: DataFrame, path: str) -> None:
    """Append panel rows to the CSV panel in ``path``; an empty batch writes nothing.

    The folder ``header`` holds the one header line, written with the first
    batch, and ``rows`` the records of all batches, so that their files joined
    in this order are one CSV file.  Columns beside the panel's are ignored and a missing
    one is an error.  NaN is written as a missing value.
    """
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    batch = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in PANEL_NAMES])
    if batch.isEmpty():
        return
    header = df.sparkSession.createDataFrame([(",".join(PANEL_NAMES),)], "line string")
    header.coalesce(1).write.mode("ignore").text(f"{path}/header")
    batch.write.mode("append").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(f"{path}/rows")


def read_csv_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw panel, time as text, from a folder that ``append_csv_panel`` wrote.

    An empty field is missing, a quoted empty one is empty text: the reader tells
    them apart only if its null value is not the empty text itself.
    """
    return spark.read.schema(RAW_PANEL_DDL).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(f"{path}/rows")
