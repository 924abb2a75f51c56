"""Skew-safe layouts for per-series and global row order.

Past-only features count rows, not time, so each row needs its position in
its series.  A plain ``Window.partitionBy(line)`` puts a whole series in one
task, and one series may hold a large share of all rows.  Here:

* ``with_positions`` numbers rows within (series, time bucket) groups and adds
  the row count of all earlier buckets, taken from a small per-bucket count
  table.  It also gives each row its predecessor's time.
* ``past_window`` splits each series into chunks of ``chunk_rows`` positions
  and copies the last ``lookback`` rows of a chunk into the next one as
  context, so row-frame windows over ``(series, chunk)`` are exact while no
  task holds more than ``chunk_rows + lookback`` rows of one series.
* ``with_global_index`` numbers all rows in (time, key) order from a
  range-partitioned sort and the row counts of its ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import epoch_micros
from headway.session import shared_dir

DEFAULT_BUCKET_MINUTES = 60
DEFAULT_CHUNK_ROWS = 1 << 20
TASK_CELLS = 50_000_000

POS = "_pos"
PREV_TIME = "_prev_time"


def _bucket(time: str, bucket_minutes: int) -> Column:
    return F.floor(epoch_micros(F.col(time)) / F.lit(bucket_minutes * 60_000_000))


BUCKET = "_bucket"


def with_time_bucket(df: DataFrame, time: str = "timestamp", bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Add the ``_bucket`` column (time bucket number) used to lay out series."""
    return df if BUCKET in df.columns else df.withColumn(BUCKET, _bucket(time, bucket_minutes))


def with_positions(
    df: DataFrame, key: str = "line", time: str = "timestamp", bucket_minutes: int = DEFAULT_BUCKET_MINUTES, with_length: bool = False
) -> DataFrame:
    """Add ``_pos`` (0-based row position within the series, in time order) and
    ``_prev_time`` (time of the series' previous row, NULL for its first row);
    with ``with_length`` also ``_len``, the series' row count.

    (key, time) must be unique.  Work per task is bounded by one series'
    rows in one time bucket.  An input already hash-partitioned by
    (key, ``_bucket``) (see ``quality.clean_panel``) is numbered without a
    further shuffle of its rows.
    """
    b = with_time_bucket(df, time, bucket_minutes)
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max(time).alias("_bmax"))
    wk = Window.partitionBy(key).orderBy("_bucket")
    offsets = counts.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_bmax").over(wk).alias("_prev_bucket_max"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_len"),
    )
    wb = Window.partitionBy(key, "_bucket").orderBy(time)
    # Both sides are shuffled: a broadcast would leave the windows to the few tasks of the smaller side.
    out = b.join(offsets.hint("merge"), [key, "_bucket"]).select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.row_number().over(wb) - 1).alias(POS),
        F.coalesce(F.lag(time).over(wb), F.col("_prev_bucket_max")).alias(PREV_TIME),
        *([F.col("_len")] if with_length else []),
    )
    return out


def past_window(
    df: DataFrame,
    compute: Callable[[Window], dict[str, Column]],
    lookback: int,
    key: str = "line",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Evaluate window columns over each series in position order, chunked.

    ``compute(w)`` returns new columns defined with the window ``w`` (ordered
    by ``_pos``); frames may reach at most ``lookback`` rows back.  Rows are
    exploded once (no second scan of the input): each row lands in its own
    chunk and, if it is among the last ``lookback`` positions of that chunk,
    also in the next chunk as context, which is dropped after evaluation.
    """
    if lookback > chunk_rows:
        raise ValueError("lookback must not exceed chunk_rows")
    chunk = F.floor(F.col(POS) / F.lit(chunk_rows))
    tail = F.pmod(F.col(POS), F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    targets = F.when(tail, F.array(F.struct(chunk.alias("c"), F.lit(False).alias("x")), F.struct((chunk + 1).alias("c"), F.lit(True).alias("x")))).otherwise(
        F.array(F.struct(chunk.alias("c"), F.lit(False).alias("x")))
    )
    exploded = df.withColumn("_t", F.explode(targets)).withColumn("_chunk", F.col("_t.c")).withColumn("_ctx", F.col("_t.x")).drop("_t")
    w = Window.partitionBy(key, "_chunk").orderBy(POS)
    cols = compute(w)
    out = exploded.select("*", *[v.alias(k) for k, v in cols.items()])
    return out.filter(~F.col("_ctx")).drop("_chunk", "_ctx")


def with_global_index(df: DataFrame, *order: str, name: str = "row_index") -> DataFrame:
    """Add a 0-based index over all rows in the order of ``order`` (default: timestamp, line).

    The sort deals the rows into ranges of all these columns, so the lines of one
    timestamp may span several tasks.  Each row notes its range and its place in
    it; the checkpoint keeps both fixed, and the row counts of the earlier
    ranges (one number per range) complete the index.
    """
    shared_dir(df.sparkSession)
    placed = df.orderBy(*(order or ("timestamp", "line"))).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    task, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(task.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), task == F.col("_range")).select(*df.columns, (F.col("_offset") + place).alias(name))


def dealt_for_width(df: DataFrame, width: int, cells: int = TASK_CELLS) -> DataFrame:
    """Deal ``df`` anew where its rows are about to grow to ``width`` values each, so that
    no task makes many more than ``cells`` of them.  Rows kept in the order of time would
    otherwise leave those of a short period to a few tasks."""
    tasks = -(-df.count() * width // cells)
    return df.repartition(tasks) if tasks > 1 else df
