"""Time-ordered splits, expanding validation folds and the model matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.features import FEATURE_TABLE_COLUMNS
from headway.plans.series import with_global_index

TEST_SHARE = 0.2
N_FOLDS = 5
EXCLUDED_FROM_FEATURES = ("timestamp", "status", "delay_minutes")
CATEGORICAL_FEATURES = ["line"]
NUMERIC_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in EXCLUDED_FROM_FEATURES and c not in CATEGORICAL_FEATURES]
UNKNOWN_CATEGORY = "Unknown"
SPLIT_COLUMNS = ("split", "row_index", "_seg")
"""What ``split_with_segments`` adds."""


def chronological_split(df: DataFrame, train_share: float = 1 - TEST_SHARE, time: str = "timestamp", tie: str = "line") -> DataFrame:
    """Order all rows by (time, tie); the first ``floor(train_share * n)`` are train.

    Adds ``row_index`` (0-based position in that order) and ``split``.  The
    cut counts rows, so one timestamp may be split.
    """
    idx = with_global_index(df, time, tie)
    n = idx.agg(F.count(F.lit(1)).alias("_n"))  # of the stored rows: ``df`` is not worked out again
    j = idx.crossJoin(F.broadcast(n))
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return j.withColumn("split", F.when(F.col("row_index") < cut, F.lit("train")).otherwise(F.lit("test"))).drop("_n")


def split_with_segments(df: DataFrame, train_share: float = 1 - TEST_SHARE, k: int = N_FOLDS) -> DataFrame:
    """``chronological_split`` plus each training row's fold segment ``_seg``
    (NULL for test rows) in the same projection: the training rows are exactly
    the first ``floor(train_share * n)`` indices, so no second count is needed."""
    idx = with_global_index(df)
    n = idx.agg(F.count(F.lit(1)).alias("_n"))  # of the stored rows: ``df`` is not worked out again
    j = idx.crossJoin(F.broadcast(n)).withColumn("_ntrain", F.floor(F.col("_n") * F.lit(train_share)))
    is_train = F.col("row_index") < F.col("_ntrain")
    return j.select(
        *[F.col(c) for c in idx.columns],
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(is_train, fold_segment(F.col("row_index"), F.col("_ntrain"), k)).alias("_seg"),
    )


def fold_segment(index: Column, n: Column, k: int = N_FOLDS) -> Column:
    """Segment of a training row for expanding folds: 0 before the first
    validation block, else 1..k for the block it falls in (t = n // (k + 1))."""
    t = F.floor(n / F.lit(k + 1))
    first = n - F.lit(k) * t
    return F.when((t == 0) | (index < first), F.lit(0)).otherwise(F.floor((index - first) / t).cast("int") + 1).cast("int")


def with_fold_segments(train: DataFrame, index: str = "row_index", k: int = N_FOLDS) -> DataFrame:
    """Train rows (indices 0..n-1) with ``_seg``: fold f validates segment f + 1
    and trains on segments 0..f."""
    n = train.agg(F.count(F.lit(1)).alias("_ntrain"))
    j = train.crossJoin(F.broadcast(n))
    return j.withColumn("_seg", fold_segment(F.col(index), F.col("_ntrain"), k)).drop("_ntrain")


def expanding_folds(train: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """One row per (fold, row) with role 'train' or 'validate': fold f validates
    the rows with index in [n - (k - f) t, n - (k - 1 - f) t) and trains on all
    earlier rows.  Each row's folds are an array expression, no join."""
    seg = with_fold_segments(train, k=k)
    folds = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: F.col("_seg") <= f + 1)
    roles = F.transform(folds, lambda f: F.struct(f.alias("fold"), F.when(F.col("_seg") == f + 1, "validate").otherwise("train").alias("role")))
    out = seg.select("timestamp", "line", F.explode(roles).alias("_r"))
    return out.select(F.col("_r.fold").cast("int").alias("fold"), "timestamp", "line", F.col("_r.role").alias("role"))


def model_matrix(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a target; NULL numbers become 0.0, a NULL line 'Unknown'.

    Columns: timestamp, line, target, then the 36 numeric features as doubles
    (plus any ``keep`` columns such as the split).
    """
    rows = features.filter(F.col("delay_minutes").isNotNull())
    return rows.select(
        "timestamp",
        F.coalesce(F.col("line"), F.lit(UNKNOWN_CATEGORY)).alias("line"),
        F.col("delay_minutes").alias("target"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *keep,
    )


def per_line_split(positioned: DataFrame) -> DataFrame:
    """Split every line's own series: ``_pos`` and ``_len`` give each row's place in it."""
    train = F.col("_pos") < F.floor(F.col("_len") * 8 / 10)
    return positioned.select("timestamp", "line", F.col("_pos").cast("long").alias("row_index"), F.when(train, "train").otherwise("test").alias("split"))
