"""Population stability of model features between the training and the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.evaluation import prefix_sums
from headway.operators.split import NUMERIC_FEATURES
from headway.plans.series import with_global_index

BINS = 10
DECIMALS = 6
LEAST_SHARE = 0.0001


def feature_drift(matrix: DataFrame) -> DataFrame:
    """Stability index of each numeric feature and of the line: one row per feature
    with its number of ``bins`` and ``psi``.

    ``matrix`` holds model-matrix rows with ``split``.  A numeric feature is cut at the
    tenths of its training values, and equal cuts count once; each line is its own bin.
    """
    train, test = F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    long = matrix.select("split", *[F.round(c, DECIMALS).alias(c) for c in NUMERIC_FEATURES]).unpivot("split", list(NUMERIC_FEATURES), "feature", "value")
    counts = with_global_index(long.groupBy("feature", "value").agg(train, test), "feature", "value", name="_i")
    rows = matrix.agg(train, test)

    running = prefix_sums(counts, "_i", ["n_train"])
    before = running.groupBy("feature").agg(F.min(F.col("_cum_n_train") - F.col("n_train")).alias("_before"))
    upto = running.join(before, "feature").crossJoin(F.broadcast(rows.select(F.col("n_train").alias("_rows")))).withColumn("_upto", F.col("_cum_n_train") - F.col("_before"))
    tenths = F.sequence(F.lit(1), F.lit(BINS - 1))
    reached = F.exists(tenths, lambda i: (i * F.col("_rows") <= BINS * F.col("_upto")) & (i * F.col("_rows") > BINS * (F.col("_upto") - F.col("n_train"))))
    cuts = upto.filter(reached).groupBy("feature").agg(F.collect_set("value").alias("_cuts"))

    binned = counts.join(cuts, "feature", "left").withColumn("_cuts", F.coalesce("_cuts", F.array().cast("array<double>")))
    number = F.size(F.filter("_cuts", lambda c: c < F.col("value"))).cast("string")
    numeric = binned.groupBy("feature", number.alias("bin")).agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"), (F.max(F.size("_cuts")) + 1).alias("bins"))
    lines = matrix.groupBy(F.lit("line").alias("feature"), F.col("line").alias("bin")).agg(train, test).withColumn("bins", F.lit(0))

    shares = numeric.unionByName(lines).crossJoin(F.broadcast(rows.select(F.col("n_train").alias("_train"), F.col("n_test").alias("_test"))))
    p = F.greatest(F.try_divide("n_train", "_train"), F.lit(LEAST_SHARE))
    q = F.greatest(F.try_divide("n_test", "_test"), F.lit(LEAST_SHARE))
    return shares.groupBy("feature").agg(
        F.greatest(F.max("bins"), F.when(F.col("feature") == "line", F.count(F.lit(1)))).cast("int").alias("bins"), F.sum((q - p) * F.log(q / p)).alias("psi")
    )
