"""Forecasting models: baselines, standardise-and-encode, ridge, boosted trees, forest.

All fits read a model matrix (``split.model_matrix``) with a ``split`` column
and, for tuning, fold segments (``split.with_fold_segments``).  Only model
parameters and small summaries reach the driver.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators import boosting, linear
from headway.operators.split import N_FOLDS, NUMERIC_FEATURES
from headway.plans.series import dealt_for_width
from headway.session import shared_dir

RIDGE_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)

BOOSTED = boosting.Settings()
BOOSTED_SPACE = dict(rate=[0.05, 0.1, 0.2], leaves=[7, 15, 31], trees=[10, 20, 30, 40, 50])
FOREST_SPACE = dict(numTrees=list(range(10, 55, 5)), maxDepth=[4, 6, 8, 10])
FOREST_DRAWS = 20
DEFAULT_SEED = 42
MIN_FIT_PARTITIONS, FIT_PARTITION_ROWS = 8, 250_000


# ------------------------------------------------------------ baselines


def last_value_baseline(split_rows: DataFrame) -> DataFrame:
    """Each line's last non-NULL training delay for all its test rows; lines
    without training rows get the mean training delay."""
    train = split_rows.filter((F.col("split") == "train") & F.col("delay_minutes").isNotNull())
    last = train.groupBy("line").agg(F.max_by("delay_minutes", "timestamp").alias("_last"))
    mean = train.agg(F.avg("delay_minutes").alias("_mean"))
    test = split_rows.filter((F.col("split") == "test") & F.col("delay_minutes").isNotNull())
    j = test.join(last, "line", "left").crossJoin(F.broadcast(mean))
    return j.select("timestamp", "line", F.col("delay_minutes").alias("actual"), F.coalesce("_last", "_mean").alias("prediction"))


def mean_baseline(split_rows: DataFrame) -> DataFrame:
    """The mean training delay for every test row."""
    mean = split_rows.filter(F.col("split") == "train").agg(F.avg("delay_minutes").alias("_mean"))
    test = split_rows.filter((F.col("split") == "test") & F.col("delay_minutes").isNotNull())
    return test.crossJoin(F.broadcast(mean)).select("timestamp", "line", F.col("delay_minutes").alias("actual"), F.col("_mean").alias("prediction"))


# ----------------------------------------------------- scale and encode


@dataclass
class Encoding:
    """Standardisation (population std; constant columns scale by 1) and the
    sorted training lines for one-hot encoding."""

    columns: list[str]
    mean: list[float]
    scale: list[float]
    lines: list[str]

    def feature_names(self) -> list[str]:
        return list(self.columns) + [f"line={l}" for l in self.lines]

    def encode(self, rows: DataFrame, name: str = "features", line: str = "line") -> DataFrame:
        """Add the encoded row as array ``name``.

        Each line's place among the indicators comes from a table, and the zeros around
        its 1 are repeated, so neither the plan nor the work for a value grows with the lines.
        """
        places = rows.sparkSession.createDataFrame(list(zip(self.lines, range(len(self.lines)))), "_of string, _place int")
        numbers = F.array(*[(F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(self.columns, self.mean, self.scale)])
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        known = F.concat(numbers, zeros(F.col("_place")), F.array(F.lit(1.0)), zeros(F.lit(len(self.lines) - 1) - F.col("_place")))
        unseen = F.concat(numbers, zeros(F.lit(len(self.lines))))
        placed = dealt_for_width(rows, len(self.columns) + len(self.lines)).join(F.broadcast(places), F.col(line) == F.col("_of"), "left")
        return placed.withColumn(name, F.when(F.col("_place").isNull(), unseen).otherwise(known)).drop("_of", "_place")


def fit_encoding(train: DataFrame, columns: list[str] | None = None) -> Encoding:
    """Fit on training rows: one aggregation for means, stds and ranges, and the distinct lines."""
    cols = sorted(columns or NUMERIC_FEATURES)
    r = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
        *[(F.max(c) == F.min(c)).alias(f"k_{c}") for c in cols], F.array_sort(F.collect_set("line")).alias("_lines"),
    ).first()
    scale = [1.0 if (r[f"k_{c}"] or not r[f"s_{c}"]) else float(r[f"s_{c}"]) for c in cols]
    mean = [float(r[f"m_{c}"] or 0.0) for c in cols]
    return Encoding(cols, mean, scale, list(r["_lines"] or []))


def scale_and_encode(matrix: DataFrame) -> tuple[DataFrame, Encoding]:
    """Standardise and one-hot encode with statistics from the training rows."""
    enc = fit_encoding(matrix.filter(F.col("split") == "train"))
    return enc.encode(matrix).select("timestamp", "line", "split", "features"), enc


# ---------------------------------------------------------------- ridge


@dataclass
class RidgeResult:
    fit: linear.LinearFit
    alpha: float
    scores: list[tuple[float, int, float]]  # (alpha, fold, validation MAE)


def tune_ridge(matrix: DataFrame, alphas: tuple[float, ...] = RIDGE_ALPHAS, k: int = N_FOLDS, columns: list[str] | None = None) -> RidgeResult:
    """Choose alpha by mean validation MAE over expanding folds (ties: smaller
    alpha) and refit on all training rows.  ``matrix`` holds train rows with
    ``_seg`` (fold segment); three passes over the data in total."""
    cols = list(columns or NUMERIC_FEATURES)
    train = matrix.filter(F.col("split") == "train")
    shift, y_shift = linear.shift_values(train, cols)
    stats = linear.group_stats(train, cols, shift, y_shift)
    present = stats.segments
    fits: dict[tuple[int, float], linear.LinearFit] = {}
    for f in range(k):
        tr = stats.training_set(range(f + 1))
        if tr is None or (f + 1) not in present:
            continue
        for a in alphas:
            fits[(f, a)] = linear.solve_ridge(tr, cols, shift, y_shift, a)
    scores = validation_mae(train, fits, alphas) if fits else []
    best = choose(alphas, scores)
    full = stats.training_set(present)
    return RidgeResult(linear.solve_ridge(full, cols, shift, y_shift, best), best, scores)


def validation_mae(train: DataFrame, fits: dict[tuple[int, float], linear.LinearFit], alphas: tuple[float, ...]) -> list[tuple[float, int, float]]:
    """(alpha, fold, MAE) of every fit on its fold's validation segment, in one pass.

    Fold f validates segment f + 1.  Each validation row joins its fold's line
    effects for all alphas (a table of segments x lines rows, not a literal in
    the plan); each task then scores its rows for every alpha with one NumPy
    product and emits error sums per segment, which an aggregation adds up.
    """
    folds = sorted({f for f, _ in fits})
    cols = list(fits[(folds[0], alphas[0])].columns)
    coef_rows = []
    for f in folds:
        for l in fits[(f, alphas[0])].lines:
            coef_rows.append((f + 1, l, [float(fits[(f, a)].line_coef.get(l, 0.0)) for a in alphas]))
    coef = train.sparkSession.createDataFrame(coef_rows, "_vseg int, _vline string, _g array<double>")
    weights = {f + 1: np.array([fits[(f, a)].weights for a in alphas]) for f in folds}
    intercepts = {f + 1: np.array([fits[(f, a)].intercept for a in alphas]) for f in folds}
    va = train.filter(F.col("_seg").isin([f + 1 for f in folds])).select(
        F.col("_seg").cast("int").alias("_seg"), "line", F.col("target").cast("double").alias("target"), *[F.col(c).cast("double").alias(c) for c in cols]
    )
    j = va.join(coef, (va["_seg"] == coef["_vseg"]) & (va["line"] == coef["_vline"]), "left").select("_seg", "target", *cols, "_g")
    n_alpha = len(alphas)

    def score(batches):
        # Error sums per segment, accumulated over the task's batches.
        count: dict[int, int] = {}
        err: dict[int, np.ndarray] = {}
        for pdf in batches:
            seg = pdf["_seg"].to_numpy().astype(np.int64)
            x = pdf[cols].to_numpy(dtype=float)
            y = pdf["target"].to_numpy(dtype=float)
            g = np.array([np.zeros(n_alpha) if v is None else np.asarray(v, dtype=float) for v in pdf["_g"]]).reshape(len(pdf), n_alpha)
            for s in np.unique(seg):
                m, s = seg == s, int(s)
                pred = x[m] @ weights[s].T + intercepts[s] + g[m]
                e = np.abs(y[m][:, None] - pred).sum(axis=0)
                count[s] = count.get(s, 0) + int(m.sum())
                err[s] = e if s not in err else err[s] + e
        if count:
            yield pd.DataFrame([(s, count[s], err[s].tolist()) for s in count], columns=["_seg", "_n", "_err"])

    part = j.mapInPandas(score, "_seg int, _n long, _err array<double>")
    per = part.select("_seg", "_n", F.posexplode("_err").alias("_a", "_e")).groupBy("_seg", "_a").agg(F.sum("_n").alias("n"), F.sum("_e").alias("e"))
    scores: list[tuple[float, int, float]] = []
    for r in per.collect():
        if r["n"]:
            scores.append((alphas[r["_a"]], int(r["_seg"]) - 1, float(r["e"]) / float(r["n"])))
    return sorted(scores, key=lambda t: (t[1], alphas.index(t[0])))


def choose(candidates, scores: list[tuple[object, int, float]]):
    """The candidate with the lowest mean score; ties (and no scores) go to the first."""
    means = {}
    for c in candidates:
        v = [s for cc, _, s in scores if cc == c]
        if v:
            means[c] = float(np.mean(v))
    if not means:
        return candidates[0]
    low = min(means.values())
    return next(c for c in candidates if c in means and means[c] == low)


def ridge_predictions(matrix: DataFrame, fit: linear.LinearFit) -> DataFrame:
    test = linear.with_prediction(matrix.filter(F.col("split") == "test"), fit)
    return test.select("timestamp", "line", F.col("target").alias("actual"), "prediction", F.lit(fit.alpha).alias("alpha"))


# ---------------------------------------------------------------- trees


TREE_FEATURES = NUMERIC_FEATURES + ["line_index"]


def tree_pipeline(estimator, lines_as_category: bool = True) -> Pipeline:
    """String-index the line's group (sorted; unseen lines get their own index) and
    assemble it with the numeric features; the index carries nominal metadata,
    so trees split on it as a category."""
    return tree_pipeline_for(list(NUMERIC_FEATURES), lines_as_category, estimator)


def tree_pipeline_for(numeric: list[str], lines_as_category: bool, estimator) -> Pipeline:
    """As ``tree_pipeline`` for a chosen list of numeric features."""
    stages = []
    inputs = list(numeric)
    if lines_as_category:
        stages.append(StringIndexer(inputCol="line_group", outputCol="line_index", handleInvalid="keep", stringOrderType="alphabetAsc"))
        inputs.append("line_index")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def deterministic_input(df: DataFrame) -> DataFrame:
    """Fix partition contents and row order so seeded sampling repeats exactly.

    The number of partitions follows the number of rows alone, so the same data
    are dealt the same way on any cluster.
    """
    partitions = max(MIN_FIT_PARTITIONS, -(-df.count() // FIT_PARTITION_ROWS))
    return df.repartition(partitions, "timestamp", "line").sortWithinPartitions("timestamp", "line")


def _max_bins(df: DataFrame) -> int:
    n = df.select("line").distinct().count()
    return max(32, min(n, boosting.UNSEEN_LINE) + 2)


def fit_boosted(train: DataFrame, seed: int = DEFAULT_SEED) -> boosting.BoostedTrees:
    """The project's boosted trees: 50 trees of at most 15 leaves."""
    return boosting.fit(train, list(NUMERIC_FEATURES), [boosting.Task(replace(BOOSTED, seed=seed))])[0]


def forest_regressor(num_trees: int, max_depth: int, max_bins: int = 32, seed: int = DEFAULT_SEED) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol="target", predictionCol="prediction", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="all", maxBins=max_bins, seed=seed, cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=256,
    )


def forest_draws(n: int = FOREST_DRAWS, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """Seeded random draws (without replacement) of (numTrees, maxDepth)."""
    grid = list(itertools.product(FOREST_SPACE["numTrees"], FOREST_SPACE["maxDepth"]))
    return random.Random(seed).sample(grid, min(n, len(grid)))


@dataclass
class Forest:
    """A fitted forest.  Where there are more lines than ``boosting.line_bins`` has bins,
    ``groups`` is its table, and lines with similar delays are one category."""

    pipeline: PipelineModel
    groups: DataFrame | None

    def prepared(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the features that the trees read."""
        return PipelineModel(stages=self.pipeline.stages[:-1]).transform(grouped_lines(rows, self.groups))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``."""
        return self.pipeline.stages[-1].transform(self.prepared(rows))


def grouped_lines(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add ``line_group``, the line itself without ``groups``."""
    if groups is None:
        return rows.withColumn("line_group", F.col("line"))
    of = groups.select(F.col("line").alias("_of"), F.format_string("%02d", "line_bin").alias("line_group"))
    return rows.join(of, F.col("line") == F.col("_of"), "left").drop("_of").fillna("unseen", ["line_group"])


def fit_forest(train: DataFrame, num_trees: int, max_depth: int, max_bins: int, seed: int = DEFAULT_SEED) -> Forest:
    """The bins, and with them the memory for a node's statistics, do not grow with the number of lines."""
    shared_dir(train.sparkSession)
    many = train.select("line").distinct().count() > boosting.UNSEEN_LINE
    groups = boosting.line_bins(train).checkpoint() if many else None
    rows = deterministic_input(grouped_lines(train, groups))
    return Forest(tree_pipeline(forest_regressor(num_trees, max_depth, max_bins, seed)).fit(rows), groups)


def tree_prefix_mae(model: Forest, rows: DataFrame, sizes: list[int]) -> dict[int, float]:
    """Validation MAE of forests made of the first ``s`` trees of ``model``, for
    each ``s`` in ``sizes``: a random forest's trees are independent draws, so
    its first s trees are a forest of s trees.  One pass over ``rows``."""
    trees = model.pipeline.stages[-1].trees
    out = model.prepared(rows)
    for i, t in enumerate(trees[: max(sizes)]):
        out = t.setPredictionCol(f"_t{i}").transform(out)
    aggs = []
    for s in sizes:
        mean = sum((F.col(f"_t{i}") for i in range(s)), F.lit(0.0)) / F.lit(float(s))
        aggs.append(F.avg(F.abs(F.col("target") - mean)).alias(f"m{s}"))
    r = out.agg(*aggs).first()
    return {s: float(r[f"m{s}"]) for s in sizes if r[f"m{s}"] is not None}


@dataclass
class ForestResult:
    model: Forest
    params: tuple[int, int]
    scores: list[tuple[tuple[int, int], int, float]]


def tune_forest(matrix: DataFrame, k: int = N_FOLDS, seed: int = DEFAULT_SEED, draws: int = FOREST_DRAWS, threads: int = 4) -> ForestResult:
    """Random search over (numTrees, maxDepth) by mean expanding-fold MAE, then
    refit on all training rows.  One fit per (fold, depth) serves every drawn
    tree count at that depth."""
    cands = forest_draws(draws, seed)
    train = matrix.filter(F.col("split") == "train")
    bins = _max_bins(train)
    depths = sorted({d for _, d in cands})

    def run(job):
        f, depth = job
        tr = train.filter(F.col("_seg") <= f)
        va = train.filter(F.col("_seg") == f + 1)
        if va.isEmpty() or tr.isEmpty():
            return []
        sizes = sorted({t for t, d in cands if d == depth})
        m = fit_forest(tr, max(sizes), depth, bins, seed)
        maes = tree_prefix_mae(m, va, sizes)
        return [((t, depth), f, maes[t]) for t in sizes if t in maes]

    jobs = [(f, d) for f in range(k) for d in depths]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        scores = [s for part in pool.map(run, jobs) for s in part]
    best = choose(cands, scores)
    return ForestResult(fit_forest(train, best[0], best[1], bins, seed), best, scores)


def boosted_candidates(space: dict = BOOSTED_SPACE) -> list[tuple[float, int, int]]:
    """Every (rate, leaves, trees) of ``space``."""
    return list(itertools.product(space["rate"], space["leaves"], space["trees"]))


def tune_boosted(matrix: DataFrame, space: dict = BOOSTED_SPACE, k: int = N_FOLDS, seed: int = DEFAULT_SEED) -> list[tuple]:
    """(candidate, fold, MAE) of every candidate over the expanding folds.

    All folds and settings grow side by side.  Boosting adds one tree after another, so
    the first trees of the longest fit score every smaller number of trees, too.
    """
    train = matrix.filter(F.col("split") == "train")
    runs = list(itertools.product(range(k), space["rate"], space["leaves"]))
    settings = [replace(BOOSTED, rate=rate, leaves=leaves, trees=max(space["trees"]), seed=seed) for _, rate, leaves in runs]
    models = boosting.fit(train, list(NUMERIC_FEATURES), [boosting.Task(s, until=f + 1) for s, (f, _, _) in zip(settings, runs)], "_seg")
    shorter = [replace(m, trees=m.trees[:n]) for m in models for n in space["trees"]]
    error = F.abs(F.col("target") - F.col("_p"))
    scored = boosting.with_predictions(train.filter("_seg > 0"), shorter).select("_seg", "target", F.posexplode("_predictions").alias("_i", "_p"))
    maes = {(r["_seg"], r["_i"]): r["mae"] for r in scored.groupBy("_seg", "_i").agg(F.avg(error).alias("mae")).collect()}  # one row for each fold and candidate
    every = [(f, (rate, leaves, n)) for f, rate, leaves in runs for n in space["trees"]]
    return [(c, f, float(maes[f + 1, i])) for i, (f, c) in enumerate(every) if (f + 1, i) in maes]


def tree_predictions(model: Forest | boosting.BoostedTrees, matrix: DataFrame) -> DataFrame:
    test = matrix.filter(F.col("split") == "test")
    return model.transform(test).select("timestamp", "line", F.col("target").alias("actual"), F.col("prediction").cast("double").alias("prediction"))
