"""The project's boosted trees: tuning, learning curve and experiments agree with single fits."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from headway.operators import models as md
from headway.plans import model_jobs, training_jobs


@pytest.fixture(scope="module")
def matrix(spark, sf0001):
    return model_jobs.prepared_matrix(spark, sf0001)


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    return model_jobs.boosted_model(spark, sf0001).toPandas()


def test_boosted_model_beats_the_mean_and_repeats(spark, sf0001, predictions):
    mean = model_jobs.mean_baseline(spark, sf0001).toPandas()
    mae = lambda p: (p["actual"] - p["prediction"]).abs().mean()
    assert mae(predictions) < mae(mean)
    again = model_jobs.boosted_model(spark, sf0001).toPandas()
    key = ["timestamp", "line"]
    assert again.sort_values(key, ignore_index=True).equals(predictions.sort_values(key, ignore_index=True))


def test_learning_curve_ends_at_the_boosted_model(spark, sf0001, matrix, predictions):
    curve = training_jobs.learning_curve(spark, sf0001).toPandas().sort_values("fraction")
    assert curve["n_train"].tolist() == training_jobs.learning_sizes(matrix.filter("split = 'train'").count())
    assert curve["test_mae"].iloc[-1] == pytest.approx((predictions["actual"] - predictions["prediction"]).abs().mean())
    assert curve["train_mae"].iloc[-1] < curve["test_mae"].iloc[-1] + 0.5


def test_experiments_share_the_full_model(spark, sf0001, predictions):
    full = (predictions["actual"] - predictions["prediction"]).abs().mean()
    ablation = {r.configuration: r for r in training_jobs.feature_ablation(spark, sf0001).collect()}
    compared = {r.name: r for r in training_jobs.feature_set_comparison(spark, sf0001).collect()}
    assert ablation["full"].mae == pytest.approx(full) and compared["full"].mae == pytest.approx(full)
    assert ablation["without_weather"].n_features == 31 and compared["reduced"].n_features == 21
    assert ablation["mean_baseline"].mae > full


def test_forest_beats_the_mean(spark, matrix, monkeypatch):
    monkeypatch.setitem(md.FOREST_SPACE, "numTrees", [5])
    monkeypatch.setitem(md.FOREST_SPACE, "maxDepth", [4])
    rows = md.tree_predictions(md.tune_forest(matrix, k=2, draws=1).model, matrix).toPandas()
    mean = matrix.filter("split = 'train'").agg(F.avg("target")).first()[0]
    assert (rows["actual"] - rows["prediction"]).abs().mean() < (rows["actual"] - mean).abs().mean()


def test_encoded_lines_come_from_a_table(spark):
    """Two test rows, one of a line that training did not hold (rows made up for the test)."""
    numbers = {c: 0.0 for c in md.NUMERIC_FEATURES}
    rows = [(t, line, split) for t, (line, split) in enumerate([("Birch", "train"), ("Amber", "train"), ("Cobalt", "train"), ("Birch", "test"), ("Grove", "test")])]
    matrix = spark.createDataFrame(rows, "timestamp int, line string, split string").withColumns({c: F.lit(v) for c, v in numbers.items()})
    encoded, encoding = md.scale_and_encode(matrix)
    assert "Cobalt" not in encoded.select("features")._jdf.queryExecution().optimizedPlan().toString()
    assert encoding.lines == ["Amber", "Birch", "Cobalt"]
    ends = {r.timestamp: r.features[len(numbers):] for r in encoded.collect()}
    assert ends == {0: [0.0, 1.0, 0.0], 1: [1.0, 0.0, 0.0], 2: [0.0, 0.0, 1.0], 3: [0.0, 1.0, 0.0], 4: [0.0, 0.0, 0.0]}
