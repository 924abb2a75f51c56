"""Exact quantiles against numpy, with groups that keep all values and groups that keep few."""

from __future__ import annotations

import numpy as np
import pytest

from headway.operators import quantiles

PROBS = [0.0, 0.025, 0.5, 0.731, 1.0]


@pytest.mark.parametrize("small_group", [10_000, 10])
def test_quantiles_equal_numpy(spark, monkeypatch, small_group):
    monkeypatch.setattr(quantiles, "SMALL_GROUP", small_group)
    rng = np.random.default_rng(1)
    groups = {"ties": rng.integers(0, 4, 20_000).astype(float), "tail": np.exp(rng.normal(0, 40, 20_001)), None: -rng.random(15_000), "one": np.array([2.5])}
    rows = [(k, float(v)) for k, x in groups.items() for v in x] + [("none", None), ("one", None)]
    df = spark.createDataFrame(rows, "line string, v double").repartition(5).cache()
    got = {r.line: (r.n, r.q) for r in quantiles.exact_quantiles(df, "v", PROBS, ("line",)).collect()}
    assert set(got) == set(groups)
    for k, x in groups.items():
        assert got[k][0] == len(x) and got[k][1] == pytest.approx(np.quantile(x, PROBS), rel=1e-12)
    whole = quantiles.exact_quantiles(df, "v", PROBS).first()
    every = np.concatenate(list(groups.values()))
    assert whole.n == len(every) and whole.q == pytest.approx(np.quantile(every, PROBS), rel=1e-12)


def test_no_values(spark):
    df = spark.createDataFrame([("a", None)], "line string, v double")
    assert quantiles.exact_quantiles(df, "v", [0.5]).collect() == [(0, [None])]
    assert quantiles.exact_quantiles(df, "v", [0.5], ("line",)).count() == 0
