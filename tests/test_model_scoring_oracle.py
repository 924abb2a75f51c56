"""Split, fold, matrix, baseline and scoring jobs against DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from headway.plans import model_jobs, scoring_jobs
from headway.plans.model_sql import MODEL_SQL
from headway.plans.scoring_sql import SCORING_SQL
from tests.compare import assert_same_rows, duck_query

KEYS = {
    "chronological_split": ["timestamp", "line"], "expanding_folds": ["fold", "timestamp", "line"], "model_matrix": ["timestamp", "line"],
    "last_value_baseline": ["timestamp", "line"], "mean_baseline": ["timestamp", "line"], "scale_and_encode": ["timestamp", "line"], "feature_drift": ["feature"],
    "validate_requests": ["request_id"], "history_as_of": ["request_id"], "score_requests": ["request_id"], "forecast_horizon": ["line", "target_time"],
    "verify_requests": ["request_id"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_model_query(spark, data_dir, name):
    got = getattr(model_jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, MODEL_SQL[name]), key=KEYS[name])


@pytest.mark.parametrize("name", sorted(SCORING_SQL))
def test_scoring_query(spark, data_dir, name):
    got = getattr(scoring_jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, SCORING_SQL[name]), key=KEYS[name])
