"""Run-prediction jobs against independent DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from headway.plans import run_jobs
from headway.plans.run_sql import RUN_SQL
from tests.compare import assert_same_rows, duck_query

KEYS = {
    "model_comparison": ["model"], "per_line_metrics": ["line"], "residual_quantiles": ["line"], "interval_calibration": ["level"],
    "per_line_head_to_head": ["line"], "residual_histogram": ["bin"], "status_confusion": ["actual_status", "predicted_status"],
    "residual_series": ["timestamp", "line"], "run_tables": ["timestamp", "line"], "slice_predictions": ["timestamp", "line"],
    "network_snapshot": ["line"], "snapshot_status_counts": ["status"], "station_delays": ["station_id"], "line_summary": ["line"],
    "line_hour_heatmap": ["line"], "hourly_profile": ["line", "hour"], "recent_error_band": ["timestamp", "line"],
    "line_leaderboard": ["line"], "score_scenarios": ["scenario_id"], "sensitivity_sweep": ["scenario_id", "factor", "x"],
    "residual_dependence": ["timestamp"], "status_probabilities": ["timestamp", "line"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(RUN_SQL))
def test_run_query(spark, data_dir, name):
    got = getattr(run_jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, RUN_SQL[name]), key=KEYS.get(name))
