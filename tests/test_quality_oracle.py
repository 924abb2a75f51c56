"""Audit and panel-derived jobs against independent DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from headway.plans import panel_jobs
from headway.plans.panel_sql import QUALITY_SQL
from tests.compare import assert_same_rows, duck_query

KEYS = {
    "profile_columns": ["column_name"], "duplicate_keys": ["timestamp", "line"], "quality_report": ["metric"], "status_distribution": ["status"],
    "line_coverage": ["line"], "collection_gaps": ["line", "gap_end"], "longest_gaps": ["rank"], "leakage_audit": ["line", "feature"],
    "missing_dimension_keys": ["missing_from", "key", "source"], "calendar_features": ["timestamp", "line"],
    "fill_missing_crowding": ["timestamp", "line"], "status_bands": ["timestamp", "line"], "disruption_episodes": ["line", "started"], "per_line_split": ["timestamp", "line"], "feature_table": ["timestamp", "line"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_quality_query(spark, data_dir, name):
    got = getattr(panel_jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, QUALITY_SQL[name]), key=KEYS.get(name))
