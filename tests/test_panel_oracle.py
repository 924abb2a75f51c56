"""Panel jobs against independent DuckDB reference SQL on the shared test tables."""

from __future__ import annotations

import pytest

from headway.plans import panel_jobs as jobs
from headway.plans import panel_sql as sql
from tests.compare import assert_same_rows, duck_query

FEATURE_GROUPS = sql.FEATURE_GROUPS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_clean_observations(spark, data_dir):
    assert_same_rows(jobs.clean_observations(spark, data_dir), duck_query(data_dir, sql.CLEAN_OBSERVATIONS_SQL), key=["timestamp", "line"])


def test_validate_observations(spark, data_dir):
    assert_same_rows(jobs.validate_observations(spark, data_dir), duck_query(data_dir, sql.VALIDATE_OBSERVATIONS_SQL), key=["rule"])


def test_infer_cadence(spark, data_dir):
    assert_same_rows(jobs.infer_cadence(spark, data_dir), duck_query(data_dir, sql.CADENCE_SQL))


def test_feature_table(spark, data_dir):
    assert_same_rows(jobs.build_feature_table(spark, data_dir), duck_query(data_dir, sql.FEATURE_TABLE_SQL), key=["timestamp", "line"])


@pytest.mark.parametrize("name", sorted(FEATURE_GROUPS))
def test_feature_group(spark, data_dir, name):
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, sql.feature_subset_sql(*FEATURE_GROUPS[name])), key=["timestamp", "line"])
