"""Feed-ingestion jobs against independent DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from headway.plans import ingest_jobs
from headway.plans.ingest_sql import INGEST_SQL
from tests.compare import assert_same_rows, duck_query

KEYS = {
    "worst_line_status": ["poll_id"], "station_crowding": ["reading_id"], "weather_readings": ["weather_id"], "line_crowding": ["line", "snapshot_time"],
    "delay_estimate_from_status": ["poll_id"], "collect_snapshots": ["timestamp", "line"],
    "repair_panel": ["timestamp", "line"],
    "feed_health": ["source", "feed_id", "date"], "interchange_crowding": ["timestamp", "line"],
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_ingest_query(spark, data_dir, name):
    got = getattr(ingest_jobs, name)(spark, data_dir)
    assert_same_rows(got, duck_query(data_dir, INGEST_SQL[name]), key=KEYS.get(name))


def test_collect_snapshots_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "panel")
    first = ingest_jobs.collect_snapshots(spark, sf0001, path).count()
    again = ingest_jobs.collect_snapshots(spark, sf0001, path).count()
    assert first == again > 0
