"""Bid-log labels, pacing state and loading against brute force on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from slicecast.operators.bidgrid import bid_grid
from slicecast.plans import planning
from slicecast.plans.sql import load
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.tables import BID_LOG, TASKS


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """Two task-days with gaps, an exact re-delivered copy, a row with a bad day
    key and a row with a slice outside 0-47; task t1 has a budget and a CPA
    target, t2 has neither."""
    rows = [
        ("t1", "20260601", 0, 10, 9, 2, 1.0, 4.0, 8.0),
        ("t1", "20260601", 3, 20, 18, 5, 1.5, 9.0, 10.0),
        ("t1", "20260601", 3, 20, 18, 5, 1.5, 9.0, 10.0),
        ("t1", "20260601", 47, 7, 7, 1, None, 1.0, 3.0),
        ("t2", "20260602", 10, 5, 5, 0, 0.5, 0.0, 0.0),
        ("t2", "20260602", 11, 8, 6, 3, 0.5, 2.5, 1.0),
        ("t1", "2026-06-01", 5, 99, 99, 99, 1.0, 99.0, 99.0),
        ("t1", "20260601", 48, 99, 99, 99, 1.0, 99.0, 99.0),
    ]
    tasks = [("t1", 1, "retail", 20.0, 0.8, dt.date(2026, 5, 1), None, dt.datetime(2026, 5, 1)),
             ("t2", 2, "games", None, None, dt.date(2026, 5, 1), None, dt.datetime(2026, 5, 1))]
    path = tmp_path_factory.mktemp("bidlog")
    spark.createDataFrame(rows, BID_LOG).write.parquet(str(path / "bid_log.parquet"))
    spark.createDataFrame(tasks, TASKS).write.parquet(str(path / "tasks.parquet"))
    return str(path)


def _grid():
    """The same rows by hand: 48 slices per task-day, zeros where missing."""
    logged = {("t1", dt.date(2026, 6, 1)): {0: (10, 2, 1.0, 4.0, 8.0), 3: (20, 5, 1.5, 9.0, 10.0),
                                            47: (7, 1, None, 1.0, 3.0)},
              ("t2", dt.date(2026, 6, 2)): {10: (5, 0, 0.5, 0.0, 0.0), 11: (8, 3, 0.5, 2.5, 1.0)}}
    out = {}
    for key, slots in logged.items():
        out[key] = [slots.get(k, (0, 0, None, 0.0, 0.0)) for k in range(48)]
    return out


def test_sample_weights(spark, log_dir):
    rows = planning.sample_weights(spark, log_dir, current_slice=10).collect()
    assert len(rows) == 96
    by = {(r.task_id, r.time_slice): r for r in rows}
    # Each day holds one task-day here, so its importance is the day mean, 1.
    assert all(r.importance == pytest.approx(1.0) for r in rows)
    assert by[("t2", 10)].proximity == pytest.approx(1.0)
    assert by[("t1", 3)].budget_spent_share == pytest.approx(13.0 / 20.0)
    assert by[("t1", 3)].urgency == pytest.approx(1 + 2 * (13.0 / 20.0) ** 2)
    assert by[("t2", 11)].budget_spent_share == 0.0
    for r in rows:
        assert r.weight == pytest.approx(r.importance * r.proximity * r.urgency)


def test_grid_adds_missing_slices_without_a_join(spark, log_dir):
    plan = bid_grid(read_bid_log(spark, log_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("RepartitionByExpression") == 1
