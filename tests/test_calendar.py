"""Holiday and promotion lifts on made-up traffic with known answers, and on held-out special days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slicecast.config import ForecastParams
from slicecast.plans import calendar
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.sources.reference import read_tasks
from slicecast.sources.tables import DAY_CALENDAR, TASKS, TRAFFIC

FIRST = dt.date(2026, 5, 4)


def written(spark, root, requests, promotions=(), holidays=(), days=35, tasks=100):
    """Traffic of steady tasks in one slice a day: ``requests(task, day)`` each."""
    day = [FIRST + dt.timedelta(days=i) for i in range(days)]
    rows = [(f"t{t}", d.strftime("%Y%m%d"), "7", requests(t, i), "p", dt.datetime(2026, 6, 30)) for t in range(tasks) for i, d in enumerate(day)]
    spark.createDataFrame([r for r in rows if r[3] is not None], TRAFFIC).write.parquet(f"{root}/traffic.parquet")
    spark.createDataFrame([(d, i in holidays, i in promotions, None) for i, d in enumerate(day)], DAY_CALENDAR).write.parquet(f"{root}/day_calendar.parquet")
    spark.createDataFrame([(f"t{t}", 1, "Media " if t % 2 else None, None, None, FIRST, None, None) for t in range(tasks - 1)], TASKS).write.parquet(f"{root}/tasks.parquet")
    return str(root)


def test_equal_days_lift_nothing(spark, tmp_path):
    rows = calendar.calendar_lift(spark, written(spark, tmp_path, lambda t, i: 10 * t + 1, [11, 18], [20]), FIRST, "2026-06-30").collect()
    assert len(rows) == 300 and all(r.lift == pytest.approx(1, abs=0.01) for r in rows)


def test_weekly_promotions_that_double(spark, tmp_path):
    promotions = [4, 11, 18, 25, 32]
    rows = calendar.calendar_lift(spark, written(spark, tmp_path, lambda t, i: 200 if i in promotions else 100, promotions), FIRST, "2026-06-30").collect()
    lifts = {}
    for r in rows:
        lifts.setdefault((r.pt_d - FIRST).days, set()).add(round(r.lift, 9))
        assert r.actual_req == 200 and r.base_day_total == pytest.approx(100 if r.pt_d == FIRST + dt.timedelta(days=4) else 800 / 7)
    assert lifts[4] == {1}
    assert all(1.4 < x < 2 for day in (25, 32) for x in lifts[day])
    assert len(rows) == 500


def test_a_day_does_not_see_itself_or_later_days(spark, tmp_path):
    """Industries differ, tasks pause, and a day is a holiday and a promotion at once."""
    shape = lambda t, i: None if (t + i) % 9 == 0 else 100 + 50 * (i in (9, 16, 23)) * (1 + t % 2) + t
    whole, cut = tmp_path / "whole", tmp_path / "cut"
    special = {"promotions": [9, 23, 30], "holidays": [16, 30]}
    got = [{(r.task_id, r.pt_d): r.lift for r in calendar.calendar_lift(spark, written(spark, root, requests, **special), FIRST, "2026-06-30").collect()}
           for root, requests in ((whole, shape), (cut, lambda t, i: shape(t, i) if i < 23 else 5000 if t % 3 else None))]
    before = {k for k in got[0] if k[1] <= FIRST + dt.timedelta(days=23)}
    assert before and all(got[1][k] == pytest.approx(got[0][k]) for k in before if k in got[1])
    both = FIRST + dt.timedelta(days=30)
    assert got[0]["t1", both] > got[0]["t2", both] > 1  # media tasks rose twice as far
    assert got[0]["t99", both] > 1  # a task without a row of its own


def test_lifts_help_on_held_out_special_days(spark, data_root):
    data = f"{data_root}/sf0.1"
    days, lifts = calendar.stored_lifts(spark, data, "2026-06-14")
    late = calendar.with_lift(days, lifts).where("pt_d >= '2026-06-01'")
    miss = lambda forecast: F.sum(F.abs(forecast - F.col("actual_req")))
    lifted, plain = late.agg(miss(F.col("lift") * F.col("base_day_total")), miss(F.col("base_day_total"))).first()
    assert lifted < plain
    dense = dense_forecast_rows(spark, data, ForecastParams(eval_start="2026-06-01", eval_end="2026-06-14"))
    rows = calendar.lifted_forecast(calendar.with_cohort(dense, read_tasks(spark, data)), lifts)
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual_remain")))
    by_kind = {r.special: (r.lifted, r.plain) for r in rows.groupBy((F.col("lift") != 1).alias("special")).agg(error("lifted_remain").alias("lifted"), error("pred_win48").alias("plain")).collect()}
    assert by_kind[True][0] < by_kind[True][1]
    assert by_kind[False][0] == pytest.approx(by_kind[False][1])
