"""Curves against drawn bids, on small rows made up for the test."""

import datetime as dt
import math

from slicecast.plans import trials

DAY = dt.date(2026, 6, 8)


def test_drawn_bids_against_curves(spark):
    rows = [(1, "a", DAY, 3, 1.0, 100, 9, 4.0, 8.0), (1, "a", DAY, 3, 1.0, 100, 9, 4.0, 8.0), (2, "a", DAY, 4, 1.0, 100, 0, 0.0, 0.0),
            (3, "a", DAY, 5, 4.0, 10, 1, 1.0, 0.0), (4, "a", DAY, 6, None, 10, 1, 1.0, 1.0), (5, "b", DAY, 6, 1.0, 10, 1, 1.0, 1.0), (6, "b", DAY, 7, 2.0, 0, 0, 0.0, 0.0)]
    raw = spark.createDataFrame(rows, "trial_id long, task_id string, pt_d date, time_slice int, alpha double, req_cnt long, win_cnt long, cost double, value double")
    curves = spark.createDataFrame([("a", DAY, 0.04, 1.0, 0.0, 0.08, 0.0, 0.0)], "task_id string, pt_d date, cost_a double, cost_b double, cost_c double, value_a double, value_b double, value_c double")
    profile = spark.createDataFrame([("a", DAY, 0.5, 1.0)], "task_id string, pt_d date, explored_min double, explored_max double")
    checked = trials.check_trials(trials.trial_outcomes(raw), curves, profile)
    got = {(r.task_id, r.alpha): r for r in checked.collect()}
    assert set(got) == {("a", 1.0), ("a", 4.0), ("b", 1.0)}
    one = got["a", 1.0]
    assert (one.req_cnt, one.cost, one.value, one.explored) == (200, 4.0, 8.0, True)
    assert math.isclose(one.pred_cost, 4.0) and math.isclose(one.pred_value, 8.0)
    assert math.isclose(got["a", 4.0].pred_cost, 10 * 0.04 * 0.8) and not got["a", 4.0].explored
    assert got["b", 1.0].pred_cost is None and got["b", 1.0].explored is False

    report = {(r.alpha, r.explored): r for r in trials.calibration(checked).collect()}
    assert math.isclose(report[1.0, True].cost_ratio, 1) and report[4.0, False].value_ratio is None
    none = report[1.0, False]
    assert (none.task_day_cnt, none.fitted_cnt, none.req_cnt, none.cost, none.cost_ratio) == (1, 0, 0, 0.0, None)
