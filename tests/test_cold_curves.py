"""Curves for tasks without history: learned from others only, and right on bids drawn at random."""

import math
import os

import pytest
from pyspark.sql import functions as F

from slicecast.functions import curve_value
from slicecast.plans import cold_curves, trials
from slicecast.sources.tables import read_table

LOG = "task_id string, alpha double, req_cnt long, cost double, value double"
TASKS = "task_id string, budget double, target_cpa double"
ISSUES = "task_id string, pt_d string, forecast_req double, model_version string, issued_at string"


def made_up(spark, changed=None):
    """Forty invented tasks: cost per request is a fixed part of budget per request, value is cost by target."""
    log, tasks, issues = [], [], []
    for i in range(40):
        name, budget, cpa = f"t{i}", 5.0 + i * i % 37, 0.2 + i % 5 / 4
        tasks.append((name, None if i == 7 else budget, None if i == 9 else cpa))
        issues.append((name, "d", 1000.0, "m", "1"))
        for alpha in (0.5, 1.0, 2.0):
            cost = 3 * budget / (1 + math.exp(-1.5 * math.log(alpha)))
            log.append((name, alpha, 1000, cost * (50 if name == changed else 1), cost / cpa))
    return spark.createDataFrame(log, LOG), spark.createDataFrame(tasks, TASKS), spark.createDataFrame(issues, ISSUES)


def curves(log, tasks, issues):
    return {r.task_id: r for r in cold_curves.predict_curves(cold_curves.pooled_bids(log), cold_curves.task_features(tasks, issues)).collect()}


def test_heights_follow_from_budget_and_target(spark):
    log, tasks, issues = made_up(spark)
    got = curves(log, tasks, issues)
    assert len(got) == 40 and all(r.cost_a > 0 and r.value_a > 0 for r in got.values())
    for i in (3, 12, 30):
        budget, cpa = 5.0 + i * i % 37, 0.2 + i % 5 / 4
        for alpha in (0.5, 2.0):
            r, true = got[f"t{i}"], 3 * budget / 1000 / (1 + math.exp(-1.5 * math.log(alpha)))
            assert math.isclose(r.cost_a / (1 + math.exp(-(r.cost_b * math.log(alpha) + r.cost_c))), true, rel_tol=0.15)
            assert math.isclose(r.value_a / (1 + math.exp(-(r.value_b * math.log(alpha) + r.value_c))), true / cpa, rel_tol=0.15)


def test_own_log_has_no_part(spark):
    before, after = curves(*made_up(spark)), curves(*made_up(spark, changed="t3"))
    assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(before["t3"][1:], after["t3"][1:], strict=True))
    assert any(not math.isclose(before[t].cost_a, after[t].cost_a, rel_tol=1e-3) for t in before)


def test_nothing_to_learn_from(spark):
    _, tasks, issues = made_up(spark)
    got = curves(spark.createDataFrame([], LOG), tasks, issues)
    assert len(got) == 40 and all(x is None for r in got.values() for x in r[1:])


@pytest.mark.parametrize(("kind", "limit"), [("cost", 0.6), ("value", 0.85)])
def test_against_bids_drawn_at_random(spark, data_root, kind, limit):
    """The mean log error is well below what one common rate for all tasks would leave."""
    folder = os.path.join(data_root, "sf0.1")
    outcomes = trials.trial_outcomes(read_table(spark, folder, "bid_trials"))
    pred = F.col("req_cnt") * curve_value("alpha", f"{kind}_a", f"{kind}_b", f"{kind}_c")
    sums = (outcomes.join(cold_curves.cold_start_response_curves(spark, folder), "task_id").groupBy("task_id")
            .agg(F.sum(kind).alias("y"), F.sum("req_cnt").alias("req"), F.sum(pred).alias("pred")).where("y > 0").toPandas())
    assert len(sums) >= 50
    rates = [math.log(y / r) for y, r in zip(sums.y, sums.req, strict=True)]
    spread = sum(abs(r - sum(rates) / len(rates)) for r in rates) / len(rates)
    errors = [abs(math.log(p / y)) for p, y in zip(sums.pred, sums.y, strict=True)]
    assert sum(errors) / len(errors) <= limit * spread
