"""Held-out accuracy of the bid-outcome model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slicecast.operators import bidgrid
from slicecast.plans import models


def test_outcome_model_beats_the_mean_on_held_out_days(spark, sf001):
    df = models.outcome_response_model(spark, sf001, alphas=[0.5, 1.0, 2.0]).cache()
    assert df.select("task_id", "pt_d", "time_slice").distinct().count() * 3 == df.count()
    # Score each held-out origin at the candidate nearest its logged next bid.
    near = (df.where(F.col("logged_next_alpha") > 0)
            .withColumn("_d", F.abs(F.log("alpha") - F.log("logged_next_alpha"))))
    best = near.groupBy("task_id", "pt_d", "time_slice").agg(F.min("_d").alias("_d"))
    at_logged = near.join(best, ["task_id", "pt_d", "time_slice", "_d"])
    for h in ("next", "remain"):
        for o in ("win", "cost", "value"):
            actual = F.col(f"actual_{h}_{o}")
            mean = at_logged.agg(F.avg(actual)).first()[0]
            r = at_logged.agg(F.sum(F.abs(F.col(f"pred_{h}_{o}") - actual)).alias("own"), F.sum(F.abs(mean - actual)).alias("mean")).first()
            assert r.own < 0.9 * r["mean"], (h, o, r)
    assert df.where(F.least(*[F.col(f"pred_{h}_{o}") for h in ("next", "remain")
                              for o in ("win", "cost", "value")]) < 0).count() == 0


def test_zero_inflated_parts_of_one_group(spark):
    """Of targets that are 0 three times in four and else 8, the parts are 0.25 and 8, and the forecast is 2."""
    from slicecast.operators.models import fit_zero_inflated
    rows = spark.createDataFrame([(1.0, 8 if i % 4 == 0 else 0) for i in range(400)], "x double, y int")
    r = fit_zero_inflated(rows, ["x"], "y").transform(rows.limit(1)).first()
    assert (r.p_nonzero, r.magnitude, r.pred_win) == (pytest.approx(0.25, abs=1e-3), pytest.approx(8, abs=1e-3), pytest.approx(2, abs=1e-2))


def test_next_slice_model_computes_its_features_once(spark, sf001):
    """The forecast reads the rows that the fit has read, not the traffic behind them."""
    plan = models.next_slice_traffic_model(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_both_traffic_models_read_the_same_stored_origins(spark, sf001):
    """The forecasts of the rest of the day and of the next slice come from one scan, without a join."""
    plan = models.traffic_model_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Join" not in plan


def test_win_model_computes_its_features_once(spark, sf001):
    """The forecast reads the rows that the fit has read, not the bid log behind them."""
    plan = models.zero_inflated_win_model(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_outcome_features_are_not_shuffled_to_meet_the_forecasts(spark, sf001):
    """The bid features are made where the rows are written, behind every exchange of large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the tasks are smaller, as usual, and the other tables are not
    try:
        plan = models.outcome_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan.split(" Window [")[0] and "SortMergeJoin" in plan


def test_grid_takes_values_from_day_maps(spark):
    """Every slice gets its own value, and a slice or day without one gets NULL."""
    log = spark.createDataFrame([("a", "2026-06-01", 3, 5, 5, 1, 1.0, 0.5, 0.1), ("b", "2026-06-01", 0, 5, 5, 1, 1.0, 0.5, 0.1)],
                                "task_id string, pt_d string, time_slice int, req_cnt long, eligible_cnt long, win_cnt long, alpha double, cost double, value double")
    log = log.withColumn("pt_d", F.to_date("pt_d"))
    beside = log.where("task_id = 'a'").select("task_id", "pt_d", F.expr("map(3, 7.5D, 4, 8.5D)").alias("forecast"))
    got = {(r.task_id, r.time_slice): r.forecast for r in bidgrid.bid_grid(log, beside).collect()}
    assert len(got) == 96 and {k: v for k, v in got.items() if v is not None} == {("a", 3): 7.5, ("a", 4): 8.5}
