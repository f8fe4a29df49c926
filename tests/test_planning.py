"""Invariants of the bid-planning reports on the test tables."""

from __future__ import annotations

import pytest

from slicecast.plans import planning, selection


def test_bid_from_actual_traffic_never_overruns_the_budget(spark, sf001):
    rows = planning.error_propagation(spark, sf001).collect()
    assert rows
    for r in rows:
        # Chosen from the actual traffic, the bid spends at most what is left,
        # unless the budget was already gone (then the bid is 0).
        if r.budget_overrun_actual is not None and r.alpha_actual > 0:
            assert r.budget_overrun_actual == pytest.approx(0.0, abs=1e-9)
        if r.pred_remain == float(r.actual_remain):
            assert r.alpha_gap == pytest.approx(0.0, abs=1e-12)
        assert r.alpha_gap == pytest.approx(r.alpha_forecast - r.alpha_actual)


def test_loss_report_score_is_the_weighted_sum(spark, sf001):
    weights = {"win_loss": 0.25}
    rows = selection.loss_report(spark, sf001, weights=weights).collect()
    assert sorted(r.model for r in rows) == sorted(selection.CANDIDATES)
    assert len({r.n for r in rows}) == 1
    wts = {**selection.DEFAULT_WEIGHTS, **weights}
    for r in rows:
        assert r.score == pytest.approx(sum(wts[t] * getattr(r, t) for t in selection.TERMS))
    assert [r.score for r in rows] == sorted(r.score for r in rows)
    assert len({r.win_loss for r in rows}) == 1
    assert len({r.curve_loss for r in rows}) > 1  # each candidate's own traffic forecast is projected


def test_origin_feature_table_has_one_row_per_origin(spark, sf001):
    df = planning.origin_feature_table(spark, sf001, "2026-06-01", "2026-06-03")
    assert df.count() == df.select("task_id", "pt_d", "time_slice").distinct().count() > 0


def test_forecast_bundle_uses_the_fitted_curves(spark, sf001):
    import math

    from slicecast.plans import response

    bundle = planning.forecast_bundle(spark, sf001, "2026-06-06")
    curves = {(r.task_id, r.pt_d): r for r in
              response.response_curve_fit(spark, sf001, "2026-06-06", "2026-06-06").collect()}
    rows = bundle.collect()
    assert rows
    per_origin = {}
    for r in rows:
        per_origin.setdefault((r.task_id, r.pt_d, r.time_slice), []).append(r.alpha)
        c = curves[(r.task_id, r.pt_d)]
        f = c.cost_a / (1 + math.exp(-(c.cost_b * math.log(r.alpha) + c.cost_c)))
        assert r.cost == pytest.approx(r.natural_remain * f, rel=1e-9, abs=1e-9)
        assert 0 <= r.achieved_remain
        if r.remain_lo is not None:
            assert r.remain_lo <= r.remain_hi
    assert all(sorted(a) == [i / 4 for i in range(1, 17)] for a in per_origin.values())
