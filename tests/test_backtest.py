"""Backtest jobs against their reference SQL and hand-built cases."""

from __future__ import annotations

import math

import pytest
from slicecast.plans import backtest
from slicecast.plans.sql import load


def test_backtest_has_samples(spark, sf001):
    row = backtest.backtest_report(spark, sf001).collect()[0]
    assert row.sample_cnt > 0


def test_normality_of_known_samples(spark):
    """Skewness, kurtosis, band rates and verdict of samples whose values are worked out by hand."""
    from statistics import NormalDist
    from slicecast.operators.diagnostics import SEG_KEYS, normality_stats
    normal = [NormalDist().inv_cdf((i - 0.5) / 1000) for i in range(1, 1001)]
    samples = {"four": [1.0, 2.0, 3.0, 10.0], "normal": normal, "skewed": [math.exp(x) for x in normal]}
    rows = [(name, "all", "all", x) for name, xs in samples.items() for x in xs]
    long = spark.createDataFrame(rows, [*SEG_KEYS, "metric_value"])
    got = {r[SEG_KEYS[0]]: r for r in normality_stats(long, min_sample_cnt=4).collect()}
    want = {"four": (0.661362, -1.7454, 0.75, 1, 1, "need_segment_or_non_normal"),
            "normal": (0, -0.033646, 0.682, 0.954, 0.998, "roughly_normal"),
            "skewed": (4.498418, 33.587778, 0.906, 0.961, 0.981, "need_segment_or_non_normal")}
    for name, (*numbers, hint) in want.items():
        r = got[name]
        assert [r.skewness, r.excess_kurtosis, r.within_1sd_rate, r.within_2sd_rate, r.within_3sd_rate] == pytest.approx(numbers, abs=2e-4)
        assert r.normality_hint == hint


def test_dense_grid_reads_the_traffic_once(spark, sf001):
    plan = backtest.dense_slice_grid(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_a_frame_as_long_as_the_day_keeps_no_rows(spark, sf001):
    plan = backtest.remaining_forecast_dense(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -11" in plan and "RowFrame, -47" not in plan
