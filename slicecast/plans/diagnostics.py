"""Normality diagnostics of the intraday correction, per metric and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecast.config import ForecastParams
from slicecast.operators.diagnostics import (
    dense_diagnostic_samples,
    normality_stats,
    observed_diagnostic_samples,
    segmented_samples,
)
from slicecast.plans.backtest import dense_forecast_rows, observed_forecast_rows


def normality_report(spark: SparkSession, data_dir: str, eval_start="2026-06-06", eval_end=None,
                     min_hist_day_cnt: int = 3, min_sample_cnt: int = 100) -> DataFrame:
    """Distribution statistics and a verdict per metric and segment, observed grid."""
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    df = observed_forecast_rows(spark, data_dir, p)
    samples = df.where(observed_diagnostic_samples(df, min_hist_day_cnt))
    return normality_stats(segmented_samples(samples), min_sample_cnt, p.quantiles)


def normality_report_dense(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                           eval_end=None, min_hist_day_cnt: int = 3,
                           min_sample_cnt: int = 100) -> DataFrame:
    """The same diagnostic on the dense grid, where samples never depend on
    which future slices exist."""
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    df = dense_forecast_rows(spark, data_dir, p)
    samples = df.where(dense_diagnostic_samples(df, min_hist_day_cnt))
    return normality_stats(segmented_samples(samples), min_sample_cnt, p.quantiles)
