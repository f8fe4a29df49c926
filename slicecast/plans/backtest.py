"""Backtests of the seven-day baseline and its intraday corrections.

Every job here reads the raw ``traffic`` table of a data folder, keeps only the
evaluation days and their look-back (pushed to the Parquet scan), rolls raw rows
up to slice totals and scores the forecasts of remaining requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.config import ForecastParams
from slicecast.operators.baseline import by_task, observed_baseline
from slicecast.operators.forecast import dense_forecasts, observed_forecasts, scorable
from slicecast.operators.grid import dense_grid
from slicecast.functions import corrected_forecast
from slicecast.operators.scoring import backtest_summary
from slicecast.sources.traffic import newest_day, read_slice_totals


def _params(eval_start, eval_end, **kw) -> ForecastParams:
    return ForecastParams(eval_start=eval_start, eval_end=eval_end, **kw)


def _totals(spark: SparkSession, data_dir: str, p: ForecastParams) -> DataFrame:
    return read_slice_totals(spark, data_dir, p.scan_start, p.end)


def observed_forecast_rows(spark: SparkSession, data_dir: str, p: ForecastParams) -> DataFrame:
    return observed_forecasts(_totals(spark, data_dir, p), p)


def dense_forecast_rows(spark: SparkSession, data_dir: str, p: ForecastParams) -> DataFrame:
    return dense_forecasts(_totals(spark, data_dir, p), p)


def slice_baseline(spark: SparkSession, data_dir: str, eval_start="2026-06-06", eval_end=None,
                   hist_days: int = 7) -> DataFrame:
    """Same-slice mean over the previous days that have the slice, per present slice."""
    p = _params(eval_start, eval_end, hist_days=hist_days)
    base = observed_baseline(by_task(_totals(spark, data_dir, p)), p.start, p.end, hist_days)
    return base.select("task_id", "pt_d", "time_slice", "req_cnt", "base_req_cnt",
                       "hist_day_cnt", "min_hist_day_cnt")


def history_coverage_report(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                            eval_end=None, min_hist_day_cnt: int = 3) -> DataFrame:
    """Per task and evaluation day: slices present, thinnest history, history gate."""
    base = slice_baseline(spark, data_dir, eval_start, eval_end)
    return (base.groupBy("task_id", "pt_d")
            .agg(F.count(F.lit(1)).cast("int").alias("present_slice_cnt"),
                 F.min("hist_day_cnt").alias("min_hist_day_cnt"),
                 F.sum("req_cnt").alias("day_req_cnt"))
            .select("task_id", "pt_d", "present_slice_cnt", "min_hist_day_cnt",
                    (F.col("min_hist_day_cnt") >= min_hist_day_cnt).alias("passes_history_gate"),
                    "day_req_cnt"))


def remaining_forecast_observed(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                                eval_end=None) -> DataFrame:
    """Per origin on the observed grid: baseline, window sums and corrected forecasts."""
    p = _params(eval_start, eval_end)
    df = observed_forecast_rows(spark, data_dir, p)
    return df.select("task_id", "pt_d", "time_slice", "req_cnt", "base_req_cnt",
                     *[f"obs_win{w}" for w in p.windows], *[f"base_win{w}" for w in p.windows],
                     "actual_remain", "base_remain", *[f"pred_win{w}" for w in p.windows],
                     scorable(df).alias("is_sample"))


def backtest_report(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                    eval_end=None) -> DataFrame:
    """One pooled row: samples, sums, WAPE and error reduction per window."""
    p = _params(eval_start, eval_end)
    df = observed_forecast_rows(spark, data_dir, p)
    return backtest_summary(df.where(scorable(df)), p.windows)


def backtest_by_task(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                     eval_end=None) -> DataFrame:
    """The backtest per task: which tasks gain or lose from the correction."""
    p = _params(eval_start, eval_end)
    df = observed_forecast_rows(spark, data_dir, p)
    return backtest_summary(df.where(scorable(df)), p.windows, by=["task_id"], with_sums=False)


def backtest_by_day(spark: SparkSession, data_dir: str, eval_start="2026-05-11",
                    eval_end=None) -> DataFrame:
    """The backtest per evaluation day up to the newest one, each day with its own look-back."""
    p = _params(eval_start, eval_end or newest_day(spark, data_dir))
    df = observed_forecast_rows(spark, data_dir, p)
    return backtest_summary(df.where(scorable(df)), p.windows, by=["pt_d"], with_sums=False)


PRIOR_STRENGTHS = (100.0, 300.0, 1000.0, 3000.0, 10000.0)


def correction_parameter_sweep(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                               eval_end=None, prior_strengths=PRIOR_STRENGTHS,
                               windows=(12, 24, 48)) -> DataFrame:
    """WAPE of the correction for each prior strength and window.

    The samples do not depend on the parameters, so all pairs are scored in one
    aggregation over one pass of the samples; the result has one row per pair,
    also when there are no samples.
    """
    p = _params(eval_start, eval_end, windows=tuple(windows))
    df = observed_forecast_rows(spark, data_dir, p)
    return sweep_scores(df.where(scorable(df)), prior_strengths, windows, p.smoothing)


def sweep_scores(samples: DataFrame, prior_strengths, windows, smoothing: float = 1.0) -> DataFrame:
    """Score every (prior strength, window) pair of corrections in one aggregation."""
    pairs = [(float(ps), int(w)) for ps in prior_strengths for w in windows]
    aggs = [F.count(F.lit(1)).alias("sample_cnt"),
            F.sum(F.col("actual_remain").cast("double")).alias("_a"),
            F.sum(F.abs(F.col("base_remain") - F.col("actual_remain"))).alias("_eb")]
    for i, (ps, w) in enumerate(pairs):
        pred = corrected_forecast("base_remain", f"obs_win{w}", f"base_win{w}", smoothing, ps)
        aggs.append(F.sum(F.abs(pred - F.col("actual_remain"))).alias(f"_e{i}"))
    agg = samples.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(ps).alias("prior_strength"), F.lit(w).alias("window"),
                              F.col(f"_e{i}").alias("e"))
                     for i, (ps, w) in enumerate(pairs)])
    return (agg.select("sample_cnt", "_a", "_eb", F.inline(rows))
            .select("prior_strength", "window", "sample_cnt",
                    F.try_divide(F.col("e"), F.col("_a")).alias("wape"),
                    F.try_divide(F.col("_eb"), F.col("_a")).alias("base_wape"),
                    F.try_divide(F.col("_eb") - F.col("e"), F.col("_eb")).alias("error_reduction")))


def window_choice_by_task(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                          eval_end=None) -> DataFrame:
    """Per task, the correction window with the lowest backtest WAPE (ties: smaller)."""
    bt = backtest_by_task(spark, data_dir, eval_start, eval_end)
    cands = F.array(*[F.struct(F.col(f"win{w}_wape").alias("wape"), F.lit(w).alias("window"))
                      for w in (12, 24, 48)])
    best = F.array_min(F.filter(cands, lambda s: s["wape"].isNotNull()))
    return (bt.withColumn("_best", best).where(F.col("_best").isNotNull())
            .select("task_id", F.col("_best.window").alias("best_window"),
                    F.col("_best.wape").alias("best_wape"), "base_wape", "sample_cnt"))


def dense_slice_grid(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                     eval_end=None) -> DataFrame:
    """All 48 slots per task and evaluation day, zero-filled, with presence flags."""
    p = _params(eval_start, eval_end)
    grid = dense_grid(_totals(spark, data_dir, p), p.start, p.end, p.hist_days)
    return grid.where("in_grid").select("task_id", "pt_d", "time_slice", "req_cnt", "is_present")


def remaining_forecast_dense(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                             eval_end=None) -> DataFrame:
    """Leak-free per-origin forecasts on the dense grid."""
    p = _params(eval_start, eval_end)
    df = dense_forecast_rows(spark, data_dir, p)
    return df.select("task_id", "pt_d", "time_slice", "req_cnt", "base_req_cnt",
                     "hist_task_days", "obs_cum", "base_cum", "actual_remain", "base_remain",
                     *[f"pred_win{w}" for w in p.windows])


def backtest_report_dense(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                          eval_end=None) -> DataFrame:
    """The pooled backtest scored on the dense grid."""
    p = _params(eval_start, eval_end)
    df = dense_forecast_rows(spark, data_dir, p)
    return backtest_summary(df.where(scorable(df)), p.windows)


def remaining_wape_by_slot(spark: SparkSession, data_dir: str, eval_start="2026-05-11",
                           eval_end=None) -> DataFrame:
    """Remaining-traffic WAPE by origin slice on the dense grid, up to the newest day by default."""
    p = _params(eval_start, eval_end or newest_day(spark, data_dir))
    df = dense_forecast_rows(spark, data_dir, p)
    return backtest_summary(df.where(scorable(df)), p.windows, by=["time_slice"], with_sums=False)
