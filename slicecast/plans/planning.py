"""Inputs and checks of bid planning: the per-origin feature table, training
weights for the learned forecasters, and how traffic error reaches the bid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import ForecastParams, as_date
from slicecast.functions import curve_value
from slicecast.operators import bidgrid
from slicecast.operators import response as resp
from slicecast.operators.response import ALPHA_GRID
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.plans.calendar import lifted_forecast, stored_lifts, with_cohort
from slicecast.plans.forecast import band_table, log_errors
from slicecast.plans.models import SPAN, origin_features
from slicecast.plans.response import chosen_alpha, pacing_inputs
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.reference import read_tasks
from slicecast.sources.traffic import day_span

KEY = ["task_id", "pt_d", "time_slice"]


def origin_feature_table(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One row per task, day and origin slice of the dense grid, by default of every day with a full look-back.

    Traffic features come from the dense forecast rows (calendar, slot, the
    seven-day history shape and the day so far); the bid and pacing state comes
    from the bid grid at the same key, so origins of task-days without a logged
    bid carry NULL bid and zero spend. Both sides are partitioned by
    ``(task_id, pt_d)``, so the key join does not reshuffle either of them more
    than once.
    """
    if start is None or end is None:
        first, last = day_span(spark, data_dir)
        start, end = start or (first + dt.timedelta(days=7) if first else SPAN[0]), end or last or start or SPAN[0]
    s, e = as_date(start), as_date(end)
    traffic = origin_features(spark, data_dir, s, e)
    tasks = read_tasks(spark, data_dir).select("task_id", "budget", "target_cpa")
    state = bidgrid.pacing_state(bidgrid.bid_grid(read_bid_log(spark, data_dir, s, e)),
                                 tasks)
    state = state.select(*KEY, "alpha", "alpha_mean12", "win_cum", "cost_cum", "value_cum", "cost_last12")
    df = traffic.join(state, KEY, "left").join(tasks.select("task_id", "target_cpa"), "task_id", "left").fillna(0.0, ["cost_cum", "value_cum", "cost_last12"])
    df = df.fillna(0, ["win_cum"])
    remaining = F.col("budget") - F.col("cost_cum")
    return df.select(
        *KEY,
        F.weekday("pt_d").alias("weekday"), F.col("is_weekend"), F.col("is_holiday"), F.col("is_promotion"),
        F.col("slot_frac"), F.col("hist_task_days"),
        F.col("base_cum"), F.col("base_remain"), F.col("base_next"), F.col("base_win12"),
        F.col("obs_cum"), F.col("obs_win12"), F.col("obs_ratio"), F.col("obs12_ratio"),
        F.col("pred_win48"),
        F.col("win_cum"), F.col("cost_cum"), F.col("value_cum"), F.col("cost_last12"),
        F.col("alpha"), F.col("alpha_mean12"),
        F.col("budget"), remaining.alias("remaining_budget"),
        F.try_divide(remaining, F.col("budget")).alias("budget_left_share"),
        (F.col("target_cpa") * F.col("value_cum") - F.col("cost_cum")).alias("cpa_slack"),
        F.col("actual_remain"), F.col("actual_next"))


def sample_weights(spark: SparkSession, data_dir: str, current_slice: int = 24,
                   slice_scale: float = 12.0, exhaustion_boost: float = 2.0) -> DataFrame:
    """Training weight of every bid-grid origin.

    ``weight = importance * proximity * urgency`` where

    * ``importance`` is ``log1p`` of the larger of the task's budget, the
      day's spend and the day's value, divided by its mean over the task-days
      of the same day, so large tasks count more and every day has mean 1;
    * ``proximity = exp(-|time_slice - current_slice| / slice_scale)`` favours
      origins near the slice the forecaster serves;
    * ``urgency = 1 + exhaustion_boost * share_spent ** 2`` with the day-to-date
      share of the budget spent, clipped to [0, 1] (0 for tasks without one),
      favours budgets close to running out.

    The per-day means are one row per day, so they are broadcast back.
    """
    grid = bidgrid.bid_grid(read_bid_log(spark, data_dir))
    st = bidgrid.pacing_state(grid, read_tasks(spark, data_dir))
    day = (st.groupBy("task_id", "pt_d")
           .agg(F.sum("cost").alias("day_cost"), F.sum("value").alias("day_value"),
                F.first("budget").alias("budget")))
    size = F.log1p(F.greatest(F.coalesce("budget", F.lit(0.0)), F.col("day_cost"), F.col("day_value"),
                              F.lit(0.0)))
    day = day.withColumn("_size", size)
    mean = day.groupBy("pt_d").agg(F.avg("_size").alias("_mean"))
    day = (day.join(F.broadcast(mean), "pt_d")
           .withColumn("importance", F.when(F.col("_mean") > 0, F.col("_size") / F.col("_mean"))
                       .otherwise(F.lit(1.0)))
           .select("task_id", "pt_d", "importance"))
    share = F.when(F.col("budget") > 0, F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), F.col("cost_cum") / F.col("budget")))).otherwise(F.lit(0.0))
    df = (st.join(day, ["task_id", "pt_d"])
          .withColumns({"budget_spent_share": share,
                        "proximity": F.exp(-F.abs(F.col("time_slice") - F.lit(current_slice)) / slice_scale)})
          .withColumn("urgency", 1.0 + exhaustion_boost * F.col("budget_spent_share") ** 2))
    return df.select(*KEY, "importance", "proximity", "budget_spent_share", "urgency",
                     (F.col("importance") * F.col("proximity") * F.col("urgency")).alias("weight"))


def error_propagation(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                      eval_end=None) -> DataFrame:
    """Per origin: the bid chosen from the forecast and from the actual remaining
    traffic, and what each bid does when the actual traffic arrives.

    Both bids use the same curves, day-to-date spend and limits, so every gap
    between them comes from the traffic error. Outcomes are projected with the
    actual remaining requests: the budget overrun is the spend past the budget
    as a share of it, and a CPA violation is total cost above the target times
    total value.
    """
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    df = pacing_inputs(spark, data_dir, p)
    actual = F.col("actual_remain").cast("double")
    df = df.withColumns({"alpha_forecast": chosen_alpha(F.col("pred_remain")),
                         "alpha_actual": chosen_alpha(actual)})
    out = {}
    for tag in ("forecast", "actual"):
        spend = actual * curve_value(f"alpha_{tag}", "cost_a", "cost_b", "cost_c")
        gain = actual * curve_value(f"alpha_{tag}", "value_a", "value_b", "value_c")
        out[f"spend_{tag}"] = spend
        out[f"budget_overrun_{tag}"] = F.when(
            F.col("budget") > 0, F.greatest(F.lit(0.0), F.col("cost_cum") + spend - F.col("budget"))
            / F.col("budget"))
        out[f"cpa_violation_{tag}"] = F.when(
            F.col("target_cpa").isNotNull(),
            F.col("cost_cum") + spend > F.col("target_cpa") * (F.col("value_cum") + gain))
    df = df.withColumns(out)
    return df.select(
        *KEY, "pred_remain", F.col("actual_remain"),
        (F.log1p(F.col("pred_remain")) - F.log1p(actual)).alias("traffic_log_error"),
        "alpha_forecast", "alpha_actual", (F.col("alpha_forecast") - F.col("alpha_actual")).alias("alpha_gap"),
        "spend_forecast", "spend_actual", "budget_overrun_forecast", "budget_overrun_actual",
        "cpa_violation_forecast", "cpa_violation_actual")


def forecast_bundle(spark: SparkSession, data_dir: str, eval_start="2026-06-06", eval_end=None,
                    alphas=ALPHA_GRID, hist_days: int = 7, min_resid: int = 20) -> DataFrame:
    """One answer per task, day, origin and candidate bid multiplier.

    * ``natural_remain``: the corrected forecast of the day's remaining
      requests, which do not depend on the bid. On holidays and promotions the
      baseline is lifted by what earlier ones did;
    * ``achieved_remain``: the requests won at that bid, natural remaining
      times the fitted win-rate curve;
    * ``next_req``: the next slice's requests, its baseline scaled by how the
      last 12 slices ran against theirs;
    * ``cost`` and ``value``: remaining requests times the cost and value curves;
    * ``remain_lo`` / ``remain_hi`` and ``cost_lo`` / ``cost_hi``: the 5-95%
      band from the previous days' log errors at the same slice (NULL with
      fewer than ``min_resid`` residuals), and the cost it implies;
    * ``within_budget``: whether the projected cost fits the budget left.

    Curves come from the seven days before each day; a task-day without enough
    bid history has no curves and keeps its rows with the bid's outcomes NULL. The candidate grid is a
    fixed list, so each origin becomes ``len(alphas)`` rows; the band table is
    one row per day and slice.
    """
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    start, end = p.start, p.end
    dense = dense_forecast_rows(spark, data_dir, ForecastParams(
        eval_start=start - dt.timedelta(days=hist_days), eval_end=end))
    bands = band_table(log_errors(dense), hist_days)
    tasks = read_tasks(spark, data_dir)
    origins = (lifted_forecast(with_cohort(dense.where(F.col("pt_d") >= F.lit(start)), tasks), stored_lifts(spark, data_dir, end)[1])
               .where("time_slice <= 46").select(*KEY, F.col("lifted_remain").alias("natural_remain"), F.col("lifted_next").alias("next_req")))
    log = read_bid_log(spark, data_dir, start - dt.timedelta(days=hist_days), end)
    curves = resp.fit_response_curves(log.where(F.col("pt_d") < F.lit(end)), start, end,
                                      hist_days, kinds=("win", "cost", "value"))
    cum = Window.partitionBy("task_id", "pt_d").orderBy("time_slice").rowsBetween(Window.unboundedPreceding, 0)
    spent = (bidgrid.bid_grid(log.where(F.col("pt_d") >= F.lit(start)))
             .select(*KEY, F.sum("cost").over(cum).alias("cost_cum")))
    n = F.coalesce(F.col("n_resid"), F.lit(0).cast("bigint"))
    ok = n >= min_resid
    p1 = F.col("natural_remain") + 1.0
    df = (origins.join(curves, ["task_id", "pt_d"], "left")
          .join(F.broadcast(bands), ["pt_d", "time_slice"], "left")
          .join(spent, KEY, "left").join(tasks.select("task_id", "budget"), "task_id", "left")
          .fillna(0.0, ["cost_cum"])
          .withColumns({"remain_lo": F.when(ok, F.greatest(F.lit(0.0), p1 * F.exp(F.col("_q")[0]) - 1.0)),
                        "remain_hi": F.when(ok, p1 * F.exp(F.col("_q")[1]) - 1.0)})
          .withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas]))))
    win = curve_value("alpha", "win_a", "win_b", "win_c")
    cost = curve_value("alpha", "cost_a", "cost_b", "cost_c")
    value = curve_value("alpha", "value_a", "value_b", "value_c")
    return df.select(
        *KEY, "alpha", "natural_remain", (F.col("natural_remain") * win).alias("achieved_remain"),
        "next_req", (F.col("natural_remain") * cost).alias("cost"),
        (F.col("natural_remain") * value).alias("value"),
        "remain_lo", "remain_hi", (F.col("remain_lo") * cost).alias("cost_lo"),
        (F.col("remain_hi") * cost).alias("cost_hi"),
        F.when(F.col("budget").isNotNull(),
               F.col("natural_remain") * cost <= F.col("budget") - F.col("cost_cum")).alias("within_budget"))
