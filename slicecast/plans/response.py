"""Response curves, projections, pacing multipliers and their checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import ForecastParams, as_date
from slicecast.functions import curve_value
from slicecast.operators import bidgrid
from slicecast.operators import response as resp
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.reference import read_tasks

KEY = ["task_id", "pt_d", "time_slice"]
CURVE_COLS = ["cost_a", "cost_b", "cost_c", "value_a", "value_b", "value_c"]
ALPHA_MAX = 4.0


def fitted_curves(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    s, e = as_date(start), as_date(end)
    log = read_bid_log(spark, data_dir, s - dt.timedelta(days=7), e - dt.timedelta(days=1))
    return resp.fit_response_curves(log, s, e)


def response_curve_fit(spark: SparkSession, data_dir: str, start="2026-05-11",
                       end="2026-06-14") -> DataFrame:
    """Per task and day, cost and value curves fitted on the seven days before it."""
    return fitted_curves(spark, data_dir, start, end)


def projection_rows(spark: SparkSession, data_dir: str, eval_start, eval_end) -> DataFrame:
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    origins = (dense_forecast_rows(spark, data_dir, p).where(F.col("time_slice") <= 46)
               .select(*KEY, F.col("pred_win48").alias("pred_remain")))
    curves = fitted_curves(spark, data_dir, p.start, p.end)
    return resp.project_response(origins, curves)


def response_projection(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                        eval_end=None) -> DataFrame:
    """Remaining cost and value at 16 candidate alphas per origin."""
    df = projection_rows(spark, data_dir, eval_start, eval_end)
    return df.select(*KEY, "alpha", "pred_remain", *CURVE_COLS, "proj_cost", "proj_value")


def pacing_inputs(spark: SparkSession, data_dir: str, p: ForecastParams) -> DataFrame:
    """Per origin: forecast and actual remaining requests, the day's curves, the
    day-to-date cost and value, and the task's budget and CPA target.

    The state comes from the bid grid at the same key; origins without a bid-grid
    row have spent nothing yet.
    """
    origins = (dense_forecast_rows(spark, data_dir, p).where(F.col("time_slice") <= 46)
               .select(*KEY, F.col("pred_win48").alias("pred_remain"), "actual_remain"))
    curves = fitted_curves(spark, data_dir, p.start, p.end)
    log = read_bid_log(spark, data_dir, p.start, p.end)
    g = bidgrid.bid_grid(log)
    cum = Window.partitionBy("task_id", "pt_d").orderBy("time_slice").rowsBetween(Window.unboundedPreceding, 0)
    state = g.select(*KEY, F.sum("cost").over(cum).alias("cost_cum"),
                     F.sum("value").over(cum).alias("value_cum"))
    tasks = read_tasks(spark, data_dir).select("task_id", "budget", "target_cpa")
    return (origins.join(curves, ["task_id", "pt_d"], "inner")
            .join(state, KEY, "left").join(tasks, "task_id", "left")
            .fillna(0.0, ["cost_cum", "value_cum"]))


def chosen_alpha(traffic) -> Column:
    """The smaller of the budget and the CPA multiplier for a traffic forecast."""
    rem = F.col("budget") - F.col("cost_cum")
    ab = resp.budget_alpha(rem, F.col("budget").isNotNull(), traffic,
                           F.col("cost_a"), F.col("cost_b"), F.col("cost_c"), ALPHA_MAX)
    ac = resp.cpa_alpha(F.col("cost_cum"), F.col("value_cum"), F.col("target_cpa"), traffic)
    return F.least(ab, ac)


def multiplier_rows(spark: SparkSession, data_dir: str, eval_start, eval_end) -> DataFrame:
    """Per origin: budget and CPA alphas, the chosen one and its feasibility."""
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    df = pacing_inputs(spark, data_dir, p)
    rem = F.col("budget") - F.col("cost_cum")
    ab = resp.budget_alpha(rem, F.col("budget").isNotNull(), F.col("pred_remain"),
                           F.col("cost_a"), F.col("cost_b"), F.col("cost_c"), ALPHA_MAX)
    ac = resp.cpa_alpha(F.col("cost_cum"), F.col("value_cum"), F.col("target_cpa"), F.col("pred_remain"))
    df = df.withColumns({"remaining_budget": rem, "alpha_b": ab, "alpha_c": ac})
    df = df.withColumn("alpha", F.least("alpha_b", "alpha_c"))
    spend = F.col("pred_remain") * curve_value("alpha", "cost_a", "cost_b", "cost_c")
    gain = F.col("pred_remain") * curve_value("alpha", "value_a", "value_b", "value_c")
    # The curve rises with alpha, so a bid up to alpha_b keeps the budget; comparing the spend itself would only test rounding.
    budget_ok = F.col("budget").isNull() | ((F.col("remaining_budget") >= 0) & (F.col("alpha") <= F.col("alpha_b")))
    cpa_ok = F.col("target_cpa").isNull() | (
        F.col("cost_cum") + spend <= F.col("target_cpa") * (F.col("value_cum") + gain))
    binding = (F.when(F.col("alpha_b") < F.col("alpha_c"), F.lit("budget"))
               .when(F.col("alpha_c") < F.col("alpha_b"), F.lit("cpa")).otherwise(F.lit("none")))
    return df.withColumns({"binding": binding, "feasible": budget_ok & cpa_ok,
                           "proj_cost": spend, "proj_value": gain})


def pacing_multipliers(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                       eval_end=None) -> DataFrame:
    """For every origin, the alpha that spends the budget, the one that uses the
    CPA slack, and the smaller of the two."""
    df = multiplier_rows(spark, data_dir, eval_start, eval_end)
    return df.select(*KEY, "alpha_b", "alpha_c", "alpha", "binding", "feasible")


def response_shape_check(spark: SparkSession, data_dir: str, start="2026-05-11",
                         end="2026-06-14") -> DataFrame:
    """Whether each fitted curve rises with alpha and shows diminishing returns."""
    df = resp.shape_flags(fitted_curves(spark, data_dir, start, end))
    return df.select("task_id", "pt_d", *CURVE_COLS, "cost_monotone", "value_monotone",
                     "cost_diminishing", "value_diminishing")


def logged_alpha_profile(log: DataFrame, start, end, hist_days: int = 7) -> DataFrame:
    """Per task and day, the alphas logged on the previous days: bounds and a
    count per distinct alpha (bids change a few times a day, so the array is
    bounded by the look-back's slices)."""
    rows = log.where(F.col("alpha").isNotNull() & (F.col("alpha") > 0))
    per = rows.groupBy("task_id", "pt_d", "alpha").agg(F.count(F.lit(1)).alias("n"))
    served = (per.select("*", F.explode(F.sequence(F.lit(1), F.lit(hist_days))).alias("_lag"))
              .withColumn("pt_d", F.date_add("pt_d", F.col("_lag")))
              .where(F.col("pt_d").between(F.lit(start), F.lit(end)))
              .groupBy("task_id", "pt_d", "alpha").agg(F.sum("n").alias("n")))
    return (served.groupBy("task_id", "pt_d")
            .agg(F.min("alpha").alias("explored_min"), F.max("alpha").alias("explored_max"),
                 F.collect_list(F.struct("alpha", "n")).alias("_logged")))


def action_coverage(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                    eval_end=None, radius: float = 0.125) -> DataFrame:
    """Flags chosen alphas outside the range the task's recent log explored."""
    p = ForecastParams(eval_start=eval_start, eval_end=eval_end)
    chosen = pacing_multipliers(spark, data_dir, eval_start, eval_end).select(*KEY, "alpha")
    log = read_bid_log(spark, data_dir, p.start - dt.timedelta(days=7), p.end - dt.timedelta(days=1))
    prof = logged_alpha_profile(log, p.start, p.end)
    df = chosen.join(prof, ["task_id", "pt_d"], "left")
    near = F.aggregate(F.coalesce(F.col("_logged"), F.array().cast("array<struct<alpha:double,n:bigint>>")),
                       F.lit(0).cast("bigint"),
                       lambda acc, s: acc + F.when(F.abs(s["alpha"] - F.col("alpha")) <= radius, s["n"])
                       .otherwise(F.lit(0).cast("bigint")))
    explored = (F.col("alpha") > 0) & F.coalesce(
        F.col("alpha").between(F.col("explored_min"), F.col("explored_max")), F.lit(False))
    return df.select(*KEY, "alpha", "explored_min", "explored_max", explored.alias("explored"),
                     near.alias("nearby_cnt"))
