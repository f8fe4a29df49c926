"""Jobs on the dense 48-slice grid: day totals, profiles, cold start, accuracy
reports and uncertainty bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import QUANTILES, ForecastParams, as_date
from slicecast.functions import corrected_forecast, volume_bucket
from slicecast.operators.forecast import scorable
from slicecast.operators.scoring import long_predictions, point_metric_aggs
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.session import new_work_dir
from slicecast.sources.reference import current_issues, industry_cohort, read_issues, read_tasks
from slicecast.sources.traffic import newest_day, read_slice_totals

KEY = ["task_id", "pt_d", "time_slice"]
FULL_SPAN = ("2026-05-11", "2026-06-14")
SKETCH_K = 1000  # of a quantile sketch: ranks are off by less than 0.3% in 99 of 100 cases
MOST_COHORTS = 10_000  # whose means are broadcast


def _dense(spark, data_dir, eval_start, eval_end) -> DataFrame:
    return dense_forecast_rows(spark, data_dir, ForecastParams(eval_start=eval_start,
                                                               eval_end=eval_end))


def _task_day():
    return Window.partitionBy("task_id", "pt_d")


def intraday_profile(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                     eval_end=None) -> DataFrame:
    """Historical daily total and each slot's share of it."""
    df = _dense(spark, data_dir, eval_start, eval_end)
    total = F.sum("base_req_cnt").over(_task_day())
    return (df.withColumn("hist_daily_total", total)
            .select(*KEY, "hist_daily_total",
                    F.try_divide(F.col("base_req_cnt"), F.col("hist_daily_total")).alias("slot_share")))


def issued_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task-day, the latest non-shadow issue of the full-day forecast."""
    return current_issues(read_issues(spark, data_dir))


def day_total_rows(spark: SparkSession, data_dir: str, eval_start, eval_end) -> DataFrame:
    """Dense rows with the three day-total forecasts and the actual (``_actual``)."""
    df = _dense(spark, data_dir, eval_start, eval_end)
    issued = issued_in_force(spark, data_dir).select(
        "task_id", "pt_d", F.col("forecast_req").alias("issued_day_total"))
    return (df.withColumn("base_day_total", F.sum("base_req_cnt").over(_task_day()))
            .join(issued, ["task_id", "pt_d"], "left")
            .select(*KEY, "base_day_total", "issued_day_total",
                    (F.col("obs_cum") + F.col("pred_win48")).alias("day_total_forecast"),
                    (F.col("obs_cum") + F.col("actual_remain")).alias("_actual")))


def daily_total_forecast(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                         eval_end=None) -> DataFrame:
    """Stage V0 full-day forecast at every slice: seen so far plus the corrected rest,
    next to the baseline's day total and the issued forecast in force."""
    return day_total_rows(spark, data_dir, eval_start, eval_end).drop("_actual")


def day_total_accuracy_by_slot(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                               eval_end=None) -> DataFrame:
    """WAPE of the corrected day total by origin slice, next to the pre-day totals."""
    df = day_total_rows(spark, data_dir, eval_start, eval_end)
    a = F.col("_actual").cast("double")
    has_issue = F.col("issued_day_total").isNotNull()
    return (df.groupBy("time_slice")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.sum(F.abs(F.col("day_total_forecast") - a)), F.sum(a)).alias("corrected_wape"),
                 F.try_divide(F.sum(F.abs(F.col("base_day_total") - a)), F.sum(a)).alias("base_wape"),
                 F.count(F.when(has_issue, 1)).alias("n_issued"),
                 F.try_divide(F.sum(F.when(has_issue, F.abs(F.col("issued_day_total") - a))),
                              F.sum(F.when(has_issue, a))).alias("issued_wape")))


def intraday_forecast_for(totals: DataFrame, day: dt.date, origin_slice: int,
                          hist_days: int = 7, smoothing: float = 1.0,
                          prior_strength: float = 1000.0) -> DataFrame:
    """Forecast every task's rest of ``day`` at the close of ``origin_slice``.

    Only totals of ``day`` up to the origin and of the look-back are read; the
    baseline is summed per task in two aggregations (no windows, no grid), so
    the cost is one pass over eight days of slice totals.
    """
    start = day - dt.timedelta(days=hist_days)
    seen = totals.where((F.col("pt_d") == F.lit(day)) & (F.col("time_slice") <= origin_slice))
    hist = totals.where(F.col("pt_d").between(F.lit(start), F.lit(day - dt.timedelta(days=1))))
    h = (hist.groupBy("task_id")
         .agg(F.sum(F.when(F.col("time_slice") <= origin_slice, F.col("req_cnt"))).alias("_hc"),
              F.sum(F.when(F.col("time_slice") > origin_slice, F.col("req_cnt"))).alias("_hr"),
              F.countDistinct("pt_d").alias("_days")))
    o = seen.groupBy("task_id").agg(F.sum("req_cnt").alias("obs_cum"))
    df = h.join(o, "task_id", "full")
    days = F.coalesce(F.col("_days"), F.lit(0))

    def per_day(c):
        return F.when(days > 0, F.coalesce(F.col(c), F.lit(0)) / days).otherwise(F.lit(0.0))

    df = df.select("task_id", F.coalesce("obs_cum", F.lit(0).cast("bigint")).alias("obs_cum"),
                   per_day("_hc").alias("base_cum"), per_day("_hr").alias("base_remain"))
    pred = corrected_forecast("base_remain", "obs_cum", "base_cum", smoothing, prior_strength)
    return df.withColumn("pred_remain", pred).withColumn(
        "day_total_forecast", F.col("obs_cum") + F.col("pred_remain"))


def intraday_forecast_at_origin(spark: SparkSession, data_dir: str, day="2026-06-06",
                                origin_slice: int = 23, output_dir: str | None = None) -> DataFrame:
    """Scheduled forecast at the close of slice ``origin_slice`` of ``day``.

    The rows are written to ``pt_d=<day>/origin_slice=<k>`` of ``output_dir``, by
    default a new work folder. They replace an earlier run for the same day and
    origin, also if there is nothing to forecast any more, and no other run.
    """
    d = as_date(day)
    totals = read_slice_totals(spark, data_dir, d - dt.timedelta(days=7), d)
    df = intraday_forecast_for(totals, d, origin_slice)
    part = f"{output_dir or new_work_dir(spark, 'intraday_forecast')}/pt_d={d}/origin_slice={origin_slice}"
    df.write.mode("overwrite").parquet(part)
    return spark.read.schema(df.schema).parquet(part)


def _with_cohort(spark, data_dir, df: DataFrame) -> DataFrame:
    tasks = read_tasks(spark, data_dir).select("task_id", industry_cohort(F.col("industry")).alias("_c"))
    return df.join(tasks, "task_id", "left").withColumn(
        "cohort", F.coalesce(F.col("_c"), F.lit("unknown"))).drop("_c")


def cold_start_rows(spark: SparkSession, data_dir: str, eval_start, eval_end) -> DataFrame:
    """Dense rows with the cold-start baseline ``cs_base`` and its ``base_source``.

    Tasks with history keep their own baseline. Others take the mean over their
    cohort's tasks with history at the same day and slice, else the mean over
    all tasks with history, else 0. One aggregation gives the means of every
    cohort and of all tasks. They are broadcast where the task table has few
    cohorts, so the rows themselves stay as they are partitioned.
    """
    df = _with_cohort(spark, data_dir, _dense(spark, data_dir, eval_start, eval_end))
    has_own = F.col("hist_task_days") > 0
    means = (df.where(has_own).groupingSets([["pt_d", "time_slice", "cohort"], ["pt_d", "time_slice"]], "pt_d", "time_slice", "cohort")
             .agg(F.avg("base_req_cnt").alias("mean")))
    by_slice = means.groupBy("pt_d", "time_slice").agg(
        F.max(F.when(F.col("cohort").isNull(), F.col("mean"))).alias("_gb"),
        F.map_from_entries(F.collect_list(F.when(F.col("cohort").isNotNull(), F.struct("cohort", "mean")))).alias("_cohorts"))
    few = read_tasks(spark, data_dir).select(industry_cohort(F.col("industry"))).distinct().count() <= MOST_COHORTS
    out = (df.join(F.broadcast(by_slice) if few else by_slice, ["pt_d", "time_slice"], "left")
           .withColumn("_cb", F.element_at("_cohorts", F.col("cohort"))).drop("_cohorts"))
    src = (F.when(has_own, F.lit("own")).when(F.col("_cb").isNotNull(), F.lit("cohort"))
           .when(F.col("_gb").isNotNull(), F.lit("global")).otherwise(F.lit("none")))
    val = (F.when(has_own, F.col("base_req_cnt")).when(F.col("_cb").isNotNull(), F.col("_cb"))
           .when(F.col("_gb").isNotNull(), F.col("_gb")).otherwise(F.lit(0.0)))
    return out.withColumns({"cs_base": val, "base_source": src}).drop("_cb", "_gb")


def cold_start_baseline(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                        eval_end=None) -> DataFrame:
    """Baseline for every task, from peer groups where a task has no history."""
    df = cold_start_rows(spark, data_dir, eval_start, eval_end)
    return df.select(*KEY, "cohort", F.col("cs_base").alias("base_req_cnt"), "base_source")


def cold_start_backtest(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                        eval_end=None) -> DataFrame:
    """Backtest of the cold-start baseline and its correction, per baseline source."""
    from slicecast.operators.windows import cumulative_sums, remaining_sums
    df = cold_start_rows(spark, data_dir, eval_start, eval_end).drop("base_cum", "base_remain", "actual_remain", "obs_cum")
    df = remaining_sums(cumulative_sums(df, base="cs_base"), base="cs_base")
    pred = corrected_forecast("base_remain", "obs_cum", "base_cum")
    samples = df.where(scorable(df)).withColumn("_pred", pred)
    a = F.col("actual_remain")
    return (samples.groupBy("base_source")
            .agg(F.count(F.lit(1)).alias("sample_cnt"), F.sum(a).alias("actual_remain_sum"),
                 F.sum(F.abs(F.col("base_remain") - a)).alias("_eb"),
                 F.sum(F.abs(F.col("_pred") - a)).alias("_ep"))
            .select("base_source", "sample_cnt", "actual_remain_sum",
                    F.try_divide(F.col("_eb"), F.col("actual_remain_sum").cast("double")).alias("base_wape"),
                    F.try_divide(F.col("_ep"), F.col("actual_remain_sum").cast("double")).alias("win48_wape")))


PREDICTORS = {"base": "base_remain", "win12": "pred_win12", "win24": "pred_win24",
              "win48": "pred_win48"}


def point_metrics(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                  eval_end=None) -> DataFrame:
    """MAE, RMSE, WAPE and SMAPE of the baseline and the three corrections.

    Always four rows: the predictors are a fixed list, outer-joined so an empty
    sample still reports n 0.
    """
    df = _dense(spark, data_dir, eval_start, eval_end)
    long = long_predictions(df.where(scorable(df)), PREDICTORS)
    agg = long.groupBy("predictor").agg(*point_metric_aggs("p", "y"))
    names = df.sparkSession.createDataFrame([(k,) for k in PREDICTORS], "predictor string")
    return (names.join(agg, "predictor", "left")
            .select("predictor", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    "mae", "rmse", "wape", "smape"))


def budget_size(budget, has_task) -> F.Column:
    return (F.when(~has_task, F.lit("unknown")).when(budget.isNull(), F.lit("uncapped"))
            .when(budget < 100, F.lit("[0,100)")).when(budget < 1000, F.lit("[100,1000)"))
            .otherwise(F.lit("[1000,+)")))


def segmented_metrics(spark: SparkSession, data_dir: str, eval_start="2026-06-06",
                      eval_end=None) -> DataFrame:
    """Accuracy by traffic size, budget size, slot and industry."""
    df = _dense(spark, data_dir, eval_start, eval_end)
    tasks = read_tasks(spark, data_dir).select(
        "task_id", "budget", F.lit(True).alias("_has"), industry_cohort(F.col("industry")).alias("_ind"))
    s = df.where(scorable(df)).join(tasks, "task_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    segs = F.array(
        F.struct(F.lit("traffic_size").alias("segment_type"), volume_bucket("base_remain").alias("segment_value")),
        F.struct(F.lit("budget_size").alias("segment_type"), budget_size(F.col("budget"), has).alias("segment_value")),
        F.struct(F.lit("time_slice").alias("segment_type"), F.col("time_slice").cast("string").alias("segment_value")),
        F.struct(F.lit("industry").alias("segment_type"),
                 F.coalesce(F.col("_ind"), F.lit("unknown")).alias("segment_value")))
    long = long_predictions(s.withColumn("_segs", segs), PREDICTORS, keep=["_segs"])
    long = long.select("predictor", "p", "y", F.inline("_segs"))
    return (long.groupBy("predictor", "segment_type", "segment_value")
            .agg(*point_metric_aggs("p", "y"))
            .select("predictor", "segment_type", "segment_value", "n", "mae", "wape", "smape"))


def log_errors(df: DataFrame) -> DataFrame:
    """Origins with traffic still to come and their corrected forecast's log error."""
    e = F.log((F.col("actual_remain").cast("double") + 1.0) / (F.col("pred_win48") + 1.0))
    return (df.where((F.col("time_slice") <= 46) & (F.col("actual_remain") > 0))
            .withColumn("log_err", e))


def log_error_quantiles(spark: SparkSession, data_dir: str, eval_start=FULL_SPAN[0],
                        eval_end=None) -> DataFrame:
    """Per origin slice, the sample count and seven quantiles of the log error."""
    df = log_errors(_dense(spark, data_dir, eval_start, eval_end or newest_day(spark, data_dir)))
    q = F.percentile_approx("log_err", list(QUANTILES), 10000)
    out = df.groupBy("time_slice").agg(F.count(F.lit(1)).alias("sample_cnt"), q.alias("_q"))
    return out.select("time_slice", "sample_cnt",
                      *[F.col("_q")[i].alias(f"q{round(x * 100):02d}") for i, x in enumerate(QUANTILES)])


def band_table(errors: DataFrame, hist_days: int = 7, lo_q: float = 0.05, hi_q: float = 0.95) -> DataFrame:
    """Per (day, slice): the 5% and 95% quantiles of the previous days' log errors.

    Each error is read once, into the quantile sketch of its own day and slice.
    A band merges the sketches of the days before it. There are as many as the
    calendar has days and slices, whatever the number of errors.
    """
    sketches = (errors.groupBy("pt_d", "time_slice")
                .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("log_err", F.lit(SKETCH_K)).alias("sketch")))
    served = (sketches.select("time_slice", "n", "sketch", "pt_d", F.explode(F.sequence(F.lit(1), F.lit(hist_days))).alias("_lag"))
              .withColumn("pt_d", F.date_add("pt_d", F.col("_lag"))))
    merged = served.groupBy("pt_d", "time_slice").agg(F.sum("n").alias("n_resid"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))
    return merged.select("pt_d", "time_slice", "n_resid",
                         F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (lo_q, hi_q)]).alias("_q"))


def interval_rows(spark: SparkSession, data_dir: str, eval_start, eval_end,
                  min_resid: int = 20) -> DataFrame:
    """Origins of ``eval_start..eval_end`` with their band and actual remainder.

    The band table is broadcast: it has a row per calendar day and slice, so the
    origins are not shuffled again.
    """
    start = as_date(eval_start)
    df = _dense(spark, data_dir, start - dt.timedelta(days=7), eval_end)
    bands = band_table(log_errors(df))
    origins = df.where((F.col("time_slice") <= 46) & (F.col("pt_d") >= F.lit(start)))
    out = origins.join(F.broadcast(bands), ["pt_d", "time_slice"], "left")
    n = F.coalesce(F.col("n_resid"), F.lit(0).cast("bigint"))
    ok = n >= min_resid
    p1 = F.col("pred_win48") + 1.0
    return out.select(*KEY, F.col("pred_win48").alias("pred_remain"), n.alias("n_resid"),
                      F.when(ok, F.greatest(F.lit(0.0), p1 * F.exp(F.col("_q")[0]) - 1.0)).alias("lo"),
                      F.when(ok, p1 * F.exp(F.col("_q")[1]) - 1.0).alias("hi"),
                      "actual_remain")


def forecast_intervals(spark: SparkSession, data_dir: str, eval_start="2026-05-18",
                       eval_end=None, min_resid: int = 20) -> DataFrame:
    """Band around each origin's corrected forecast from earlier days' log errors."""
    return interval_rows(spark, data_dir, eval_start, eval_end or newest_day(spark, data_dir), min_resid).drop("actual_remain")


def interval_coverage(spark: SparkSession, data_dir: str, eval_start="2026-05-18",
                      eval_end=None) -> DataFrame:
    """Share of actual remainders inside the band, per origin slice and overall
    (the row with ``time_slice`` NULL), with the mean band width."""
    df = interval_rows(spark, data_dir, eval_start, eval_end or newest_day(spark, data_dir)).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("actual_remain") > 0))
    inside = F.when((F.col("lo") <= F.col("actual_remain")) & (F.col("actual_remain") <= F.col("hi")),
                    1.0).otherwise(0.0)
    return (df.rollup("time_slice")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
                 F.avg(F.col("hi") - F.col("lo")).alias("mean_width")))
