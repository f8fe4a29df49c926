"""Streaming jobs over the bid event stream, and audits of what it delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.operators import response as resp
from slicecast.plans.response import ALPHA_MAX
from slicecast.session import new_work_dir
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.reference import read_tasks
from slicecast.sources.tables import read_table, table_path
from slicecast.sources.traffic import read_slice_totals
from slicecast.streaming import refresh
from slicecast.streaming.batchlog import BatchLog
from slicecast.streaming.events import run_event_stream, slice_log, stream_slices, utc_day

KEY = ["task_id", "pt_d", "time_slice"]
FORECAST_SCHEMA = ("task_id string, pt_d date, time_slice int, obs_cum bigint, base_cum double, "
                   "base_remain double, pred_remain double")
BASELINE_SCHEMA = "task_id string, time_slice int, base_cum double, base_remain double, pt_d date"
PACING_SCHEMA = ("task_id string, pt_d date, time_slice int, req_cum bigint, win_cum bigint, "
                 "cost_cum double, value_cum double, remaining_budget double, cpa_slack double")


def _dirs(spark, job, out_dir):
    out = out_dir or new_work_dir(spark, job)
    return out, f"{out}/_checkpoint"


def event_slice_stream(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                       out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Stream bid events into slice totals, resumable from its checkpoint; return
    the stored stream slices once the available events are processed."""
    out, ckpt = _dirs(spark, "event_slice_stream", out_dir)
    run_event_stream(spark, source or table_path(data_dir, "bid_events"), out, ckpt, lateness_minutes)
    return stream_slices(spark, out)


def stream_history_compaction(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                              out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Stream bid events into slice totals and merge the batches of closed days.

    Returns a row per stored day, read back from what is stored: whether it is merged, its number
    of stream slices and their sums.
    """
    out, ckpt = _dirs(spark, "stream_history_compaction", out_dir)
    run_event_stream(spark, source or table_path(data_dir, "bid_events"), out, ckpt, lateness_minutes)
    log = slice_log(out)
    sums = [F.sum(c).alias(c) for c in ("event_cnt", "req_cnt", "win_cnt", "cost", "value")]
    return (log.current(spark).groupBy("pt_d").agg(F.count(F.lit(1)).alias("slice_cnt"), *sums)
            .select("pt_d", F.col("pt_d").isin(list(log.merged_days(spark))).alias("merged"), "slice_cnt", "event_cnt", "req_cnt", "win_cnt", "cost", "value"))


def stored_baseline(data_dir: str, out: str, hist_days: int = 7) -> refresh.DayTable:
    """The seven-day baseline of every task with traffic in the look-back, made once for each stream day."""

    def make(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
        totals = read_slice_totals(spark, data_dir, first - dt.timedelta(days=hist_days), last - dt.timedelta(days=1))
        served = F.explode(F.sequence(F.lit(1), F.lit(hist_days))).alias("_lag")
        task_days = (totals.select("task_id", "pt_d").distinct().select("task_id", "pt_d", served)
                     .select("task_id", F.date_add("pt_d", F.col("_lag")).alias("pt_d")).distinct()
                     .where(F.col("pt_d").between(F.lit(first), F.lit(last))))
        return refresh.baseline_for(task_days, totals, hist_days)

    return refresh.DayTable(f"{out}/baseline", BASELINE_SCHEMA, make)


def forecast_refresher(data_dir: str, out: str, log: BatchLog, hist_days: int = 7):
    """``on_batch`` hook: re-forecast every stream slice of the touched task-days."""
    baseline = stored_baseline(data_dir, out, hist_days)

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        base = baseline.rows(spark, refresh.days_of(touched))
        log.write(refresh.remaining_forecast(stream_slices(spark, out, touched), base), batch_id)

    return on_batch


def stream_remaining_forecast(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                              out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """As stream slices change, refresh each task's corrected forecast of the
    day's remaining requests; return the latest forecast per stream slice."""
    out, ckpt = _dirs(spark, "stream_remaining_forecast", out_dir)
    log = BatchLog(f"{out}/forecasts", FORECAST_SCHEMA)
    run_event_stream(spark, source or table_path(data_dir, "bid_events"), out, ckpt, lateness_minutes,
                     on_batch=forecast_refresher(data_dir, out, log), logs=[log])
    return log.current(spark)


def pacing_refresher(data_dir: str, out: str, log: BatchLog):
    """``on_batch`` hook: refresh the pacing state of the touched task-days."""

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        log.write(refresh.pacing(stream_slices(spark, out, touched), read_tasks(spark, data_dir)), batch_id)

    return on_batch


def stream_pacing_state(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                        out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Streaming pacing state per task and stream slice; returns the latest state."""
    out, ckpt = _dirs(spark, "stream_pacing_state", out_dir)
    log = BatchLog(f"{out}/pacing", PACING_SCHEMA)
    run_event_stream(spark, source or table_path(data_dir, "bid_events"), out, ckpt, lateness_minutes,
                     on_batch=pacing_refresher(data_dir, out, log), logs=[log])
    return log.current(spark)


def stream_delivery_audit(spark: SparkSession, data_dir: str, lateness_minutes: int = 120) -> DataFrame:
    """Per task and UTC day: rows, distinct events, re-deliveries and events
    beyond the lateness limit with the requests they carried."""
    ev = read_table(spark, data_dir, "bid_events")
    late_us = lateness_minutes * 60_000_000
    distinct = (ev.groupBy("event_id", "task_id", "ts", "req_cnt", "win_cnt", "cost", "value", "received_at")
                .agg(F.count(F.lit(1)).alias("_copies")))
    late = F.unix_micros("received_at") > F.unix_micros("ts") + late_us
    return (distinct.withColumn("pt_d", utc_day(F.unix_micros("ts")))
            .groupBy("task_id", "pt_d")
            .agg(F.sum("_copies").alias("event_rows"), F.count(F.lit(1)).alias("distinct_events"),
                 F.count(F.when(late, 1)).alias("late_events"),
                 F.coalesce(F.sum(F.when(late, F.col("req_cnt"))), F.lit(0).cast("bigint")).alias("late_req_cnt"))
            .select("task_id", "pt_d", "event_rows", "distinct_events",
                    (F.col("event_rows") - F.col("distinct_events")).alias("redeliveries"),
                    "late_events", "late_req_cnt"))


def stream_batch_reconciliation(spark: SparkSession, data_dir: str, lateness_minutes: int = 120) -> DataFrame:
    """Stream slices next to the batch bid log on the stream's days, full outer
    match on the key, to find slices lost, doubled or dropped as late."""
    stream = event_slice_stream(spark, data_dir, lateness_minutes)
    days = refresh.days_of(stream)
    log = read_bid_log(spark, data_dir, min(days, default=dt.date.max), max(days, default=dt.date.max)).where(F.col("pt_d").isin(days))
    s = stream.select(*KEY, F.col("req_cnt").alias("stream_req"), F.col("cost").alias("stream_cost"))
    g = log.select(*KEY, F.col("req_cnt").alias("log_req"), F.col("cost").alias("log_cost"))
    j = s.join(g, KEY, "full")
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    return j.select(*KEY, F.coalesce("stream_req", zero_l).alias("stream_req"),
                    F.coalesce("log_req", zero_l).alias("log_req"),
                    (F.coalesce("stream_req", zero_l) - F.coalesce("log_req", zero_l)).alias("req_diff"),
                    F.coalesce("stream_cost", zero_d).alias("stream_cost"),
                    F.coalesce("log_cost", zero_d).alias("log_cost"))


CURVE_SCHEMA = ("task_id string, cost_a double, cost_b double, cost_c double, "
                "value_a double, value_b double, value_c double, pt_d date")
REPLAN_SCHEMA = ("task_id string, pt_d date, time_slice int, pred_remain double, cost_cum double, "
                 "value_cum double, remaining_budget double, alpha_b double, alpha_c double, alpha double")


def stored_curves(data_dir: str, out: str, hist_days: int = 7) -> refresh.DayTable:
    """The cost and value curves of every task with enough bid history, fitted once for each stream day."""

    def make(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
        log = read_bid_log(spark, data_dir, first - dt.timedelta(days=hist_days), last - dt.timedelta(days=1))
        return resp.fit_response_curves(log, first, last, hist_days).select(*[c.split()[0] for c in CURVE_SCHEMA.split(", ")])

    return refresh.DayTable(f"{out}/curves", CURVE_SCHEMA, make)


def replan_refresher(data_dir: str, out: str, log: BatchLog, hist_days: int = 7):
    """``on_batch`` hook: for the touched task-days, refresh the remaining-traffic
    forecast and solve the day's cost and value curves for the multiplier that
    meets the budget and CPA limits at every stream slice."""
    baseline, fitted_curves = stored_baseline(data_dir, out, hist_days), stored_curves(data_dir, out, hist_days)

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        days = refresh.days_of(touched)
        slices = stream_slices(spark, out, touched).cache()
        fc = refresh.remaining_forecast(slices, baseline.rows(spark, days))
        tasks = read_tasks(spark, data_dir).select("task_id", "budget", "target_cpa")
        state = refresh.pacing(slices, tasks).select(*KEY, "cost_cum", "value_cum", "remaining_budget")
        curves = fitted_curves.rows(spark, days)
        df = (fc.select(*KEY, "pred_remain").join(state, KEY).join(curves, ["task_id", "pt_d"], "left")
              .join(tasks, "task_id", "left"))
        traffic = F.col("pred_remain")
        ab = resp.budget_alpha(F.col("remaining_budget"), F.col("budget").isNotNull(), traffic,
                               F.col("cost_a"), F.col("cost_b"), F.col("cost_c"), ALPHA_MAX)
        ac = resp.cpa_alpha(F.col("cost_cum"), F.col("value_cum"), F.col("target_cpa"), traffic)
        fitted = F.col("cost_a").isNotNull()  # without bid history the forecast stands, but no bid is advised
        rows = (df.withColumns({"alpha_b": F.when(fitted, ab), "alpha_c": F.when(fitted, ac)})
                .withColumn("alpha", F.least("alpha_b", "alpha_c")))
        log.write(rows, batch_id)
        slices.unpersist()

    return on_batch


def replan_stream(spark: SparkSession, data_dir: str, lateness_minutes: int = 120,
                  out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Stream bid events and, at every slice a micro-batch closes or changes,
    refresh remaining traffic, response curves and the bid multiplier; return
    the latest plan per task and stream slice."""
    out, ckpt = _dirs(spark, "replan_stream", out_dir)
    log = BatchLog(f"{out}/replans", REPLAN_SCHEMA)
    run_event_stream(spark, source or table_path(data_dir, "bid_events"), out, ckpt, lateness_minutes,
                     on_batch=replan_refresher(data_dir, out, log), logs=[log])
    return log.current(spark)
