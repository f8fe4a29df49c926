"""What the stream refreshes as slices change: remaining-traffic forecasts and
pacing state of the touched task-days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import SLICES_PER_DAY
from slicecast.functions import corrected_forecast
from slicecast.sources.tables import read_stored
from slicecast.streaming.events import stream_day_cumulative

KEY = ["task_id", "pt_d", "time_slice"]


class DayTable:
    """Rows that depend only on the days before a stream day, made once a day and kept at ``root``.

    ``make(spark, first_day, last_day)`` gives the rows of a range of days for all tasks. Every later
    batch of the day reads what is stored; a restarted stream makes its first batch's days anew.
    """

    def __init__(self, root: str, schema: str, make: Callable[[SparkSession, dt.date, dt.date], DataFrame]):
        self.root, self.schema, self.make = root, schema, make
        self.made: set[dt.date] = set()

    def rows(self, spark: SparkSession, days: Collection[dt.date]) -> DataFrame:
        new = set(days) - self.made
        if new:
            rows = self.make(spark, min(new), max(new)).where(F.col("pt_d").isin(new))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pt_d").parquet(self.root))
            self.made |= new
        return read_stored(spark, self.root, self.schema).where(F.col("pt_d").isin(set(days)))


def days_of(task_days: DataFrame) -> list[dt.date]:
    """The distinct days of a set of task-days, as many as the calendar has."""
    return [r.pt_d for r in task_days.select("pt_d").distinct().collect()]


def baseline_for(task_days: DataFrame, totals: DataFrame, hist_days: int = 7) -> DataFrame:
    """Per task-day and slot: ``base_cum`` and ``base_remain`` of the seven-day
    same-slice baseline (history days are those with any total; a missing
    slice counts 0; no history gives 0).

    Each task-day meets at most ``hist_days`` days of its own task's totals,
    so the band join fans out by a bounded factor.
    """
    t = totals.select("task_id", F.col("pt_d").alias("h_day"), "time_slice", "req_cnt")
    hist = (task_days.join(t, "task_id")
            .where((F.col("h_day") >= F.date_sub("pt_d", hist_days)) & (F.col("h_day") < F.col("pt_d"))))
    days = hist.groupBy("task_id", "pt_d").agg(F.countDistinct("h_day").alias("_days"))
    sums = hist.groupBy("task_id", "pt_d", "time_slice").agg(F.sum("req_cnt").alias("_sum"))
    slots = task_days.select("task_id", "pt_d", F.explode(
        F.sequence(F.lit(0), F.lit(SLICES_PER_DAY - 1))).alias("time_slice"))
    g = (slots.join(sums, KEY, "left").join(days, ["task_id", "pt_d"], "left")
         .withColumn("base", F.when(F.col("_days") > 0, F.coalesce("_sum", F.lit(0)) / F.col("_days"))
                     .otherwise(F.lit(0.0))))
    w = Window.partitionBy("task_id", "pt_d").orderBy("time_slice")
    return g.select(*KEY,
                    F.sum("base").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("base_cum"),
                    F.coalesce(F.sum("base").over(w.rowsBetween(1, Window.unboundedFollowing)),
                               F.lit(0.0)).alias("base_remain"))


def remaining_forecast(slices: DataFrame, baseline: DataFrame, smoothing: float = 1.0,
                       prior_strength: float = 1000.0) -> DataFrame:
    """Corrected forecast of the rest of the day at every stream slice."""
    s = stream_day_cumulative(slices).select(*KEY, F.col("req_cum").alias("obs_cum"))
    df = s.join(baseline, KEY, "left").fillna(0.0, ["base_cum", "base_remain"])
    return df.withColumn("pred_remain", corrected_forecast("base_remain", "obs_cum", "base_cum",
                                                           smoothing, prior_strength))


def pacing(slices: DataFrame, tasks: DataFrame) -> DataFrame:
    """Day-to-date outcomes, budget left and CPA slack at every stream slice."""
    s = stream_day_cumulative(slices)
    t = tasks.select("task_id", "budget", "target_cpa")
    return (s.join(t, "task_id", "left")
            .select(*KEY, "req_cum", "win_cum", "cost_cum", "value_cum",
                    (F.col("budget") - F.col("cost_cum")).alias("remaining_budget"),
                    (F.col("target_cpa") * F.col("value_cum") - F.col("cost_cum")).alias("cpa_slack")))
