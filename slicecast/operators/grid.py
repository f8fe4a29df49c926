"""The dense 48-slice grid and its leak-free baseline.

On the observed grid the future rows of a day exist only if traffic came, so a
forecast there "knows" which later slices will be present. The dense grid gives
every task-day that has a slice total on the day or in its look-back all 48
slots, zero-filled, so nothing about a row depends on later slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecast.config import SLICES_PER_DAY
from slicecast.operators.baseline import by_task

KEY = ["task_id", "pt_d", "time_slice"]


def grid_days(totals: DataFrame, start, end, hist_days: int = 7) -> DataFrame:
    """Task-days of ``start..end`` that have a total on the day or its look-back,
    and the other task-days with a total.

    ``slots`` maps the slices that have a total to it. ``hist_task_days`` counts
    the look-back days on which the task has any total. Each observed task-day
    serves itself and the next ``hist_days`` days; the fan-out is bounded by
    ``hist_days + 1`` task-day rows, of which only the day itself carries totals.
    The totals are read once and dealt out by task, which serves every grouping.
    """
    observed = (by_task(totals.select(*KEY, "req_cnt")).groupBy("task_id", "pt_d")
                .agg(F.map_from_entries(F.collect_list(F.struct("time_slice", "req_cnt"))).alias("slots")))
    served = (observed.select("*", F.explode(F.sequence(F.lit(0), F.lit(hist_days))).alias("lag"))
              .select("task_id", "lag", F.date_add("pt_d", F.col("lag")).alias("pt_d"), F.when(F.col("lag") == 0, F.col("slots")).alias("slots"))
              .where((F.col("lag") == 0) | F.col("pt_d").between(F.lit(start), F.lit(end))))
    return (served.groupBy("task_id", "pt_d")
            .agg(F.count_if(F.col("lag") > 0).cast("int").alias("hist_task_days"), F.first("slots", ignorenulls=True).alias("slots")))


def dense_grid(totals: DataFrame, start, end, hist_days: int = 7) -> DataFrame:
    """All 48 slots of each grid task-day, with the look-back rows kept beside.

    Returns the slot rows of ``start..end`` (``in_grid`` true) plus the observed
    totals of the look-back days (``in_grid`` false), so one range window can
    sum history at every slot. ``req_cnt`` is 0 where a slot has no total.
    """
    in_grid = F.col("pt_d").between(F.lit(start), F.lit(end))
    slots = grid_days(totals, start, end, hist_days).select(
        "task_id", "pt_d", "hist_task_days", "slots", F.explode(F.sequence(F.lit(0), F.lit(SLICES_PER_DAY - 1))).alias("time_slice"))
    return (slots.select(*KEY, F.try_element_at("slots", F.col("time_slice")).alias("obs_req"),
                         in_grid.alias("in_grid"), F.when(in_grid, F.col("hist_task_days")).otherwise(0).alias("hist_task_days"))
            .where(F.col("in_grid") | F.col("obs_req").isNotNull())
            .select(*KEY,
                    F.coalesce("obs_req", F.lit(0).cast("bigint")).alias("req_cnt"),
                    F.col("obs_req").isNotNull().alias("is_present"), "in_grid", "hist_task_days"))


def dense_baseline(grid: DataFrame, hist_days: int = 7) -> DataFrame:
    """Mean of each slot over the task's history days, a missing slot counting 0.

    History days are those of the look-back on which the task has any total;
    with none the baseline is 0. Keeps only the slot rows.
    """
    w = (Window.partitionBy("task_id", "time_slice")
         .orderBy(F.unix_date("pt_d")).rangeBetween(-hist_days, -1))
    hist_sum = F.coalesce(F.sum("req_cnt").over(w), F.lit(0).cast("bigint"))
    return (grid.withColumn("hist_sum", hist_sum)
            .where("in_grid")
            .withColumn("base_req_cnt",
                        F.when(F.col("hist_task_days") > 0,
                               F.col("hist_sum") / F.col("hist_task_days")).otherwise(F.lit(0.0)))
            .drop("hist_sum", "in_grid"))
