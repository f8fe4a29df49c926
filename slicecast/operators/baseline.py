"""Seven-day same-slice baselines and history coverage.

Both are range windows over ``(task_id, time_slice)`` ordered by day, so the
look-back is one pass over the slice totals with no join fan-out. After the
roll-up a task has at most 48 rows a day, so partitioning by task cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def by_task(df: DataFrame) -> DataFrame:
    """Hash-partition slice-level rows by task.

    Every later window (per task and slice, per task and day) is satisfied by
    this one exchange. A join on the slice key is not, so call this behind it.
    """
    return df.repartition("task_id")


def _lookback(hist_days: int):
    return (Window.partitionBy("task_id", "time_slice")
            .orderBy(F.unix_date("pt_d")).rangeBetween(-hist_days, -1))


def observed_baseline(totals: DataFrame, start, end, hist_days: int = 7) -> DataFrame:
    """Mean of each present slice over the days of the look-back that have it.

    ``totals`` must hold the evaluation days and their look-back. Earlier
    evaluation days are history for later ones. An explicit 0 counts as a day;
    a missing slice does not. No history gives 0.0 and ``hist_day_cnt`` 0.
    ``min_hist_day_cnt`` is the least ``hist_day_cnt`` of the task-day.
    """
    w = _lookback(hist_days)
    task_day = Window.partitionBy("task_id", "pt_d")
    return (totals
            .withColumns({
                "base_req_cnt": F.coalesce(F.avg("req_cnt").over(w), F.lit(0.0)),
                "hist_day_cnt": F.count("req_cnt").over(w).cast("int"),
            })
            .where(F.col("pt_d").between(F.lit(start), F.lit(end)))
            .withColumn("min_hist_day_cnt", F.min("hist_day_cnt").over(task_day)))
