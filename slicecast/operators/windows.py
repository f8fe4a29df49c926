"""Intraday windows over one task-day, ordered by slice.

All frames share one partitioning and order, so Spark computes them in a single
sort. Frames count rows: on the observed grid a 12-row window can span more
than 12 slots; on the dense grid rows and slots coincide.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecast.config import SLICES_PER_DAY


def day_window():
    """Rows of one task-day in slice order."""
    return Window.partitionBy("task_id", "pt_d").orderBy("time_slice")


def trailing_sums(df: DataFrame, windows: Iterable[int] = (12, 24, 48),
                  obs: str = "req_cnt", base: str = "base_req_cnt") -> DataFrame:
    """``obs_win{w}`` and ``base_win{w}``: sums over the last w rows, current included."""
    cols = {}
    for w in windows:
        # A frame as long as the day only grows, so its sums need no second pass over its rows.
        frame = day_window().rowsBetween(Window.unboundedPreceding if w >= SLICES_PER_DAY else 1 - w, 0)
        cols[f"obs_win{w}"] = F.sum(obs).over(frame)
        cols[f"base_win{w}"] = F.sum(base).over(frame)
    return df.withColumns(cols)


def cumulative_sums(df: DataFrame, obs: str = "req_cnt", base: str = "base_req_cnt") -> DataFrame:
    """Day-to-date ``obs_cum`` and ``base_cum``, current row included."""
    frame = day_window().rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({"obs_cum": F.sum(obs).over(frame),
                           "base_cum": F.sum(base).over(frame)})


def remaining_sums(df: DataFrame, obs: str = "req_cnt", base: str = "base_req_cnt") -> DataFrame:
    """``actual_remain`` and ``base_remain``: sums after the current row, 0 on the last."""
    frame = day_window().rowsBetween(1, Window.unboundedFollowing)
    return df.withColumns({
        "actual_remain": F.coalesce(F.sum(obs).over(frame), F.lit(0).cast("bigint")),
        "base_remain": F.coalesce(F.sum(base).over(frame), F.lit(0.0)),
    })
