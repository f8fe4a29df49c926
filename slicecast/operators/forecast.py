"""Per-origin forecasts of the day's remaining requests.

An origin is the end of slice ``k``. The baseline forecast of what is still to
come is ``base_remain``; each window ``w`` corrects it by the shrunk ratio of
what was observed to what the baseline expected over the last ``w`` slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecast.config import ForecastParams
from slicecast.functions import corrected_forecast
from slicecast.operators.baseline import by_task, observed_baseline
from slicecast.operators.grid import dense_baseline, dense_grid
from slicecast.operators.windows import cumulative_sums, remaining_sums, trailing_sums


def with_predictions(df: DataFrame, p: ForecastParams) -> DataFrame:
    return df.withColumns({
        f"pred_win{w}": corrected_forecast("base_remain", f"obs_win{w}", f"base_win{w}",
                                           p.smoothing, p.prior_strength)
        for w in p.windows
    })


def scorable(df: DataFrame, last_origin: int = 46) -> Column:
    """Origins the backtest scores: not the last slice, something left to come
    and something left in the baseline."""
    return ((F.col("time_slice") <= last_origin) & (F.col("actual_remain") > 0)
            & (F.col("base_remain") > 0))


def observed_forecasts(totals: DataFrame, p: ForecastParams) -> DataFrame:
    """Forecast columns on the observed grid: one row per slice total of an
    evaluation day, windows over the rows present.

    ``totals`` must cover ``p.scan_start .. p.end``.
    """
    base = observed_baseline(by_task(totals), p.start, p.end, p.hist_days)
    df = remaining_sums(cumulative_sums(trailing_sums(base, p.windows)))
    return with_predictions(df, p)


def dense_forecasts(totals: DataFrame, p: ForecastParams) -> DataFrame:
    """Forecast columns on the dense grid: 48 rows per grid task-day.

    Nothing in row ``k`` but ``actual_remain`` depends on slices after ``k``.
    """
    grid = dense_grid(totals, p.start, p.end, p.hist_days)
    base = dense_baseline(grid, p.hist_days)
    df = remaining_sums(cumulative_sums(trailing_sums(base, p.windows)))
    return with_predictions(df, p)
