"""Parameters shared by the forecasting jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Day split into 48 slices of 30 minutes, numbered 0-47.
SLICES_PER_DAY = 48
SLICE_MINUTES = 30

# Default evaluation day of the backtest and the diagnostic.
DEFAULT_EVAL_DAY = "2026-06-06"

# Volume bucket edges of the diagnostic's segmentation (left-closed).
BUCKET_EDGES = (100, 1000, 10000, 100000)

# Quantiles the diagnostic reports, as fractions.
QUANTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)

# Normality verdict tolerances: |skew|, |excess kurtosis|, and distance of the
# 1-sd and 2-sd band rates from their standard-normal values.
SKEW_TOL = 0.5
KURT_TOL = 1.0
SD1_RATE, SD1_TOL = 0.6827, 0.08
SD2_RATE, SD2_TOL = 0.9545, 0.05


def as_date(value: str | dt.date) -> dt.date:
    """Accept 'yyyy-MM-dd', 'yyyyMMdd' or a date."""
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class ForecastParams:
    """Settings of the seven-day baseline and its intraday correction.

    ``pred_w = base_remain * ((obs_w + smoothing) / (base_w + smoothing))
    ** (base_w / (base_w + prior_strength))`` for every window ``w``.
    """

    eval_start: str | dt.date = DEFAULT_EVAL_DAY
    eval_end: str | dt.date | None = None
    hist_days: int = 7
    windows: tuple[int, ...] = (12, 24, 48)
    smoothing: float = 1.0
    prior_strength: float = 1000.0
    min_hist_day_cnt: int = 3
    min_sample_cnt: int = 100
    quantiles: tuple[float, ...] = field(default=QUANTILES)

    @property
    def start(self) -> dt.date:
        return as_date(self.eval_start)

    @property
    def end(self) -> dt.date:
        return as_date(self.eval_end if self.eval_end is not None else self.eval_start)

    @property
    def scan_start(self) -> dt.date:
        """First day any job of these settings needs: the look-back of the first day."""
        return self.start - dt.timedelta(days=self.hist_days)
