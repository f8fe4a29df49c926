"""slicecast: intraday traffic forecasting as Spark DataFrame jobs.

From request counts per task and 30-minute slice, slicecast builds seven-day
same-slice baselines, corrects the rest-of-day forecast with what has been seen
so far, backtests it, checks the statistical assumptions of the correction,
and derives labels, features, response curves, pacing multipliers, learned
forecasters and streaming re-forecasts from the same slice tables.

Modules:

* ``sources``    - readers with declared schemas, validation and quarantine.
* ``functions``  - Column expressions (corrections, buckets, error terms).
* ``operators``  - DataFrame -> DataFrame building blocks (baselines, windows,
  grids, diagnostics, labels, curves, pacing, models).
* ``plans``      - end-to-end jobs that read a folder of tables and return a
  DataFrame; each is a query a data team schedules.
* ``streaming``  - Structured Streaming jobs over the bid event stream.
"""

from slicecast.config import ForecastParams

__all__ = ["ForecastParams"]
