"""How long to wait for late rows before forecasting the rest of the day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import DEFAULT_EVAL_DAY, SLICES_PER_DAY, ForecastParams
from slicecast.functions import corrected_forecast
from slicecast.operators.baseline import by_task
from slicecast.operators.forecast import scorable
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.sources.tables import day_key_range
from slicecast.sources.traffic import day_span, read_traffic, valid_rows

KEY = ["task_id", "pt_d", "time_slice"]
WAITS = (0, 5, 10, 20, 60)
SLICE_US = 1_800_000_000


def _missed_slices(wait, hist_days: int) -> Column:
    """How many slices, counted from the start of ``day``, have closed ``wait`` minutes before a row landed at ``_landed``.

    Forecasts at those slices miss the row. A row that never landed is missed as long as it matters.
    """
    closed = F.ceil((F.col("_landed") - wait.cast("bigint") * 60_000_000) / SLICE_US) - 1 - F.unix_date("day") * SLICES_PER_DAY
    most = F.lit((hist_days + 1) * SLICES_PER_DAY)
    return F.least(F.coalesce(closed, most), most).cast("int")


HIDDEN = ("obs", "cum", "remain", "days")


def hidden_traffic(rows: DataFrame, waits=WAITS, hist_days: int = 7) -> DataFrame:
    """What a forecast misses because rows had not landed, per task, day and origin slice.

    For the wait at place ``i`` of ``waits`` these are the hidden requests of the day so far
    (``hid_obs_i``), of the history up to the origin (``hid_cum_i``) and after it
    (``hid_remain_i``), and the history days without any landed row (``hid_days_i``). Origins
    that miss nothing have no row.

    ``rows`` are distinct valid traffic rows. Those of a slice that are missed equally long are
    summed first. Only what lands after an origin closes is copied, once for each origin that
    misses it, and all copies of a task are summed where they are made.
    """
    places = range(len(waits))
    until = [f"_until_{i}" for i in places]
    landed = rows.select("task_id", "day", "slot", "req_cnt", F.unix_micros("ingest_ts").alias("_landed"))
    sums = (landed.withColumns({u: _missed_slices(F.lit(w), hist_days) for u, w in zip(until, waits)})
            .groupBy("task_id", "day", "slot", *until).agg(F.sum("req_cnt").alias("req_cnt")))
    # A day is missed as a whole until its first row has landed, which its first row here stands for.
    day = Window.partitionBy("task_id", "day")
    first = F.row_number().over(day.orderBy("slot")) == 1
    sums = by_task(sums).withColumns({**{f"_day{u}": F.min(u).over(day) for u in until}, "_first": first})

    later = F.col("_at") >= SLICES_PER_DAY  # the origin lies on a day that has this one as history
    passed = F.col("slot") <= F.col("_at") % SLICES_PER_DAY
    kinds = {"obs": ~later, "cum": later & passed, "remain": later & ~passed}
    total = lambda which, value: F.sum(F.when(which, value).otherwise(0))
    hidden = [total(kind & (F.col("_at") < F.col(u)), F.col("req_cnt")).alias(f"hid_{name}_{i}") for i, u in enumerate(until) for name, kind in kinds.items()]
    missing = [total(later & F.col("_first") & (F.col("_at") < F.col(f"_day{u}")), F.lit(1)).alias(f"hid_days_{i}") for i, u in enumerate(until)]
    last = F.array_max(F.array(*until))
    return (sums.where(last > F.col("slot")).withColumn("_at", F.explode(F.sequence("slot", last - 1)))
            .withColumns({"pt_d": F.date_add("day", F.floor(F.col("_at") / SLICES_PER_DAY).cast("int")),
                          "time_slice": F.col("_at") % SLICES_PER_DAY})
            .groupBy(*KEY).agg(*hidden, *missing))


def limited_forecast(i: int) -> Column:
    """The corrected forecast of a dense origin without the traffic hidden at the wait at place ``i``."""
    obs, cum, remain, missing = (F.col(f"hid_{name}_{i}") for name in HIDDEN)
    days = F.col("hist_task_days") - missing

    def mean_of(complete, hidden):
        total = F.round(F.col(complete) * F.col("hist_task_days"))  # whole requests, so nothing is left of an empty history
        return F.when(days > 0, (total - hidden) / days).otherwise(F.lit(0.0))

    return corrected_forecast(mean_of("base_remain", remain), F.col("obs_cum") - obs, mean_of("base_cum", cum))


def landing_wait_backtest(spark: SparkSession, data_dir: str, waits=WAITS) -> DataFrame:
    """Accuracy of the remaining-traffic forecast by how many minutes it waits after a slice closes.

    Each forecast sees only the rows that had landed by then, of its own day and of earlier ones.
    It is scored against all rows, over every day with a full look-back. The row without a wait
    sees everything. All waits are scored in one pass of the origins; a wait adds the difference
    at those origins alone that miss something.
    """
    first, last = day_span(spark, data_dir)
    p = ForecastParams(eval_start=first + dt.timedelta(days=7) if first else DEFAULT_EVAL_DAY, eval_end=last)
    dense = dense_forecast_rows(spark, data_dir, p)
    samples = dense.where(scorable(dense)).select(*KEY, "obs_cum", "base_cum", "base_remain", "hist_task_days",
                                                  "actual_remain", F.abs(F.col("pred_win48") - F.col("actual_remain")).alias("_error"))
    rows = valid_rows(read_traffic(spark, data_dir).where(day_key_range("pt_d", p.scan_start, p.end)))
    origins = samples.join(hidden_traffic(rows, waits, p.hist_days), KEY, "left")

    scores = [F.count(F.lit(1)).alias("sample_cnt"), *[F.sum(c).alias(f"_{c}") for c in ("obs_cum", "actual_remain")], F.sum("_error").alias("_error")]
    for i in range(len(waits)):
        misses = sum(F.col(f"hid_{name}_{i}") for name in HIDDEN) > 0
        change = F.when(misses, F.abs(limited_forecast(i) - F.col("actual_remain")) - F.col("_error"))
        scores += [F.coalesce(F.sum(f"hid_obs_{i}"), F.lit(0)).alias(f"_hidden_{i}"), F.coalesce(F.sum(change), F.lit(0.0)).alias(f"_change_{i}")]
    by_wait = [F.struct(F.lit(w).alias("wait_minutes"), F.col(f"_hidden_{i}").alias("_hidden"), F.col(f"_change_{i}").alias("_change")) for i, w in enumerate(waits)]
    everything = F.struct(F.lit(None).cast("int").alias("wait_minutes"), F.lit(0).cast("bigint").alias("_hidden"), F.lit(0.0).alias("_change"))
    return (origins.agg(*scores).select("*", F.inline(F.array(*by_wait, everything)))
            .select("wait_minutes", "sample_cnt", F.try_divide((F.col("_obs_cum") - F.col("_hidden")).cast("double"), F.col("_obs_cum")).alias("landed_rate"),
                    F.try_divide(F.col("_error") + F.col("_change"), F.col("_actual_remain")).alias("wape")))
