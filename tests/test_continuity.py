"""Jobs keep what they have: stored issues, task-days without curves, read errors, budget-bound bids."""

import shutil

import pytest
from pyspark.sql import functions as F

from slicecast.plans import forecast, ingest, planning, response
from slicecast.sources.tables import read_stored
from slicecast.streaming.events import SLICE_SCHEMA


def test_issues_land_in_two_calls(spark, sf0001, tmp_path):
    """Half of the issues first, the other half later, gives what one call gives."""
    issues = spark.read.parquet(f"{sf0001}/daily_forecasts.parquet")
    half = F.pmod(F.xxhash64("task_id", "issued_at"), F.lit(2))
    for part in (0, 1):
        issues.where(half == part).write.parquet(f"{tmp_path}/in{part}/daily_forecasts.parquet")
        got = ingest.forecast_issue_current(spark, f"{tmp_path}/in{part}", store_dir=f"{tmp_path}/store")
    assert sorted(map(str, got.collect())) == sorted(map(str, ingest.forecast_issue_current(spark, sf0001).collect()))


def test_bundle_keeps_task_days_without_bids(spark, sf0001, tmp_path):
    """Traffic alone still gives a forecast for every bid; what needs bid history is NULL."""
    for name in ("traffic", "tasks", "day_calendar", "bid_log"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    log = spark.read.parquet(f"{sf0001}/bid_log.parquet")
    task = log.groupBy("task_id").count().orderBy(F.desc("count"), "task_id").first().task_id
    (tmp_path / "bid_log.parquet").unlink()
    log.where(F.col("task_id") != task).write.parquet(f"{tmp_path}/bid_log.parquet")
    rows = planning.forecast_bundle(spark, str(tmp_path)).where(F.col("task_id") == task).collect()
    assert rows and all(r.cost is None and r.natural_remain is not None for r in rows)


def test_only_a_missing_log_is_empty(spark, tmp_path):
    assert read_stored(spark, f"{tmp_path}/none", SLICE_SCHEMA).count() == 0
    (tmp_path / "part-0.parquet").write_bytes(b"not parquet, made up for the test")
    with pytest.raises(Exception):
        read_stored(spark, str(tmp_path), SLICE_SCHEMA).count()


def test_budget_bound_bids_are_feasible(spark, sf001):
    """A bid that spends exactly the budget left keeps it, whatever the last digit of the projection."""
    rows = response.multiplier_rows(spark, sf001, "2026-06-06", None).where("binding = 'budget' and remaining_budget > 0 and target_cpa is null").collect()
    assert rows and all(r.feasible for r in rows)


def test_scheduled_forecast_replaces_its_own_run_only(spark, sf0001, tmp_path):
    """A rerun without anything to forecast clears the earlier rows of its day and slice, and no others."""
    out = str(tmp_path / "out")
    first = forecast.intraday_forecast_at_origin(spark, sf0001, output_dir=out).count()
    other = forecast.intraday_forecast_at_origin(spark, sf0001, origin_slice=30, output_dir=out).count()
    assert first and other
    spark.read.parquet(f"{sf0001}/traffic.parquet").limit(0).write.parquet(f"{tmp_path}/traffic.parquet")
    assert forecast.intraday_forecast_at_origin(spark, str(tmp_path), output_dir=out).count() == 0
    assert spark.read.parquet(out).where("origin_slice = 30").count() == spark.read.parquet(out).count() == other
