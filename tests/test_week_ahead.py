"""The coming week's requests: better than repeating the last week, and blind to what came later."""

import shutil

import pytest
from pyspark.sql import functions as F

from slicecast.plans.week_ahead import daily_totals, week_ahead_forecast


def test_beats_repeating_the_week_before(spark, sf001):
    rows = week_ahead_forecast(spark, sf001).where("actual_req is not null")
    before = daily_totals(spark, sf001).select("task_id", F.date_add("pt_d", 7).alias("pt_d"), F.col("req_cnt").alias("last"))
    error = lambda c: F.sum(F.abs(F.coalesce(c, F.lit(0)) - F.col("actual_req")))
    r = rows.join(before, ["task_id", "pt_d"], "left").agg(error("pred_req").alias("own"), error("last").alias("last")).first()
    assert 0 < r.own < r["last"]


def test_later_traffic_changes_no_forecast(spark, sf0001, tmp_path):
    for name in ("tasks", "day_calendar"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{sf0001}/traffic.parquet").where("pt_d <= '20260531'").write.parquet(f"{tmp_path}/traffic.parquet")
    whole, cut = ({(r.task_id, r.pt_d): r.pred_req for r in week_ahead_forecast(spark, d, ["2026-05-31"]).collect()} for d in (sf0001, str(tmp_path)))
    assert whole and cut == pytest.approx(whole)
