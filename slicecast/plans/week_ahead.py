"""Daily requests of the coming week, for budget planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.config import as_date
from slicecast.operators.models import fit_ratio_regression
from slicecast.session import new_work_dir
from slicecast.sources.reference import read_calendar, read_tasks
from slicecast.sources.traffic import read_slice_totals

FEATURES = ["is_holiday", "is_promotion", "holidays_before", "promotions_before", "same_day"]
SCHEMA = "cutoff date, task_id string, pt_d date, actual_req bigint, pred_req double"


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per task and day with the day's calendar flags, written once for the fits that follow."""
    totals = read_slice_totals(spark, data_dir).groupBy("task_id", "pt_d").agg(F.sum("req_cnt").alias("req_cnt"))
    path = new_work_dir(spark, "daily_totals")
    totals.write.parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def weekly_origins(daily: DataFrame, calendar: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every day up to a week after ``cutoff`` of each task with requests in the week before it.

    Weeks are counted back from the cutoff: ``week`` 0 is the coming one, and those before it are
    what a model learns from. ``usual`` is the task's mean over the days of the previous week on
    which it had any total, and ``same_day`` how its same weekday stood against that.
    """
    flags = calendar.select("pt_d", F.coalesce(F.col("is_holiday").cast("double"), F.lit(0.0)).alias("is_holiday"),
                            F.coalesce(F.col("is_promotion").cast("double"), F.lit(0.0)).alias("is_promotion"))
    known = daily.where(F.col("pt_d") <= F.lit(cutoff))
    week = F.floor((F.datediff("pt_d", F.lit(cutoff)) - 1) / 7).cast("int")
    before = (known.join(F.broadcast(flags), "pt_d", "left").groupBy("task_id", (week + 1).alias("week"))
              .agg(F.avg("req_cnt").alias("usual"), F.coalesce(F.avg("is_holiday"), F.lit(0.0)).alias("holidays_before"),
                   F.coalesce(F.avg("is_promotion"), F.lit(0.0)).alias("promotions_before")))
    start = F.date_add(F.lit(cutoff), F.col("week") * 7 + 1)
    days = before.withColumn("pt_d", F.explode(F.sequence(start, F.date_add(start, 6))))
    earlier = known.select("task_id", F.date_add("pt_d", 7).alias("pt_d"), F.col("req_cnt").alias("_same"))
    same = F.when(F.col("_same") > 0, F.log1p(F.col("_same").cast("double")) - F.log1p("usual")).otherwise(F.lit(0.0))
    return (days.join(earlier, ["task_id", "pt_d"], "left").withColumn("same_day", same).drop("_same")
            .join(F.broadcast(flags), "pt_d", "left").fillna(0.0, ["is_holiday", "is_promotion"]))


def forecast_week(daily: DataFrame, calendar: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected requests (``pred_req``) of each task on the seven days after ``cutoff``.

    A regression learns from the weeks up to the cutoff how days depart from the task's usual day.
    Days on which a task paused teach nothing about its level. With less than two weeks to learn
    from, the usual day is the forecast.
    """
    rows = weekly_origins(daily, calendar, cutoff)
    coming = rows.where("week = 0")
    past = rows.where("week < 0").join(daily, ["task_id", "pt_d"]).where("req_cnt > 0")
    if past.select("week").distinct().count() < 2:
        return coming.select("task_id", "pt_d", F.col("usual").alias("pred_req"))
    model = fit_ratio_regression(past.withColumn("_scale", F.col("usual") + 1.0), FEATURES, "req_cnt", "usual", weight="_scale")
    return model.transform(coming, "pred_req").select("task_id", "pt_d", "pred_req")


def week_ahead_forecast(spark: SparkSession, data_dir: str, cutoffs=None) -> DataFrame:
    """Requests of each task on each of the seven days after every cutoff, next to what came.

    By default the cutoffs are the newest day with traffic and the days one and two weeks before
    it, so two past weeks can be scored. Nothing after a cutoff but the calendar and the tasks'
    planned ends enters its forecast. ``actual_req`` is NULL for days still to come.
    """
    daily = daily_totals(spark, data_dir)
    newest = daily.agg(F.max("pt_d")).first()[0]
    if newest is None:
        return spark.createDataFrame([], SCHEMA)
    cutoffs = [newest - dt.timedelta(days=d) for d in (0, 7, 14)] if cutoffs is None else [as_date(c) for c in cutoffs]
    calendar = read_calendar(spark, data_dir)
    out = spark.createDataFrame([], "cutoff date, task_id string, pt_d date, pred_req double")
    for cutoff in cutoffs:
        out = out.unionByName(forecast_week(daily, calendar, cutoff).withColumn("cutoff", F.lit(cutoff)))
    ends = read_tasks(spark, data_dir).groupBy("task_id").agg(F.max(F.coalesce("end_date", F.lit(dt.date.max))).alias("_end"))
    actual = F.when(F.col("pt_d") <= F.lit(newest), F.coalesce("req_cnt", F.lit(0).cast("bigint")))
    ended = F.coalesce(F.col("pt_d") > F.col("_end"), F.lit(False))
    return (out.join(daily, ["task_id", "pt_d"], "left").join(ends, "task_id", "left")
            .select("cutoff", "task_id", "pt_d", actual.alias("actual_req"), F.when(ended, 0.0).otherwise(F.col("pred_req")).alias("pred_req")))
