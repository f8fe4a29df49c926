"""How far holidays and promotions lift a task's requests above its usual day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.config import as_date
from slicecast.functions import corrected_forecast
from slicecast.operators.windows import day_window
from slicecast.session import new_work_dir
from slicecast.sources.reference import industry_cohort, read_calendar, read_tasks
from slicecast.sources.traffic import day_span, read_slice_totals

FLAGS = ("is_holiday", "is_promotion")
COHORT_PRIOR = 50.0  # task-days after which a cohort's own response counts as much as everyone's
LIFTS = "cohort string, lift double, pt_d date"


def special_days(calendar: DataFrame) -> DataFrame:
    """The days that are a holiday or a promotion."""
    flags = {f: F.coalesce(F.col(f), F.lit(False)) for f in FLAGS}
    return calendar.withColumns(flags).where(" or ".join(FLAGS)).select("pt_d", *FLAGS)


def special_task_days(totals: DataFrame, calendar: DataFrame, hist_days: int = 7) -> DataFrame:
    """Requests and baseline of every task with history on each special day.

    The baseline is the mean of the look-back's days on which the task had any total. A day's
    total serves itself and the ``hist_days`` after it, but only those that are special.
    """
    daily = totals.groupBy("task_id", "pt_d").agg(F.sum("req_cnt").alias("req_cnt"))
    served = (daily.select("task_id", "req_cnt", "pt_d", F.explode(F.sequence(F.lit(0), F.lit(hist_days))).alias("lag"))
              .withColumn("pt_d", F.date_add("pt_d", F.col("lag"))).join(F.broadcast(special_days(calendar)), "pt_d"))
    earlier = F.when(F.col("lag") > 0, F.col("req_cnt"))
    return (served.groupBy("task_id", "pt_d", *FLAGS)
            .agg(F.avg(earlier).alias("base_day_total"), F.coalesce(F.sum(F.when(F.col("lag") == 0, F.col("req_cnt"))), F.lit(0)).alias("actual_req"))
            .where("base_day_total > 0"))


def with_cohort(df: DataFrame, tasks: DataFrame) -> DataFrame:
    return (df.join(tasks.select("task_id", industry_cohort(F.col("industry")).alias("cohort")), "task_id", "left")
            .fillna("unknown", ["cohort"]))


def learned_lifts(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expected lift of each special day per cohort, from the special days before it.

    ``days`` holds special task-days with their cohort. A day's response is the mean log ratio of
    requests to baseline, large tasks weighing more; days on which a task paused say nothing. Holidays
    and promotions are learned apart, from days that are only one of them, and multiply where they
    meet. With ``n`` earlier days a response counts ``n / (n + 1)``, and a cohort's departure from
    all tasks' response by its number of task-days. The row without cohort serves all others.
    Everything after the first aggregation is bounded by the calendar and the number of cohorts.
    """
    response = F.log((F.col("actual_req") + 1.0) / (F.col("base_day_total") + 1.0))
    weight = F.sqrt("base_day_total")
    flag = F.when(F.col("is_holiday"), F.lit("is_holiday")).otherwise(F.lit("is_promotion"))
    seen = (days.where("actual_req > 0 and is_holiday <> is_promotion").groupBy(flag.alias("flag"), F.col("pt_d").alias("seen_d"), "cohort")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w"), F.sum(weight * response).alias("wr")))
    asked = special_days(calendar).select("pt_d", F.explode(F.array(*[F.when(F.col(f), F.lit(f)) for f in FLAGS])).alias("flag")).where("flag is not null")
    before = asked.join(seen, "flag").where("seen_d < pt_d")
    everyone = before.groupBy("pt_d", "flag").agg((F.sum("wr") / F.sum("w")).alias("common"), F.countDistinct("seen_d").alias("days"))
    own = before.groupBy("pt_d", "flag", "cohort").agg((F.sum("wr") / F.sum("w")).alias("own"), F.sum("n").alias("n"))
    trust = F.col("days") / (F.col("days") + 1.0)
    departs = F.coalesce((F.col("own") - F.col("common")) * F.col("n") / (F.col("n") + COHORT_PRIOR), F.lit(0.0))
    cohorts = own.select("pt_d", "cohort").distinct().union(everyone.select("pt_d", F.lit(None).cast("string").alias("cohort")).distinct())
    each = cohorts.join(everyone, "pt_d").join(own, ["pt_d", "flag", "cohort"], "left")
    return each.groupBy("cohort", "pt_d").agg(F.exp(F.sum(trust * (F.col("common") + departs))).alias("lift")).select("cohort", "lift", "pt_d")


def with_lift(df: DataFrame, lifts: DataFrame) -> DataFrame:
    """Add ``lift`` to rows with ``pt_d`` and ``cohort``: 1 on ordinary days and where nothing was learned yet."""
    own = lifts.where("cohort is not null").withColumnRenamed("lift", "_own")
    common = lifts.where("cohort is null").select("pt_d", F.col("lift").alias("_common"))
    return (df.join(F.broadcast(own), ["pt_d", "cohort"], "left").join(F.broadcast(common), "pt_d", "left")  # a row per special day and industry
            .withColumn("lift", F.coalesce("_own", "_common", F.lit(1.0))).drop("_own", "_common"))


def lifted_forecast(dense: DataFrame, lifts: DataFrame) -> DataFrame:
    """Add ``lifted_remain`` and ``lifted_next`` to dense forecast rows with a cohort.

    They forecast the rest of the day and the next slice like ``pred_win48`` and the 12-slice
    correction do, from a baseline that is lifted on special days. On other days nothing changes.
    """
    lifted = lambda c: F.col(c) * F.col("lift")
    df = with_lift(dense, lifts).withColumn("_next", F.lead("base_req_cnt", 1).over(day_window()))
    return df.withColumns({"lifted_remain": corrected_forecast(lifted("base_remain"), "obs_win48", lifted("base_win48")),
                           "lifted_next": corrected_forecast(lifted("_next"), "obs_win12", lifted("base_win12"))}).drop("_next")


def stored_lifts(spark: SparkSession, data_dir: str, end, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Learn the lifts of all special days up to ``end`` from the whole history and write them, a partition a day.

    Returns the special task-days they come from, and the stored lifts.
    """
    first = day_span(spark, data_dir)[0] or as_date(end)
    calendar = read_calendar(spark, data_dir).where(F.col("pt_d") <= F.lit(as_date(end)))
    days = with_cohort(special_task_days(read_slice_totals(spark, data_dir, first, as_date(end)), calendar), read_tasks(spark, data_dir))
    path = output_dir or new_work_dir(spark, "calendar_lift")
    learned_lifts(days, calendar).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pt_d").parquet(path)
    return days, spark.read.schema(LIFTS).parquet(path)


def calendar_lift(spark: SparkSession, data_dir: str, eval_start="2026-05-11", eval_end="2026-06-14", output_dir: str | None = None) -> DataFrame:
    """Expected factor between each task's requests on a holiday or promotion and its seven-day baseline, next to what came."""
    days, lifts = stored_lifts(spark, data_dir, eval_end, output_dir)
    asked = days.where(F.col("pt_d").between(F.lit(as_date(eval_start)), F.lit(as_date(eval_end))))
    return with_lift(asked, lifts).select("task_id", "pt_d", *FLAGS, "base_day_total", "lift", "actual_req")
