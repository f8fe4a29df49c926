"""Response curves for tasks without bid history, so that they can be paced from their first day.

All tasks share the shape of a curve and differ in its height. The height follows
from what is known before the first bid: the budget for each forecast request, and
the target cost per unit of value.

Tasks are dealt into folds, and a task's curves are learned from the other folds
only. So no task's own log has any part in its curves, and the same figures that
serve new tasks can be judged on old ones.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.config import as_date
from slicecast.functions.exprs import sigmoid
from slicecast.operators.response import KINDS, fit_curve
from slicecast.plans.response import CURVE_COLS
from slicecast.session import new_work_dir
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.reference import current_issues, read_issues, read_tasks

FOLDS = 10
SHAPE_PASSES = 3
BID_STEPS = 8  # bids are pooled in steps of 1/8 of their logarithm, which ends at LAST_BID either way
LAST_BID = 6
SETTLED_REQ = 300  # with so many requests a task's own rate counts half as much as with very many
RIDGE = 0.1
FEATURES = ("one", "rate", "no_rate", "cpa", "no_cpa")
FIRST_DAY = dt.date(1970, 1, 1)


def _fold(task_id: str) -> Column:
    return F.pmod(F.xxhash64(task_id), F.lit(FOLDS)).cast("int")


def pooled_bids(log: DataFrame) -> DataFrame:
    """Requests, cost and value per task and step of the bid's logarithm ``x``: a bounded number of rows a task."""
    x = F.greatest(F.lit(-LAST_BID), F.least(F.lit(LAST_BID), F.round(F.log("alpha") * BID_STEPS) / BID_STEPS))
    return (log.where("alpha > 0 and req_cnt > 0").groupBy("task_id", x.cast("double").alias("x"))
            .agg(F.sum("req_cnt").cast("double").alias("req"), *[F.sum(k).alias(k) for k in KINDS]))


def task_features(tasks: DataFrame, issues: DataFrame) -> DataFrame:
    """What is known of a task before its first bid; an unknown figure is 0 and marked as missing."""
    forecast = current_issues(issues).groupBy("task_id").agg(F.avg("forecast_req").alias("forecast"))
    rate = F.when((F.col("budget") > 0) & (F.col("forecast") > 0), F.log(F.col("budget") / F.col("forecast")))
    cpa = F.when(F.col("target_cpa") > 0, F.log("target_cpa"))
    return (tasks.select("task_id", "budget", "target_cpa").join(forecast, "task_id", "left")
            .select("task_id", F.lit(1.0).alias("one"), F.coalesce(rate, F.lit(0.0)).alias("rate"), rate.isNull().cast("double").alias("no_rate"),
                    F.coalesce(cpa, F.lit(0.0)).alias("cpa"), cpa.isNull().cast("double").alias("no_cpa")))


def _heights(bids: DataFrame, shapes: dict) -> DataFrame:
    """Height of each task's curves, given the shapes that each fold is to use; a row per task and fold that may learn from it."""
    table = bids.sparkSession.createDataFrame([(f, *shapes[f]["cost"], *shapes[f]["value"]) for f in shapes],
                                              "fold int, cost_b double, cost_c double, value_b double, value_c double")
    served = (bids.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where(F.col("fold") != _fold("task_id"))
              .join(F.broadcast(table), "fold"))
    sums = [F.sum(F.col("req") * sigmoid(F.col(f"{k}_b") * F.col("x") + F.col(f"{k}_c"))).alias(f"_{k}") for k in KINDS]
    return (served.groupBy("task_id", "fold").agg(F.sum("req").alias("task_req"), *[F.sum(k).alias(k) for k in KINDS], *sums)
            .select("task_id", "fold", "task_req", *[F.when(F.col(k) > 0, F.col(k) / F.col(f"_{k}")).alias(f"{k}_height") for k in KINDS]))


def learn_shapes(bids: DataFrame) -> dict:
    """Steepness and place of the curves per fold and kind, from the other folds' tasks.

    Outcomes are divided by the height of their task's curve and pooled by bid. As
    heights depend on the shape, both are found in turns. Only the pooled rows, a
    bounded number for each fold, reach the driver.
    """
    shapes = {f: dict.fromkeys(KINDS, (1.0, 0.0)) for f in range(FOLDS)}
    for _ in range(SHAPE_PASSES):
        sums = [s for k in KINDS for s in (F.sum(F.when(F.col(f"{k}_height").isNotNull(), F.col("req"))).alias(f"w_{k}"),
                                           F.sum(F.col(k) / F.col(f"{k}_height")).alias(f"wy_{k}"))]
        pooled = bids.join(_heights(bids, shapes), "task_id").groupBy("fold", "x").agg(*sums).orderBy("fold", "x").toPandas()
        for (fold, k) in ((f, k) for f in shapes for k in KINDS):
            own = pooled[(pooled.fold == fold) & (pooled[f"w_{k}"] > 0)]
            if len(own):
                _, b, c = fit_curve(*(own[n].to_numpy(float) for n in ("x", f"w_{k}", f"wy_{k}")), 0.0)
                shapes[fold][k] = (b, c)
    return shapes


def learn_heights(heights: DataFrame, features: DataFrame) -> dict:
    """Per fold and kind, the ridge regression of the height's logarithm and the range it had.

    Spark sums the normal equations; the driver solves one small system for each. A
    fold and kind without any positive outcome to learn from is left out.
    """
    n, sums = len(FEATURES), []
    for k in KINDS:
        y = F.log(f"{k}_height")
        w = F.when(y.isNotNull(), F.col("task_req") / (F.col("task_req") + SETTLED_REQ))
        sums += [F.array(*[F.sum(w * F.col(i) * F.col(j)) for i in FEATURES for j in FEATURES]).alias(f"xx_{k}"),
                 F.array(*[F.sum(w * F.col(i) * y) for i in FEATURES]).alias(f"xy_{k}"), F.min(y).alias(f"low_{k}"), F.max(y).alias(f"high_{k}")]
    found = {}
    for row in heights.join(features, "task_id").groupBy("fold").agg(*sums).collect():
        for k in KINDS:
            if row[f"low_{k}"] is not None:
                weights = np.linalg.solve(np.reshape(row[f"xx_{k}"], (n, n)) + RIDGE * np.eye(n), np.array(row[f"xy_{k}"]))
                found[row.fold, k] = (weights.tolist(), row[f"low_{k}"], row[f"high_{k}"])
    return found


def predict_curves(bids: DataFrame, features: DataFrame) -> DataFrame:
    """Cost and value curve of every task in ``features``, learned from other tasks' ``bids``.

    Heights stay within the range seen in learning. Where no other task had any
    cost (or value), there is nothing to learn from and that curve is NULL.
    """
    shapes = learn_shapes(bids)
    learned = learn_heights(_heights(bids, shapes), features)
    rows = [(f, *(v for k in KINDS for v in (*learned.get((f, k), (None, None, None)), *shapes[f][k]))) for f in range(FOLDS)]
    models = bids.sparkSession.createDataFrame(rows, "fold int, " + ", ".join(
        f"{k}_weights array<double>, {k}_low double, {k}_high double, {k}_shape_b double, {k}_shape_c double" for k in KINDS))
    columns = {}
    for k in KINDS:
        height = sum((F.col(f"{k}_weights")[i] * F.col(name) for i, name in enumerate(FEATURES)), F.lit(0.0))
        known = F.col(f"{k}_weights").isNotNull()
        columns |= {f"{k}_a": F.when(known, F.exp(F.greatest(f"{k}_low", F.least(f"{k}_high", height)))),
                    f"{k}_b": F.when(known, F.col(f"{k}_shape_b")), f"{k}_c": F.when(known, F.col(f"{k}_shape_c"))}
    return features.withColumn("fold", _fold("task_id")).join(F.broadcast(models), "fold").withColumns(columns).select("task_id", *CURVE_COLS)


def cold_start_response_curves(spark: SparkSession, data_dir: str, split_day="2026-06-01") -> DataFrame:
    """Cost and value per request as curves of the bid, for every task, without its own bid history.

    Bid logs count up to the day before ``split_day``. Issued forecasts count on all
    days: they are made before a day's traffic, and a new task has no earlier ones.
    """
    bids = pooled_bids(read_bid_log(spark, data_dir, FIRST_DAY, as_date(split_day) - dt.timedelta(days=1)))
    path = new_work_dir(spark, "pooled_bids")
    bids.write.parquet(path)
    return predict_curves(spark.read.schema(bids.schema).parquet(path), task_features(read_tasks(spark, data_dir), read_issues(spark, data_dir)))
