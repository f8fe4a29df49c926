"""The shape of a day's traffic: breaks in its level, and groups of tasks with similar days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import SLICES_PER_DAY
from slicecast.operators.grid import dense_baseline, dense_grid
from slicecast.operators.windows import day_window
from slicecast.session import new_work_dir
from slicecast.sources.traffic import day_span, read_slice_totals

FIRST_SPLIT, LAST_SPLIT = 4, 44
TIE = 1e-9
TRIES = 20
SHAPES_A_PART = 20_000  # 8 MB


def level_shifts(slots: DataFrame) -> DataFrame:
    """The split of each task-day into two levels with the least squared error.

    ``slots`` has all 48 slices of a task-day with req_cnt and base_req_cnt.
    Levels are requests over baseline, compared as logarithms. Centred on the
    day's mean, the sum before a split alone tells how much error it removes.
    """
    day = Window.partitionBy("task_id", "pt_d")
    s = F.col("time_slice")
    rest = SLICES_PER_DAY - s
    x = F.log((F.col("req_cnt") + 1) / (F.col("base_req_cnt") + 1))
    before = F.sum(F.col("x") - F.col("mean")).over(day_window().rowsBetween(Window.unboundedPreceding, -1))
    splits = (slots.withColumn("x", x).withColumn("mean", F.avg("x").over(day))
              .withColumns({"before": before, "spread": F.sum((F.col("x") - F.col("mean")) ** 2).over(day)})
              .where(s.between(FIRST_SPLIT, LAST_SPLIT))
              .withColumn("error", F.greatest(F.lit(0.0), F.col("spread") - F.col("before") ** 2 * SLICES_PER_DAY / (s * rest)))
              .withColumn("least", F.min("error").over(day)))
    best = (splits.where(F.col("error") <= F.col("least") + TIE).groupBy("task_id", "pt_d")
            .agg(F.min(F.struct("time_slice", "mean", "before", "error", "spread")).alias("b")).select("task_id", "pt_d", "b.*"))
    return best.select(
        "task_id", "pt_d", s.cast("int").alias("shift_slice"),
        F.exp(F.col("mean") + F.col("before") / s).alias("level_before"),
        F.exp(F.col("mean") - F.col("before") / rest).alias("level_after"),
        F.when(F.col("spread") < TIE, 0.0).otherwise(1 - F.col("error") / F.col("spread")).alias("explained"))


def intraday_level_shifts(spark: SparkSession, data_dir: str, hist_days: int = 7) -> DataFrame:
    """Per task and day with traffic and history, the slice at which the level against the baseline shifted most."""
    first, last = day_span(spark, data_dir)
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    grid = dense_grid(read_slice_totals(spark, data_dir), first + dt.timedelta(days=hist_days), last, hist_days)
    total = F.sum("req_cnt").over(Window.partitionBy("task_id", "pt_d"))
    return level_shifts(dense_baseline(grid, hist_days).withColumn("day_req", total).where("hist_task_days > 0 and day_req > 0"))


def day_shapes(totals: DataFrame) -> DataFrame:
    """Share of each task's requests that fall in each of the 48 slices, over all its days."""
    in_slice = [F.sum(F.when(F.col("time_slice") == k, F.col("req_cnt")).otherwise(0)) for k in range(SLICES_PER_DAY)]
    return (totals.groupBy("task_id").agg(F.sum("req_cnt").alias("total"), F.array(*in_slice).alias("by_slice"))
            .where("total > 0").select("task_id", F.transform("by_slice", lambda n: n / F.col("total")).alias("shape")))


def shape_segments(shapes: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Group ``shapes`` by k-means: adds each row's segment and the segment's center.

    There are as many segments as distinct shapes if those are fewer than ``k``.
    The best of ``TRIES`` starts counts. It is fitted on distinct shapes by the
    number of their tasks, dealt out in a fixed order, so that every start finds
    ``k`` different centers and equal input and seed give equal groups.
    """
    spark = shapes.sparkSession
    path = new_work_dir(spark, "shapes")
    shapes.write.parquet(path)
    shapes = spark.read.schema(shapes.schema).parquet(path)
    k = min(k, shapes.select("shape").distinct().limit(k).count())
    if k < 2:
        return shapes.select("task_id", F.lit(0).alias("segment"), "shape", F.col("shape").alias("center"))
    # Every step of every start sends the driver one set of sums a partition, so there are few.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + shapes.count() // SHAPES_A_PART)
    distinct = (shapes.groupBy("shape").agg(F.count("*").cast("double").alias("tasks"))
                .repartition(parts, "shape").sortWithinPartitions("shape")
                .select("tasks", array_to_vector("shape").alias("features")).persist())
    means = KMeans(k=k, initMode="random", maxIter=200, tol=0.0, weightCol="tasks", predictionCol="segment")
    best = min((means.copy({means.seed: seed + i}).fit(distinct) for i in range(TRIES)), key=lambda m: m.summary.trainingCost)
    distinct.unpersist()
    centers = F.array(*[F.array(*map(F.lit, c.tolist())) for c in best.clusterCenters()])
    return best.transform(shapes.withColumn("features", array_to_vector("shape"))).select("task_id", "segment", "shape", F.get(centers, F.col("segment")).alias("center"))


def traffic_shape_segments(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Tasks grouped by the shape of their day, as segments for diagnostics and peer baselines."""
    return shape_segments(day_shapes(read_slice_totals(spark, data_dir)), k, seed)
