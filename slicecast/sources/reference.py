"""Task metadata, the day calendar and issued full-day forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.sources.tables import read_table


def read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tasks")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_calendar")


def industry_cohort(col: Column) -> Column:
    """Industry trimmed and lower-cased; 'unknown' when NULL or empty."""
    c = F.lower(F.trim(col))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def is_shadow(model_version: Column) -> Column:
    """Shadow issues are trial runs, never in force (exact, case-sensitive suffix)."""
    return model_version.endswith("-shadow")


def read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-shadow forecast issues."""
    df = read_table(spark, data_dir, "daily_forecasts")
    return df.where(~is_shadow(F.col("model_version"))).dropDuplicates()


def current_issues(issues: DataFrame) -> DataFrame:
    """The issue in force per task-day: the latest ``issued_at``, with the number
    of distinct issues. A NULL forecast in force stays NULL.

    ``max_by`` over a struct picks the latest issue inside a partial
    aggregation, so no task-day is sorted or collected.
    """
    latest = F.max_by(F.struct("forecast_req", "model_version", "issued_at"), F.col("issued_at"))
    return (issues.groupBy("task_id", "pt_d")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("issue_cnt"))
            .select("task_id", "pt_d", F.col("_l.forecast_req").alias("forecast_req"),
                    F.col("_l.model_version").alias("model_version"),
                    F.col("_l.issued_at").alias("issued_at"), "issue_cnt"))


def merge_issues(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of issues into the stored distinct issues.

    Issues sharing task, day and issue time are copies, so the merge is a
    distinct union on that key: merging a batch twice, or batches in any order,
    gives the same issues, and ``current_issues`` of them gives the same rows.
    """
    if stored is None:
        return batch.dropDuplicates(["task_id", "pt_d", "issued_at"])
    return stored.unionByName(batch).dropDuplicates(["task_id", "pt_d", "issued_at"])
