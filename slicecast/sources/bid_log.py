"""Bid log: one row per task, day and slice, re-deliveries removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.sources.tables import BID_LOG, day_key_range, read_table
from slicecast.sources.traffic import parse_day_key

COLUMNS = [f.name for f in BID_LOG.fields]


def with_reason(raw: DataFrame) -> DataFrame:
    day = parse_day_key(F.col("pt_d"))
    slot_ok = F.col("time_slice").between(0, 47)
    reason = (F.when(day.isNull(), F.lit("bad_day"))
              .when(slot_ok.isNull() | ~slot_ok, F.lit("bad_slice")))
    return raw.withColumns({"day": day, "reason": reason})


def clean_bid_log(raw: DataFrame) -> DataFrame:
    """Distinct valid rows with ``pt_d`` as a date.

    Copies are exact, so one row per key remains; the table promises that rows
    sharing a key are copies.
    """
    valid = with_reason(raw).where(F.col("reason").isNull())
    return (valid.dropDuplicates(COLUMNS)
            .select("task_id", F.col("day").alias("pt_d"), *COLUMNS[2:]))


def quarantined_bid_rows(raw: DataFrame) -> DataFrame:
    return with_reason(raw).where(F.col("reason").isNotNull()).drop("day")


def read_bid_log(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    raw = read_table(spark, data_dir, "bid_log")
    if start is not None:
        raw = raw.where(day_key_range("pt_d", start, end))
    return clean_bid_log(raw)


def load_bid_log(raw: DataFrame, output_dir: str, quarantine_dir: str | None = None) -> None:
    """Write the bid log partitioned by day, and invalid rows with their reason."""
    if quarantine_dir is not None:
        quarantined_bid_rows(raw).write.mode("overwrite").parquet(quarantine_dir)
    (clean_bid_log(raw).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pt_d").parquet(output_dir))
