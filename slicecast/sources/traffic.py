"""Raw traffic: validation, quarantine and the roll-up to slice totals.

Raw rows land as partial counts, one per placement, with exact repeats and
dirty keys. A *slice total* is the sum of the distinct valid rows of one
``(task_id, pt_d, time_slice)``; a slice without one is missing, not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.sources.tables import TRAFFIC, conform, day_key_range, read_table

KEY = ["task_id", "pt_d", "time_slice"]

# Quarantine reasons, in the order they are tested.
REASONS = ("null_task", "bad_day", "bad_slice", "null_count", "negative_count")


def parse_day_key(col: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is 8 digits naming a real day."""
    dashed = F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2))  # this form is read much faster
    return F.when((F.length(col) == 8) & col.rlike("^(?!0000)[0-9]{8}$"), dashed.try_cast("date"))


def parse_slice_text(col: Column, slices_per_day: int = 48) -> Column:
    """Slot text to an int: decimal digits, leading zeros and outer white space
    allowed, 0 to ``slices_per_day - 1``; anything else is NULL."""
    value = F.regexp_extract(col, r"^\s*([0-9]+)\s*$", 1).try_cast("int")  # NULL for anything else
    return F.when(value < slices_per_day, value)


def with_reason(raw: DataFrame) -> DataFrame:
    """Add ``day`` (date), ``slot`` (int) and ``reason`` (NULL when valid)."""
    day = parse_day_key(F.col("pt_d"))
    slot = parse_slice_text(F.col("time_slice"))
    reason = (F.when(F.col("task_id").isNull(), F.lit("null_task"))
              .when(day.isNull(), F.lit("bad_day"))
              .when(slot.isNull(), F.lit("bad_slice"))
              .when(F.col("req_cnt").isNull(), F.lit("null_count"))
              .when(F.col("req_cnt") < 0, F.lit("negative_count")))
    return raw.withColumns({"day": day, "slot": slot, "reason": reason})


def valid_rows(raw: DataFrame) -> DataFrame:
    """Distinct valid raw rows, with the parsed ``day`` and ``slot``.

    Exact repeats share their slice, so the rows are dealt out by task, day and
    slice before repeats are removed. The roll-up needs no exchange of its own
    then, no task holds rows before the exchange, and a task with a large share
    of the rows still spreads over all its slices.
    """
    return with_reason(raw).where(F.col("reason").isNull()).drop("reason").repartition("task_id", "day", "slot").distinct()


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with the first reason that applies."""
    return with_reason(raw).where(F.col("reason").isNotNull()).drop("day", "slot")


def roll_up(valid: DataFrame) -> DataFrame:
    """Sum distinct valid rows to one slice total per key.

    ``valid_rows`` has dealt its rows out by this key, so they are summed where they are.
    """
    return (valid.groupBy(F.col("task_id"), F.col("day").alias("pt_d"),
                          F.col("slot").alias("time_slice"))
            .agg(F.sum("req_cnt").alias("req_cnt"),
                 F.count(F.lit(1)).alias("row_cnt"),
                 F.max("ingest_ts").alias("last_ingest_ts")))


def slice_totals(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Slice totals of raw traffic, optionally only for days ``start..end``.

    The day bound is applied to the stored text column so that it is pushed to
    the Parquet scan and prunes day partitions.
    """
    if start is not None:
        raw = raw.where(day_key_range("pt_d", start, end))
    return roll_up(valid_rows(raw))


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic")


def read_slice_totals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Slice totals from the raw ``traffic`` table of ``data_dir``."""
    return slice_totals(read_traffic(spark, data_dir), start, end)


def outermost_day(raw: DataFrame, newest: bool = True):
    """The last (or first) day with a valid row in ``raw``, None if there is none.

    Day keys sort like the days they name. So the search takes the outermost key of eight
    letters, reading that column alone, and looks for one valid row of its day. Only where there
    is none, it goes on among the keys that name a day. Nothing is shuffled but one row a task.
    """
    outermost, inside = (F.max, Column.__lt__) if newest else (F.min, Column.__gt__)
    left = raw.where(F.length("pt_d") == 8)
    while key := left.agg(outermost("pt_d")).first()[0]:
        valid = with_reason(raw.where(F.col("pt_d") == key)).where(F.col("reason").isNull()).select("day").first()
        if valid:
            return valid.day
        left = raw.where(inside(F.col("pt_d"), key) & parse_day_key(F.col("pt_d")).isNotNull())
    return None


def newest_day(spark: SparkSession, data_dir: str, otherwise=None):
    """The last day with a valid traffic row, or ``otherwise`` if there is none."""
    return outermost_day(read_traffic(spark, data_dir)) or otherwise


def day_span(spark: SparkSession, data_dir: str):
    """The first and the last day with a valid traffic row, each None if there is none."""
    raw = read_traffic(spark, data_dir)
    return outermost_day(raw, newest=False), outermost_day(raw)


def load_slice_totals(raw: DataFrame, output_dir: str, quarantine_dir: str | None = None) -> None:
    """Write slice totals partitioned by day, and invalid rows with their reason.

    Only the day partitions present in this load are replaced.
    """
    raw = conform(raw, TRAFFIC, "traffic")
    if quarantine_dir is not None:
        (quarantined_rows(raw).write.mode("overwrite").partitionBy("reason")
         .parquet(quarantine_dir))
    (roll_up(valid_rows(raw)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pt_d").parquet(output_dir))
