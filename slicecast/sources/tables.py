"""Declared schemas of the input tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAFFIC = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("pt_d", T.StringType()),
    T.StructField("time_slice", T.StringType()),
    T.StructField("req_cnt", T.LongType()),
    T.StructField("placement", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

BID_LOG = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("pt_d", T.StringType()),
    T.StructField("time_slice", T.IntegerType()),
    T.StructField("req_cnt", T.LongType()),
    T.StructField("eligible_cnt", T.LongType()),
    T.StructField("win_cnt", T.LongType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

BID_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("req_cnt", T.LongType()),
    T.StructField("win_cnt", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("industry", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("target_cpa", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

BID_TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("pt_d", T.DateType()),
    T.StructField("time_slice", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("req_cnt", T.LongType()),
    T.StructField("win_cnt", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

DAILY_FORECASTS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("pt_d", T.DateType()),
    T.StructField("forecast_req", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
])

DAY_CALENDAR = T.StructType([
    T.StructField("pt_d", T.DateType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("is_promotion", T.BooleanType()),
    T.StructField("holiday_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "traffic": TRAFFIC,
    "bid_log": BID_LOG,
    "bid_events": BID_EVENTS,
    "bid_trials": BID_TRIALS,
    "tasks": TASKS,
    "daily_forecasts": DAILY_FORECASTS,
    "day_calendar": DAY_CALENDAR,
}


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Fails before any job runs when a column is missing. A cast to the type a
    column already has is dropped by the optimizer, so filters on the result
    still reach the Parquet scan.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnError(f"{name} lacks required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = df[have[f.name.lower()]]
        cols.append((src if df.schema[have[f.name.lower()]].dataType == f.dataType
                     else src.cast(f.dataType)).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name)


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that a job keeps at ``path``; empty if nothing was written there yet.

    Only a missing folder counts as empty. Any other read error is raised, so a storage fault
    cannot pass for a fresh start.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def day_key_range(column: str, start, end):
    """Filter on a ``yyyyMMdd`` text partition column by literal text bounds.

    Valid day keys sort like the days they name, so the text range keeps every
    valid key of the day range; it is pushed to the scan and later validation
    removes anything else that falls inside it.
    """
    return F.col(column).between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))
