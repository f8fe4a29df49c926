"""Ingest jobs: slice-total loads, late-row merges, data quality and issued
forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.session import new_work_dir
from slicecast.sources.reference import current_issues, is_shadow, merge_issues, read_issues
from slicecast.sources.tables import TRAFFIC, read_stored, read_table
from slicecast.sources.traffic import (
    load_slice_totals,
    read_slice_totals,
    roll_up,
    valid_rows,
    with_reason,
)

TOTAL_COLUMNS = ["task_id", "pt_d", "time_slice", "req_cnt", "row_cnt", "last_ingest_ts"]
TOTALS = "task_id string, time_slice int, req_cnt bigint, row_cnt bigint, last_ingest_ts timestamp, pt_d date"
RAW_COLUMNS = [f.name for f in TRAFFIC.fields]


def traffic_slice_load(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Load raw traffic: quarantine invalid rows with their reason, write one
    total per task, day and slice partitioned by day, and return the written
    totals."""
    if output_dir is None:
        work = new_work_dir(spark, "traffic_slice_load")
        output_dir, quarantine_dir = f"{work}/slice_totals", f"{work}/quarantine"
    load_slice_totals(read_table(spark, data_dir, "traffic"), output_dir, quarantine_dir)
    return read_stored(spark, output_dir, TOTALS).select(*TOTAL_COLUMNS)


def traffic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row counts by quarantine reason, repeat and late landing.

    Repeats are found by counting copies per full raw row; every copy but one is
    a repeat. Rows are dealt out by every column before they are counted: a hot
    task spreads evenly, and no task gathers the rows of a whole file split, of
    which hardly any are alike. Invalid rows keep their reason on every copy. A valid row is late when it landed 24 hours or more after its slice
    ended, computed on epoch microseconds so no session time zone is involved.
    """
    raw = read_table(spark, data_dir, "traffic").repartition(*RAW_COLUMNS)
    copies = with_reason(raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    slice_end = (F.unix_date("day").cast("bigint") * 86_400_000_000
                 + (F.col("slot").cast("bigint") + 1) * 1_800_000_000)
    late = F.unix_micros("ingest_ts") >= slice_end + 86_400_000_000
    invalid = F.col("reason").isNotNull()
    first = F.coalesce(F.col("reason"), F.when(late, F.lit("late")).otherwise(F.lit("ok")))
    parts = F.array(
        F.struct(first.alias("reason"),
                 F.when(invalid, F.col("_n")).otherwise(F.lit(1).cast("bigint")).alias("rows")),
        F.struct(F.lit("repeat").alias("reason"),
                 F.when(invalid, F.lit(0).cast("bigint")).otherwise(F.col("_n") - 1).alias("rows")))
    long = (copies.select("pt_d", "req_cnt", F.inline(parts))
            .where(F.col("rows") > 0))
    return (long.groupBy("pt_d", "reason")
            .agg(F.sum("rows").alias("row_cnt"),
                 F.sum(F.col("req_cnt") * F.col("rows")).alias("req_cnt")))


class SliceTotalStore:
    """Slice totals kept current as traffic batches land.

    ``totals`` holds the slice totals, ``rows`` a digest of every merged row, so that a copy
    landing later is known, and ``ledger`` which days each merged batch touched. A merge writes
    the new totals of the touched days and no others; a day's totals are those of the last batch
    that touched it. The ledger comes last, in one file: until it is written the batch has no
    effect, so a stop at any point is repaired by merging the batch again, and merging a recorded
    batch changes nothing. One writer at a time. Replaced totals stay on disk for running readers.
    """

    LEDGER = "seq int, batch_id string, pt_d date"
    ROWS = "row_id binary, batch_id string, pt_d date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        return read_stored(self.spark, f"{self.root}/{name}", schema)

    def merge(self, batch_id: str, raw_batch: DataFrame) -> None:
        """Merge one batch of raw traffic rows (any order, any cut)."""
        ledger = self._stored("ledger", self.LEDGER)
        if not ledger.where(F.col("batch_id") == batch_id).isEmpty():
            return
        days = [r.day for r in with_reason(raw_batch).where("reason is null").select("day").distinct().collect()]
        earlier = F.col("pt_d").isin(days) & (F.col("batch_id") != batch_id)  # a stopped try of this batch is written anew
        merged = F.broadcast(ledger.select("batch_id", "pt_d"))
        known = self._stored("rows", self.ROWS).where(earlier).join(merged, ["batch_id", "pt_d"], "left_semi")

        # Times count in microseconds since the epoch: their text would depend on the session's time zone and be cut to milliseconds.
        typed = [F.unix_micros(c).alias(c) if c == "ingest_ts" else F.col(c) for c in RAW_COLUMNS]
        digest = F.unhex(F.sha2(F.to_json(F.struct(*typed)), 256))
        new = (valid_rows(raw_batch).withColumns({"row_id": digest, "pt_d": F.col("day")})
               .join(known.select("pt_d", "row_id"), ["pt_d", "row_id"], "left_anti")
               .select("task_id", "day", "slot", "req_cnt", "ingest_ts", "row_id", "pt_d").persist())  # both tables are written from it
        old = self.totals().where(F.col("pt_d").isin(days))
        totals = (old.unionByName(roll_up(new)).groupBy("task_id", "pt_d", "time_slice")
                  .agg(F.sum("req_cnt").alias("req_cnt"), F.sum("row_cnt").alias("row_cnt"),
                       F.max("last_ingest_ts").alias("last_ingest_ts")))
        for name, table in (("totals", totals), ("rows", new.select("row_id", "pt_d"))):
            table.write.mode("overwrite").partitionBy("pt_d").parquet(f"{self.root}/{name}/batch_id={batch_id}")
        new.unpersist()
        seq = (ledger.agg(F.max("seq")).first()[0] or 0) + 1
        entries = self.spark.createDataFrame([(seq, batch_id, day) for day in days or [None]], self.LEDGER)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def totals(self) -> DataFrame:
        """Current slice totals of everything merged."""
        last = self._stored("ledger", self.LEDGER).groupBy("pt_d").agg(F.max_by("batch_id", "seq").alias("batch_id"))
        return self._stored("totals", f"{TOTALS}, batch_id string").join(F.broadcast(last), ["pt_d", "batch_id"], "left_semi").select(*TOTAL_COLUMNS)


def ingest_cuts(raw: DataFrame, n_batches: int) -> list:
    """Cut points of ``ingest_ts`` splitting raw rows into about equal batches,
    from Spark's approximate quantiles (no rows reach the driver)."""
    if n_batches <= 1:
        return []
    qs = [i / n_batches for i in range(1, n_batches)]
    cuts = raw.select(F.percentile_approx("ingest_ts", qs, 1000).alias("q")).first()["q"]
    return sorted(set(cuts))


def traffic_late_merge(spark: SparkSession, data_dir: str, n_batches: int = 4,
                       store_dir: str | None = None) -> DataFrame:
    """Replay the traffic table as landing batches cut by ``ingest_ts`` and merge
    each into the slice-total store; return the stored totals."""
    raw = read_table(spark, data_dir, "traffic")
    store = SliceTotalStore(spark, store_dir or new_work_dir(spark, "traffic_late_merge"))
    cuts = ingest_cuts(raw, n_batches)
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingest_ts") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingest_ts") <= F.lit(hi))
        store.merge(f"batch-{i:05d}", raw.where(cond))
    return store.totals()


def forecast_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest non-shadow issue per task-day with at least two issues."""
    issues = read_issues(spark, data_dir).where(F.col("forecast_req").isNotNull())
    by = ["task_id", "pt_d"]
    d = (issues.groupBy(*by)
         .agg(F.count(F.lit(1)).alias("issue_cnt"),
              F.min_by("forecast_req", "issued_at").alias("first_forecast"),
              F.max_by("forecast_req", "issued_at").alias("last_forecast"),
              F.max("issued_at").alias("last_issued_at"))
         .where(F.col("issue_cnt") >= 2))
    return d.select(*by, "issue_cnt", "first_forecast", "last_forecast",
                    (F.col("last_forecast") - F.col("first_forecast")).alias("revision"),
                    "last_issued_at")


def forecast_issue_current(spark: SparkSession, data_dir: str, n_batches: int = 3,
                           store_dir: str | None = None) -> DataFrame:
    """Current full-day forecast per task-day, kept by upserting issue batches.

    Issues are replayed in batches cut by issue time, in reverse order, to show
    that a later issue replaces an earlier one and never the reverse. Each batch
    is added to the stored issues, and the current-forecast table gets its
    touched days anew from them, copies of an issue counting once. Both tables
    lie in ``store_dir``; a later call continues from what they hold, and
    repeating a stopped batch changes nothing.
    """
    raw = read_table(spark, data_dir, "daily_forecasts")
    issues = raw.where(~is_shadow(F.col("model_version")))
    root = store_dir or new_work_dir(spark, "forecast_issue_current")
    cuts = ingest_cuts(issues.select(F.col("issued_at").alias("ingest_ts")), n_batches)
    bounds = [None, *cuts, None]
    columns = ["task_id", "pt_d", "forecast_req", "model_version", "issued_at", "issue_cnt"]
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:], strict=True))):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("issued_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("issued_at") <= F.lit(hi))
        batch = issues.where(cond)
        batch.write.mode("append").partitionBy("pt_d").parquet(f"{root}/issues")
        stored = merge_issues(None, spark.read.schema(issues.schema).parquet(f"{root}/issues"))
        touched = stored.join(F.broadcast(batch.select("pt_d").distinct()), "pt_d", "left_semi")
        current = current_issues(touched).select(columns)
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pt_d").parquet(f"{root}/current"))
    return spark.read.schema(current.schema).parquet(f"{root}/current").select(columns)


def daily_forecast_accuracy(spark: SparkSession, data_dir: str, start="2026-05-04",
                            end="2026-06-14") -> DataFrame:
    """MAE, RMSE, WAPE and SMAPE of the issued forecasts in force, per model version."""
    from slicecast.config import as_date
    from slicecast.operators.scoring import point_metric_aggs
    s, e = as_date(start), as_date(end)
    cur = (current_issues(read_issues(spark, data_dir))
           .where(F.col("forecast_req").isNotNull() & F.col("pt_d").between(F.lit(s), F.lit(e))))
    actual = (read_slice_totals(spark, data_dir, s, e)
              .groupBy("task_id", "pt_d").agg(F.sum("req_cnt").alias("_a")))
    pairs = (cur.join(actual, ["task_id", "pt_d"], "left")
             .select("model_version", F.col("forecast_req").alias("f"),
                     F.coalesce(F.col("_a"), F.lit(0)).cast("double").alias("a")))
    aggs = point_metric_aggs("f", "a")
    return (pairs.groupBy("model_version").agg(*aggs)
            .select("model_version", F.col("n").alias("task_day_cnt"), "mae", "rmse", "wape", "smape"))

