"""Structured Streaming over bid events: slice totals, re-forecasts and pacing.

Events arrive in ``received_at`` order, re-delivered as exact copies and some
hours late. An event counts only if ``received_at <= ts + lateness``; that rule
is a property of the event, so the totals do not depend on how the stream is
cut into micro-batches. The watermark on ``ts`` uses the same delay: since an
event never arrives before it happens, no counted event can fall behind the
watermark, and both the de-duplication state (per event id) and the
aggregation state (per task and 30-minute window) are evicted once the
watermark passes them.

Sinks are batch logs (``slicecast.streaming.batchlog``): a batch is written to
its own folder, overwritten if the batch is replayed after a failure, and readers
take the row of the latest batch per key. That makes every sink idempotent and
a restart from the checkpoint neither loses nor double counts events. Days that
no event can change any more are merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.sources.tables import BID_EVENTS, read_stored
from slicecast.streaming.batchlog import BatchLog

DAY_US = 86_400_000_000
SLICE_US = 1_800_000_000


def utc_day(ts_us) -> F.Column:
    """UTC date of epoch microseconds (no session time zone involved)."""
    return F.date_from_unix_date(F.floor(ts_us / DAY_US).cast("int"))


def utc_slice(ts_us) -> F.Column:
    return F.floor(F.pmod(ts_us, F.lit(DAY_US)) / SLICE_US).cast("int")


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bid events as a file stream from a landing folder, or from one Parquet file.

    A single file is read through a glob on its name, with its folder as the
    base path, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(BID_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[t]")
    return reader.parquet(path)


def counted_events(events: DataFrame, lateness_minutes: int = 120) -> DataFrame:
    """Events received within the lateness limit, one per event id.

    Works on a stream or a table. Copies share every column, so de-duplicating
    on (event_id, ts) keeps exactly one of them while letting the watermark
    bound the state on a stream.
    """
    late_us = lateness_minutes * 60_000_000
    ok = F.unix_micros("received_at") <= F.unix_micros("ts") + late_us
    df = events.where(ok)
    if events.isStreaming:
        df = df.withWatermark("ts", f"{lateness_minutes} minutes")
    return df.dropDuplicates(["event_id", "ts"])


def slice_totals_of(events: DataFrame) -> DataFrame:
    """Sum counted events per task and 30-minute event-time window (a slice).

    The tumbling window is aligned to the epoch, so in UTC it is exactly the
    day's slice.
    """
    agg = (events.groupBy("task_id", F.window("ts", "30 minutes").alias("w"))
           .agg(F.sum("req_cnt").alias("req_cnt"), F.sum("win_cnt").alias("win_cnt"),
                F.sum("cost").alias("cost"), F.sum("value").alias("value"),
                F.count(F.lit(1)).alias("event_cnt")))
    start = F.unix_micros(F.col("w.start"))
    return agg.select("task_id", utc_day(start).alias("pt_d"), utc_slice(start).alias("time_slice"),
                      "req_cnt", "win_cnt", "cost", "value", "event_cnt")


SLICE_SCHEMA = ("task_id string, pt_d date, time_slice int, req_cnt bigint, win_cnt bigint, "
                "cost double, value double, event_cnt bigint")


def stream_day_cumulative(slices: DataFrame) -> DataFrame:
    """Day-to-date sums over a task's stream slices, current slice included
    (missing slices count 0)."""
    w = Window.partitionBy("task_id", "pt_d").orderBy("time_slice").rowsBetween(
        Window.unboundedPreceding, 0)
    return slices.withColumns({"req_cum": F.sum("req_cnt").over(w), "win_cum": F.sum("win_cnt").over(w),
                               "cost_cum": F.sum("cost").over(w), "value_cum": F.sum("value").over(w)})


def slice_log(out_dir: str) -> BatchLog:
    """The stream slices that ``run_event_stream`` keeps in ``out_dir``."""
    return BatchLog(f"{out_dir}/slices", SLICE_SCHEMA)


def closed_before(spark: SparkSession, source: str, out_dir: str, lateness_minutes: int = 120) -> dt.date | None:
    """The first UTC day that may still change.

    A day is closed once an event has arrived that is later than its end by the lateness limit:
    events come in the order of arrival, so no later one can count for it. The latest arrival is
    itself kept as a stream with a checkpoint, so each event is read once.
    """
    root = f"{out_dir}/arrivals"
    arrivals = read_event_stream(spark, source).agg(F.unix_micros(F.max("received_at")).alias("received_us"))
    (arrivals.writeStream.outputMode("complete").option("checkpointLocation", f"{out_dir}/_arrivals").trigger(availableNow=True)
     .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")).start().awaitTermination())
    day = utc_day(F.max("received_us") - lateness_minutes * 60_000_000)
    return read_stored(spark, root, "received_us bigint, batch_id bigint").agg(day).first()[0]


def run_event_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     lateness_minutes: int = 120, max_files_per_trigger: int | None = None,
                     on_batch: Callable[[SparkSession, DataFrame, int], None] | None = None,
                     available_now: bool = True, logs: Collection[BatchLog] = ()):
    """Run the slice stream from ``source`` into ``out_dir/slices``.

    Update mode emits the running totals of every slice a batch changed;
    ``on_batch(spark, touched_slices, batch_id)`` then lets later stages refresh
    what depends on them (forecasts, pacing state), after the slices are stored.
    With ``available_now``, the closed days of the slices and of ``logs``, which
    the later stages write, are merged once the available events are done.
    Returns the started query (already finished with ``available_now``).
    """
    slices = slice_log(out_dir)
    stream = slice_totals_of(counted_events(read_event_stream(spark, source, max_files_per_trigger),
                                            lateness_minutes))

    def handle(batch: DataFrame, batch_id: int) -> None:
        slices.write(batch, batch_id)
        if on_batch is not None:  # from the stored rows: using the batch again would run its state again
            stored = slices.batch(batch.sparkSession, batch_id)
            on_batch(batch.sparkSession, stored.select("task_id", "pt_d").distinct(), batch_id)

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        first_open = closed_before(spark, source, out_dir, lateness_minutes)
        for log in (slices, *logs) if first_open else ():
            log.merge(spark, first_open)
            log.remove_merged(spark)
    return query


def stream_slices(spark: SparkSession, out_dir: str, task_days: DataFrame | None = None) -> DataFrame:
    """The current stream slices written by ``run_event_stream``, optionally only
    those of the given task-days (the day filter prunes the stored partitions)."""
    log = slice_log(out_dir)
    if task_days is None:
        return log.current(spark)
    days = [r[0] for r in task_days.select("pt_d").distinct().collect()]
    return log.current(spark, days).join(task_days, ["task_id", "pt_d"], "left_semi").select(*log.columns)
