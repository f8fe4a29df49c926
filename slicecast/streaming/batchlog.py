"""Tables that a stream keeps current batch by batch, with closed days merged.

A stream that changes rows for weeks leaves a folder for every micro-batch. To
stay cheap to read, the batches of a closed day are merged into one table. Then
a reader needs that table and the batches since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.sources.tables import read_stored

KEY = ["task_id", "pt_d", "time_slice"]


def latest_per_key(log: DataFrame, key=KEY) -> DataFrame:
    """Rows of the latest micro-batch per key."""
    cols = [c for c in log.columns if c not in (*key, "batch_id")]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return log.groupBy(*key).agg(latest.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


class BatchLog:
    """Rows per task, day and slice, as the latest batch that changed them left them.

    A batch has a folder of its own, which a replay writes anew. A merge writes the rows of
    days into a new folder and then adds one file to the ledger. Until that file is there,
    readers take the days from their batches; from then on, from the merged table and the
    batches after it. So a stop at any point loses and doubles nothing, and batches that still
    come for a merged day count too. One writer at a time.
    """

    LEDGER = "pt_d date, last_batch bigint, merge_id string"

    def __init__(self, root: str, schema: str):
        self.root, self.schema = root.rstrip("/"), schema
        self.columns = [c.split()[0] for c in schema.split(", ")]
        self.made: dict[int, str] = {}  # folders of the batches written by this object

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, partitioned by day so that readers can skip days."""
        self.made[batch_id] = f"{self.root}/batches/batch_id={batch_id}"
        rows.select(*self.columns).write.mode("overwrite").partitionBy("pt_d").parquet(self.made[batch_id])

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_stored(spark, f"{self.root}/batches/batch_id={batch_id}", self.schema)

    def _batches(self, spark: SparkSession) -> DataFrame:
        return read_stored(spark, f"{self.root}/batches", f"{self.schema}, batch_id bigint")

    def merged_days(self, spark: SparkSession) -> dict[dt.date, tuple[int, str]]:
        """The last batch and the folder of each merged day, as many as the calendar has."""
        ledger = read_stored(spark, f"{self.root}/ledger", self.LEDGER)
        last = ledger.groupBy("pt_d").agg(F.max(F.struct("last_batch", "merge_id")).alias("m"))
        return {r.pt_d: tuple(r.m) for r in last.collect()}

    def _open(self, spark: SparkSession, days: Collection[dt.date] | None) -> tuple[DataFrame, DataFrame]:
        """The merged rows and those of the batches since; only the partitions that hold them are read."""
        merged = {d: m for d, m in self.merged_days(spark).items() if days is None or d in days}
        since, table = self._batches(spark), read_stored(spark, f"{self.root}/merged", f"{self.schema}, merge_id string, batch_id bigint")
        if days is not None:
            since = since.where(F.col("pt_d").isin(list(days)))
        if not merged:
            return table.where("false").drop("merge_id"), since
        at = lambda i: F.element_at(F.create_map(*[F.lit(x) for d, m in merged.items() for x in (d, m[i])]), F.col("pt_d"))
        return table.where(F.col("merge_id") == at(1)).drop("merge_id"), since.where(F.coalesce(F.col("batch_id") > at(0), F.lit(True)))

    def current(self, spark: SparkSession, days: Collection[dt.date] | None = None) -> DataFrame:
        """The latest row of each key, optionally only of the given days."""
        merged, since = self._open(spark, days)
        return latest_per_key(merged.unionByName(since)).select(*self.columns)

    def merge(self, spark: SparkSession, before: dt.date) -> None:
        """Merge every day before ``before`` that has batches since its last merge."""
        _, since = self._open(spark, None)
        new = {r.pt_d: r.last for r in since.where(F.col("pt_d") < F.lit(before)).groupBy("pt_d").agg(F.max("batch_id").alias("last")).collect()}
        if not new:
            return
        merge_id = uuid.uuid4().hex
        last = F.element_at(F.create_map(*[F.lit(x) for pair in new.items() for x in pair]), F.col("pt_d"))
        (self.current(spark, new).withColumn("batch_id", last).repartition("pt_d")
         .write.partitionBy("pt_d").parquet(f"{self.root}/merged/merge_id={merge_id}"))
        entries = spark.createDataFrame([(day, n, merge_id) for day, n in new.items()], self.LEDGER)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def remove_merged(self, spark: SparkSession) -> None:
        """Remove the batches of which every day is merged.

        Only batches that this object wrote go; those of an earlier run stay, unread. Call it
        when readers opened before the last merge have ended.
        """
        _, since = self._open(spark, None)
        needed = {r.batch_id for r in since.select("batch_id").distinct().collect()}
        for batch_id in [b for b in self.made if b not in needed]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(batch_id))
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
