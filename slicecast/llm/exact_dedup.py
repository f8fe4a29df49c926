"""Exact duplicates by sorting the corpus on content.

Sampled splitters deal the normalised texts out by range, Spark's external sort
places equal texts next to each other, and one pass over each sorted range
compares every text in full with its neighbour. A group that crosses a range's
end is joined up by digest from the two outermost runs of each range, so no
group has to fit into one task, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read, written

SPLITTER_CHARS = 64

_RUNS = "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, outermost boolean, range int"


def normalised(text):
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the runs of equal neighbours in one sorted range; keeps ids of one run in memory, never its texts."""
    part = TaskContext.get().partitionId()
    seen_first = False
    ids, text, digest = [], None, None  # of the run that is still open

    def labelled(ids: pa.Array, digests: pa.Array, starts: np.ndarray, outermost: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.r_[starts, len(ids)])
        kept = np.zeros(len(ids), dtype=bool)
        kept[starts] = True
        return pa.RecordBatch.from_arrays([
            ids, digests, ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
            pa.array(kept), pa.array(np.repeat(outermost, sizes)), pa.array(np.full(len(ids), part, dtype=np.int32)),
        ], names=["doc_id", "text_sha256", "keep_id", "group_size", "kept", "outermost", "range"])

    def closed() -> pa.RecordBatch:
        run = pa.concat_arrays(ids)
        return labelled(run, pa.array([digest] * len(run), pa.string()), np.array([0]), np.array([True]))

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        new = np.ones(batch.num_rows, dtype=bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text is None or texts[0].as_py() != text
        starts = np.flatnonzero(new)
        cut = starts[0] if len(starts) else batch.num_rows
        if cut:
            ids.append(batch.column("doc_id")[:cut])
        if not len(starts):
            continue
        last = starts[-1]
        if ids:
            done = closed()
            yield done if not seen_first else done.set_column(5, "outermost", pa.array(np.zeros(len(done), dtype=bool)))
            seen_first = True
        if last > starts[0]:
            inner = starts[:-1] - starts[0]
            outermost = np.zeros(len(inner), dtype=bool)
            outermost[0] = not seen_first
            seen_first = True
            span = slice(starts[0], last)
            yield labelled(batch.column("doc_id")[span], batch.column("text_sha256")[span], inner, outermost)
        ids, text, digest = [batch.column("doc_id")[last:]], texts[int(last)].as_py(), batch.column("text_sha256")[int(last)].as_py()
    if ids:
        yield closed()


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    Returns a row per input row: doc_id, keep_id (the group's smallest doc_id),
    group_size, kept and text_sha256 of the normalised text. Exactly one row of
    a group is kept, also if ids repeat; a null id sorts last, so it is kept
    only in a group without ids. A null text equals an empty one. Other columns
    are ignored, and an empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    # Splitters hold the text's beginning and digest, so that a sample of them stays small whatever the texts' lengths.
    rows = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"))
            .withColumn("head", F.substring("text", 1, SPLITTER_CHARS)))
    order = [F.col("head"), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    runs = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("doc_id", "text", "text_sha256").mapInArrow(_equal_runs, _RUNS), "exact_dedup")
    # At most two runs of a range are outermost, so this table is bounded by the number of ranges.
    crossing = (runs.where("outermost and kept").groupBy("text_sha256")
                .agg(F.sum("group_size").alias("all_size"),
                     F.min(F.struct(F.col("keep_id").isNull().alias("no_id"), "keep_id", "range")).alias("first")))
    joined = runs.join(F.broadcast(crossing), "text_sha256", "left")
    crosses = F.col("outermost") & F.col("first").isNotNull()
    return joined.select(
        "doc_id",
        F.when(crosses, F.col("first.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(crosses, F.col("all_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~crosses | (F.col("first.range") == F.col("range")))).alias("kept"),
        "text_sha256")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rows of ``documents`` are copies of an earlier one, and which row of each group stays."""
    return exact_groups(read(spark, data_dir, "documents"))
