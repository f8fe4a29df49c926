"""Mine hard negatives: rows of another label that score nearly as high as a positive does.

The search for the highest inner products follows LEMP. Rows are sorted by
length into buckets, the longest first. The best scores found so far tell what a
later row must reach, so a bucket of rows too short for that is skipped. Within
a bucket, each coordinate has a sorted list. What a row must reach bounds the
values that it can have in an anchor's largest coordinates, its focus. Only rows
within all of these ranges are multiplied out. Where the ranges exclude little,
as for vectors spread evenly in all directions, whole buckets are multiplied.

Components are held as whole multiples of 1/``SCALE``, so scores are whole
numbers, and ties are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicecast.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
BAND = (50, 95)  # a negative's score in percent of the positive's
ANCHORS = 2048  # of a block
BUCKET_BITS = 13  # a bucket holds up to 2**13 rows
LEAF = 1024
FOCUS = 3
LEADING = 1 / 32  # share of the buckets that is searched first

_FOUND = "anchor_id long, band int, row_id long, score long"


def _whole_numbers(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(scale * np.asarray(v.values, dtype=np.float64)) for v in batch.column("embedding")]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"), pa.array([len(v) for v in vectors], pa.int32()),
                pa.array([float(np.linalg.norm(v)) for v in vectors], pa.float64()), pa.array([v.tobytes() for v in vectors], pa.binary())],
                names=["vec_id", "label", "size", "length", "vector"])
    return run


def _matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("vector").to_pylist()), dtype=np.float64).reshape(len(table), -1)


def _scores(anchors: np.ndarray, length: np.ndarray, focus: np.ndarray, least: np.ndarray, rows: np.ndarray, row_length: np.ndarray) -> np.ndarray:
    """Inner products of anchors and rows; minus infinity where one is provably below the anchor's ``least``."""
    scores = np.full((len(anchors), len(rows)), -np.inf)
    most = length * row_length.max()
    open_ = least <= most * (1 + 1e-9)
    bounded = np.flatnonzero(open_ & (least > 0))
    whole = open_ & (least <= 0)
    if len(bounded):
        unit = rows / np.maximum(row_length, 1e-300)[:, None]
        order = np.argsort(unit, axis=0)
        ranges = np.zeros((len(bounded), FOCUS, 2), dtype=np.int64)
        angle = np.arccos(np.minimum(1, least[bounded] / most[bounded]))
        for place in range(focus.shape[1]):
            axis = focus[bounded, place]
            own = np.arccos(np.clip(anchors[bounded, axis] / length[bounded], -1, 1))
            low, high = np.cos(np.minimum(np.pi, own + angle)) - 1e-9, np.cos(np.maximum(0, own - angle)) + 1e-9
            for a in np.unique(axis):
                at = np.flatnonzero(axis == a)
                values = unit[order[:, a], a]
                ranges[at, place] = np.stack([np.searchsorted(values, low[at], "left"), np.searchsorted(values, high[at], "right")], axis=1)
        ranges = ranges[:, :focus.shape[1]]
        few = np.diff(ranges, axis=2).min(axis=(1, 2)) < len(rows) / 8
        whole[bounded[~few]] = True
        for i, own in zip(bounded[few], ranges[few], strict=True):
            inside = np.bincount(np.concatenate([order[a:b, axis] for axis, (a, b) in zip(focus[i], own, strict=True)]), minlength=len(rows)) == len(own)
            scores[i, inside] = rows[inside] @ anchors[i]
    scores[whole] = anchors[whole] @ rows.T
    return scores


def _search(same_label: bool, most: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The ``most`` best rows of one bucket for each band of each anchor."""
    def run(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            ids, labels, length, q = (anchors.column("anchor_id").to_numpy(), anchors.column("label").to_numpy(), anchors.column("length").to_numpy(), _matrix(anchors))
            bands = anchors.column("bands").to_pylist()
            numbers = np.full((len(ids), max(map(len, bands))), -1)
            low, high = np.full(numbers.shape, np.inf), np.full(numbers.shape, -np.inf)
            for i, own in enumerate(bands):
                for j, b in enumerate(own):
                    numbers[i, j], low[i, j], high[i, j] = b["band"], b["low"], b["high"]
            focus = np.argsort(-np.abs(q), axis=1)[:, :FOCUS]
            rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
            for start in range(0, len(rows), LEAF):
                part = rows.slice(start, LEAF).sort_by("vec_id")  # of equal scores, the one further left comes first
                row_ids, n = part.column("vec_id").to_numpy(), len(part)
                scores = _scores(q, length, focus, low.min(axis=1), _matrix(part), part.column("length").to_numpy())
                same = labels[:, None] == part.column("label").to_numpy()
                scores[(~same | (ids[:, None] == row_ids)) if same_label else same] = -np.inf
                for j in range(numbers.shape[1]):
                    fits = np.where((scores >= low[:, j, None]) & (scores <= high[:, j, None]), scores, -np.inf)
                    ranked = fits * n - np.arange(n)
                    if n > most:
                        last = np.partition(ranked, n - most, axis=1)[:, n - most]
                        low[:, j] = np.maximum(low[:, j], np.where(np.isfinite(last), np.ceil(last / n), -np.inf))
                        ranked = np.where(ranked >= last[:, None], ranked, -np.inf)
                    i, row = np.nonzero(np.isfinite(ranked))
                    found.append((ids[i], numbers[i, j], row_ids[row], fits[i, row].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"anchor_id": columns[0], "band": columns[1].astype(np.int32), "row_id": columns[2], "score": columns[3]})
    return run


def _top(found: DataFrame, most: int) -> DataFrame:
    best_first = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def _best(anchors: DataFrame, bands: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of every band (anchor_id, band, low, high), with their rank from 1.

    The buckets of the longest rows are searched first, to learn what the others' rows must reach.
    """
    buckets = rows.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    last = buckets.agg(F.percentile_approx("bucket", LEADING)).first()[0]

    def search(bands: DataFrame, buckets: DataFrame) -> DataFrame:
        asked = anchors.join(bands.groupBy("anchor_id").agg(F.collect_list(F.struct("band", "low", "high")).alias("bands"), F.min("low").alias("least")), "anchor_id")
        blocks = asked.groupBy("size", "block").agg(F.min(F.when(F.col("least") > 0, F.col("least") / F.col("length")).otherwise(0.0)).alias("needed"))
        # The list of buckets is 8,192 times shorter than the table: a billion vectors make 3 MB of it.
        pairs = blocks.join(F.broadcast(buckets), "size").where(F.col("longest") * (1 + 1e-9) >= F.col("needed")).select("size", "block", "bucket")
        meet = ["size", "block", "bucket"]
        left = asked.join(pairs, ["size", "block"]).select(*meet, "anchor_id", "label", "length", "vector", "bands")
        names = [*meet, "vec_id", "label", "length", "vector"]
        right = rows.join(pairs, ["size", "bucket"]).select(*names).toDF(*names)
        return left.groupBy(meet).cogroup(right.groupBy(meet)).applyInArrow(_search(same_label, most), _FOUND)

    if last is None:
        return _top(rows.sparkSession.createDataFrame([], _FOUND), most)
    first = written(_top(search(bands, buckets.where(F.col("bucket") <= last)), most), "hard_negatives")
    reached = first.where(F.col("rank") == most).select("anchor_id", "band", F.col("score").cast("double").alias("reached"))
    raised = bands.join(reached, ["anchor_id", "band"], "left").withColumn("low", F.greatest("low", F.coalesce("reached", "low"))).drop("reached")
    return written(_top(first.drop("rank").union(search(raised, buckets.where(F.col("bucket") > last))), most), "hard_negatives")


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, scale: int = SCALE) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that fulfil ``is_anchor``.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product. For each, the result holds up to ``negatives`` rows of
    other labels, best first, whose score lies within ``band`` percent of the
    positive's: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Of equal scores the smaller vec_id comes first.

    Rows without vec_id, label or vector, or with a null or non-finite component,
    take no part. Of rows that share a vec_id one takes part. Vectors of
    different sizes don't meet. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    order = [F.col("size"), F.desc("length"), F.col("vec_id")]
    rows = written(one.mapInArrow(_whole_numbers(scale), "vec_id long, label long, size int, length double, vector binary")
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("bucket", F.shiftright(F.monotonically_increasing_id(), BUCKET_BITS)), "hard_negatives")
    chosen = rows.where(is_anchor)
    blocks = max(1, -(-chosen.count() // ANCHORS))
    anchors = written(chosen.select(F.col("vec_id").alias("anchor_id"), "label", "size", "length", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")), "hard_negatives")

    unbounded = anchors.select("anchor_id", F.lit(0).alias("band"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = _best(anchors, unbounded, rows, True, positives).select("anchor_id", F.col("rank").alias("band"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    within = near.select("anchor_id", "band", F.ceil(score * band[0] / 100).cast("double").alias("low"), F.floor(score * band[1] / 100).cast("double").alias("high"))
    hard = _best(anchors, within.where("low <= high"), rows, False, negatives)
    return hard.join(near, ["anchor_id", "band"]).select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
