"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length are rotated to their principal dimensions and sorted by
the cells of a grid over the leading ones, with cells as wide as the largest
distance that still links. The sorted sequence is cut into blocks. Two blocks
are compared only if their leading dimensions come near enough, and then by
halving both sequences until a part is provably distant or small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.components import components
from slicecast.llm.tables import read, written

MIN_COSINE = 0.95
GRID_DIMENSIONS = 8
BLOCK = 4096
LEAF = 512
ROTATION_SAMPLE = 5000

_BLOCKS = "block long, place int, first_id long, copies long, size int, vector binary, low array<double>, high array<double>"


def _rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes for each vector size, from a bounded sample; they steer the order only, never the links."""
    sample = vectors.orderBy(F.xxhash64("first_id")).limit(ROTATION_SAMPLE).select("embedding").collect()
    by_size: dict[int, list] = {}
    for r in sample:
        by_size.setdefault(len(r.embedding), []).append(r.embedding)
    axes = {}
    for size, rows in by_size.items():
        unit = np.array(rows, dtype=np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _rotated(axes: dict[int, np.ndarray], width: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                unit = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                unit = unit @ axes[size] if size in axes else unit
                lead = np.zeros((len(rows), GRID_DIMENSIONS))
                lead[:, :min(size, GRID_DIMENSIONS)] = unit[:, :GRID_DIMENSIONS]
                cells = np.floor(lead / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("first_id").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)), pa.array(np.full(len(rows), size, dtype=np.int32)),
                    pa.array(cells.tolist(), pa.list_(pa.int32())), pa.array([v.tobytes() for v in unit], pa.binary())], names=["first_id", "copies", "size", "cell", "vector"])
    return run


def _blocks(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut one sorted range into blocks of vectors of one size, with the bounds of their leading dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal made
            made += 1
            size = rows.column("size")[0].as_py()
            lead = np.array([np.frombuffer(v.as_py(), count=min(size, GRID_DIMENSIONS)) for v in rows.column("vector")])
            n = len(rows)
            bound = lambda x: pa.array([x.tolist()] * n, pa.list_(pa.float64()))
            own = rows.combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, made)), pa.array(np.arange(n, dtype=np.int32)), own.column("first_id"), own.column("copies"), own.column("size"), own.column("vector"),
                                               bound(lead.min(axis=0)), bound(lead.max(axis=0))], names=["block", "place", "first_id", "copies", "size", "vector", "low", "high"])

        def cut(rows: pa.Table, all_of_it: bool) -> Iterator[pa.RecordBatch | pa.Table]:
            while len(rows):
                same = rows.column("size").to_numpy() == rows.column("size")[0].as_py()
                end = min(most, len(same) if same.all() else int(same.argmin()))
                if end == len(rows) and end < most and not all_of_it:
                    break
                yield block(rows.slice(0, end))
                rows = rows.slice(end)
            yield rows

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= most:
                *done, rest = cut(pa.Table.from_batches(waiting), False)
                yield from done
                waiting = rest.to_batches()
        if waiting:
            yield from [*cut(pa.Table.from_batches(waiting), True)][:-1]
    return run


def _compare(min_cosine: float, small: int) -> Callable[[tuple, pa.Table], pa.Table]:
    reach = 2 - 2 * min_cosine + 1e-9  # squared distance of linked unit vectors

    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = (k.as_py() for k in key)
        table = table.sort_by([("block", "ascending"), ("place", "ascending")])
        ids, copies, block = (table.column(c).to_numpy() for c in ("first_id", "copies", "block"))
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        lead = vectors[:, :GRID_DIMENSIONS]
        group = np.arange(len(ids))
        counts = np.zeros(len(ids), dtype=np.int64)
        links = []

        def distant(a: slice, b: slice) -> bool:
            gap = np.maximum(0, np.maximum(lead[a].min(0) - lead[b].max(0), lead[b].min(0) - lead[a].max(0)))
            return float(gap @ gap) > reach

        def leaf(a: slice, b: slice) -> None:
            near = vectors[a] @ vectors[b].T >= min_cosine
            if a == b:
                np.fill_diagonal(near, False)
            counts[a] += near @ copies[b]
            if a != b:
                counts[b] += copies[a] @ near
            rows, columns = np.nonzero(near)
            rows, columns = rows + a.start, columns + b.start
            while len(rows := rows[keep := group[rows] != group[columns]]):
                columns = columns[keep]
                one, other = int(rows[0]), int(columns[0])
                links.append((ids[one], ids[other]))
                group[group == group[other]] = group[one]

        def join(a: slice, b: slice) -> None:
            if a.stop <= a.start or b.stop <= b.start or (a != b and distant(a, b)):
                return
            if a.stop - a.start <= small and b.stop - b.start <= small:
                leaf(a, b)
                return
            halves = [[slice(s.start, m := (s.start + s.stop) // 2), slice(m, s.stop)] for s in (a, b)]
            for i, x in enumerate(halves[0]):
                for j, y in enumerate(halves[1]):
                    if a != b or i <= j:
                        join(x, y)

        middle = int(np.searchsorted(block, right)) if left != right else 0
        join(slice(0, middle or len(ids)), slice(middle, len(ids)))
        found = np.flatnonzero(counts)
        return pa.table({"a": pa.array([*ids[found].tolist(), *(int(a) for a, _ in links)], pa.int64()),
                         "b": pa.array([*[None] * len(found), *(int(b) for _, b in links)], pa.int64()),
                         "n": pa.array([*counts[found].tolist(), *[0] * len(links)], pa.int64())})
    return run


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK, leaf: int = LEAF) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) of equal size whose cosine is at least ``min_cosine``.

    Returns a row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable by links) and kept (whether that is
    the row itself). Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing, as do rows without vec_id. Equal
    vectors are compared once and counted as often as they occur. ``block`` vectors make a
    block, and parts of up to ``leaf`` are compared without further halving.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector_join")
    width = math.sqrt(2 - 2 * min_cosine) + 1e-9
    placed = distinct.mapInArrow(_rotated(_rotations(distinct), width), "first_id long, copies long, size int, cell array<int>, vector binary")
    order = ["size", "cell", "first_id"]
    blocks = written(placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell").mapInArrow(_blocks(block), _BLOCKS), "vector_join")

    bounds = blocks.where("place = 0").select("block", "size", "low", "high")
    # Blocks meet on the grid cells of the first dimension that each one reaches.
    reach = bounds.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low")[0] / width), F.floor(F.col("high")[0] / width))))
    near = reach.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))).select("cell", "size", *(F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")))
    gap = lambda low, high: F.zip_with(low, high, lambda x, y: F.greatest(F.lit(0.0), x - y))
    squares = lambda gaps: F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x)
    apart = squares(gap("low", "other_high")) + squares(gap("other_low", "high"))
    pairs = (reach.join(near, ["size", "cell"]).where((F.col("block") <= F.col("other_block")) & (apart <= 2 - 2 * min_cosine + 1e-9))
             .select(F.col("block").alias("left"), F.col("other_block").alias("right")).distinct())
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    found = written(sides.join(blocks.drop("low", "high", "size"), "block").groupBy("left", "right").applyInArrow(_compare(min_cosine, leaf), "a long, b long, n long"), "vector_join")

    groups = components(found.where("b is not null")).toDF("first_id", "component_id")
    totals = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    known = distinct.join(totals, "first_id", "left").join(groups, "first_id", "left")
    usable_id = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    return (rows.withColumn("embedding", usable_id).join(known, "embedding", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                    F.coalesce("component_id", "first_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the rows of ``embeddings`` with a cosine of at least 0.95."""
    return linked_vectors(read(spark, data_dir, "embeddings"))
