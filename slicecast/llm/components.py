"""Connected components of a link table: contraction over the cluster, and one task for the small rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecast.llm.tables import written

ONE_TASK_LINKS = 250_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of a task's links is connected with."""
    links = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    parent = list(range(len(nodes)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in ends.reshape(2, -1).T.tolist():
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[[top(i) for i in range(len(nodes))]])], names=["node", "to"])


def components(links: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """Component of every id in ``links`` (a, b; whole numbers): columns node and component_id, its smallest member.

    In each round every node moves to the neighbour of least random rank, or
    stays if it has the least itself, and links then join the places moved to.
    That shrinks any shape of component by a constant factor, so the rounds
    grow with the logarithm of its size. Once no more than ``one_task_links``
    links are left, a single task joins them. Links may repeat or join a node to
    itself; such a node alone is a component of one.
    """
    ids = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    edges = written(ids.where("a is not null and b is not null").distinct(), "components")
    moves = []
    while edges.count() > one_task_links:
        rank = F.xxhash64(F.lit(len(moves)), "b")
        ends = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("to"))).alias("least"))
        move = written(nearest.select("node", F.when(F.col("least.rank") < F.xxhash64(F.lit(len(moves)), "node"), F.col("least.to"))
                                      .otherwise(F.col("node")).alias("to")), "components")
        moves.append(move)
        edges = written(edges.join(move.toDF("a", "a_to"), "a").join(move.toDF("b", "b_to"), "b").where("a_to <> b_to")
                        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "components")
    places = written(edges.coalesce(1).mapInArrow(_joined, "node long, to long"), "components")
    if not moves:
        return places.toDF("node", "component_id")
    for move in reversed(moves):
        later = places.toDF("to", "final")
        places = move.join(later, "to", "left").select("node", F.coalesce("final", "to").alias("to"))
    places = written(places, "components")
    smallest = places.groupBy("to").agg(F.min("node").alias("component_id"))
    return written(places.join(smallest, "to").select("node", "component_id"), "components")
