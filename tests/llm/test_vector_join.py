"""Linked vectors against comparing all pairs."""

import numpy as np
import pytest
from test_ngram_join import smallest

from slicecast.llm import vector_join


@pytest.mark.parametrize(("block", "leaf", "size"), [(4096, 512, 16), (40, 7, 16), (25, 4, 3)])
def test_matches_all_pairs(spark, block, leaf, size):
    r = np.random.default_rng(block)
    centres = r.normal(size=(30, size))
    vectors = [(centres[i % 30] + r.normal(size=size) * 0.22).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0]] * 20 + [(5 * np.array(vectors[1], dtype=np.float32)).tolist(), vectors[2][:2], vectors[2][:2]]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1)]
    rows = [(i * 3, v) for i, v in enumerate(vectors + odd)]
    links = {i: set() for i, _ in rows}
    for i, a in rows[:-len(odd)]:
        for j, b in rows[:-len(odd)]:
            if i < j and len(a) == len(b):
                x, y = np.array(a, dtype=np.float64), np.array(b, dtype=np.float64)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
                    links[i].add(j)
                    links[j].add(i)
    want = smallest(links, [(i, j) for i in links for j in links[i]])
    table = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<float>, copies int").repartition(4)
    got = {x.vec_id: tuple(x)[1:] for x in vector_join.linked_vectors(table, block=block, leaf=leaf).collect()}
    assert got == {i: (len(links[i]), want[i], want[i] == i) for i in links}


def test_rows_without_id_and_empty_table(spark):
    table = spark.createDataFrame([(None, [1.0]), (2, [2.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    assert {tuple(x) for x in vector_join.linked_vectors(table).collect()} == {(None, 0, None, False), (2, 1, 1, False), (1, 1, 1, True)}
    assert vector_join.linked_vectors(table.limit(0)).collect() == []
