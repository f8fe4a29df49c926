"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicecast.llm import hard_negatives


def by_pairs(rows, every):
    """All rows in plain order of score, for usable vectors of one size."""
    whole = {i: (label, np.floor(256 * np.array(v, dtype=np.float64)).astype(np.int64)) for i, v, label in rows}
    want = []
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        scored = sorted(((-int(vector @ v), i, own) for i, (own, v) in whole.items() if i != anchor and len(v) == len(vector)))
        for high, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, s) for s, i, own in scored if own != label and 50 * -high <= 100 * -s <= 95 * -high]
            want += [(anchor, positive, n + 1, i, -high, -s) for n, (i, s) in enumerate(fits[:3])]
    return sorted(want)


@pytest.mark.parametrize(("size", "spread", "bits", "leaf"), [(8, 0.3, 13, 1024), (8, 0.05, 5, 16), (3, 1.0, 4, 7), (2, 0.02, 6, 32)])
def test_matches_all_pairs(spark, monkeypatch, size, spread, bits, leaf):
    for name, value in (("BUCKET_BITS", bits), ("LEAF", leaf), ("ANCHORS", 20)):
        monkeypatch.setattr(hard_negatives, name, value)
    r = np.random.default_rng(size + bits)
    centres = r.normal(size=(12, size))
    length = r.pareto(1.5, 400) + 0.2  # a few rows are far longer than the others
    rows = [(i * 3, (length[i] * (centres[i % 12] + spread * r.normal(size=size))).astype(np.float32).tolist(), int(r.integers(0, 4))) for i in range(400)]
    rows += [(5000 + i, rows[1][1], i % 2) for i in range(60)] + [(6000, [0.0] * size, 1), (6003, [1.0] * (size + 1), 1), (6006, [0.9] * (size + 1), 1), (6009, [0.8] * (size + 1), 2)]
    odd = [(None, [1.0] * size, 1), (9000, None, 1), (9003, [1.0] * size, None), (9006, [float("nan")] * size, 1), (9009, [None] + [1.0] * (size - 1), 1), (9012, [], 1), rows[0]]
    table = spark.createDataFrame([(*x, "made up") for x in rows + odd], "vec_id long, embedding array<float>, label int, band string").repartition(5)
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, got.collect())) == by_pairs(rows, 9)


def test_ranges_leave_rows_out_but_no_result():
    """On vectors in a few directions, most rows are never multiplied out."""
    r = np.random.default_rng(1)
    rows = np.repeat(np.eye(16) * 100, 60, axis=0) + r.normal(size=(960, 16))
    length = np.linalg.norm(rows, axis=1)
    least = np.full(16, 5000.0)
    anchors, own = rows[::60], length[::60]
    scores = hard_negatives._scores(anchors, own, np.argsort(-np.abs(anchors), axis=1)[:, :3], least, rows, length)
    exact = anchors @ rows.T
    assert np.allclose(scores[exact >= 5000], exact[exact >= 5000])
    assert np.isfinite(scores).mean() < 0.1


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0), (3, [0.8], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_negatives(table, F.lit(False)).collect() == []
