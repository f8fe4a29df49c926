"""Budget forecasts and judged bids against plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from slicecast.operators import response as resp

SPAN = {"eval_start": "2026-06-03", "eval_end": "2026-06-05"}
LEVELS = [0, 0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4]


def test_bid_search_tries_the_whole_grid(spark):
    """Curves that cross the limit more than once, missing targets and missing curves."""
    names = ["spent", "gained", "target", "traffic", "cost_a", "cost_b", "cost_c", "value_a", "value_b", "value_c"]
    rows = [(0.0, 0.0, 1.0, 1000.0, 0.5, 2.0, 0.0, 0.5, 1.0, 0.0), (9.0, 1.0, 2.0, 100.0, 0.3, 3.0, -2.0, 0.2, 0.5, 0.1), (5.0, 0.0, 1.0, 10.0, 0.1, 1.0, 0.0, 0.1, 1.0, 0.0),
            (0.0, 0.0, None, 10.0, 0.1, 1.0, 0.0, 0.1, 1.0, 0.0), (0.0, 0.0, 1.0, 10.0, None, None, None, None, None, None), (0.0, 9.0, 1.0, 100.0, 0.2, 8.0, -1.0, 0.15, 0.1, 0.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows * 300)], ", ".join(["i int", *(f"{n} double" for n in names)]))
    got = dict(df.select("i", resp.cpa_alpha(df.spent, df.gained, df.target, df.traffic)).collect())

    def largest(spent, gained, target, traffic, *c):
        if target is None:
            return 4.0
        curve = lambda a, b, c, x: traffic * a / (1 + math.exp(-(b * math.log(x) + c)))
        fits = [j / 64 for j in range(1, 257) if c[0] is not None and spent + curve(*c[:3], j / 64) <= target * (gained + curve(*c[3:], j / 64))]
        return max(fits, default=0.0)
    assert got == {i: pytest.approx(largest(*r)) for i, r in enumerate(rows * 300)}
