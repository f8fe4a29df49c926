"""Response-curve fits against brute force, on bid-log rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicecast.operators import response as resp
from slicecast.plans import response
from slicecast.sources.tables import BID_LOG


def brute_force_min(x, w, y) -> float:
    """Least weighted squared error in the box, on a fine (b, c) grid with
    the best a >= 0 in closed form, refined once around the best cell."""
    def best(bs, cs):
        bb, cc = np.meshgrid(bs, cs, indexing="ij")
        s = 1.0 / (1.0 + np.exp(-(bb[..., None] * x + cc[..., None])))
        num = (w * y * s).sum(-1)
        den = (w * s * s).sum(-1)
        a = np.maximum(np.where(den > 0, num / np.where(den > 0, den, 1), 0), 0)
        err = (w * (a[..., None] * s - y) ** 2).sum(-1)
        i, j = np.unravel_index(np.argmin(err), err.shape)
        return err[i, j], bs[i], cs[j]

    e, b, c = best(np.linspace(0.05, 8, 400), np.linspace(-8, 8, 400))
    db, dc = 8 / 400, 16 / 400
    e2, _, _ = best(np.clip(np.linspace(b - db, b + db, 200), 0.05, 8),
                    np.clip(np.linspace(c - dc, c + dc, 200), -8, 8))
    return min(e, e2)


@pytest.mark.parametrize("seed", range(12))
def test_fit_curve_within_one_percent_of_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 9))
    alpha = np.sort(rng.choice(np.arange(1, 33) / 8, n, replace=False))
    x = np.log(alpha)
    w = rng.uniform(1, 300, n)
    a0, b0, c0 = rng.uniform(0, 4), rng.uniform(0.05, 8), rng.uniform(-8, 8)
    y = a0 / (1 + np.exp(-(b0 * x + c0))) + rng.normal(0, rng.uniform(0, 1), n)
    if seed % 4 == 0:
        y = rng.uniform(0, 3, n)
    wy, wyy = w * y, w * y * y
    a, b, c = resp.fit_curve(x, w, wy, float(wyy.sum()))
    assert a >= 0 and 0.05 <= b <= 8 and -8 <= c <= 8
    got = resp.curve_sse(x, w, wy, wyy, a, b, c)
    assert got <= brute_force_min(x, w, y) * 1.01 + 1e-9


def _curve(alpha, a, b, c):
    return a / (1 + math.exp(-(b * math.log(alpha) + c)))


@pytest.fixture(scope="module")
def fit_dir(spark, tmp_path_factory):
    """One task with exact curve data on the seven days before 2026-06-08, and
    rows that must not reach that fit: the day itself, a NULL, zero or negative
    alpha, zero requests, and an exact re-delivered copy."""
    target = dt.date(2026, 6, 8)
    rows = []
    alphas = [0.5, 0.75, 1.0, 1.5, 2.0, 3.0]
    for lag in range(1, 8):
        day = target - dt.timedelta(days=lag)
        for k, al in enumerate(alphas):
            req = 50 + 10 * k + lag
            rows.append(("t1", day.strftime("%Y%m%d"), k, req, req, req // 2, al,
                         req * _curve(al, 2.0, 1.5, 0.3), req * _curve(al, 5.0, 0.8, -0.4)))
    rows.append(rows[0])
    day1 = (target - dt.timedelta(days=1)).strftime("%Y%m%d")
    rows += [("t1", day1, 40, 100, 100, 1, None, 99.0, 99.0),
             ("t1", day1, 41, 100, 100, 1, 0.0, 99.0, 99.0),
             ("t1", day1, 42, 100, 100, 1, -1.0, 99.0, 99.0),
             ("t1", day1, 43, 0, 0, 0, 1.0, 99.0, 99.0),
             ("t1", target.strftime("%Y%m%d"), 5, 1000, 1000, 1, 1.0, 1e6, 1e6)]
    # A second task with a single alpha, which is not enough to fit.
    rows += [("t2", (target - dt.timedelta(days=d)).strftime("%Y%m%d"), 3, 10, 10, 1, 1.0, 5.0, 5.0)
             for d in range(1, 6)]
    path = tmp_path_factory.mktemp("fit")
    spark.createDataFrame(rows, BID_LOG).write.parquet(str(path / "bid_log.parquet"))
    return str(path)


def test_fit_recovers_exact_curves_from_earlier_days_only(spark, fit_dir):
    df = response.response_curve_fit(spark, fit_dir, "2026-06-08", "2026-06-08")
    rows = df.collect()
    assert [(r.task_id, r.pt_d) for r in rows] == [("t1", dt.date(2026, 6, 8))]
    r = rows[0]
    assert r.fit_rows == 42
    assert r.cost_wsse < 1e-6 and r.value_wsse < 1e-6
    for al in (0.5, 1.0, 3.0):
        assert _curve(al, r.cost_a, r.cost_b, r.cost_c) == pytest.approx(_curve(al, 2.0, 1.5, 0.3), rel=1e-4)
        assert _curve(al, r.value_a, r.value_b, r.value_c) == pytest.approx(_curve(al, 5.0, 0.8, -0.4), rel=1e-4)


def test_reported_wsse_matches_parameters(spark, sf001):
    fits = response.response_curve_fit(spark, sf001, "2026-06-01", "2026-06-03")
    log = (spark.read.parquet(f"{sf001}/bid_log.parquet").distinct()
           .where(F.col("alpha") > 0).where(F.col("req_cnt") > 0)
           .withColumn("d", F.to_date("pt_d", "yyyyMMdd")))
    fit_rows = fits.collect()
    assert fit_rows
    pdf = log.toPandas()
    for r in fit_rows[:20]:
        lo, hi = r.pt_d - dt.timedelta(days=7), r.pt_d - dt.timedelta(days=1)
        g = pdf[(pdf.task_id == r.task_id) & (pdf.d >= lo) & (pdf.d <= hi)]
        assert len(g) == r.fit_rows
        for kind in ("cost", "value"):
            a, b, c = getattr(r, f"{kind}_a"), getattr(r, f"{kind}_b"), getattr(r, f"{kind}_c")
            f = a / (1 + np.exp(-(b * np.log(g.alpha) + c)))
            wsse = float((g.req_cnt * (f - g[kind] / g.req_cnt) ** 2).sum())
            assert getattr(r, f"{kind}_wsse") == pytest.approx(wsse, rel=1e-9, abs=1e-12)


def test_shape_flags_match_numpy(spark):
    params = [("s", dt.date(2026, 6, 1), 2.0, 1.0, 0.0, 3.0, 8.0, 4.0),
              ("d", dt.date(2026, 6, 1), 0.0, 0.05, -8.0, 1.0, 0.5, -1.0)]
    cols = ["task_id", "pt_d", "cost_a", "cost_b", "cost_c", "value_a", "value_b", "value_c"]
    out = {r.task_id: r for r in resp.shape_flags(spark.createDataFrame(params, cols)).collect()}
    grid = np.arange(1, 17) / 4
    for p in params:
        for kind, (a, b, c) in (("cost", p[2:5]), ("value", p[5:8])):
            f = a / (1 + np.exp(-(b * np.log(grid) + c)))
            inc = np.diff(f)
            assert getattr(out[p[0]], f"{kind}_monotone") == bool(np.all(inc >= -1e-12))
            assert getattr(out[p[0]], f"{kind}_diminishing") == bool(np.all(np.diff(inc) <= 1e-12))


def test_many_sets_are_fitted_together_as_well_as_alone():
    rng = np.random.default_rng(3)
    points, ys = [], []
    for n in rng.integers(2, 30, 40):
        x, w = np.log(np.sort(rng.choice(np.arange(1, 65) / 8, n, replace=False))), rng.uniform(1, 300, n)
        y = np.stack([rng.uniform(0, 3, n), 2 / (1 + np.exp(-(rng.uniform(0.5, 4) * x - 1)))])
        points.append((x, w, w * y))
        ys.append(y)
    points.append((np.log([1.0, 2.0]), np.ones(2), np.zeros((2, 2))))
    fits = resp.fit_curves(points)
    assert fits.shape == (41, 2, 3) and (fits[-1, :, 0] == 0).all()
    for (x, w, wy), y, fit in zip(points, ys, fits):
        for k in range(2):
            got = resp.curve_sse(x, w, wy[k], wy[k] * y[k], *fit[k])
            assert got == pytest.approx(resp.curve_sse(x, w, wy[k], wy[k] * y[k], *resp.fit_curve(x, w, wy[k])), rel=1e-6, abs=1e-6)
            assert got <= brute_force_min(x, w, y[k]) * 1.01 + 1e-6


def test_shape_check_needs_no_python_group_per_task_day(spark, fit_dir):
    checked = response.response_shape_check(spark, fit_dir, "2026-06-08", "2026-06-08")
    assert "FlatMapGroups" not in checked._jdf.queryExecution().optimizedPlan().toString()
    r, = checked.collect()
    assert r.cost_monotone and r.value_monotone and r.value_diminishing


def test_sums_of_the_look_back_are_not_shuffled_once_a_day(spark, fit_dir):
    """Behind the copies of each day's sums for the seven days they serve, no exchange follows."""
    plan = response.response_curve_fit(spark, fit_dir, "2026-06-08", "2026-06-08")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode")]
