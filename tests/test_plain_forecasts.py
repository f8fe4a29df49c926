"""Forecast jobs and reports against plain Python over made-up traffic with gaps, new tasks and missing metadata."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, stdev

import pytest

from conftest import _close
from slicecast.plans import backtest, diagnostics, forecast
from slicecast.sources.tables import DAILY_FORECASTS, TASKS, TRAFFIC

LAST = dt.date(2026, 6, 6)
START = LAST - dt.timedelta(days=2)
EVAL = {"eval_start": START, "eval_end": LAST}
INDUSTRIES = ["Media", " media", None, "", "Auto", "AUTO ", "travel"]
BUDGETS = [None, 50.0, 100.0, 5000.0]
EDGES = ["[0,100)", "[100,1000)", "[1000,10000)", "[10000,100000)", "[100000,+)"]
PREDICTORS = {"base": "base_remain", "win12": "pred12", "win24": "pred24", "win48": "pred48"}
QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


@pytest.fixture(scope="module")
def table():
    """Slice totals by task, day and slice. The last two tasks have no history, of their own or at all."""
    r, totals = random.Random(8), {}
    for t in range(24):
        size, missing = 10 ** r.uniform(0.3, 3.4), r.choice([0, 0, 0.1, 0.5])
        for back in range(0 if t >= 22 else 11, -1, -1):
            if r.random() < 0.12 and t < 22:
                continue
            level = math.exp(r.gauss(0, 0.3))
            for k in range(48):
                if r.random() >= missing:
                    totals[f"t{t}", LAST - dt.timedelta(days=back), k] = int(size * level * (1 + math.sin(k / 8)) * math.exp(r.gauss(0, 0.2)))
    return totals


@pytest.fixture(scope="module")
def data_dir(spark, table, tmp_path_factory):
    root, r = tmp_path_factory.mktemp("plain"), random.Random(1)
    rows = []
    for (task, day, k), n in table.items():
        part = r.randint(0, n)
        rows += [(task, day.strftime("%Y%m%d"), str(k), x, p, dt.datetime(2026, 6, 7)) for p, x in (("a", part), ("b", n - part))]
    spark.createDataFrame(rows, TRAFFIC).repartition(3).write.parquet(f"{root}/traffic.parquet")
    tasks = [(f"t{i}", i, INDUSTRIES[i % 7], BUDGETS[i % 4], None, LAST, None, None) for i in range(23) if i != 5]
    spark.createDataFrame(tasks, TASKS).write.parquet(f"{root}/tasks.parquet")
    issues = [(f"t{i}", LAST, 100.0 * i if i % 5 else None, "v1", dt.datetime(2026, 6, 5, i)) for i in range(0, 20, 2)]
    spark.createDataFrame(issues, DAILY_FORECASTS).write.parquet(f"{root}/daily_forecasts.parquet")
    return str(root)


def with_forecasts(rows):
    """Add the windows and forecasts to the rows of one task-day, given in slice order with req and base."""
    for i, x in enumerate(rows):
        x["obs_cum"], x["base_cum"] = (sum(y[c] for y in rows[:i + 1]) for c in ("req", "base"))
        x["actual_remain"], x["base_remain"] = (sum(y[c] for y in rows[i + 1:]) for c in ("req", "base"))
        for w in (12, 24, 48):
            obs, base = (sum(y[c] for y in rows[max(0, i + 1 - w):i + 1]) for c in ("req", "base"))
            for p in (300, 1000):
                x[f"pred{w}" if p == 1000 else f"pred{w}_{p}"] = x["base_remain"] * ((obs + 1) / (base + 1)) ** (base / (base + p))
    return rows


def dense(table, start=START):
    out = []
    days_of = defaultdict(set)
    for task, day, _ in table:
        days_of[task].add(day)
    for task, days in days_of.items():
        for day in (start + dt.timedelta(days=i) for i in range((LAST - start).days + 1)):
            history = [d for d in days if 1 <= (day - d).days <= 7]
            if history or day in days:
                base = [sum(table.get((task, d, k), 0) for d in history) / len(history) if history else 0.0 for k in range(48)]
                out += with_forecasts([{"task": task, "day": day, "k": k, "req": table.get((task, day, k), 0), "base": base[k], "history": len(history)} for k in range(48)])
    return out


def observed(table):
    by_day = defaultdict(list)
    for (task, day, k), n in sorted(table.items()):
        if day >= START:
            history = [table[task, day - dt.timedelta(days=i), k] for i in range(1, 8) if (task, day - dt.timedelta(days=i), k) in table]
            by_day[task, day].append({"task": task, "day": day, "k": k, "req": n, "base": mean(history) if history else 0.0, "history": len(history)})
    for rows in by_day.values():
        least = min(x["history"] for x in rows)
        for x in with_forecasts(rows):
            x["history"] = least
    return [x for rows in by_day.values() for x in rows]


def scored(rows):
    return [x for x in rows if x["k"] <= 46 and x["actual_remain"] > 0 and x["base_remain"] > 0]


def wape(pairs):
    pairs = list(pairs)
    total = sum(a for _, a in pairs)
    return sum(abs(p - a) for p, a in pairs) / total if total else None


def cohort(task):
    i = int(task[1:])
    return ((INDUSTRIES[i % 7] or "").strip().lower() or "unknown") if i < 23 and i != 5 else "unknown"


def bucket(x):
    return EDGES[sum(x >= e for e in (100, 1000, 10000, 100000))]


def keyed(df, n):
    rows = df.collect()
    out = {tuple(r)[:n]: tuple(r)[n:] for r in rows}
    assert len(out) == len(rows)
    return out


def assert_same(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        assert _close(got[key], values, rel=1e-6), (key, got[key], values)


def test_profile_and_day_totals(spark, table, data_dir):
    rows, totals = dense(table), defaultdict(float)
    for x in rows:
        totals[x["task"], x["day"]] += x["base"]
    key = lambda x: (x["task"], x["day"], x["k"])
    day_total = lambda x: totals[x["task"], x["day"]]
    assert_same(keyed(forecast.intraday_profile(spark, data_dir, **EVAL), 3),
                {key(x): (day_total(x), x["base"] / day_total(x) if day_total(x) else None) for x in rows})
    issued = {(f"t{i}", LAST): 100.0 * i for i in range(0, 20, 2) if i % 5}
    assert_same(keyed(forecast.daily_total_forecast(spark, data_dir, **EVAL), 3),
                {key(x): (day_total(x), issued.get(key(x)[:2]), x["obs_cum"] + x["pred48"]) for x in rows})
    want = {}
    for k in range(48):
        own = [(x, x["obs_cum"] + x["actual_remain"]) for x in rows if x["k"] == k]
        known = [(issued[key(x)[:2]], a) for x, a in own if key(x)[:2] in issued]
        want[k,] = (len(own), wape((x["obs_cum"] + x["pred48"], a) for x, a in own), wape((day_total(x), a) for x, a in own), len(known), wape(known))
    assert_same(keyed(forecast.day_total_accuracy_by_slot(spark, data_dir, **EVAL), 1), want)


def test_segmented_metrics(spark, table, data_dir):
    groups = defaultdict(list)
    for x in scored(dense(table)):
        i = int(x["task"][1:])
        budget = "unknown" if i == 5 or i == 23 else {None: "uncapped", 50.0: "[0,100)", 100.0: "[100,1000)", 5000.0: "[1000,+)"}[BUDGETS[i % 4]]
        for segment in (("traffic_size", bucket(x["base_remain"])), ("budget_size", budget), ("time_slice", str(x["k"])), ("industry", cohort(x["task"]))):
            for name, column in PREDICTORS.items():
                groups[name, *segment].append((x[column], x["actual_remain"]))
    want = {key: (len(own), mean(abs(p - a) for p, a in own), wape(own), mean(2 * abs(p - a) / (p + a) for p, a in own)) for key, own in groups.items()}
    assert_same(keyed(forecast.segmented_metrics(spark, data_dir, **EVAL), 3), want)


def test_cold_start(spark, table, data_dir):
    rows = dense(table)
    peers = defaultdict(list)
    for x in rows:
        if x["history"]:
            for group in (cohort(x["task"]), None):
                peers[group, x["day"], x["k"]].append(x["base"])
    baseline, days = {}, defaultdict(list)
    for x in rows:
        own, group, everyone = x["history"] > 0, peers.get((cohort(x["task"]), x["day"], x["k"])), peers.get((None, x["day"], x["k"]))
        source = "own" if own else "cohort" if group else "global" if everyone else "none"
        value = x["base"] if own else mean(group or everyone or [0.0])
        baseline[x["task"], x["day"], x["k"]] = (cohort(x["task"]), value, source)
        days[x["task"], x["day"], source].append(x | {"base": value})
    got = keyed(forecast.cold_start_baseline(spark, data_dir, **EVAL), 3)
    assert {k: (v[0], v[2]) for k, v in got.items()} == {k: (v[0], v[2]) for k, v in baseline.items()}
    assert_same({k: v[1] for k, v in got.items()}, {k: v[1] for k, v in baseline.items()})
    assert {v[2] for v in got.values()} >= {"own", "cohort"}
    samples = defaultdict(list)
    for (_, _, source), own in days.items():
        samples[source] += scored(with_forecasts(own))
    assert_same(keyed(forecast.cold_start_backtest(spark, data_dir, **EVAL), 1), {
        (source,): (len(own), sum(x["actual_remain"] for x in own), *(wape((x[c], x["actual_remain"]) for x in own) for c in ("base_remain", "pred48")))
        for source, own in samples.items() if own})


def assert_quantile(values, q, got):
    """``got`` is one of the values, at a rank within 1% of the asked one or where the exact quantile is."""
    below, upto = sum(v < got - 1e-9 for v in values), sum(v <= got + 1e-9 for v in values)
    assert upto > below
    assert below / len(values) <= q + 0.01 and upto / len(values) >= q - 0.01


def test_error_bands(spark, table, data_dir):
    start = START - dt.timedelta(days=1)
    rows = dense(table, start - dt.timedelta(days=7))
    errors = defaultdict(list)
    for x in rows:
        if x["k"] <= 46 and x["actual_remain"] > 0:
            errors[x["day"], x["k"]].append(math.log((x["actual_remain"] + 1) / (x["pred48"] + 1)))
    got = {tuple(r)[:3]: r for r in forecast.forecast_intervals(spark, data_dir, start).collect()}
    origins = {(x["task"], x["day"], x["k"]): x for x in rows if x["k"] <= 46 and x["day"] >= start}
    assert set(got) == set(origins)
    inside = defaultdict(list)
    for (task, day, k), x in origins.items():
        r = got[task, day, k]
        earlier = [e for i in range(1, 8) for e in errors[day - dt.timedelta(days=i), k]]
        assert r.n_resid == len(earlier) >= 20 and r.pred_remain == pytest.approx(x["pred48"])
        for q, bound in ((0.05, r.lo), (0.95, r.hi)):
            if bound > 0:
                assert_quantile(earlier, q, math.log((bound + 1) / (r.pred_remain + 1)))
        if x["actual_remain"] > 0:
            for group in (k, None):
                inside[group].append((r.lo <= x["actual_remain"] <= r.hi, r.hi - r.lo))
    cover = forecast.interval_coverage(spark, data_dir, start).collect()
    assert {r.time_slice: r.n for r in cover} == {k: len(v) for k, v in inside.items()}
    for r in cover:  # the bands' quantiles may differ a little from run to run
        assert r.coverage == pytest.approx(mean(a for a, _ in inside[r.time_slice]), abs=0.1)
        assert r.mean_width == pytest.approx(mean(b for _, b in inside[r.time_slice]), rel=0.2)
    for r in forecast.log_error_quantiles(spark, data_dir, start).collect():
        own = [e for (day, k), v in errors.items() if k == r.time_slice and day >= start for e in v]
        assert r.sample_cnt == len(own)
        for name, q in QUANTILES.items():
            assert_quantile(own, q, r[name.replace("p", "q")])


@pytest.mark.parametrize("grid", ["observed", "dense"])
def test_normality_samples_and_segments(spark, table, data_dir, grid):
    rows, job = (observed(table), diagnostics.normality_report) if grid == "observed" else (dense(table), diagnostics.normality_report_dense)
    groups = defaultdict(list)
    for x in scored(rows):
        if x["base_cum"] > 0 and x["history"] >= 3:
            true, seen = math.log(x["actual_remain"] / x["base_remain"]), math.log((x["obs_cum"] + 1) / (x["base_cum"] + 1))
            for segment in (("ALL", "ALL"), ("time_slice", str(x["k"])), ("base_cum_bucket", bucket(x["base_cum"])), ("base_remain_bucket", bucket(x["base_remain"]))):
                for name, value in (("log_true_correction", true), ("log_obs_ratio", seen), ("log_obs_residual", seen - true)):
                    groups[name, *segment].append(value)
    groups = {k: v for k, v in groups.items() if len(v) >= 40 and stdev(v) > 0}
    report = job(spark, data_dir, **EVAL, min_sample_cnt=40).collect()
    assert [tuple(r)[:3] for r in report] == sorted(groups)
    assert len({k[1] for k in groups}) == 4
    for r in report:
        own = groups[tuple(r)[:3]]
        m, s = mean(own), stdev(own)
        z = [(v - m) / s for v in own]
        want = (len(own), m, s, mean(v**3 for v in z), mean(v**4 for v in z) - 3, *(mean(abs(v) <= k for v in z) for k in (1, 2, 3)))
        assert tuple(r)[3:11] == pytest.approx(want, rel=1e-6, abs=1e-7)
        for name, q in QUANTILES.items():
            assert_quantile(z, q, r[f"z_{name}"])
        normal = abs(want[3]) <= 0.5 and abs(want[4]) <= 1 and abs(want[5] - 0.6827) <= 0.08 and abs(want[6] - 0.9545) <= 0.05
        assert r.normality_hint == ("roughly_normal" if normal else "need_segment_or_non_normal")


def test_sweep_and_window_choice(spark, table, data_dir):
    samples = scored(observed(table))
    errors = lambda column, rows=samples: wape((x[column], x["actual_remain"]) for x in rows)
    got = keyed(backtest.correction_parameter_sweep(spark, data_dir, **EVAL), 2)
    assert len(got) == 15
    base = errors("base_remain")
    for w in (12, 24, 48):
        for p, column in ((300.0, f"pred{w}_300"), (1000.0, f"pred{w}")):
            assert got[p, w] == pytest.approx((len(samples), errors(column), base, (base - errors(column)) / base))
    want = {}
    for task in {x["task"] for x in samples}:
        own = [x for x in samples if x["task"] == task]
        best = min((12, 24, 48), key=lambda w: (round(errors(f"pred{w}", own), 12), w))
        want[task,] = (best, errors(f"pred{best}", own), errors("base_remain", own), len(own))
    assert_same(keyed(backtest.window_choice_by_task(spark, data_dir, **EVAL), 1), want)
