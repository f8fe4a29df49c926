"""The wait before a forecast, against a row-by-row computation on invented traffic."""

import datetime as dt
from collections import defaultdict

import pytest

from slicecast.plans.landing import WAITS, hidden_traffic, landing_wait_backtest
from slicecast.sources.tables import TRAFFIC

FIRST = dt.date(2026, 6, 1)


def _rows():
    """Ten days of two tasks. Most rows land soon after their slice; some a day or more later, one never."""
    for t, task in enumerate("ab"):
        for n in range(10):
            if task == "b" and n == 4:
                continue
            for slot in range(t, 48, 5):
                closed = dt.datetime.combine(FIRST, dt.time(), dt.timezone.utc) + dt.timedelta(days=n, minutes=30 * (slot + 1))
                late = [0, 3, 5, 12, 61, 1500, 4000][(7 * n + slot + t) % 7]
                if task == "b" and n == 8:
                    late = 2000
                yield task, n, slot, 100 + 13 * n + 7 * slot, None if (n, slot) == (8, 10) else closed + dt.timedelta(minutes=late)


def _forecast(seen, task, n, k):
    total = defaultdict(int)
    for t, day, slot, req, _ in seen:
        if t == task:
            total[day, slot] += req
    days = {day for day, _ in total if n - 7 <= day < n}
    obs = sum(v for (day, slot), v in total.items() if day == n and slot <= k)
    cum, remain = (sum(v for (day, slot), v in total.items() if day in days and (slot <= k) == up) / max(1, len(days)) for up in (True, False))
    return obs, remain, remain * ((obs + 1) / (cum + 1)) ** (cum / (cum + 1000))


def test_each_wait_sees_what_had_landed(spark, tmp_path):
    rows = list(_rows())
    day = lambda n: (FIRST + dt.timedelta(days=n)).strftime("%Y%m%d")
    spark.createDataFrame([(t, day(n), str(s), r, "p", at) for t, n, s, r, at in rows], TRAFFIC).write.parquet(f"{tmp_path}/traffic.parquet")
    want = {}
    for wait in (*WAITS, None):
        count = obs_seen = obs_all = actual = error = 0
        for task in "ab":
            for n in range(7, 10):
                for k in range(47):
                    rest = sum(r for t, d, s, r, _ in rows if t == task and d == n and s > k)
                    obs, base, _ = _forecast(rows, task, n, k)
                    if not rest or not base:
                        continue
                    now = dt.datetime.combine(FIRST, dt.time(), dt.timezone.utc) + dt.timedelta(days=n, minutes=30 * (k + 1) + (wait or 0))
                    seen, _, pred = _forecast([r for r in rows if wait is None or (r[4] and r[4] <= now)], task, n, k)
                    count, obs_seen, obs_all = count + 1, obs_seen + seen, obs_all + obs
                    actual, error = actual + rest, error + abs(pred - rest)
        want[wait] = (count, pytest.approx(obs_seen / obs_all), pytest.approx(error / actual))
    got = {r.wait_minutes: (r.sample_cnt, r.landed_rate, r.wape) for r in landing_wait_backtest(spark, str(tmp_path)).collect()}
    assert got == want


def test_no_traffic_gives_a_row_for_each_wait(spark, tmp_path):
    spark.createDataFrame([], TRAFFIC).write.parquet(f"{tmp_path}/traffic.parquet")
    rows = landing_wait_backtest(spark, str(tmp_path)).collect()
    assert len(rows) == len(WAITS) + 1 and all(r.sample_cnt == 0 and r.wape is None and r.landed_rate is None for r in rows)


def test_hidden_traffic_has_one_row_an_origin_for_all_waits(spark):
    rows = [(t, FIRST + dt.timedelta(days=n), slot, req, at) for t, n, slot, req, at in _rows()]
    hidden = hidden_traffic(spark.createDataFrame(rows, "task_id string, day date, slot int, req_cnt bigint, ingest_ts timestamp"))
    keys = [tuple(r) for r in hidden.select("task_id", "pt_d", "time_slice").collect()]
    assert len(set(keys)) == len(keys) > 48
