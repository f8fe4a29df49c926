"""Jobs over the bid log, raw traffic and the event stream's deliveries, against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from conftest import _close
from slicecast.plans import ingest

UTC = dt.timezone.utc


def raw_rows(spark, data_dir, name):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def day_of(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").replace(tzinfo=UTC) if len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def test_quality_report(spark, sf001):
    """Every row has one reason; a valid row's further copies are repeats."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want, raw = defaultdict(list), Counter(raw_rows(spark, sf001, "traffic"))
    for (task, key, text, n, _, landed), copies in raw.items():
        day, slot = day_of(key or ""), int(text) if (text or "").strip().isdigit() else 48
        reason = ("null_task" if task is None else "bad_day" if day is None else "bad_slice" if slot > 47 else "null_count" if n is None else "negative_count" if n < 0 else None)
        if reason:
            want[key, reason] += [n] * copies
            continue
        late = landed.astimezone(UTC) >= day + dt.timedelta(minutes=30 * (slot + 1), days=1)
        want[key, "late" if late else "ok"].append(n)
        if copies > 1:
            want[key, "repeat"] += [n] * (copies - 1)
    got = {(r.pt_d, r.reason): (r.row_cnt, r.req_cnt) for r in ingest.traffic_quality_report(spark, sf001).collect()}
    assert got == {k: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for k, v in want.items()}
    assert sum(n for n, _ in got.values()) == sum(raw.values())


def test_issued_forecasts_against_actuals(spark, sf001):
    actual = defaultdict(int)
    for r in ingest.traffic_slice_load(spark, sf001).collect():
        actual[r.task_id, r.pt_d] += r.req_cnt
    pairs = defaultdict(list)
    for r in ingest.forecast_issue_current(spark, sf001).collect():
        if r.forecast_req is not None and dt.date(2026, 5, 4) <= r.pt_d <= dt.date(2026, 6, 14):
            pairs[r.model_version].append((r.forecast_req, actual[r.task_id, r.pt_d]))
    got = {r.model_version: tuple(r)[1:] for r in ingest.daily_forecast_accuracy(spark, sf001).collect()}
    assert set(got) == set(pairs)
    for version, own in pairs.items():
        miss, n = [abs(f - a) for f, a in own], len(own)
        smape = sum(2 * abs(f - a) / (abs(f) + abs(a)) if f or a else 0 for f, a in own) / n
        assert _close(got[version], (n, sum(miss) / n, math.sqrt(sum(x * x for x in miss) / n), sum(miss) / sum(a for _, a in own), smape))
