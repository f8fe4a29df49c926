"""The event stream against brute force, across a stop and restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from slicecast.plans import streams
from slicecast.sources.tables import BID_EVENTS
from slicecast.streaming.batchlog import BatchLog
from slicecast.streaming.events import slice_log

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, 0, 0, tzinfo=UTC)


def _events():
    """Events of two tasks in received order, split into two landing files.

    The second file re-delivers an event of the first, and holds an event that
    arrives three hours after it happened (beyond the two-hour limit) and one
    that arrives 119 minutes late (within it)."""
    def ev(eid, task, minute, req, win, cost, value, delay_min=1):
        ts = T0 + dt.timedelta(minutes=minute)
        return (eid, task, ts, req, win, cost, value, ts + dt.timedelta(minutes=delay_min))

    first = [ev(1, "a", 5, 10, 1, 2.0, 3.0), ev(2, "a", 20, 5, 0, 0.0, 0.0),
             ev(3, "b", 31, 7, 2, 1.5, 4.0), ev(4, "a", 45, 1, 1, 0.5, 0.5)]
    second = [ev(3, "b", 31, 7, 2, 1.5, 4.0), ev(5, "a", 50, 4, 1, 1.0, 2.0, delay_min=180),
              ev(6, "b", 100, 9, 3, 3.0, 6.0, delay_min=119), ev(7, "b", 24 * 60 + 2, 2, 0, 0.1, 0.0)]
    return first, second


def _expected(events, lateness_min=120):
    seen, out = set(), defaultdict(lambda: [0, 0, 0.0, 0.0, 0])
    for eid, task, ts, req, win, cost, value, rec in events:
        if rec > ts + dt.timedelta(minutes=lateness_min) or (eid, ts) in seen:
            continue
        seen.add((eid, ts))
        key = (task, ts.date(), (ts.hour * 60 + ts.minute) // 30)
        for i, v in enumerate((req, win, cost, value, 1)):
            out[key][i] += v
    return {k: tuple(v) for k, v in out.items()}


def test_stream_totals_survive_a_restart(spark, tmp_path):
    first, second = _events()
    landing = tmp_path / "landing"
    spark.createDataFrame(first, BID_EVENTS).coalesce(1).write.parquet(str(landing / "f1"))
    out = str(tmp_path / "out")
    source = str(landing / "*")
    streams.event_slice_stream(spark, str(tmp_path), out_dir=out, source=source).collect()
    spark.createDataFrame(second, BID_EVENTS).coalesce(1).write.parquet(str(landing / "f2"))
    got = streams.event_slice_stream(spark, str(tmp_path), out_dir=out, source=source).collect()
    exp = _expected(first + second)
    assert {(r.task_id, r.pt_d, r.time_slice) for r in got} == set(exp)
    for r in got:
        e = exp[(r.task_id, r.pt_d, r.time_slice)]
        assert (r.req_cnt, r.win_cnt, r.event_cnt) == (e[0], e[1], e[4])
        assert r.cost == pytest.approx(e[2]) and r.value == pytest.approx(e[3])


def test_stream_matches_the_batch_log(spark, sf0001, tmp_path):
    got = streams.event_slice_stream(spark, sf0001, out_dir=str(tmp_path / "s"))
    rows = [r for r in spark.read.parquet(f"{sf0001}/bid_events.parquet").collect()]
    exp = _expected([(r.event_id, r.task_id, r.ts.replace(tzinfo=UTC) if r.ts.tzinfo is None else r.ts,
                      r.req_cnt, r.win_cnt, r.cost, r.value,
                      r.received_at.replace(tzinfo=UTC) if r.received_at.tzinfo is None else r.received_at)
                     for r in rows])
    out = {(r.task_id, r.pt_d, r.time_slice): r for r in got.collect()}
    assert set(out) == set(exp)
    for k, e in exp.items():
        assert out[k].req_cnt == e[0] and out[k].event_cnt == e[4]


def test_replan_stream_plans_every_stream_slice(spark, sf001, tmp_path):
    plans = streams.replan_stream(spark, sf001, out_dir=str(tmp_path / "r")).collect()
    pacing = {(r.task_id, r.pt_d, r.time_slice): r for r in
              streams.stream_pacing_state(spark, sf001, out_dir=str(tmp_path / "p")).collect()}
    assert plans
    for r in plans:
        p = pacing[(r.task_id, r.pt_d, r.time_slice)]
        assert r.cost_cum == pytest.approx(p.cost_cum)
        assert r.alpha == pytest.approx(min(r.alpha_b, r.alpha_c))
        assert 0.0 <= r.alpha <= 4.0


def test_refreshed_tables_do_not_depend_on_batches(spark, sf0001, tmp_path):
    """Events landing in two parts, with a restart between them, give the forecasts and plans of one run."""
    events = spark.read.parquet(f"{sf0001}/bid_events.parquet").where("received_at < '2026-06-10'")
    events.coalesce(1).write.parquet(f"{tmp_path}/whole")
    for job in (streams.stream_remaining_forecast, streams.stream_pacing_state, streams.replan_stream):
        name = job.__name__
        once = job(spark, sf0001, out_dir=f"{tmp_path}/{name}/once", source=f"{tmp_path}/whole")
        for part, rows in enumerate(("received_at < '2026-06-09 09:10'", "received_at >= '2026-06-09 09:10'")):
            events.where(rows).coalesce(1).write.parquet(f"{tmp_path}/{name}/landing/{part}")
            parts = job(spark, sf0001, out_dir=f"{tmp_path}/{name}/parts", source=f"{tmp_path}/{name}/landing/*")
        once, parts = ({tuple(r[:3]): tuple(r[3:]) for r in df.collect()} for df in (once, parts))
        assert once and set(once) == set(parts)
        for key, row in once.items():
            assert parts[key] == pytest.approx(row, nan_ok=True), (name, key)


def test_closed_days_are_merged_whatever_the_cuts_and_stops(spark, sf0001, tmp_path, monkeypatch):
    """Landing in parts, with a stop amid a merge, stores the slices of one run and merges the same days."""
    events = spark.read.parquet(f"{sf0001}/bid_events.parquet").where("received_at < '2026-06-12 01:59'")
    events.coalesce(1).write.parquet(f"{tmp_path}/whole")
    once = sorted(streams.stream_history_compaction(spark, sf0001, out_dir=f"{tmp_path}/once", source=f"{tmp_path}/whole").collect())
    assert [r.pt_d.day for r in once if r.merged] == [8, 9, 10]  # the 11th may still change until two o'clock
    slices = {tuple(r[:3]): tuple(r[3:]) for r in slice_log(f"{tmp_path}/once").current(spark).collect()}
    assert slices == {tuple(r[:3]): tuple(r[3:]) for r in streams.event_slice_stream(spark, sf0001, source=f"{tmp_path}/whole").collect()}

    cuts = ["2026-06-08", "2026-06-09 13:00", "2026-06-10 02:00", "2026-06-11 09:00", "2026-06-13"]
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        events.where(f"received_at >= '{start}' and received_at < '{end}'").coalesce(1).write.parquet(f"{tmp_path}/landing/{part}")
        run = lambda: streams.stream_history_compaction(spark, sf0001, out_dir=f"{tmp_path}/parts", source=f"{tmp_path}/landing/*")
        if part == 2:  # the merged rows are written, but readers are not switched to them
            with monkeypatch.context() as stopped:
                stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
                with pytest.raises(InterruptedError):
                    run()
        parts = sorted(run().collect())
    assert [tuple(r)[:6] for r in parts] == [tuple(r)[:6] for r in once]
    for a, b in zip(parts, once, strict=True):
        assert (a.cost, a.value) == pytest.approx((b.cost, b.value))


def test_merged_batches_go_and_later_ones_count(spark, tmp_path):
    """Of a merged day, one table is read; a batch that still changes it is taken on top and merged again."""
    log = BatchLog(str(tmp_path / "log"), "task_id string, pt_d date, time_slice int, n bigint")
    day = [dt.date(2026, 6, d) for d in (1, 2, 3)]
    rows = lambda *r: spark.createDataFrame(r, log.schema)
    stored = lambda: sorted(map(tuple, log.current(spark).collect()))
    log.write(rows(("a", day[0], 1, 1), ("a", day[0], 2, 1)), 0)
    log.write(rows(("a", day[0], 1, 5), ("b", day[1], 1, 2)), 1)
    log.merge(spark, day[1])
    log.remove_merged(spark)
    assert sorted(p.name for p in (tmp_path / "log/batches").iterdir()) == ["batch_id=1"]  # its second day is open
    assert stored() == [("a", day[0], 1, 5), ("a", day[0], 2, 1), ("b", day[1], 1, 2)]
    log.write(rows(("a", day[0], 2, 7)), 2)
    assert stored() == [("a", day[0], 1, 5), ("a", day[0], 2, 7), ("b", day[1], 1, 2)]
    log.merge(spark, day[2])
    log.remove_merged(spark)
    assert list((tmp_path / "log/batches").glob("batch_id=*")) == []
    assert stored() == [("a", day[0], 1, 5), ("a", day[0], 2, 7), ("b", day[1], 1, 2)]
    assert [tuple(r) for r in log.current(spark, [day[1]]).collect()] == [("b", day[1], 1, 2)]
