"""Traffic loading, late merges and current forecasts on built and test rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from slicecast.plans import ingest
from slicecast.plans.sql import load
from slicecast.plans.ingest import SliceTotalStore
from slicecast.sources.tables import TRAFFIC
from slicecast.sources.traffic import outermost_day, read_slice_totals

TS = dt.datetime(2026, 6, 2, 1, 0)


@pytest.fixture(scope="module")
def traffic_dir(spark, tmp_path_factory):
    """Partial counts of two placements, an exact repeat, slice text with
    padding, and one row for each quarantine reason."""
    rows = [
        ("t1", "20260601", "7", 10, "p1", TS),
        ("t1", "20260601", " 07 ", 5, "p2", TS),
        ("t1", "20260601", "7", 10, "p1", TS),
        ("t1", "20260601", "8", 0, "p1", TS),
        ("t2", "20260601", "47", 3, "p1", TS),
        (None, "20260601", "7", 1, "p1", TS),
        ("t1", "2026-06-01", "7", 1, "p1", TS),
        ("t1", "20260631", "7", 1, "p1", TS),
        ("t1", "20260601", "48", 1, "p1", TS),
        ("t1", "20260601", "x", 1, "p1", TS),
        ("t1", "20260601", "9", None, "p1", TS),
        ("t1", "20260601", "9", -4, "p1", TS),
    ]
    path = tmp_path_factory.mktemp("traffic")
    spark.createDataFrame(rows, TRAFFIC).write.parquet(str(path / "traffic.parquet"))
    return str(path)


def test_slice_load_sums_distinct_valid_rows(spark, traffic_dir, tmp_path):
    out, bad = str(tmp_path / "totals"), str(tmp_path / "bad")
    got = {(r.task_id, r.pt_d, r.time_slice): (r.req_cnt, r.row_cnt)
           for r in ingest.traffic_slice_load(spark, traffic_dir, out, bad).collect()}
    day = dt.date(2026, 6, 1)
    assert got == {("t1", day, 7): (15, 2), ("t1", day, 8): (0, 1), ("t2", day, 47): (3, 1)}
    reasons = sorted(r.reason for r in spark.read.parquet(bad).collect())
    assert reasons == sorted(["null_task", "bad_day", "bad_day", "bad_slice", "bad_slice",
                              "null_count", "negative_count"])


def test_late_merge_matches_one_load_and_is_idempotent(spark, sf001, tmp_path):
    once = {tuple(r[:4]) for r in ingest.traffic_slice_load(
        spark, sf001, str(tmp_path / "once"), str(tmp_path / "q")).collect()}
    store_dir = str(tmp_path / "store")
    merged = {tuple(r[:4]) for r in ingest.traffic_late_merge(spark, sf001, 4, store_dir).collect()}
    assert merged == once
    # Replaying the same batches, or the whole table under a new batch id,
    # changes nothing: merged rows are distinct raw rows.
    again = {tuple(r[:4]) for r in ingest.traffic_late_merge(spark, sf001, 4, store_dir).collect()}
    assert again == once
    store = SliceTotalStore(spark, store_dir)
    store.merge("replay-all", spark.read.parquet(f"{sf001}/traffic.parquet"))
    assert {tuple(r[:4]) for r in store.totals().collect()} == once


def test_current_forecast_does_not_depend_on_batching(spark, sf001, tmp_path):
    one = ingest.forecast_issue_current(spark, sf001, 1, str(tmp_path / "a")).collect()
    three = ingest.forecast_issue_current(spark, sf001, 3, str(tmp_path / "b")).collect()
    assert one
    assert sorted(map(tuple, one)) == sorted(map(tuple, three))
    keys = [(r.task_id, r.pt_d) for r in one]
    assert len(keys) == len(set(keys))


def test_revision_report_matches_reference_sql(spark, sf001):
    df = ingest.forecast_revision_report(spark, sf001)
    assert df.count() > 0
    assert_matches_sql(df, load("forecast_revision_report"), sf001, ("task_id", "pt_d"))


def test_a_stopped_merge_counts_once_when_repeated(spark, traffic_dir, tmp_path, monkeypatch):
    """A stop before the ledger is written leaves the old totals; the repeated merge adds the rows once."""
    raw = spark.read.parquet(f"{traffic_dir}/traffic.parquet")
    store = SliceTotalStore(spark, str(tmp_path / "store"))
    store.merge("first", raw.where("placement = 'p1' and time_slice != '8'"))
    before = sorted(store.totals().collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            store.merge("second", raw)
    assert sorted(store.totals().collect()) == before
    store.merge("second", raw)
    assert sorted(store.totals().collect()) == sorted(ingest.traffic_slice_load(spark, traffic_dir).collect())


def test_loads_of_empty_tables_are_empty(spark, tmp_path):
    spark.createDataFrame([], TRAFFIC).write.parquet(f"{tmp_path}/traffic.parquet")
    assert ingest.traffic_slice_load(spark, str(tmp_path)).count() == 0


def test_merged_rows_are_told_apart_by_their_values(spark, tmp_path):
    """Two counts landing 300 microseconds apart both count; a row sent again under another time zone does not."""
    row = ("t1", "20260601", "7", 10, "p1", TS)
    later = (*row[:5], TS + dt.timedelta(microseconds=300))
    store = SliceTotalStore(spark, str(tmp_path / "store"))
    store.merge("a", spark.createDataFrame([row], TRAFFIC))
    store.merge("b", spark.createDataFrame([later], TRAFFIC))
    assert [r.req_cnt for r in store.totals().collect()] == [20]
    sent = spark.createDataFrame([row, later], TRAFFIC)
    sent.write.parquet(f"{tmp_path}/sent")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        store.merge("c", spark.read.parquet(f"{tmp_path}/sent"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.req_cnt for r in store.totals().collect()] == [20]


def test_outermost_days_have_a_valid_row(spark):
    """Keys that name no day, and days without a valid row, are passed over at both ends."""
    row = lambda day, n=1, task="t1": (task, day, "7", n, "p1", TS)
    raw = spark.createDataFrame([row("20260503", -1), row("20260504"), row("20260510"), row("20260512"), row("20260513", None),
                                 row("20260514", 1, None), row("20261399"), row("9"), row(None)], TRAFFIC)
    assert outermost_day(raw) == dt.date(2026, 5, 12)
    assert outermost_day(raw, newest=False) == dt.date(2026, 5, 4)
    assert outermost_day(raw.where("req_cnt < 0")) is None


def test_repeats_and_totals_share_one_exchange(spark, traffic_dir):
    totals = read_slice_totals(spark, traffic_dir)
    assert sorted((r.task_id, r.time_slice, r.req_cnt) for r in totals.collect()) == [("t1", 7, 15), ("t1", 8, 0), ("t2", 47, 3)]
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Final Plan")[-1].split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_quality_report_counts_copies_behind_the_exchange(spark, traffic_dir):
    """Hardly any rows of a file split are alike, so no task should gather them before they are dealt out."""
    plan = ingest.traffic_quality_report(spark, traffic_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_merge_reads_its_batch_twice_at_most(spark, tmp_path):
    """Once to find its days and once for both tables that it writes."""
    read = spark.sparkContext.accumulator(0)
    rows = [("t1", "20260601", str(slot), 10, "p1", TS) for slot in range(20)]
    counted = F.udf(lambda task: read.add(1) is None, "boolean").asNondeterministic()
    batch = spark.createDataFrame(rows, TRAFFIC).where(counted("task_id"))
    SliceTotalStore(spark, str(tmp_path)).merge("b1", batch)
    assert read.value <= 2 * len(rows)
