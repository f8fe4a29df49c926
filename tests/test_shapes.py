"""Level shifts, day shapes and their groups, against values worked out by hand or by brute force."""

import datetime as dt
import math
import random

from slicecast.plans import shapes

DAY = dt.date(2026, 6, 1)


def _slots(spark, days):
    rows = [(t, DAY, k, r, float(b)) for t, (req, base) in days.items() for k, (r, b) in enumerate(zip(req, base, strict=True))]
    return spark.createDataFrame(rows, "task_id string, pt_d date, time_slice int, req_cnt long, base_req_cnt double")


def test_level_shift_of_a_clean_break(spark):
    got = {r.task_id: r for r in shapes.level_shifts(_slots(spark, {
        "break": ([999] * 20 + [99] * 28, [999] * 48), "flat": ([7] * 48, [7] * 48)})).collect()}
    b = got["break"]
    assert b.shift_slice == 20 and math.isclose(b.level_before, 1) and math.isclose(b.level_after, 0.1) and math.isclose(b.explained, 1)
    assert got["flat"].shift_slice == 4 and got["flat"].explained == 0


def test_level_shift_equals_brute_force(spark):
    r = random.Random(5)
    days = {str(i): ([r.randrange(500) for _ in range(48)], [r.randrange(1, 500) for _ in range(48)]) for i in range(20)}
    for row in shapes.level_shifts(_slots(spark, days)).collect():
        x = [math.log((q + 1) / (b + 1)) for q, b in zip(*days[row.task_id], strict=True)]
        sse = lambda v: sum((y - sum(v) / len(v)) ** 2 for y in v)
        errors = {s: sse(x[:s]) + sse(x[s:]) for s in range(4, 45)}
        best = min(errors, key=errors.get)
        assert row.shift_slice == best and math.isclose(row.explained, 1 - errors[best] / sse(x), abs_tol=1e-9)
        assert math.isclose(row.level_before, math.exp(sum(x[:best]) / best))


def test_tasks_group_by_shape_not_size(spark):
    """Morning and evening tasks of any size part; a task without requests has no shape."""
    rows = [(f"{kind}{i}", DAY, k, (i + 1) * n) for i in range(5) for kind, at in (("am", 16), ("pm", 40)) for k, n in ((at, 90), (at + 1, 10))]
    totals = spark.createDataFrame([*rows, ("none", DAY, 3, 0)], "task_id string, pt_d date, time_slice int, req_cnt long")
    got = shapes.shape_segments(shapes.day_shapes(totals), k=6).collect()
    assert len(got) == 10 and len({r.segment for r in got}) == 2
    for r in got:
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(r["shape"], r.center, strict=True))
        assert r["shape"][16 if r.task_id < "b" else 40] == 0.9


def test_segments_are_stable_and_centered(spark, sf001):
    got = shapes.traffic_shape_segments(spark, sf001).collect()
    again = {r.task_id: r.segment for r in shapes.traffic_shape_segments(spark, sf001).collect()}
    assert {r.task_id: r.segment for r in got} == again
    centers = {r.segment: r.center for r in got}
    assert len(centers) == 6
    for r in got:
        assert math.dist(r["shape"], r.center) <= min(math.dist(r["shape"], c) for c in centers.values()) + 1e-6
    for segment, center in centers.items():
        own = [r["shape"] for r in got if r.segment == segment]
        assert all(abs(sum(v) / len(own) - c) < 1e-4 for v, c in zip(zip(*own, strict=True), center, strict=True))


def test_few_shapes_are_grouped_in_one_part(spark):
    """Each step of a start then sends the driver the sums of a single task."""
    r = random.Random(7)
    rows = [(str(i), [r.random() for _ in range(48)]) for i in range(30)]
    spark.sparkContext.setJobGroup("few-shapes", "")
    try:
        shapes.shape_segments(spark.createDataFrame(rows, "task_id string, shape array<double>"), k=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    last = seen.getJobInfo(max(seen.getJobIdsForGroup("few-shapes")))
    assert [seen.getStageInfo(s).numTasks for s in last.stageIds if seen.getStageInfo(s)][-1] == 1
