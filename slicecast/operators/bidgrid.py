"""The bid grid and the labels and features built on it.

The bid grid gives every task-day with a bid-log row all 48 slices. Missing
slices count zero requests, wins, cost and value; the bid multiplier ``alpha``
is carried forward within the day from the latest slice that had one, because a
bid stays in force until it is changed. After the roll-up a task-day has 48
rows, so every window here is bounded by the slice count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecast.config import SLICES_PER_DAY
from slicecast.operators.baseline import by_task
from slicecast.operators.windows import day_window

KEY = ["task_id", "pt_d", "time_slice"]
MEASURES = ["req_cnt", "eligible_cnt", "win_cnt", "cost", "value"]


def bid_grid(log: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Dense grid of a cleaned bid log (one row per key) with carried alpha.

    ``is_present`` tells whether the slice had a log row; ``logged_alpha`` keeps
    the alpha as logged (NULL on missing slices). The log is dealt out by task
    once; each task-day then adds its missing slices where it is.

    ``beside`` may have one row per task and day with maps from slice to value. Each
    becomes a column of the grid. It is joined while a task-day is still one row, so
    the features built on the grid need not be shuffled to meet it.
    """
    columns = [c for c in log.columns if c not in ("task_id", "pt_d")]
    dealt = by_task(log) if beside is None else log.repartition("task_id", "pt_d")
    days = dealt.groupBy("task_id", "pt_d").agg(F.collect_list(F.struct(*columns, F.lit(True).alias("_present"))).alias("_rows"))
    maps = [] if beside is None else [c for c in beside.columns if c not in ("task_id", "pt_d")]
    if maps:
        days = days.join(beside, ["task_id", "pt_d"], "left")

    def missing(slot):
        return F.struct(*[(slot if c == "time_slice" else F.lit(None)).cast(log.schema[c].dataType).alias(c) for c in columns], F.lit(False).alias("_present"))

    slots = F.sequence(F.lit(0), F.lit(SLICES_PER_DAY - 1))
    g = days.select("task_id", "pt_d", *maps, F.inline(F.concat("_rows", F.transform(F.array_except(slots, F.col("_rows.time_slice")), missing))))
    if maps:
        g = g.withColumns({m: F.try_element_at(m, F.col("time_slice")) for m in maps})
    fill = {m: F.coalesce(F.col(m), F.lit(0).cast(log.schema[m].dataType)) for m in MEASURES}
    carried = F.last("alpha", ignorenulls=True).over(
        day_window().rowsBetween(Window.unboundedPreceding, 0))
    return (g.withColumns(fill)
            .withColumns({"is_present": F.col("_present"),
                          "logged_alpha": F.col("alpha")})
            .withColumn("alpha", carried)
            .drop("_present"))


def remaining_labels(grid: DataFrame) -> DataFrame:
    """Requests, wins, cost and value after each origin slice; 0 at slice 47."""
    frame = day_window().rowsBetween(1, Window.unboundedFollowing)
    out = {f"remain_{n}": F.coalesce(F.sum(c).over(frame), F.lit(0).cast(t))
           for n, c, t in (("req", "req_cnt", "bigint"), ("win", "win_cnt", "bigint"),
                           ("cost", "cost", "double"), ("value", "value", "double"))}
    return grid.withColumns(out)


def next_slice_labels(grid: DataFrame) -> DataFrame:
    """The measures of slice k + 1 of the same day; NULL at slice 47."""
    w = day_window()
    return grid.withColumns({f"next_{n}": F.lead(c, 1).over(w)
                             for n, c in (("req", "req_cnt"), ("win", "win_cnt"),
                                          ("cost", "cost"), ("value", "value"))})


def shifted_targets(grid: DataFrame) -> DataFrame:
    """Outcomes of slice k - 1 beside the bid of slice k; 0 at slice 0."""
    w = day_window()
    return grid.withColumns({
        f"prev_{n}": F.lag(c, 1, 0).over(w).cast(grid.schema[c].dataType)
        for n, c in (("req", "req_cnt"), ("win", "win_cnt"), ("cost", "cost"), ("value", "value"))})


def bid_runs(grid: DataFrame) -> DataFrame:
    """Spells of constant alpha within a day (NULL equal to NULL), numbered from 1."""
    w = day_window()
    changed = F.when(F.lag("alpha", 1).over(w).eqNullSafe(F.col("alpha"))
                     & (F.col("time_slice") > 0), 0).otherwise(1)
    run = F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
    g = grid.withColumn("_chg", changed).withColumn("run_no", run.cast("int"))
    return (g.groupBy("task_id", "pt_d", "run_no")
            .agg(F.min("time_slice").alias("start_slice"), F.max("time_slice").alias("end_slice"),
                 F.first("alpha", ignorenulls=True).alias("alpha"),
                 F.count(F.lit(1)).cast("int").alias("slice_cnt"),
                 F.sum("req_cnt").alias("req_cnt"), F.sum("win_cnt").alias("win_cnt"),
                 F.sum("cost").alias("cost"), F.sum("value").alias("value")))


def day_sequences(grid: DataFrame, cols=("req_cnt", "win_cnt")) -> DataFrame:
    """Per task-day, each column's 48 values in slice order."""
    ordered = F.array_sort(F.collect_list(F.struct("time_slice", *cols)))
    g = grid.groupBy("task_id", "pt_d").agg(ordered.alias("_s"))

    def field(name):
        return lambda s: s[name]

    return g.select("task_id", "pt_d", *[F.transform("_s", field(c)).alias(c) for c in cols])


def pacing_state(grid: DataFrame, tasks: DataFrame) -> DataFrame:
    """Day-to-date outcomes, budget left, CPA slack and recent bidding per origin."""
    w = day_window()
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    last12 = w.rowsBetween(-11, 0)
    g = grid.withColumns({
        "req_cum": F.sum("req_cnt").over(cum), "win_cum": F.sum("win_cnt").over(cum),
        "cost_cum": F.sum("cost").over(cum), "value_cum": F.sum("value").over(cum),
        "alpha_mean12": F.avg("alpha").over(last12), "cost_last12": F.sum("cost").over(last12),
    })
    t = tasks.select("task_id", "budget", "target_cpa")
    return (g.join(t, "task_id", "left")
            .withColumns({"remaining_budget": F.col("budget") - F.col("cost_cum"),
                          "cpa_slack": F.col("target_cpa") * F.col("value_cum") - F.col("cost_cum")}))


def pacing_flags(grid: DataFrame, tasks: DataFrame, under_share: float = 0.9,
                 early_slice: int = 40) -> DataFrame:
    """Per capped task-day: spend against budget, CPA breach, under-delivery and
    the first slice at which day-to-date cost reached the budget."""
    t = tasks.where(F.col("budget") > 0).select("task_id", "budget", "target_cpa")
    cum = F.sum("cost").over(day_window().rowsBetween(Window.unboundedPreceding, 0))
    g = grid.join(t, "task_id", "inner").withColumn("_cum", cum)
    d = (g.groupBy("task_id", "pt_d")
         .agg(F.first("budget").alias("budget"), F.first("target_cpa").alias("target_cpa"),
              F.sum("cost").alias("spend"), F.sum("value").alias("_value"),
              F.min(F.when(F.col("_cum") >= F.col("budget"), F.col("time_slice"))).alias("exhaustion_slice")))
    return d.select(
        "task_id", "pt_d", "budget", "spend", (F.col("spend") / F.col("budget")).alias("spend_rate"),
        F.when(F.col("target_cpa").isNotNull(),
               F.col("spend") > F.col("target_cpa") * F.col("_value")).alias("cpa_violation"),
        (F.col("spend") < under_share * F.col("budget")).alias("under_delivery"),
        "exhaustion_slice",
        F.coalesce(F.col("exhaustion_slice") < early_slice, F.lit(False)).alias("early_exhaustion"))
