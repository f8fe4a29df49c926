"""Learned remaining-traffic, next-slice and win models, and their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.config import ForecastParams, as_date
from slicecast.operators import bidgrid
from slicecast.operators import models as ml
from slicecast.operators.response import ALPHA_GRID
from slicecast.operators.scoring import point_metric_aggs
from slicecast.plans.backtest import dense_forecast_rows
from slicecast.session import new_work_dir
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.reference import read_calendar, read_tasks
from slicecast.sources.traffic import newest_day

KEY = ["task_id", "pt_d", "time_slice"]
SPAN = ("2026-05-11", "2026-06-14")
SPLIT_DAY = "2026-06-01"

# Inputs of the learned corrections of the baseline: where the day stands
# against its baseline, how much is left, and the calendar.
RATIO_FEATURES = ["slot_frac", "obs_ratio", "obs12_ratio", "l_base_remain",
                  "l_base_next", "is_weekend", "is_holiday", "is_promotion", "hist_task_days"]

# Count-scale inputs of the next-slice model: the baseline of the next slice,
# scaled by how the day runs against its baseline so far.
COUNT_FEATURES = ["base_next_f", "base_next_x_ratio", "base_next_x_ratio12", "req_f", "base_req_f"]


def origin_features(spark: SparkSession, data_dir: str, start=SPAN[0], end=SPAN[1]) -> DataFrame:
    """Dense-grid origins with the traffic features of the learned forecasters.

    The calendar has one row per day (a size fixed by the span), so it is
    broadcast; tasks are joined by key and left to the optimizer.
    """
    p = ForecastParams(eval_start=start, eval_end=end)
    df = dense_forecast_rows(spark, data_dir, p)
    day = Window.partitionBy("task_id", "pt_d").orderBy("time_slice")
    df = df.withColumns({"base_next": F.lead("base_req_cnt", 1).over(day),
                         "actual_next": F.lead("req_cnt", 1).over(day)})
    cal = read_calendar(spark, data_dir).select("pt_d", "is_holiday", "is_promotion")
    tasks = read_tasks(spark, data_dir).select("task_id", "budget")
    df = df.join(F.broadcast(cal), "pt_d", "left").join(tasks, "task_id", "left")

    def l1p(c):
        return F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0))))

    return df.withColumns({
        "slot_frac": F.col("time_slice") / 47.0,
        "l_obs_cum": l1p("obs_cum"), "l_base_cum": l1p("base_cum"),
        "l_base_remain": l1p("base_remain"), "l_pred48": l1p("pred_win48"),
        "l_pred12": l1p("pred_win12"), "l_obs12": l1p("obs_win12"), "l_base12": l1p("base_win12"),
        "l_base_next": l1p("base_next"), "l_req": l1p("req_cnt"), "l_budget": l1p("budget"),
        "is_weekend": F.weekday("pt_d").isin(5, 6).cast("double"),
        "is_holiday": F.coalesce(F.col("is_holiday").cast("double"), F.lit(0.0)),
        "is_promotion": F.coalesce(F.col("is_promotion").cast("double"), F.lit(0.0)),
        "hist_task_days": F.col("hist_task_days").cast("double"),
    }).withColumns({"obs_ratio": F.col("l_obs_cum") - F.col("l_base_cum"),
                    "corr48": F.col("l_pred48") - F.col("l_base_remain"),
                    "obs12_ratio": F.col("l_obs12") - F.col("l_base12"),
                    "base_next_f": F.coalesce("base_next", F.lit(0.0)),
                    "req_f": F.col("req_cnt").cast("double"),
                    "base_req_f": F.col("base_req_cnt")}).withColumns({
        "base_next_x_ratio": F.col("base_next_f") * F.exp(F.col("obs_ratio")),
        "base_next_x_ratio12": F.col("base_next_f") * F.exp(F.col("obs12_ratio"))})


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once and read back."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept_origins(spark: SparkSession, data_dir: str, end, columns) -> DataFrame:
    """``columns`` of all origins but the last of a day, written once: each pass of a fit and the forecast read them."""
    rows = origin_features(spark, data_dir, end=end).where(F.col("time_slice") <= 46)
    return _kept(rows.select(*dict.fromkeys([*KEY, *columns])), "origin_features")


REMAINING_COLUMNS = [*RATIO_FEATURES, "actual_remain", "base_remain", "pred_win48", "obs_cum", "actual_next", "base_next_f"]
NEXT_COLUMNS = [*COUNT_FEATURES, "actual_next"]


def add_remaining(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``pred_remain``, the day's remaining requests as learned from ``train``."""
    model = ml.fit_ratio_regression(train.withColumn("_scale", F.col("base_remain") + 1.0),
                                    RATIO_FEATURES, "actual_remain", "base_remain", weight="_scale")
    return model.transform(test, "pred_remain")


def add_next(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``pred_next``, the requests of the next slice as learned from ``train``."""
    return ml.predict_count_regression(ml.fit_count_regression(train, COUNT_FEATURES, "actual_next"), test, "pred_next")


def remaining_model_rows(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY, end=SPAN[1]) -> DataFrame:
    """Held-out origins with ``pred_remain``, the forecasts it competes with and what followed."""
    return add_remaining(*ml.split_by_day(kept_origins(spark, data_dir, end, REMAINING_COLUMNS), as_date(split_day)))


def traffic_model_rows(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY, end=SPAN[1]) -> DataFrame:
    """``remaining_model_rows`` with ``pred_next``; both models read the same stored origins."""
    train, test = ml.split_by_day(kept_origins(spark, data_dir, end, [*REMAINING_COLUMNS, *NEXT_COLUMNS]), as_date(split_day))
    return add_next(train, add_remaining(train, test))


def remaining_traffic_model(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY) -> DataFrame:
    """Stage V1: the day's remaining requests learned from the state at each
    origin; one row per held-out origin."""
    return remaining_model_rows(spark, data_dir, split_day).select(*KEY, "actual_remain", "pred_remain")


def next_slice_traffic_model(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY, end=SPAN[1]) -> DataFrame:
    """Requests of the next slice learned from the state at each origin."""
    return (add_next(*ml.split_by_day(kept_origins(spark, data_dir, end, NEXT_COLUMNS), as_date(split_day)))
            .select(*KEY, F.col("actual_next").cast("bigint").alias("actual_next"), "pred_next"))


def model_holdout_report(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY) -> DataFrame:
    """Held-out accuracy of the learned model next to the V0 corrected forecast."""
    rows = remaining_model_rows(spark, data_dir, split_day).where(F.col("actual_remain") > 0)
    long = rows.select(F.col("actual_remain").cast("double").alias("y"), F.inline(F.array(
        F.struct(F.lit("v0_corrected").alias("model"), F.col("pred_win48").alias("p")),
        F.struct(F.lit("v1_remaining_model").alias("model"), F.col("pred_remain").alias("p")))))
    return (long.groupBy("model").agg(*point_metric_aggs("p", "y"))
            .select("model", "n", "wape", "mae", "rmse"))


WIN_FEATURES = ["slot_frac", "alpha_f", "l_req", "l_win", "l_req_cum", "l_win_cum", "l_cost_cum",
                "l_value_cum", "budget_left_share", "has_budget", "alpha_mean12_f", "l_cost_last12",
                "l_prev_req", "l_prev_win"]
# Count-scale inputs of the win magnitude: recent wins and the day's win rate
# applied to the current traffic, each also scaled by the bid.
WIN_COUNT_FEATURES = ["win_f", "prev_win_f", "rate_x_req", "win_x_alpha", "mean_win_so_far"]


def win_features(spark: SparkSession, data_dir: str, start=SPAN[0], end=SPAN[1], beside: DataFrame | None = None) -> DataFrame:
    """Bid-grid origins with the bid and pacing state, labelled with next-slice wins, and what the grid gets from ``beside``."""
    s, e = as_date(start), as_date(end)
    g = bidgrid.bid_grid(read_bid_log(spark, data_dir, s, e), beside)
    g = bidgrid.next_slice_labels(g)
    g = bidgrid.shifted_targets(g)
    st = bidgrid.pacing_state(g, read_tasks(spark, data_dir))

    def l1p(c):
        return F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0))))

    return (st.where(F.col("time_slice") <= 46)
            .withColumns({
                "slot_frac": F.col("time_slice") / 47.0,
                "alpha_f": F.coalesce("alpha", F.lit(0.0)),
                "alpha_mean12_f": F.coalesce("alpha_mean12", F.lit(0.0)),
                "l_req": l1p("req_cnt"), "l_win": l1p("win_cnt"), "l_req_cum": l1p("req_cum"),
                "l_win_cum": l1p("win_cum"), "l_cost_cum": l1p("cost_cum"), "l_value_cum": l1p("value_cum"),
                "l_cost_last12": l1p("cost_last12"), "l_prev_req": l1p("prev_req"), "l_prev_win": l1p("prev_win"),
                "has_budget": F.col("budget").isNotNull().cast("double"),
                "budget_left_share": F.coalesce(F.try_divide(F.col("remaining_budget"), F.col("budget")),
                                                F.lit(1.0)),
                "win_f": F.col("win_cnt").cast("double"),
                "prev_win_f": F.col("prev_win").cast("double"),
                "rate_x_req": F.coalesce(F.try_divide(F.col("win_cum").cast("double"), F.col("req_cum")),
                                         F.lit(0.0)) * F.col("req_cnt"),
                "win_x_alpha": F.col("win_cnt") * F.coalesce("alpha", F.lit(0.0)),
                "mean_win_so_far": F.col("win_cum") / (F.col("time_slice") + 1.0),
            }))


def zero_inflated_win_model(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY, end=SPAN[1]) -> DataFrame:
    """Chance of any next-slice win times the expected wins when there are some."""
    df = _kept(win_features(spark, data_dir, end=end).select(*KEY, *WIN_FEATURES, *WIN_COUNT_FEATURES, "next_win"), "win_features")
    train, test = ml.split_by_day(df, as_date(split_day))
    model = ml.fit_zero_inflated(train, WIN_FEATURES, "next_win", WIN_COUNT_FEATURES)
    return (model.transform(test)
            .select(*KEY, F.col("next_win").alias("actual_next_win"), "p_nonzero", "magnitude", "pred_win"))


OUTCOMES = ("win", "cost", "value")
HORIZONS = ("next", "remain")


def with_rest_of_day_bid(grid: DataFrame) -> DataFrame:
    """Add ``next_alpha``, the bid of the next slice, and ``remain_alpha``, the request-weighted mean bid of the rest of the day."""
    day = Window.partitionBy("task_id", "pt_d").orderBy("time_slice")
    rest = day.rowsBetween(1, Window.unboundedFollowing)
    bids = F.sum(F.when(F.col("alpha").isNotNull(), F.col("req_cnt"))).over(rest)
    return grid.withColumns({"next_alpha": F.lead("alpha", 1).over(day),
                             "remain_alpha": F.try_divide(F.sum(F.col("alpha") * F.col("req_cnt")).over(rest), bids)})


def outcome_rows(spark: SparkSession, data_dir: str, start=SPAN[0], end=SPAN[1]) -> DataFrame:
    """Bid-grid origins with the pacing state, the traffic forecasts, the bid in
    force after the origin and the outcomes that followed.

    The bid of the next slice drives the next-slice outcomes; the request-
    weighted mean bid over the rest of the day drives the remaining ones. Both
    windows are bounded by the day's 48 slices. The forecasts join the bid grid
    before its features are made, as one row per task-day.
    """
    s, e = as_date(start), as_date(end)
    forecasts = F.struct("time_slice", F.struct(F.col("l_base_next").alias("next"), F.col("l_pred48").alias("remain")))
    traffic = (origin_features(spark, data_dir, s, e).groupBy("task_id", "pt_d")
               .agg(F.map_from_entries(F.collect_set(forecasts)).alias("traffic")))
    g = with_rest_of_day_bid(bidgrid.remaining_labels(win_features(spark, data_dir, s, e, traffic)))
    return (g.withColumns({f"{h}_traffic": F.col(f"traffic.{h}") for h in HORIZONS}).drop("traffic")
            .fillna(0.0, [f"{h}_traffic" for h in HORIZONS]))


BID_FEATURES = ["la", "la_x_traffic", "la2"]


def _bid_features(df: DataFrame, horizon: str, alpha) -> DataFrame:
    la = F.log(F.greatest(F.lit(1e-3), alpha))
    return df.withColumns({"la": la, "la_x_traffic": la * F.col(f"{horizon}_traffic"), "la2": la * la})


def outcome_response_model(spark: SparkSession, data_dir: str, split_day=SPLIT_DAY,
                           alphas=None, end=None) -> DataFrame:
    """Stage V2: next-slice and remaining wins, cost and value under every
    candidate bid multiplier, from the pacing state at each held-out origin.

    Outcomes are often 0, so each has two fits on the days before ``split_day``:
    the chance of any, and the size when there is some. They use the logged bid,
    and only origins that have one. What does not depend on the bid is scored
    once an origin; the candidates add their own terms. The outcomes that
    followed at the logged bid are carried as ``actual_*`` for scoring. The held-out
    days go up to ``end``, by default the newest day with traffic.
    """
    rows = outcome_rows(spark, data_dir, end=end or newest_day(spark, data_dir, SPAN[1])).select(
        *KEY, *WIN_FEATURES, *[f"{h}_{c}" for h in HORIZONS for c in ("alpha", "traffic", *OUTCOMES)])
    path = new_work_dir(spark, "outcome_rows")
    rows.write.parquet(path)  # read by every fit and by the forecast
    train, test = ml.split_by_day(spark.read.schema(rows.schema).parquet(path), as_date(split_day))
    fitted = {}
    for h in HORIZONS:
        features = [*WIN_FEATURES, f"{h}_traffic"]
        rows = _bid_features(train.where(F.col(f"{h}_alpha") > 0), h, F.col(f"{h}_alpha"))
        rows = ml.assembler([*features, *BID_FEATURES]).transform(rows).select("features", *[f"{h}_{o}" for o in OUTCOMES])
        for o in OUTCOMES:
            fitted[f"{h}_{o}"] = ml.fit_two_part(rows, features, BID_FEATURES, f"{h}_{o}")
    out = test.select(*KEY, F.col("next_alpha").alias("logged_next_alpha"), *[f"{h}_traffic" for h in HORIZONS],
                      *[F.col(name).alias(f"actual_{name}") for name in fitted],
                      *[model.parts().alias(f"_{name}") for name, model in fitted.items()])
    out = out.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas or ALPHA_GRID])))
    for h in HORIZONS:
        out = _bid_features(out, h, F.col("alpha")).withColumns(
            {f"pred_{h}_{o}": fitted[f"{h}_{o}"].expected(F.col(f"_{h}_{o}")) for o in OUTCOMES})
    return out.select(*KEY, "alpha", "logged_next_alpha", *[f"pred_{n}" for n in fitted], *[f"actual_{n}" for n in fitted])
