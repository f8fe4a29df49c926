"""Model selection: one weighted loss per candidate remaining-traffic model.

Every candidate is scored on the same held-out origins (days from the split day
on). Its score is a weighted sum of five terms:

* ``remain_log_mse``: mean of ``(log1p(pred) - log1p(actual))^2`` of the day's
  remaining requests;
* ``next_wape``: WAPE of the next slice's requests;
* ``day_total_log_mse``: the same log error of the day total implied at the
  origin, requests so far plus the remaining forecast (the cumulative loss);
* ``win_loss``: the zero-inflated next-slice win model's Brier score of "any
  win" plus the log-MSE of the expected wins;
* ``curve_loss``: WAPE of the rest of the day's cost and of its value, averaged,
  as projected from the remaining forecast by response curves of earlier days at
  the bids then in force.

The win model does not use the candidates, so its term is the same for all of
them; it keeps the score comparable with a full planning stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.config import as_date
from slicecast.functions import curve_value
from slicecast.operators import bidgrid
from slicecast.plans import models
from slicecast.plans.response import fitted_curves
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.traffic import newest_day

KEY = ["task_id", "pt_d", "time_slice"]
CANDIDATES = ("baseline", "v0_corrected", "v1_learned")
TERMS = ("remain_log_mse", "next_wape", "day_total_log_mse", "win_loss", "curve_loss")
DEFAULT_WEIGHTS = {"remain_log_mse": 1.0, "next_wape": 1.0, "day_total_log_mse": 1.0,
                   "win_loss": 0.5, "curve_loss": 0.5}


def _log_sq(pred, actual):
    return (F.log1p(F.greatest(F.lit(0.0), pred)) - F.log1p(actual.cast("double"))) ** 2


def bid_outcomes(spark: SparkSession, data_dir: str, split_day, end) -> DataFrame:
    """Per held-out origin: the bid, cost and value of the rest of the day, and cost and value per request by the curves of earlier days."""
    first, last = as_date(split_day), as_date(end)
    grid = bidgrid.remaining_labels(bidgrid.bid_grid(read_bid_log(spark, data_dir, first, last)))
    after = models.with_rest_of_day_bid(grid).select(*KEY, "remain_alpha", "remain_cost", "remain_value")
    rates = [curve_value("remain_alpha", *[f"{k}_{c}" for c in "abc"]).alias(f"{k}_rate") for k in ("cost", "value")]
    return (after.join(fitted_curves(spark, data_dir, first, last), ["task_id", "pt_d"]).where("remain_alpha is not null")
            .select(*KEY, "remain_cost", "remain_value", *rates))


def candidate_terms(spark: SparkSession, data_dir: str, split_day, end) -> DataFrame:
    """Per candidate: the terms that depend on its traffic forecast, on the held-out origins."""
    df = models.traffic_model_rows(spark, data_dir, split_day, end).where(F.col("actual_next").isNotNull())
    df = df.join(bid_outcomes(spark, data_dir, split_day, end), KEY, "left")
    scale = F.exp(F.col("obs12_ratio"))
    long = df.select(
        "actual_remain", "actual_next", "obs_cum", "remain_cost", "remain_value", "cost_rate", "value_rate",
        F.inline(F.array(
            F.struct(F.lit("baseline").alias("model"), F.col("base_remain").alias("remain"),
                     F.col("base_next_f").alias("next")),
            F.struct(F.lit("v0_corrected").alias("model"), F.col("pred_win48").alias("remain"),
                     (F.col("base_next_f") * scale).alias("next")),
            F.struct(F.lit("v1_learned").alias("model"), F.col("pred_remain").alias("remain"),
                     F.col("pred_next").alias("next")))))
    total = F.col("obs_cum") + F.col("actual_remain")

    def wape(pred, actual):
        return F.try_divide(F.sum(F.abs(pred - F.col(actual))), F.sum(F.col(actual).cast("double")))

    curves = [wape(F.col("remain") * F.col(f"{k}_rate"), f"remain_{k}") for k in ("cost", "value")]
    return (long.groupBy("model")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(_log_sq(F.col("remain"), F.col("actual_remain"))).alias("remain_log_mse"),
                 wape(F.col("next"), "actual_next").alias("next_wape"),
                 F.avg(_log_sq(F.col("obs_cum") + F.col("remain"), total)).alias("day_total_log_mse"),
                 ((curves[0] + curves[1]) / 2).alias("curve_loss")))


def win_loss(spark: SparkSession, data_dir: str, split_day, end) -> DataFrame:
    """One row: the win model's loss on the held-out days."""
    win = models.zero_inflated_win_model(spark, data_dir, split_day, end)
    any_win = (F.col("actual_next_win") > 0).cast("double")
    return win.agg((F.avg((F.col("p_nonzero") - any_win) ** 2)
                    + F.avg(_log_sq(F.col("pred_win"), F.col("actual_next_win")))).alias("win_loss"))


def loss_report(spark: SparkSession, data_dir: str, split_day=models.SPLIT_DAY,
                weights: dict[str, float] | None = None, end=None) -> DataFrame:
    """Per candidate model: each loss term, its weight and the weighted score,
    lowest score first.

    Held-out days go up to ``end``, by default the newest day with traffic. A
    candidate that lacks a term has no score and comes last.
    """
    end = end or newest_day(spark, data_dir, models.SPAN[1])
    wts = {**DEFAULT_WEIGHTS, **(weights or {})}
    each = F.explode(F.array(*[F.lit(m) for m in CANDIDATES])).alias("model")
    out = (win_loss(spark, data_dir, split_day, end).select("win_loss", each)
           .join(candidate_terms(spark, data_dir, split_day, end), "model", "left"))
    score = sum(F.col(t) * F.lit(wts[t]) for t in TERMS)
    return (out.withColumn("score", score).withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
            .select("model", "n", *TERMS, "score")
            .orderBy(F.asc_nulls_last("score")))
