"""Fitted response curves held against bids that were drawn at random."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.functions import curve_value
from slicecast.operators.response import fit_response_curves
from slicecast.plans.response import CURVE_COLS, logged_alpha_profile
from slicecast.sources.bid_log import read_bid_log
from slicecast.sources.tables import read_table

NO_TRIALS = dt.date(1970, 1, 1)


def trial_outcomes(trials: DataFrame) -> DataFrame:
    """Requests, cost and value per task, day and drawn bid; re-deliveries count once."""
    return (trials.where("alpha > 0 and req_cnt > 0").dropDuplicates()
            .groupBy("task_id", "pt_d", "alpha")
            .agg(*[F.sum(c).alias(c) for c in ("req_cnt", "cost", "value")]))


def check_trials(outcomes: DataFrame, curves: DataFrame, profile: DataFrame) -> DataFrame:
    """What the curves predict for each drawn bid, and whether the task's log had explored it.

    Task-days without a curve keep their rows with NULL predictions.
    """
    key = ["task_id", "pt_d"]
    explored = F.coalesce(F.col("alpha").between(F.col("explored_min"), F.col("explored_max")), F.lit(False))
    predicted = {f"pred_{m}": F.col("req_cnt") * curve_value("alpha", f"{m}_a", f"{m}_b", f"{m}_c") for m in ("cost", "value")}
    return (outcomes.join(curves.select(*key, *CURVE_COLS), key, "left")
            .join(profile.select(*key, "explored_min", "explored_max"), key, "left")
            .withColumns({**predicted, "explored": explored})
            .select(*outcomes.columns, *CURVE_COLS, *predicted, "explored"))


def response_curve_trial_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual cost and value of every randomly drawn bid.

    Curves are fitted on the task's own log of the seven days before the trial,
    never on trials.
    """
    outcomes = trial_outcomes(read_table(spark, data_dir, "bid_trials"))
    first, last = outcomes.agg(F.min("pt_d"), F.max("pt_d")).first()
    start, end = first or NO_TRIALS, last or NO_TRIALS
    log = read_bid_log(spark, data_dir, start - dt.timedelta(days=7), end - dt.timedelta(days=1))
    return check_trials(outcomes, fit_response_curves(log, start, end), logged_alpha_profile(log, start, end))


def calibration(checked: DataFrame) -> DataFrame:
    """Sums of actual and predicted outcomes per bid, apart for explored and unexplored bids.

    Only rows with a curve enter the sums. A ratio above 1 means that the curves overstate.
    """
    fitted = F.col("cost_a").isNotNull()
    sums = [F.coalesce(F.sum(F.when(fitted, F.col(c))), F.lit(0).cast(checked.schema[c].dataType)).alias(c)
            for c in ("req_cnt", "cost", "value", "pred_cost", "pred_value")]
    return (checked.groupBy("alpha", "explored")
            .agg(F.count("*").alias("task_day_cnt"), F.count_if(fitted).alias("fitted_cnt"), *sums)
            .withColumns({"cost_ratio": F.try_divide("pred_cost", "cost"), "value_ratio": F.try_divide("pred_value", "value")}))


def curve_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fitted curves over- or understate cost and value at each drawn bid."""
    return calibration(response_curve_trial_check(spark, data_dir))
