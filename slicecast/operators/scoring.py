"""Pooled accuracy of remaining-traffic forecasts.

WAPE is a ratio of sums, so it is pooled over all samples of a group; large
tasks and early origins weigh most. Each aggregate is partial-aggregated before
any shuffle, so a hot group (all samples of one task, or the global row) costs
one small row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecast.functions import error_reduction, smape_term


def backtest_summary(samples: DataFrame, windows: Sequence[int] = (12, 24, 48),
                     by: Sequence[str] = (), with_sums: bool = True) -> DataFrame:
    """Sample count, sums, WAPE and error reduction of the baseline and each window.

    With no ``by`` columns the result is one row, also with no samples (count 0
    and every other column NULL).
    """
    aggs = [F.count(F.lit(1)).alias("sample_cnt"),
            F.sum("actual_remain").alias("actual_remain_sum")]
    if with_sums:
        aggs.append(F.sum("base_remain").alias("base_pred_remain_sum"))
        aggs += [F.sum(f"pred_win{w}").alias(f"win{w}_pred_remain_sum") for w in windows]
    aggs.append(F.sum(F.abs(F.col("base_remain") - F.col("actual_remain"))).alias("_e_base"))
    aggs += [F.sum(F.abs(F.col(f"pred_win{w}") - F.col("actual_remain"))).alias(f"_e_{w}")
             for w in windows]
    agg = samples.groupBy(*by).agg(*aggs)
    den = F.col("actual_remain_sum").cast("double")
    out = [*by, "sample_cnt", "actual_remain_sum"]
    if with_sums:
        out += ["base_pred_remain_sum"] + [f"win{w}_pred_remain_sum" for w in windows]
    out.append(F.try_divide(F.col("_e_base"), den).alias("base_wape"))
    out += [F.try_divide(F.col(f"_e_{w}"), den).alias(f"win{w}_wape") for w in windows]
    out += [error_reduction("_e_base", f"_e_{w}").alias(f"win{w}_error_reduction")
            for w in windows]
    return agg.select(*out)


def point_metric_aggs(pred: str, actual: str) -> list:
    """n, MAE, RMSE, WAPE and SMAPE of one predictor, as aggregate columns."""
    err = F.col(pred) - F.col(actual)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.try_divide(F.sum(F.abs(err)), F.sum(F.col(actual).cast("double"))).alias("wape"),
        F.avg(smape_term(F.col(pred), F.col(actual))).alias("smape"),
    ]


def long_predictions(samples: DataFrame, predictors: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per sample and predictor: ``predictor``, ``p`` and ``y``.

    Built with ``inline`` of an array of structs: a single pass, no union.
    """
    arr = F.array(*[F.struct(F.lit(name).alias("predictor"), F.col(src).cast("double").alias("p"))
                    for name, src in predictors.items()])
    return samples.select(*keep, F.col("actual_remain").cast("double").alias("y"),
                          F.inline(arr))
