"""Normality diagnostic of the correction's log-space terms.

Per metric and segment: count, mean, sample deviation, skewness and excess
kurtosis of z (a plain mean of powers, z using the sample deviation), the share
within 1, 2 and 3 deviations, seven standardized quantiles and a verdict.

Each sample fans out to 3 metrics x 4 segmentations with ``inline`` (one pass,
no unions). The first aggregation gives at most 3 x (1 + 47 + 5 + 5) rows, a
bound fixed by the segment definitions, not by the data, so it is broadcast
back for the second pass. Both passes partial-aggregate before shuffling, which
absorbs the ``ALL`` segment that holds every sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecast.config import (
    KURT_TOL,
    QUANTILES,
    SD1_RATE,
    SD1_TOL,
    SD2_RATE,
    SD2_TOL,
    SKEW_TOL,
)
from slicecast.functions import volume_bucket

SEG_KEYS = ["metric_name", "segment_type", "segment_value"]

# Largest number of (metric, segment) groups: 3 metrics x (ALL + 47 origin
# slices + 5 + 5 volume buckets).
MAX_SEGMENT_GROUPS = 3 * (1 + 47 + 5 + 5)

REPORT_COLUMNS = [
    "metric_name", "segment_type", "segment_value", "sample_cnt", "mean_value", "std_value",
    "skewness", "excess_kurtosis", "within_1sd_rate", "within_2sd_rate", "within_3sd_rate",
    "z_p01", "z_p05", "z_p25", "z_p50", "z_p75", "z_p95", "z_p99", "normality_hint",
]


def log_metrics(df: DataFrame) -> DataFrame:
    """Adds the three log-space terms of the correction.

    ``log_true_correction`` is what the forecast should have multiplied by,
    ``log_obs_ratio`` what the day so far suggests, and their difference is
    the observation noise.
    """
    true = F.log(F.try_divide(F.col("actual_remain").cast("double"), F.col("base_remain")))
    ratio = F.log((F.col("obs_cum").cast("double") + 1.0) / (F.col("base_cum") + 1.0))
    return df.withColumns({"log_true_correction": true, "log_obs_ratio": ratio}).withColumn(
        "log_obs_residual", F.col("log_obs_ratio") - F.col("log_true_correction"))


def segmented_samples(samples: DataFrame) -> DataFrame:
    """One row per sample, metric and segmentation: ``(metric_name, metric_value,
    segment_type, segment_value)``."""
    metrics = F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("metric_value"))
                        for m in ("log_true_correction", "log_obs_ratio", "log_obs_residual")])
    segments = F.array(
        F.struct(F.lit("ALL").alias("segment_type"), F.lit("ALL").alias("segment_value")),
        F.struct(F.lit("time_slice").alias("segment_type"),
                 F.col("time_slice").cast("string").alias("segment_value")),
        F.struct(F.lit("base_cum_bucket").alias("segment_type"),
                 volume_bucket("base_cum").alias("segment_value")),
        F.struct(F.lit("base_remain_bucket").alias("segment_type"),
                 volume_bucket("base_remain").alias("segment_value")),
    )
    return (log_metrics(samples)
            .select(F.inline(metrics), "time_slice", "base_cum", "base_remain")
            .select("metric_name", "metric_value", F.inline(segments)))


def _rate(z: Column, k: int) -> Column:
    return F.avg(F.when(F.abs(z) <= k, 1.0).otherwise(0.0))


def normality_stats(long: DataFrame, min_sample_cnt: int = 100, quantiles=QUANTILES,
                    accuracy: int = 10000) -> DataFrame:
    """The report rows from long-form samples, sorted by the three text keys.

    Groups with fewer than ``min_sample_cnt`` samples, or no spread, are left out.
    Quantiles come from Spark's mergeable percentile sketch; with the default
    accuracy their rank error is at most 1/10000 of the group size.
    """
    basic = (long.groupBy(*SEG_KEYS)
             .agg(F.count(F.lit(1)).alias("sample_cnt"),
                  F.avg("metric_value").alias("mean_value"),
                  F.stddev_samp("metric_value").alias("std_value"))
             .where((F.col("sample_cnt") >= min_sample_cnt) & (F.col("std_value") > 0)))
    z = (F.col("metric_value") - F.col("mean_value")) / F.col("std_value")
    moments = (long.join(F.broadcast(basic), SEG_KEYS, "inner")
               .withColumn("z", z)
               .groupBy(*SEG_KEYS, "sample_cnt", "mean_value", "std_value")
               .agg(F.avg(F.pow("z", 3)).alias("skewness"),
                    (F.avg(F.pow("z", 4)) - 3.0).alias("excess_kurtosis"),
                    _rate(F.col("z"), 1).alias("within_1sd_rate"),
                    _rate(F.col("z"), 2).alias("within_2sd_rate"),
                    _rate(F.col("z"), 3).alias("within_3sd_rate"),
                    F.percentile_approx("metric_value", list(quantiles), accuracy).alias("_q")))
    zq = {f"z_p{round(q * 100):02d}": (F.col("_q")[i] - F.col("mean_value")) / F.col("std_value")
          for i, q in enumerate(quantiles)}
    hint = F.when((F.abs("skewness") <= SKEW_TOL) & (F.abs("excess_kurtosis") <= KURT_TOL)
                  & (F.abs(F.col("within_1sd_rate") - SD1_RATE) <= SD1_TOL)
                  & (F.abs(F.col("within_2sd_rate") - SD2_RATE) <= SD2_TOL),
                  F.lit("roughly_normal")).otherwise(F.lit("need_segment_or_non_normal"))
    return (moments.withColumns(zq).withColumn("normality_hint", hint)
            .select(*REPORT_COLUMNS).orderBy(*SEG_KEYS))


def observed_diagnostic_samples(df: DataFrame, min_hist_day_cnt: int = 3) -> Column:
    """Backtest samples whose day-to-date baseline is positive and whose whole
    task-day passes the history gate (one thin slice fails the day)."""
    return ((F.col("time_slice") <= 46) & (F.col("actual_remain") > 0)
            & (F.col("base_remain") > 0) & (F.col("base_cum") > 0)
            & (F.col("min_hist_day_cnt") >= min_hist_day_cnt))


def dense_diagnostic_samples(df: DataFrame, min_hist_day_cnt: int = 3) -> Column:
    """Dense-grid samples: positive remainders and day-to-date baseline, and at
    least ``min_hist_day_cnt`` history days for the task."""
    return ((F.col("time_slice") <= 46) & (F.col("actual_remain") > 0)
            & (F.col("base_remain") > 0) & (F.col("base_cum") > 0)
            & (F.col("hist_task_days") >= min_hist_day_cnt))
