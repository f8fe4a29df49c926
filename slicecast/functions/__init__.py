"""Column expressions used by the forecasting operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from slicecast.functions.exprs import (
    corrected_forecast,
    curve_value,
    error_reduction,
    shrinkage_weight,
    smape_term,
    smoothed_ratio,
    volume_bucket,
)

__all__ = [
    "corrected_forecast",
    "curve_value",
    "error_reduction",
    "shrinkage_weight",
    "smape_term",
    "smoothed_ratio",
    "volume_bucket",
]
