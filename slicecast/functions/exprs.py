"""Scalar Column expressions: the correction, buckets, errors and curves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicecast.config import BUCKET_EDGES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoothed_ratio(obs, base, smoothing: float = 1.0) -> Column:
    """``(obs + s) / (base + s)``: observed over expected, smoothed."""
    return (_col(obs).cast("double") + smoothing) / (_col(base) + smoothing)


def shrinkage_weight(base, prior_strength: float = 1000.0) -> Column:
    """``base / (base + P)``: trust in the ratio grows with expected volume."""
    b = _col(base).cast("double")
    return F.try_divide(b, b + prior_strength)


def corrected_forecast(base_remain, obs, base, smoothing: float = 1.0,
                       prior_strength: float = 1000.0) -> Column:
    """Remaining baseline scaled by the shrunk observed-to-expected ratio."""
    return _col(base_remain) * F.pow(smoothed_ratio(obs, base, smoothing),
                                     shrinkage_weight(base, prior_strength))


def volume_bucket(col, edges=BUCKET_EDGES) -> Column:
    """Left-closed volume bucket label, e.g. ``'[100,1000)'``; top is ``'[E,+)'``."""
    c = _col(col)
    lows = (0, *edges)
    expr = F.lit(f"[{edges[-1]},+)")
    for lo, hi in reversed(list(zip(lows, edges))):
        expr = F.when(c < hi, F.lit(f"[{lo},{hi})")).otherwise(expr)
    return expr


def error_reduction(base_err, err) -> Column:
    """``(E_base - E) / E_base``; NULL when the baseline error is 0."""
    return F.try_divide(_col(base_err) - _col(err), _col(base_err))


def smape_term(pred, actual) -> Column:
    """``2|p - y| / (|p| + |y|)``, 0 when both are 0."""
    p, y = _col(pred), _col(actual)
    den = F.abs(p) + F.abs(y)
    return F.when(den == 0, F.lit(0.0)).otherwise(2.0 * F.abs(p - y) / den)


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


def curve_value(alpha, a, b, c) -> Column:
    """Saturating response ``a / (1 + exp(-(b ln alpha + c)))``; 0 at alpha 0."""
    al = _col(alpha)
    return F.when(al <= 0, F.lit(0.0)).otherwise(
        _col(a) * sigmoid(_col(b) * F.log(al) + _col(c)))
