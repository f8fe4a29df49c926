"""Saturating response curves of the bid multiplier, and the pacing multipliers
they imply.

A curve is ``f(alpha) = a / (1 + exp(-(b ln alpha + c)))``: 0 at alpha 0,
rising, saturating at ``a``. Per-request cost and value curves are fitted per
task and day by traffic-weighted least squares on the task's seven earlier days.

The fit only needs, per distinct alpha, the weight sum and the weighted first
and second moments of y, so Spark reduces the log to those sums per task, day
and alpha, re-sums them over each target day's look-back and collects them to
one row per task-day. A numpy fit then runs on many task-days at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicecast.functions import curve_value

# The fit ships to Python workers by value, so executors need numpy, pandas and
# Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

B_RANGE = (0.05, 8.0)
C_RANGE = (-8.0, 8.0)


LOWEST, HIGHEST = np.array([B_RANGE, C_RANGE]).T
GRIDS = {cells: (np.linspace(*B_RANGE, cells), np.linspace(*C_RANGE, cells)) for cells in (41, 81)}
FIT_BATCH = 128  # curves fitted together; their arrays stay within a few megabytes


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _explained(x, w, wy, cells: int) -> np.ndarray:
    """The error that the best ``a >= 0`` removes at each (b, c) of a grid, for each row of ``wy``."""
    bs, cs = (np.exp(-v).astype(np.float32) for v in (np.outer(GRIDS[cells][0], x), GRIDS[cells][1]))
    s = (1 / (1 + bs[:, None, :] * cs[None, :, None])).reshape(-1, len(x))
    num = np.maximum(s @ wy.T.astype(np.float32), 0)
    den = (np.square(s) @ w.astype(np.float32))[:, None]
    return np.divide(num ** 2, den, out=np.zeros_like(num), where=den > 0).T.reshape(-1, cells, cells)


def _starts(points) -> list[np.ndarray]:
    """Where to start: every (b, c) of a coarse grid that explains more than its neighbours, after its set and its row of ``wy``.

    Few alphas leave room for narrow minima, so their grid is finer. The grids of
    all sets are searched for peaks together.
    """
    few = np.array([len(x) <= 16 for x, _, _ in points])
    found = []
    for cells, sets in ((81, np.flatnonzero(few)), (41, np.flatnonzero(~few))):
        around = np.zeros((len(sets), len(points[0][2]), cells + 2, cells + 2), np.float32)
        gain = around[..., 1:-1, 1:-1]
        for own, i in zip(gain, sets):
            own[:] = _explained(*points[i], cells)
        peak = gain > 0
        for i, j in np.ndindex(3, 3):
            if (i, j) != (1, 1):  # of equal neighbours the last one counts, so that a plateau gives few starts
                peak &= (np.greater_equal if (i, j) < (1, 1) else np.greater)(gain, around[..., i:i + cells, j:j + cells])
        of, row, i, j = np.nonzero(peak)
        found.append((sets[of], row, np.stack([GRIDS[cells][0][i], GRIDS[cells][1][j]], axis=1)))
    return [np.concatenate(part) for part in zip(*found)]


def _slopes(at, x, w, wy):
    """Per curve at its (b, c), with the best ``a >= 0``: the error that depends on them, its gradient and second derivatives, and a."""
    s = 1 / (1 + np.exp(-(at[:, :1] * x + at[:, 1:])))
    ws = w * s
    num, den = (s * wy).sum(1), (s * ws).sum(1)
    den = np.where(den > 0, den, 1.0)
    a = np.maximum(num / den, 0.0)
    d = s * (1 - s)
    short = (wy - a[:, None] * ws) * d
    bend = short * (1 - 2 * s) - a[:, None] * w * d * d
    by_b, by_c = (short * x).sum(1), short.sum(1)
    a_b, a_c = (by_b - a * (ws * d * x).sum(1)) / den, (by_c - a * (ws * d).sum(1)) / den
    second = [-2 * (a * (bend * m).sum(1) + den * n) for m, n in ((x * x, a_b * a_b), (x, a_b * a_c), (1.0, a_c * a_c))]
    return -a * num, -2 * a[:, None] * np.stack([by_b, by_c], axis=1), np.stack(second, axis=1), a


def _descend(at, x, w, wy, most: int = 100):
    """Damped Newton steps within the box from each (b, c); returns the error, b, c and a reached by each."""
    at = at.copy()
    err, grad, second, a = _slopes(at, x, w, wy)
    damp = np.full(len(at), 1e-3)
    on = np.arange(len(at))
    for _ in range(most):
        if not len(on):
            break
        held = ((at[on] <= LOWEST) & (grad[on] > 0)) | ((at[on] >= HIGHEST) & (grad[on] < 0))
        g = np.where(held, 0.0, grad[on])
        bb, cc = np.where(held, 1.0, second[on][:, [0, 2]]).T
        bc = np.where(held.any(1), 0.0, second[on, 1])
        # Enough is added to the diagonal for the step to lead downhill.
        mid, gap = (bb + cc) / 2, np.hypot((bb - cc) / 2, bc)
        more = np.maximum(0.0, gap - mid) + damp[on] * (np.abs(mid) + gap)
        bb, cc = bb + more, cc + more
        det = np.maximum(bb * cc - bc * bc, 1e-300)
        step = np.stack([bc * g[:, 1] - cc * g[:, 0], bc * g[:, 0] - bb * g[:, 1]], axis=1) / det[:, None]
        to = np.clip(at[on] + step, LOWEST, HIGHEST)
        moved = np.abs(to - at[on]).max(1)
        found = _slopes(to, x[on], w[on], wy[on])
        better = found[0] <= err[on] + 1e-15 * np.abs(err[on])
        for old, new in zip((at, err, grad, second, a), (to, *found)):
            old[on[better]] = new[better]
        damp[on] *= np.where(better, 0.1, 10.0)
        on = on[moved > 1e-7]  # the steps shrink so fast that the next one would be far below
    return err, at, a


def fit_curves(points: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Fit (a, b, c) in the box for many sets of points at once.

    Each set has its log-alphas, their weight sums and, in one row per curve to
    fit, their weighted y sums; all sets have as many curves. For every (b, c)
    the best ``a >= 0`` has a closed form. The search over (b, c) starts from
    each local minimum of a coarse grid, and the lowest end counts. Returns an
    array by set, curve and parameter.
    """
    kinds = len(points[0][2])
    x, w = np.zeros((2, len(points), max(len(p[0]) for p in points)))
    wy = np.zeros((len(points), kinds, x.shape[1]))
    for i, p in enumerate(points):
        for padded, given in zip((x[i], w[i], wy[i]), p):
            padded[..., :len(p[0])] = given
    out = np.zeros((len(points), kinds, 3))
    out[..., 1:] = LOWEST  # where no curve above 0 explains anything
    out[np.isnan(wy + x[:, None]).any(-1), 0] = np.nan
    with np.errstate(over="ignore", invalid="ignore"):
        of, kind, begun = _starts(points)
        err, at, a = _descend(begun, x[of], w[of], wy[of, kind])
    last = np.argsort(-err, kind="stable")  # the lowest error is written last
    for i in last:
        out[of[i], kind[i]] = a[i], *at[i]
    return out


def fit_curve(x: np.ndarray, w: np.ndarray, wy: np.ndarray, ss: float = 0.0):
    """Fit one (a, b, c); ``ss``, the sum of w * y^2, is a constant part of the error and moves no minimum."""
    return tuple(fit_curves([(x, w, wy[None])])[0, 0].tolist())


def curve_sse(x, n_w, wy, wyy, a, b, c) -> float:
    """Weighted squared error of a curve from the per-alpha sums."""
    f = a * _sigmoid(b * x + c)
    return float(np.sum(n_w * f * f - 2.0 * f * wy + wyy))


KINDS = ("cost", "value")


def fit_schema(kinds=KINDS) -> T.StructType:
    return T.StructType([
        T.StructField("task_id", T.StringType()), T.StructField("pt_d", T.DateType()),
        T.StructField("fit_rows", T.LongType()),
        *[T.StructField(f"{k}_{p}", T.DoubleType()) for k in kinds for p in "abc"],
        *[T.StructField(f"{k}_wsse", T.DoubleType()) for k in kinds],
    ])


FIT_SCHEMA = fit_schema()


def _fitter(kinds):
    names = [f.name for f in fit_schema(kinds).fields]

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("points")
            sizes = points.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            values = points.flatten()
            alpha, w, *sums = (values.field(i).to_numpy(zero_copy_only=False) for i in range(values.type.num_fields))
            x, sums = np.minimum(np.log(alpha), 1e3), np.stack(sums)
            found = np.empty((batch.num_rows, len(kinds), 4))
            order = np.argsort(sizes, kind="stable")  # sets of like size are padded little
            for rows in (order[i:i + FIT_BATCH] for i in range(0, len(order), FIT_BATCH)):
                at = [slice(ends[r] - sizes[r], ends[r]) for r in rows]
                found[rows, :, :3] = fit_curves([(x[s], w[s], sums[:len(kinds), s]) for s in at])
                for r, s in zip(rows, at):
                    for k in range(len(kinds)):
                        found[r, k, 3] = np.maximum(curve_sse(x[s], w[s], sums[k, s], sums[len(kinds) + k, s], *found[r, k, :3]), 0.0)
            columns = [*found[:, :, :3].reshape(len(found), -1).T, *found[:, :, 3].T]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:3]), *(pa.array(c, from_pandas=True) for c in columns)], names)

    return fit_batches


# Per-request measures a curve can be fitted to: the logged column summed
# over a slice, divided by the slice's requests.
MEASURE_OF = {"cost": "cost", "value": "value", "win": "win_cnt"}


def alpha_moments(log: DataFrame, kinds=KINDS) -> DataFrame:
    """Per task, day and alpha: row count, weight and weighted moments of the
    per-request measures (weight = requests)."""
    rows = log.where(F.col("alpha").isNotNull() & (F.col("alpha") > 0) & (F.col("req_cnt") > 0))
    r = F.col("req_cnt").cast("double")
    sums = []
    for k in kinds:
        y = F.col(MEASURE_OF[k]).cast("double")
        sums += [F.sum(y).alias(f"wy_{k}"), F.sum(y * y / r).alias(f"wyy_{k}")]
    return (rows.groupBy("task_id", "pt_d", "alpha")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("w"), *sums))


def fit_response_curves(log: DataFrame, start, end, hist_days: int = 7,
                        min_rows: int = 3, min_alphas: int = 2, kinds=KINDS) -> DataFrame:
    """Per-request curves (cost and value by default; ``win`` for the win rate)
    per task and day of ``start..end``, from the days before it only."""
    # One exchange by task serves every grouping below, so the copies of the sums
    # for each day of the look-back are never shuffled. Its explicit size also keeps
    # adaptive execution from putting the compute-heavy fits, tiny in bytes, in one task.
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m = alpha_moments(log.repartition(parts, "task_id"), kinds)
    served = (m.select("*", F.explode(F.sequence(F.lit(1), F.lit(hist_days))).alias("_lag"))
              .withColumn("pt_d", F.date_add("pt_d", F.col("_lag")))
              .where(F.col("pt_d").between(F.lit(start), F.lit(end))))
    sums = [f"{p}_{k}" for p in ("wy", "wyy") for k in kinds]
    eligible = (served.groupBy("task_id", "pt_d", "alpha")
                .agg(*[F.sum(c).alias(c) for c in ("n", "w", *sums)])
                .groupBy("task_id", "pt_d")
                .agg(F.sum("n").alias("fit_rows"), F.sort_array(F.collect_list(F.struct("alpha", "w", *sums))).alias("points"))
                .where((F.col("fit_rows") >= min_rows) & (F.size("points") >= min_alphas)))
    return eligible.mapInArrow(_fitter(tuple(kinds)), fit_schema(kinds))


ALPHA_GRID = [i / 4 for i in range(1, 17)]
CPA_GRID = np.arange(1, 257) / 64


def project_response(origins: DataFrame, curves: DataFrame, alphas=ALPHA_GRID) -> DataFrame:
    """Remaining cost and value at each candidate alpha: forecast traffic times the curve."""
    df = origins.join(curves, ["task_id", "pt_d"], "inner")
    df = df.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    return df.withColumns({
        "proj_cost": F.col("pred_remain") * curve_value("alpha", "cost_a", "cost_b", "cost_c"),
        "proj_value": F.col("pred_remain") * curve_value("alpha", "value_a", "value_b", "value_c"),
    })


def _sig_at(alpha: Column, b, c) -> Column:
    return 1.0 / (1.0 + F.exp(-(F.col(b) * F.log(alpha) + F.col(c))))


def budget_alpha(remaining: Column, has_budget: Column, traffic: Column, a: Column, b: Column,
                 c: Column, alpha_max: float = 4.0) -> Column:
    """The alpha whose projected cost spends exactly the remaining budget."""
    cap = traffic * a
    q = F.try_divide(remaining, cap)
    root = F.least(F.lit(alpha_max), F.exp((F.log(q / (1.0 - q)) - c) / b))
    return (F.when(~has_budget, F.lit(alpha_max)).when(remaining <= 0, F.lit(0.0))
            .when((cap == 0) | (q >= 1), F.lit(alpha_max)).otherwise(root))


@F.pandas_udf(T.DoubleType())
def _largest_affordable(cost_cum: pd.Series, value_cum: pd.Series, target: pd.Series, traffic: pd.Series, cost_a: pd.Series, cost_b: pd.Series,
                        cost_c: pd.Series, value_a: pd.Series, value_b: pd.Series, value_c: pd.Series) -> pd.Series:
    """The largest bid of the grid at which total cost keeps within ``target`` times total value; 0 if none does."""
    rows = np.stack([x.to_numpy(dtype=np.float64, na_value=np.nan) for x in (cost_cum, value_cum, target, traffic, cost_a, cost_b, cost_c, value_a, value_b, value_c)])
    best = np.zeros(rows.shape[1])
    for start in range(0, len(best), 1024):  # so many rows by the whole grid stay within a few megabytes
        spent, gained, per_value, left, *curves = rows[:, start:start + 1024, None]
        cost, value = (left * a / (1 + np.exp(-(b * np.log(CPA_GRID) + c))) for a, b, c in (curves[:3], curves[3:]))
        best[start:start + 1024] = np.where(spent + cost <= per_value * (gained + value), CPA_GRID, 0).max(axis=1)
    return pd.Series(best)


def cpa_alpha(cost_cum: Column, value_cum: Column, target: Column, traffic: Column, alpha_max: float = 4.0) -> Column:
    """Largest grid alpha keeping total cost within ``target`` times total value.

    The curves need not cross the limit only once, so every bid of the grid is
    tried, for a batch of rows at a time.
    """
    curves = [F.col(f"{kind}_{p}") for kind in ("cost", "value") for p in "abc"]
    return F.when(target.isNull(), F.lit(alpha_max)).otherwise(_largest_affordable(cost_cum, value_cum, target, traffic, *curves))


def _curve_at(kind: str):
    def f(al):
        return F.col(f"{kind}_a") / (1.0 + F.exp(-(F.col(f"{kind}_b") * F.log(al) + F.col(f"{kind}_c"))))
    return f


def _step(arr: str):
    def f(i):
        return F.element_at(F.col(arr), i + 1) - F.element_at(F.col(arr), i)
    return f


def shape_flags(curves: DataFrame, alphas=ALPHA_GRID, tol: float = 1e-12) -> DataFrame:
    """Monotone and diminishing-returns flags of each fitted curve on the alpha grid."""
    grid = F.array(*[F.lit(float(a)) for a in alphas])
    out = curves
    n = len(alphas)
    for kind in ("cost", "value"):
        out = out.withColumn(f"_{kind}", F.transform(grid, _curve_at(kind)))
        out = out.withColumn(f"_{kind}_inc", F.transform(F.sequence(F.lit(1), F.lit(n - 1)), _step(f"_{kind}")))
        d2 = F.transform(F.sequence(F.lit(1), F.lit(n - 2)), _step(f"_{kind}_inc"))
        out = out.withColumns({
            f"{kind}_monotone": F.forall(f"_{kind}_inc", lambda d: d >= -tol),
            f"{kind}_diminishing": F.forall(d2, lambda d: d <= tol),
        })
    return out.drop("_cost", "_value", "_cost_inc", "_value_inc")
