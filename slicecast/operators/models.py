"""Learned forecasters as MLlib pipelines.

Training happens on executors; the driver holds only the fitted model. Rows are
split by day, never at random, because remaining-day labels reach the end of
their day: a random split would let a model see the future of its test days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_day(df: DataFrame, split_day) -> tuple[DataFrame, DataFrame]:
    """Train on days before ``split_day``, test on it and later."""
    return (df.where(F.col("pt_d") < F.lit(split_day)),
            df.where(F.col("pt_d") >= F.lit(split_day)))


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


class RatioModel:
    """A learned log-ratio correction of a known forecast ``anchor``.

    The fitted log-ratio is scaled by a shrinkage factor ``lam`` in [0, 1]
    chosen on held-back training days (``lam = 0`` is the anchor itself), and
    clamped to the range of log-ratios seen in training, so a row outside the
    training inputs cannot extrapolate to an absurd forecast.
    """

    def __init__(self, model: PipelineModel, anchor: str, lo: float, hi: float, lam: float = 1.0):
        self.model, self.anchor, self.lo, self.hi, self.lam = model, anchor, lo, hi, lam

    def raw(self, df: DataFrame) -> DataFrame:
        """Rows with the clamped fitted log-ratio in ``_log_ratio``."""
        p = self.model.transform(df).drop("features")
        return p.withColumn("_log_ratio", F.least(F.lit(self.hi), F.greatest(F.lit(self.lo),
                                                                              F.col("_log_ratio"))))

    def _apply(self, lam) -> Column:
        a = F.greatest(F.lit(0.0), F.col(self.anchor).cast("double"))
        return F.greatest(F.lit(0.0), (1.0 + a) * F.exp(F.lit(lam) * F.col("_log_ratio")) - 1.0)

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        """``(1 + anchor) * exp(lam * fitted) - 1``, at least 0."""
        return self.raw(df).withColumn(out, self._apply(self.lam)).drop("_log_ratio")


SHRINK_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)


def fit_ratio_regression(train: DataFrame, features: Sequence[str], label: str, anchor: str,
                         weight: str | None = None, reg: float = 1e-3,
                         holdout_days: int = 7) -> RatioModel:
    """Linear regression of ``ln((1 + label) / (1 + anchor))``. With no signal
    it falls back to the anchor, so it starts from the baseline, not from zero.

    The last ``holdout_days`` training days are held back: the model is fitted
    on the earlier days, and the shrinkage factor that gives the lowest WAPE of
    ``label`` on the held-back days is kept. All factors are scored in one
    aggregation pass. The model returned is then fitted on all training days.
    """
    lr = LinearRegression(featuresCol="features", labelCol="_y", predictionCol="_log_ratio",
                          regParam=reg, elasticNetParam=0.0, solver="normal")
    a = F.greatest(F.lit(0.0), F.col(anchor).cast("double"))
    data = train.withColumn("_y", F.log1p(F.col(label).cast("double")) - F.log1p(a))
    if weight is not None:
        lr.setWeightCol("_w")
        data = data.withColumn("_w", F.col(weight).cast("double"))
    data = data.persist()
    stats = data.agg(F.min("_y").alias("lo"), F.max("_y").alias("hi"), F.max("pt_d").alias("last")).first()
    cut = F.date_sub(F.lit(stats["last"]), holdout_days - 1)
    fit_part, held = data.where(F.col("pt_d") < cut), data.where(F.col("pt_d") >= cut)
    model = RatioModel(Pipeline(stages=[assembler(features), lr]).fit(fit_part), anchor,
                       float(stats["lo"]), float(stats["hi"]))
    y = F.col(label).cast("double")
    scored = model.raw(held).agg(*[F.sum(F.abs(model._apply(lam) - y)).alias(f"e{i}")
                                  for i, lam in enumerate(SHRINK_GRID)]).first()
    errors = [scored[f"e{i}"] if scored[f"e{i}"] is not None else 0.0 for i in range(len(SHRINK_GRID))]
    model.lam = SHRINK_GRID[min(range(len(SHRINK_GRID)), key=lambda i: (errors[i], i))]
    model.model = Pipeline(stages=[assembler(features), lr]).fit(data)
    data.unpersist()
    return model


def fit_count_regression(train: DataFrame, features: Sequence[str], label: str,
                         reg: float = 1e-3) -> PipelineModel:
    """Least squares on the count scale, for short-horizon counts whose zeros make
    log-scale fits predict too low; inputs should be on the count scale too."""
    lr = LinearRegression(featuresCol="features", labelCol="_y", predictionCol="_pred",
                          regParam=reg, elasticNetParam=0.0, solver="normal")
    data = train.withColumn("_y", F.col(label).cast("double"))
    return Pipeline(stages=[assembler(features), lr]).fit(data)


def predict_count_regression(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    p = model.transform(df)
    return p.withColumn(out, F.greatest(F.lit(0.0), F.col("_pred"))).drop("features", "_pred")


class ZeroInflatedModel:
    """``P(y > 0)`` from a logistic regression times ``E[y | y > 0]`` from a
    linear regression fitted on the non-zero rows only."""

    def __init__(self, classifier: PipelineModel, regressor: PipelineModel):
        self.classifier = classifier
        self.regressor = regressor

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``p_nonzero``, ``magnitude`` and ``pred_win``."""
        p = self.classifier.transform(df)
        p = (p.withColumn("p_nonzero", vector_to_array("_prob")[1])
             .drop("features", "_prob", "_raw", "_cls"))
        m = self.regressor.transform(p).withColumn("magnitude", F.greatest(F.lit(0.0), F.col("_mag")))
        return (m.drop("features", "_mag")
                .withColumn("pred_win", F.col("p_nonzero") * F.col("magnitude")))


def fit_zero_inflated(train: DataFrame, features: Sequence[str], label: str,
                      magnitude_features: Sequence[str] | None = None,
                      reg: float = 1e-4) -> ZeroInflatedModel:
    """Logistic regression on ``features`` for ``P(label > 0)``; least squares on
    ``magnitude_features`` (default the same) over the non-zero rows."""
    data = train.withColumn("_nz", (F.col(label) > 0).cast("double"))
    clf = LogisticRegression(featuresCol="features", labelCol="_nz", probabilityCol="_prob",
                             rawPredictionCol="_raw", predictionCol="_cls", regParam=reg, maxIter=100)
    classifier = Pipeline(stages=[assembler(features), clf]).fit(data)
    nz = data.where(F.col("_nz") > 0).withColumn("_yv", F.col(label).cast("double"))
    reg_stage = LinearRegression(featuresCol="features", labelCol="_yv", predictionCol="_mag",
                                 regParam=reg, maxIter=100)
    regressor = Pipeline(stages=[assembler(magnitude_features or features), reg_stage]).fit(nz)
    return ZeroInflatedModel(classifier, regressor)


class TwoPartModel:
    """The chance that an outcome is above 0 times its size when it is, each linear in the features on its own scale.

    The ``bid_features`` depend on the bid. ``parts`` gives the score of all others once a row,
    and ``expected`` adds the bid's share, so candidate bids need no model run of their own.
    """

    def __init__(self, features: Sequence[str], bid_features: Sequence[str], chance, size, largest: float):
        self.features, self.bid_features, self.models, self.largest = list(features), list(bid_features), (chance, size), largest

    def parts(self) -> Column:
        """The scores of chance and size without the bid, as an array."""
        return F.array(*[sum((F.lit(float(w)) * F.col(f) for f, w in zip(self.features, m.coefficients)), F.lit(float(m.intercept)))
                         for m in self.models])

    def expected(self, parts: Column) -> Column:
        """The expected outcome from ``parts`` and the columns of the bid features; no size exceeds the largest seen in training."""
        n = len(self.features)
        chance, size = (sum((F.lit(float(w)) * F.col(f) for f, w in zip(self.bid_features, m.coefficients[n:])), parts[i])
                        for i, m in enumerate(self.models))
        return F.exp(F.least(size, F.lit(self.largest))) / (1.0 + F.exp(-chance))


def fit_two_part(train: DataFrame, features: Sequence[str], bid_features: Sequence[str], label: str, reg: float = 1e-4) -> TwoPartModel:
    """Logistic regression of ``label > 0``; linear regression of ``ln(label)`` over the rows above 0.

    ``train`` holds both groups of features as one vector, ``features``.
    """
    data = train.where(F.col(label).isNotNull()).select("features", F.col(label).cast("double").alias("_y"))
    data = data.withColumn("_any", (F.col("_y") > 0).cast("double"))
    chance = LogisticRegression(labelCol="_any", regParam=reg, maxIter=15, tol=1e-4).fit(data)
    some = data.where("_y > 0").withColumn("_log", F.log("_y"))
    size = LinearRegression(labelCol="_log", regParam=reg, solver="normal").fit(some)
    return TwoPartModel(features, bid_features, chance, size, some.agg(F.max("_log")).first()[0])
