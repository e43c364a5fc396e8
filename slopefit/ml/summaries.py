"""Evaluation and training summaries that follow Spark ML's naming conventions."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import NoTrainingRowsError, NoUniqueSolutionError
from slopefit.functions.checks import all_finite
from slopefit.operators.moment_tables import (
    block_moments,
    collect_moments,
    moments_of_columns,
)
from slopefit.operators.moments import Moments


@dataclass(frozen=True)
class RegressionSummary:
    """Regression metrics over rows that have a prediction, a finite label and a positive weight.

    Means are weighted if the model has a `weightCol`. Unlike in Spark ML, `r2` doesn't depend on
    the scale of the weights. It uses the uncentred total sum of squares if there is no intercept,
    and is None whenever the total sum of squares is 0.
    """

    predictions: DataFrame
    residuals: DataFrame
    numInstances: int
    degreesOfFreedom: int
    meanSquaredError: float
    meanAbsoluteError: float
    explainedVariance: float
    r2: float | None
    r2adj: float | None

    @property
    def rootMeanSquaredError(self) -> float:
        return math.sqrt(self.meanSquaredError)

    @classmethod
    def of(
        cls, predictions: DataFrame, settings: dict, num_features: int
    ) -> "RegressionSummary":
        """Compute metrics from predictions in one pass, using the model's `settings`."""
        prediction, label = (
            F.col(settings[name]) for name in ("predictionCol", "labelCol")
        )
        weight = F.col(settings["weightCol"]) if settings["weightCol"] else F.lit(1)
        df = predictions.select(
            F.abs(label - prediction).alias("error"),
            prediction.alias("prediction"),
            label.cast("double").alias("label"),
            weight.cast("double").alias("weight"),
        )
        df = df.filter(all_finite(df.columns) & (F.col("weight") > 0))
        if settings["weightCol"]:
            block_df = df.withColumns(
                {"values": F.array("error", "prediction"), "part": F.lit(0)}
            )
            moments = collect_moments(
                block_moments(block_df.drop("error", "prediction"))
            ).get(0)
        else:
            moments = moments_of_columns(df, ["error", "prediction", "label"])
        if moments is None:
            raise NoTrainingRowsError("no row has a label and a prediction")

        profile = moments.profile()
        fit_intercept = settings["fitIntercept"]
        n = int(moments.n)
        mse = float(profile.mean_square[0])
        dof = n - num_features - fit_intercept
        baseline_mse = float(
            (profile.variance if fit_intercept else profile.mean_square)[-1]
        )
        return cls(
            predictions=predictions,
            residuals=predictions.select((label - prediction).alias("residuals")),
            numInstances=n,
            degreesOfFreedom=dof,
            meanSquaredError=mse,
            meanAbsoluteError=float(moments.mean[0]),
            explainedVariance=float(
                profile.variance[1] + (moments.mean[1] - moments.mean[2]) ** 2
            ),
            r2=1 - mse / baseline_mse if baseline_mse else None,
            r2adj=(
                1 - mse / baseline_mse * (n - fit_intercept) / dof
                if baseline_mse and dof > 0
                else None
            ),
        )


def two_sided_p_value(t: float, degrees_of_freedom: int) -> float:
    """Return the two-sided p-value under Student's t-distribution, or NaN if `t` is NaN.

    After substituting the angle atan(t / sqrt(dof)), the density is proportional to cos^(dof - 1).
    This is smooth and decays within a few multiples of 1 / sqrt(dof), so a fixed quadrature rule
    works for any sample size.
    """
    nodes, weights = np.polynomial.legendre.leggauss(128)
    scale = math.sqrt(degrees_of_freedom)

    def integrate_tail(start: float) -> float:
        width = min(math.pi / 2 - start, 10 / scale)
        tangents = np.tan(start + width * (nodes + 1) / 2)
        return (
            width
            * weights
            @ np.exp((1 - degrees_of_freedom) / 2 * np.log1p(tangents**2))
        )

    return float(integrate_tail(math.atan(abs(t) / scale)) / integrate_tail(0))


def _metric_property(name: str) -> property:
    return property(lambda self: getattr(self.errors, name), doc=f"`errors.{name}`")


@dataclass(frozen=True)
class TrainingSummary:
    """Summary of a training run. Losses are averaged over rows; squared error is mean(r^2)/2.

    Attributes:
        featureCounts: for each feature, the number of training rows that store a value for it.
        stopReason: `converged`, `no_improvement`, `max_steps`, or `stalled` due to rounding error.
        resumedAfter: the number of steps restored from a checkpoint.
        bestIteration: the step of the selected model; the last step if there is no validation set.
        objective: the selected model's `loss` plus its penalty.
        objectiveHistory: the objective on each step's batch before the update, skipping empty
            batches.
        validationHistory: the validation loss at the start and after each step.
        moments: the training data's moments, for ordinary least squares on dense rows only.
        evaluate: evaluates the model on the training data, if that data is available.
    """

    numInstances: int
    weightSum: float
    featureCounts: np.ndarray
    totalIterations: int
    stopReason: str
    converged: bool
    resumedAfter: int
    bestIteration: int
    initialLoss: float
    loss: float
    objective: float
    objectiveHistory: list[float]
    validationHistory: list[float]
    terms: np.ndarray = field(repr=False)
    fitIntercept: bool = field(repr=False)
    moments: Moments | None = field(repr=False)
    evaluate: Callable[[], RegressionSummary] | None = field(repr=False)

    @cached_property
    def errors(self) -> RegressionSummary:
        """Regression metrics on the training data. The first access triggers a full scan."""
        if self.evaluate is None:
            raise RuntimeError(
                "this model wasn't fitted on a table; use its evaluate method"
            )
        return self.evaluate()

    predictions = _metric_property("predictions")
    residuals = _metric_property("residuals")
    meanAbsoluteError = _metric_property("meanAbsoluteError")
    explainedVariance = _metric_property("explainedVariance")
    r2 = _metric_property("r2")
    r2adj = _metric_property("r2adj")

    @property
    def meanSquaredError(self) -> float:
        return 2 * self.loss if self.moments else self.errors.meanSquaredError

    @property
    def rootMeanSquaredError(self) -> float:
        return math.sqrt(self.meanSquaredError)

    @property
    def degreesOfFreedom(self) -> int:
        return self.numInstances - (len(self.terms) - 1) - self.fitIntercept

    @property
    def coefficientStandardErrors(self) -> list[float]:
        """Standard errors of the coefficients, followed by that of the intercept if fitted."""
        if not self.moments:
            raise RuntimeError(
                "standard errors need squared error on dense rows and no penalty"
            )
        factors = self.moments.variance_factors(self.fitIntercept)
        if factors is None or self.degreesOfFreedom < 1:
            raise NoUniqueSolutionError(
                "there are too few rows, or features are constant or collinear"
            )
        variance = self.meanSquaredError * self.weightSum / self.degreesOfFreedom
        return np.sqrt(variance * factors).tolist()

    @property
    def tValues(self) -> list[float]:
        """The t-statistic of each estimate, or NaN if its standard error is 0 (a perfect fit)."""
        pairs = zip(self.terms.tolist(), self.coefficientStandardErrors)
        return [
            estimate / std_error if std_error else math.nan
            for estimate, std_error in pairs
        ]

    @property
    def pValues(self) -> list[float]:
        """The two-sided p-value of each estimate, under the null hypothesis of a true value of 0."""
        return [two_sided_p_value(t, self.degreesOfFreedom) for t in self.tValues]
