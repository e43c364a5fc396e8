"""Spark ML estimator for linear regression using distributed gradient descent."""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.ml import Predictor
from pyspark.sql import DataFrame, SparkSession

from slopefit.errors import InvalidInputError, InvalidParams, NotConvergedError
from slopefit.ml.model import GradientDescentRegressionModel
from slopefit.ml.params import RegressionParams, with_accessors
from slopefit.ml.persistence import SavedAsParams
from slopefit.ml.summaries import TrainingSummary
from slopefit.ml.training_state import TrainingState
from slopefit.operators import step_rules
from slopefit.operators.descent import (
    CONVERGED,
    MAX_STEPS,
    STALLED,
    DescentRun,
    Schedule,
)
from slopefit.operators.examples import MAX_DENSE_WIDTH, Batching, Examples, ColumnRoles
from slopefit.operators.moments import Moments
from slopefit.operators.objective import Objective, Penalty
from slopefit.operators.scaling import Scaling
from slopefit.operators.training_data import (
    ReducedData,
    TrainingData,
    can_reduce,
    moments_by_part,
    reduce_batchings,
    scanning,
)

# Nearly collinear features amplify rounding error in the moments. Above this relative error, a fit
# with an accuracy target computes its residuals by scanning the rows instead.
_MAX_MOMENT_NOISE = 1e-8

# A run stalled by rounding error still returns a model if its terms are within this distance of the
# minimizer. The tolerance is relative to the largest term, or absolute if that term is below 1.
_STALL_TOLERANCE = 1e-6


@with_accessors
class GradientDescentRegression(Predictor, RegressionParams, SavedAsParams):
    """Fits label ≈ coefficients · features + intercept by full-batch or mini-batch descent.

    Features may be ML vectors, numeric arrays or sparse structs. Empty input, inconsistent vector
    sizes and null, NaN or infinite values are rejected before the first iteration. Parameters are
    passed by keyword; see `explainParams()` for the full list.

    The objective is the mean loss plus `regParam` times a mix of sum(|u|) and sum(u²)/2, where u
    is each coefficient, multiplied by its feature's scale if `standardization` is enabled.
    """

    def __init__(self, **params):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params) -> "GradientDescentRegression":
        """Set several parameters by keyword."""
        if unknown := params.keys() - {param.name for param in self.params}:
            raise TypeError(f"unknown parameters: {', '.join(sorted(unknown))}")
        return self._set(**params)

    @classmethod
    def converging(cls, **params) -> "GradientDescentRegression":
        """Create an estimator that needs no tuning and either converges to the minimum or fails."""
        optimizer_params = {"optimizer": "spectral", "stepSize": 1.0}
        stopping_params = {"accuracy": 1e-9, "tol": 0.0, "maxIter": 20_000}
        return cls(**(optimizer_params | stopping_params | params))._setDefault(
            decorrelate=True
        )

    @contextmanager
    def start(self, dataset: DataFrame) -> Iterator[DescentRun]:
        """Start a training run to step through manually. Call `modelOf` to finish it."""
        self.validate()
        examples = Examples.of(dataset, self._roles())
        batching = self._batching()
        if self._reduces(examples):
            run = self._descent(ReducedData(moments_by_part(examples, batching)))
            if self._precise_enough(run):
                yield run
                return
        threshold = self.getHuberThreshold() if self.getLoss() == "huber" else math.inf
        with scanning(examples, batching, threshold) as data:
            yield self._descent(data)

    def startOnMoments(self, moments: Moments) -> DescentRun:
        """Start a full-batch training run on precomputed moments."""
        self.validate()
        if self.getLoss() != "squaredError" or self.getNumBatches() > 1:
            raise InvalidParams(
                "training on moments needs squaredError and numBatches=1"
            )
        return self._descent(ReducedData({0: moments}))

    def fitMoments(self, moments: Moments) -> GradientDescentRegressionModel:
        """Fit a model from `moments`, equivalent to calling `fit` on the underlying rows."""
        return self.modelOf(self.startOnMoments(moments))

    def _fit(self, dataset: DataFrame) -> GradientDescentRegressionModel:
        with self.start(dataset) as run:
            return self.modelOf(run, dataset)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GradientDescentRegressionModel]]:
        """Fit one model per parameter map. Models trained on moments share passes over the data."""
        candidates_by_roles = defaultdict(dict)
        for index, overrides in enumerate(paramMaps):
            candidate = self.copy(overrides)
            candidate.validate()
            candidates_by_roles[candidate._roles()][index] = candidate
        models = {}
        for roles, candidates in candidates_by_roles.items():
            models |= _fit_on_shared_moments(dataset, roles, candidates)
            models |= {
                i: est.fit(dataset) for i, est in candidates.items() if i not in models
            }
        return iter(models.items())

    def modelOf(
        self, run: DescentRun, dataset: DataFrame | None = None
    ) -> GradientDescentRegressionModel:
        """Complete a run's remaining iterations and return the fitted model.

        If the run's `dataset` is provided, the model summary can also compute error metrics on it.
        """
        result = run.finish()
        self._require_target_reached(run)
        progress = run.progress
        data = run.objective.data
        *coefficients, intercept = run.best_terms.tolist()

        def build_model(
            summary: TrainingSummary | None = None,
        ) -> GradientDescentRegressionModel:
            model = GradientDescentRegressionModel.of(coefficients, intercept, summary)
            return self._copyValues(model)

        if dataset is not None and (validation_col := self._roles().held_out):
            dataset = dataset.filter(~dataset[validation_col].eqNullSafe(True))
        is_least_squares = data.quadratic and not self.getRegParam()
        summary = TrainingSummary(
            numInstances=run.n,
            weightSum=float(data.profile.weight),
            featureCounts=data.listed,
            totalIterations=progress.steps,
            stopReason=progress.stop_reason,
            converged=progress.stop_reason == CONVERGED,
            resumedAfter=run.resumed_after,
            bestIteration=progress.best_step,
            initialLoss=run.initial_loss,
            loss=result.loss,
            objective=result.value,
            objectiveHistory=progress.objective_history,
            validationHistory=progress.validation_history,
            terms=run.best_terms,
            fitIntercept=self.getFitIntercept(),
            moments=data.moments if is_least_squares else None,
            evaluate=(
                None if dataset is None else partial(build_model().evaluate, dataset)
            ),
        )
        return build_model(summary)

    def _require_target_reached(self, run: DescentRun) -> None:
        progress = run.progress
        has_target = self.getAccuracy() or self.getGapTol()
        if not has_target or progress.stop_reason not in (MAX_STEPS, STALLED):
            return
        if progress.stop_reason == MAX_STEPS:
            raise NotConvergedError(
                f"maxIter={progress.steps} was reached before the requested accuracy"
            )
        tolerance = _STALL_TOLERANCE * max(np.abs(run.best_terms).max(), 1.0)
        if progress.error is None or not progress.error <= tolerance:
            raise NotConvergedError(
                "rounding stalled the descent far from the requested accuracy"
            )
        warnings.warn(
            f"rounding stalled the descent at an error of {progress.error:.2g}",
            stacklevel=3,
        )

    def _roles(self) -> ColumnRoles:
        settings = self.settings()
        return ColumnRoles(
            features=settings["featuresCol"],
            label=settings["labelCol"],
            weight=settings["weightCol"],
            key=settings["idCol"],
            hash_key=settings["batchBy"] == "hash",
            seed=settings["seed"],
            held_out=settings["validationIndicatorCol"],
        )

    def _batching(self) -> Batching:
        return Batching(
            self.getNumBatches(), min(self.getNumBatches(), max(self.getMaxIter(), 1))
        )

    def _reduces(self, examples: Examples) -> bool:
        is_reducible = self.getLoss() == "squaredError" and can_reduce(
            examples, self._batching()
        )
        if self.getSolver() == "moments" and not is_reducible:
            raise InvalidParams(
                "solver=moments needs squaredError and dense, not too wide rows"
            )
        return is_reducible and self.getSolver() != "scan"

    def _precise_enough(self, moments_run: DescentRun) -> bool:
        allow_scan_fallback = self.getSolver() == "auto" and self.getAccuracy() > 0
        return not (
            allow_scan_fallback and moments_run.objective.noise > _MAX_MOMENT_NOISE
        )

    def _refuse_what_needs_moments(self) -> None:
        """Reject settings that need moments. Without cross-products, only ridge bounds curvature."""
        error_context = f"on sparse rows or more than {MAX_DENSE_WIDTH} features"
        is_ridge = self.getRegParam() and not self.getElasticNetParam()
        if self.getAccuracy() and not (is_ridge and self.getLoss() == "squaredError"):
            raise InvalidParams(
                f"accuracy can't be assured {error_context}, except for squaredError with a pure L2 "
                "penalty; set regParam, or set accuracy=0 and stop by tol"
            )
        if self.isSet(self.decorrelate) and self.getDecorrelate():
            raise InvalidParams(f"decorrelate isn't possible {error_context}")

    def _descent(self, data: TrainingData) -> DescentRun:
        if not data.moments:
            self._refuse_what_needs_moments()
        objective = self._objective(data)
        settings = self.settings()
        run_args = (
            objective,
            self._rule(),
            self._schedule(),
            self._first_position(objective),
        )
        if not settings["statePath"]:
            return DescentRun(*run_args)
        state = TrainingState(SparkSession.active(), settings, data.profile)
        return DescentRun(*run_args, resume=state.restore(), after_step=state.save)

    def _objective(self, data: TrainingData) -> Objective:
        profile = data.profile
        fit_intercept = self.getFitIntercept()
        feature_scales = profile.spread(fit_intercept)
        scales = (
            feature_scales
            if self.getStandardization()
            else np.ones_like(feature_scales)
        )
        reg_param = self.getRegParam()
        l1_ratio = self.getElasticNetParam()
        penalty = Penalty(
            reg_param * l1_ratio * scales, reg_param * (1 - l1_ratio) * scales**2
        )
        if self.getOptimizer() == "spectral" or self.getDecorrelate():
            # Only the minimum matters here, so use the scaling that converges fastest.
            scaling = Scaling.standard(profile, fit_intercept, penalty.l2)
        elif self.getStandardization():
            scaling = Scaling.standard(profile, fit_intercept)
        else:
            scaling = Scaling.unscaled(len(feature_scales), fit_intercept)
        return Objective(data, scaling, penalty, self.getDecorrelate())

    def _rule(self) -> step_rules.StepRule:
        return {
            "constant": step_rules.ConstantStep(self.getStepSize(), self.getMomentum()),
            "adagrad": step_rules.AdaGrad(self.getStepSize()),
            "lineSearch": step_rules.ExactLineSearch(),
            "spectral": step_rules.SpectralStep(self.getStepSize()),
        }[self.getOptimizer()]

    def _schedule(self) -> Schedule:
        is_vanilla_gd = self.getOptimizer() == "constant" and not self.getMomentum()
        return Schedule(
            max_steps=self.getMaxIter(),
            batches=self.getNumBatches(),
            tol=self.getTol(),
            accuracy=self.getAccuracy(),
            gap_tol=self.getGapTol(),
            validation_tol=self.getValidationTol() if self._roles().held_out else None,
            fail_on_divergence=self.getFailOnDivergence(),
            monotone=is_vanilla_gd and self.getNumBatches() == 1,
        )

    def _first_position(self, objective: Objective) -> np.ndarray:
        zeros = np.zeros_like(objective.data.profile.mean)
        if (terms := self.settings()["initialTerms"]) is None:
            return zeros
        if len(terms) != len(zeros):
            raise InvalidInputError(
                f"initialTerms has {len(terms)} values, not {len(zeros)}"
            )
        return objective.scaling.from_terms(np.array(terms))


def _fit_on_shared_moments(
    dataset: DataFrame,
    roles: ColumnRoles,
    candidates: dict[int, GradientDescentRegression],
) -> dict[int, GradientDescentRegressionModel]:
    """Fit the candidates that can train on moments, and return their models by index."""
    examples = Examples.of(dataset, roles)
    candidates_by_batching = defaultdict(dict)
    for index, candidate in candidates.items():
        if candidate._reduces(examples):
            candidates_by_batching[candidate._batching()][index] = candidate
    models = {}
    for batching, data in reduce_batchings(examples, candidates_by_batching):
        for index, candidate in candidates_by_batching[batching].items():
            run = candidate._descent(data)
            if candidate._precise_enough(run):
                models[index] = candidate.modelOf(run, dataset)
    return models
