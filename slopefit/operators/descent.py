"""The gradient descent loop: batch selection, stopping criteria and resuming from a checkpoint."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from slopefit.errors import DivergenceError, NoTrainingRowsError
from slopefit.operators.examples import HELD_OUT
from slopefit.operators.objective import Objective, ObjectivePoint
from slopefit.operators.step_rules import StepRule

_log = logging.getLogger(__name__)

CONVERGED = "converged"
NO_IMPROVEMENT = "no_improvement"
MAX_STEPS = "max_steps"
STALLED = "stalled"

# A run has diverged if its objective ever exceeds an untrained model's by the first factor, or
# ends above it by the second. Fluctuations from momentum and mini-batching stay below both limits.
_DIVERGENCE_FACTOR = 1e6
_MAX_FINAL_LOSS_RATIO = 2.0

# Increases below this fraction of an untrained model's objective are treated as rounding error.
_LOSS_INCREASE_TOLERANCE = 1e-9

# A relative gap tolerance can't be met when the minimum is 0, so use this fraction of an untrained
# model's objective as a floor.
_GAP_EPSILON = 1e-24

# After this many updates within the rounding error of `theta`, double precision limits progress.
_MAX_STALLS = 10

_THETA_FIELDS = ("theta", "epoch_start", "best_theta")


@dataclass(frozen=True)
class Schedule:
    """Batch schedule and stopping criteria for a run. A tolerance of 0 disables its criterion.

    Attributes:
        batches: the number of mini-batches. Step t (0-based) uses mini-batch `t % batches`.
        tol: stop when an epoch changes `theta` by less than `tol * max(1, norm(theta))`.
        accuracy: stop when every term is within this distance of the minimiser.
        gap_tol: stop when the objective is provably within this fraction of its minimum.
        validation_tol: stop when a step lowers the validation loss by no more than this fraction;
            None if there is no validation set.
        monotone: whether a stable run's objective is non-increasing, so any increase is divergence.
    """

    max_steps: int
    batches: int = 1
    tol: float = 0.0
    accuracy: float = 0.0
    gap_tol: float = 0.0
    validation_tol: float | None = None
    fail_on_divergence: bool = True
    monotone: bool = False


@dataclass
class Progress:
    """The state needed to resume a run. `error` is tracked only if an accuracy target is set."""

    theta: np.ndarray
    epoch_start: np.ndarray
    best_theta: np.ndarray
    steps: int = 0
    stalls: int = 0
    best_step: int = 0
    error: float | None = None
    stop_reason: str | None = None
    memory: dict = field(default_factory=dict)
    objective_history: list[float] = field(default_factory=list)
    validation_history: list[float] = field(default_factory=list)

    def to_record(self) -> dict:
        """Convert to a JSON-serializable dict without loss of precision."""
        arrays = {name: getattr(self, name).tolist() for name in _THETA_FIELDS}
        optimizer_state = {
            name: np.asarray(value).tolist() for name, value in self.memory.items()
        }
        return vars(self) | arrays | {"memory": optimizer_state}

    @classmethod
    def from_record(cls, record: dict) -> "Progress":
        """Restore progress from a dict produced by `to_record`."""
        arrays = {name: np.array(record[name]) for name in _THETA_FIELDS}
        optimizer_state = {
            name: np.array(value) for name, value in record["memory"].items()
        }
        return cls(**(record | arrays | {"memory": optimizer_state}))


class Step(NamedTuple):
    """Metrics for one update (1-based). The last three fields are None if its batch was empty."""

    number: int
    batch: int
    n: int
    loss_before: float | None = None
    gradient_norm: float | None = None
    step_size: float | None = None


class DescentRun:
    """An iterable training run. Each iteration runs one step; state can be read between steps.

    Args:
        start: the initial `theta`, in scaled units.
        resume: a checkpoint to resume from instead of `start`.
        after_step: called with the progress after every step.
    """

    def __init__(
        self,
        objective: Objective,
        step_rule: StepRule,
        schedule: Schedule,
        start: np.ndarray,
        resume: Progress | None = None,
        after_step: Callable[[Progress], None] = lambda progress: None,
    ):
        self.objective = objective
        self._rule = step_rule
        self._schedule = schedule
        self._after_step = after_step
        self.progress = resume or Progress(start, start, start)
        self.resumed_after = self.progress.steps
        self.n = int(objective.data.profile.n)
        self.initial_loss = self._untrained = objective.loss_at_zero()
        if start.any():
            initial_point = objective.at(start)
            self.initial_loss = initial_point.loss
            self._untrained = max(self._untrained, initial_point.value)
        if resume:
            _log.info("resuming after step %d", resume.steps)
        else:
            self.progress.stop_reason = self._stop_reason()

    @property
    def terms(self) -> np.ndarray:
        """The current coefficients and intercept, in the original (unscaled) units."""
        return self._terms(self.progress.theta)

    @property
    def best_terms(self) -> np.ndarray:
        """The terms with the lowest validation loss, or the current terms without validation."""
        return self._terms(self.progress.best_theta)

    def loss(self) -> float:
        """Return the current mean loss over all training rows, excluding the penalty."""
        return self._evaluate(self.progress.theta).loss

    def __iter__(self) -> Iterator[Step]:
        while self.progress.stop_reason is None:
            yield self._step()

    def finish(self) -> ObjectivePoint:
        """Run the remaining steps and evaluate the resulting model on all training rows."""
        for _ in self:
            pass
        result = self._evaluate(self.progress.best_theta)
        self._require_below(result, self._highest_sound_end())
        _log.info(
            "%s after %d steps on %d rows, at an objective of %.6g",
            self.progress.stop_reason,
            self.progress.steps,
            self.n,
            result.value,
        )
        return result

    @np.errstate(over="ignore", invalid="ignore")
    def _terms(self, theta: np.ndarray) -> np.ndarray:
        return self.objective.scaling.to_terms(theta)

    @np.errstate(over="ignore", invalid="ignore")
    def _evaluate(
        self, theta: np.ndarray, part: int | None = None
    ) -> ObjectivePoint | None:
        return self.objective.at(theta, part)

    @np.errstate(over="ignore", invalid="ignore")
    def _step(self) -> Step:
        progress = self.progress
        num_batches = self._schedule.batches
        batch_id = progress.steps % num_batches
        point = self._evaluate(progress.theta, batch_id if num_batches > 1 else None)
        step = Step(progress.steps + 1, batch_id, 0)
        if point is not None:
            self._require_below(point, _DIVERGENCE_FACTOR * self._untrained)
            progress.theta, step_size = self._rule.move(
                self.objective, point, progress.memory
            )
            progress.objective_history.append(point.value)
            gradient_norm = float(np.linalg.norm(point.gradient))
            step = Step(
                step.number,
                batch_id,
                point.n,
                point.loss,
                gradient_norm,
                float(step_size),
            )
        progress.steps += 1
        progress.stop_reason = self._stop_reason()
        self._after_step(progress)
        _log.debug("%s", step)
        return step

    def _highest_sound_end(self) -> float:
        if not self._schedule.monotone:
            return _MAX_FINAL_LOSS_RATIO * self._untrained
        history = self.progress.objective_history[: self.progress.best_step]
        return (
            min(history, default=self._untrained)
            + _LOSS_INCREASE_TOLERANCE * self._untrained
        )

    def _require_below(self, point: ObjectivePoint, limit: float) -> None:
        if self._schedule.fail_on_divergence and not point.value <= limit:
            raise DivergenceError(
                f"the objective has risen to {point.value:.6g} after {self.progress.steps} steps; "
                "lower stepSize"
            )

    def _stop_reason(self) -> str | None:
        if not self._track_best():
            return NO_IMPROVEMENT
        at_epoch_end = (
            self.progress.steps and self.progress.steps % self._schedule.batches == 0
        )
        if at_epoch_end and self._close_epoch():
            return CONVERGED
        has_target = self._schedule.accuracy or self._schedule.gap_tol
        if has_target and self.progress.stalls > _MAX_STALLS:
            return STALLED
        return MAX_STEPS if self.progress.steps >= self._schedule.max_steps else None

    def _track_best(self) -> bool:
        """Record the best `theta` and return whether the validation loss is still improving."""
        progress = self.progress
        history = self.progress.validation_history
        if self._schedule.validation_tol is not None:
            validation_point = self._evaluate(progress.theta, HELD_OUT)
            if validation_point is None:
                raise NoTrainingRowsError("no rows are marked for validation")
            history.append(validation_point.loss)
        if not history or history[-1] < history[progress.best_step]:
            progress.best_step = progress.steps
            progress.best_theta = progress.theta
        return (
            len(history) < 2
            or history[-1] < (1 - self._schedule.validation_tol) * history[-2]
        )

    def _close_epoch(self) -> bool:
        """Start the next epoch and return whether the last one met a convergence criterion."""
        schedule = self._schedule
        progress = self.progress
        theta = self.progress.theta
        update_norm = np.linalg.norm(theta - progress.epoch_start)
        theta_norm = np.linalg.norm(theta)
        progress.epoch_start = theta
        progress.stalls += int(update_norm <= self.objective.noise * theta_norm)
        if schedule.accuracy:
            progress.error = self._remaining_error(update_norm)
            if progress.error <= schedule.accuracy:
                return True
        if update_norm < schedule.tol * max(theta_norm, 1.0):
            return True
        if not schedule.gap_tol:
            return False
        point = self._evaluate(theta)
        gap = self.objective.gap(point)
        return gap <= max(
            schedule.gap_tol * (point.value - gap), _GAP_EPSILON * self._untrained
        )

    def _remaining_error(self, update_norm: float) -> float:
        """Estimate the distance to the minimiser.

        Uses the curvature if moments are available, and the ridge penalty otherwise.
        """
        if self.objective.data.moments:
            return float(update_norm * self.objective.error_per_move)
        return float(self.objective.error_bound(self._evaluate(self.progress.theta)))
