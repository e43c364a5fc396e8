"""Gradient descent objective: mean loss plus a regularisation penalty, in scaled units."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from slopefit.operators.moments import COLLINEARITY_TOLERANCE, outer
from slopefit.operators.scaling import Scaling, safe_reciprocal, append_entry
from slopefit.operators.training_data import TrainingData

# Up to this condition number, descent converges in a few dozen steps without preconditioning.
_CONDITION_NUMBER_THRESHOLD = 30.0

_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty on the unscaled weights: sum(l1 * |w| + l2 * w^2 / 2)."""

    l1: np.ndarray
    l2: np.ndarray


class ObjectivePoint(NamedTuple):
    """The objective evaluated at `theta` on one part of the data. `gradient` excludes the L1 term.

    `level` is `value` minus a constant, so its changes stay precise even with extreme labels.
    """

    theta: np.ndarray
    part: int | None
    n: int
    loss: float
    value: float
    gradient: np.ndarray
    level: float


class Objective:
    """Regularised objective that caches recent evaluations to avoid redundant passes.

    Strongly correlated features make the problem ill-conditioned, which slows convergence. With
    `decorrelate`, gradients are preconditioned by the pseudo-inverse of the Hessian. This requires
    the data's moments and no L1 penalty.
    """

    def __init__(
        self,
        data: TrainingData,
        scaling: Scaling,
        penalty: Penalty,
        decorrelate: bool = False,
    ):
        self.data = data
        self.scaling = scaling
        self._l1 = append_entry(penalty.l1 * scaling.factor, 0.0)
        self._l2 = append_entry(penalty.l2 * scaling.factor**2, 0.0)
        self._recent: list[ObjectivePoint] = []
        self._condition = 1.0
        self._unmixing = None
        if data.moments:
            hessian = self._hessian()
            eigenvalues = np.linalg.eigvalsh(hessian)
            eigenvalues = eigenvalues[
                eigenvalues > COLLINEARITY_TOLERANCE * eigenvalues[-1]
            ]
            self._condition = (
                eigenvalues[-1] / eigenvalues[0] if len(eigenvalues) else 1.0
            )
            if (
                decorrelate
                and self._condition > _CONDITION_NUMBER_THRESHOLD
                and not self._l1.any()
            ):
                self._unmixing = np.linalg.pinv(
                    hessian, COLLINEARITY_TOLERANCE, hermitian=True
                )

    def _hessian(self) -> np.ndarray:
        """Compute the Hessian of squared error plus the L2 penalty, in scaled units."""
        moments = self.data.moments
        scaling = self.scaling
        hessian = outer(append_entry(moments.mean[:-1] - scaling.centre, 1.0))
        hessian[:-1, :-1] += moments.covariance[:-1, :-1]
        return hessian * outer(
            append_entry(scaling.factor, scaling.fit_intercept)
        ) + np.diag(self._l2)

    @property
    def decorrelated(self) -> bool:
        return self._unmixing is not None

    @property
    def error_per_move(self) -> float:
        """Estimated maximum coefficient error per unit length of the last update."""
        return self.scaling.magnification() * (
            1.0 if self.decorrelated else self._condition
        )

    @property
    def noise(self) -> float:
        """The per-step change in `theta` that rounding alone can cause, relative to its norm."""
        return _ROUNDING_TOLERANCE * (self._condition if self.decorrelated else 1.0)

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Return the ascent direction: the gradient, preconditioned if decorrelation is active."""
        return self._unmixing @ gradient if self.decorrelated else gradient

    def at(self, theta: np.ndarray, part: int | None = None) -> ObjectivePoint | None:
        """Evaluate the objective on one part or all training rows; None if the part is empty."""
        for point in self._recent:
            if point.part == part and np.array_equal(point.theta, theta):
                return point
        result = self.data.gradient(self.scaling.to_terms(theta), part)
        if result is None:
            return None
        penalty = self._l1 @ np.abs(theta) + self._l2 @ theta**2 / 2
        value = float(result.loss + penalty)
        shifted_value = (
            value if self.data.quadratic else float(result.above_zero + penalty)
        )
        gradient = self.scaling.scale_slope(result.slope) + self._l2 * theta
        point = ObjectivePoint(
            theta,
            part,
            int(result.n),
            float(result.loss),
            value,
            gradient,
            shifted_value,
        )
        self._recent = [point, *self._recent[:2]]
        return point

    def loss_at_zero(self) -> float:
        """Return the loss of the all-zero model. Squared error needs no pass over the data."""
        profile = self.data.profile
        if self.data.quadratic:
            return float(profile.mean_square[-1] / 2)
        return self.at(np.zeros_like(profile.mean)).loss

    def rise(self, start: ObjectivePoint, end: ObjectivePoint) -> float:
        """Return the increase in the objective from `start` to `end`.

        For squared error, the two gradients give this exactly and avoid the catastrophic
        cancellation of subtracting two nearly equal values.
        """
        if not self.data.quadratic:
            return end.level - start.level
        smooth_delta = (end.theta - start.theta) @ (start.gradient + end.gradient) / 2
        return smooth_delta + self._l1 @ (np.abs(end.theta) - np.abs(start.theta))

    def curvature(self, direction: np.ndarray, part: int | None) -> float:
        """Return the second derivative of a squared-error objective along `direction`."""
        return (
            self.data.curvature(self.scaling.to_terms(direction), part)
            + self._l2 @ direction**2
        )

    def shrink(self, theta: np.ndarray, step_size: np.ndarray | float) -> np.ndarray:
        """Apply L1 soft thresholding after a step, setting small weights to exactly zero."""
        return theta - np.clip(theta, -step_size * self._l1, step_size * self._l1)

    def gap(self, point: ObjectivePoint) -> float:
        """Return an upper bound on a ridge objective's optimality gap, assuming centred features.

        The bound follows from strong convexity: the penalty contributes curvature `l2` along each
        weight, and the loss contributes curvature 1 along the intercept.
        """
        return point.gradient**2 @ append_entry(safe_reciprocal(self._l2[:-1]), 1.0) / 2

    def error_bound(self, point: ObjectivePoint) -> float:
        """Bound any coefficient's distance from the ridge minimiser using strong convexity."""
        min_curvature = self._l2[self._l2 > 0].min(initial=1.0)
        return self.scaling.magnification() * np.sqrt(
            2 * self.gap(point) / min_curvature
        )
