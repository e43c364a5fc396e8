"""Parameter update rules for gradient descent.

Each rule returns the new `theta` and the step size it used. Values needed across steps are stored
in `state` as numbers or arrays, so that a run can be checkpointed and resumed.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from slopefit.operators.objective import Objective, ObjectivePoint

Move = tuple[np.ndarray, float]

# Armijo condition: a step must achieve this fraction of the predicted decrease, up to rounding.
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-13
_MIN_STEP = 1e-30


class StepRule(Protocol):
    """Interface for gradient descent update rules."""

    def move(
        self, objective: Objective, current: ObjectivePoint, state: dict
    ) -> Move: ...


@dataclass(frozen=True)
class ConstantStep:
    """Gradient descent with a fixed step size and optional momentum."""

    step_size: float
    momentum: float = 0.0

    def move(self, objective: Objective, current: ObjectivePoint, state: dict) -> Move:
        velocity = current.gradient
        if self.momentum:
            velocity = state["velocity"] = (
                self.momentum * state.get("velocity", 0.0) + velocity
            )
        new_theta = current.theta - self.step_size * velocity
        return (
            objective.shrink(new_theta, self.step_size / (1 - self.momentum)),
            self.step_size,
        )


@dataclass(frozen=True)
class AdaGrad:
    """Per-parameter step sizes that decay with past gradients (Duchi, Hazan and Singer, 2011).

    Rare features retain larger step sizes than frequent ones.
    """

    step_size: float
    smoothing: float = 1e-8

    def move(self, objective: Objective, current: ObjectivePoint, state: dict) -> Move:
        state["squares"] = state.get("squares", 0.0) + current.gradient**2
        step_sizes = self.step_size / np.sqrt(state["squares"] + self.smoothing)
        return (
            objective.shrink(current.theta - step_sizes * current.gradient, step_sizes),
            self.step_size,
        )


class ExactLineSearch:
    """Line search for the step size that minimises squared error along the descent direction."""

    def move(self, objective: Objective, current: ObjectivePoint, state: dict) -> Move:
        direction = objective.direction(current.gradient)
        curvature = objective.curvature(direction, current.part)
        step_size = current.gradient @ direction / curvature if curvature > 0 else 0.0
        return current.theta - step_size * direction, step_size


@dataclass(frozen=True)
class SpectralStep:
    """Step size adapted to the curvature along the previous step (Barzilai and Borwein, 1988).

    A non-monotone line search halves the step size until the objective is sufficiently below its
    maximum over the last `window` steps. The accepted trial also supplies the next gradient, so a
    step usually costs one pass.
    """

    first_step: float
    window: int = 10

    def move(self, objective: Objective, current: ObjectivePoint, state: dict) -> Move:
        # Recent objective values, relative to the current value.
        history = np.append(state.get("heights", []), 0.0)[-self.window :]
        max_increase = history.max() + _ROUNDING_TOLERANCE * abs(current.level)
        direction = objective.direction(current.gradient)
        step_size = float(state.get("step", self.first_step))
        while True:
            trial_theta = objective.shrink(
                current.theta - step_size * direction, step_size
            )
            trial_point = objective.at(trial_theta, current.part)
            update = trial_theta - current.theta
            increase = objective.rise(current, trial_point)
            predicted_decrease = (
                -update @ current.gradient
                if objective.decorrelated
                else update @ update / step_size
            )
            if (
                increase <= max_increase - _SUFFICIENT_DECREASE * predicted_decrease
                or step_size < _MIN_STEP
            ):
                break
            step_size /= 2
        state["heights"] = history - increase
        gradient_delta = trial_point.gradient - current.gradient
        curvature = update @ gradient_delta
        squared_norm = gradient_delta @ objective.direction(gradient_delta)
        # Increase the step size where there is no curvature, as in Huber loss's linear regions.
        state["step"] = (
            curvature / squared_norm
            if min(curvature, squared_norm) > 0
            else 4 * step_size
        )
        return trial_theta, step_size
