"""Column statistics and feature scaling, so that one step size works for all features.

The data itself is never rescaled. The optimiser stores its parameters `theta` in scaled units and
converts them to the original units for each gradient. Arrays may have leading axes, with one entry
per group.
"""

from dataclasses import dataclass

import numpy as np


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return 1 / values element-wise, or 0 where the value is 0."""
    return np.divide(1.0, values, out=np.zeros(np.shape(values)), where=values != 0)


def append_entry(vectors: np.ndarray, entry: np.ndarray | float) -> np.ndarray:
    """Append one entry to each vector, such as the intercept to the weights."""
    extended = np.empty((*vectors.shape[:-1], vectors.shape[-1] + 1))
    extended[..., :-1] = vectors
    extended[..., -1] = entry
    return extended


@dataclass(frozen=True)
class Profile:
    """The mean and population variance of each column: the features, followed by the label."""

    n: int | np.ndarray
    weight: float | np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @property
    def stddev(self) -> np.ndarray:
        """The sample standard deviation; 0 for a single row."""
        n = np.asarray(self.n)[..., None]
        return np.sqrt(self.variance * n / np.maximum(n - 1, 1))

    @property
    def mean_square(self) -> np.ndarray:
        return self.variance + self.mean**2

    def spread(self, centred: bool) -> np.ndarray:
        """Return each feature's standard deviation if `centred`, otherwise its root mean square."""
        return (self.stddev if centred else np.sqrt(self.mean_square))[..., :-1]


@dataclass(frozen=True)
class Scaling:
    """Scaled feature = (feature - centre) * factor. A factor of 0 excludes the feature."""

    centre: np.ndarray
    factor: np.ndarray
    fit_intercept: bool

    @classmethod
    def unscaled(cls, num_features: int, fit_intercept: bool = True) -> "Scaling":
        """Return the identity scaling."""
        return cls(np.zeros(num_features), np.ones(num_features), fit_intercept)

    @classmethod
    def standard(
        cls,
        profile: Profile,
        fit_intercept: bool = True,
        l2_penalty: np.ndarray | float = 0.0,
    ) -> "Scaling":
        """Standardise each feature to unit scale, centring it if the model has an intercept.

        The curvature added by `l2_penalty` is included in each feature's scale.
        """
        scale = profile.spread(fit_intercept)
        factor = safe_reciprocal(np.hypot(scale, np.sqrt(l2_penalty))) * (scale > 0)
        return cls(profile.mean[..., :-1] * fit_intercept, factor, fit_intercept)

    def to_terms(self, theta: np.ndarray) -> np.ndarray:
        """Convert `theta` to weights and an intercept in the original units."""
        weights = np.where(self.factor > 0, theta[..., :-1] * self.factor, 0.0)
        return append_entry(weights, theta[..., -1] - np.vecdot(weights, self.centre))

    def from_terms(self, terms: np.ndarray) -> np.ndarray:
        """Convert `terms` to scaled parameters that give the same predictions."""
        weights = terms[..., :-1]
        intercept = terms[..., -1] * self.fit_intercept
        centred_intercept = intercept + np.vecdot(weights, self.centre)
        return append_entry(weights * safe_reciprocal(self.factor), centred_intercept)

    def scale_slope(self, gradient: np.ndarray) -> np.ndarray:
        """Convert a gradient with respect to the unscaled terms to one with respect to `theta`."""
        weight_gradient = (
            gradient[..., :-1] - self.centre * gradient[..., -1:]
        ) * self.factor
        return append_entry(
            weight_gradient, gradient[..., -1] if self.fit_intercept else 0.0
        )

    def magnification(self) -> float:
        """Return the maximum change in any unscaled term for a unit-norm change in `theta`."""
        return max(
            self.factor.max(), np.hypot(1.0, np.linalg.norm(self.centre * self.factor))
        )
