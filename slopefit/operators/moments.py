"""Sufficient statistics for squared error: row count, means and co-moments.

Their size depends only on the number of features, and they can be reused for every gradient, loss
and least-squares fit after a single pass over the data. `moment_tables` computes them with Spark.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa

from slopefit.operators.blocks import to_matrix
from slopefit.operators.gradients import Gradient
from slopefit.operators.scaling import Profile, safe_reciprocal, append_entry

# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12


def outer(vectors: np.ndarray) -> np.ndarray:
    """Return the outer product v v^T for each vector."""
    return vectors[..., :, None] * vectors[..., None, :]


def diagonal(matrices: np.ndarray) -> np.ndarray:
    """Return the diagonal of each matrix."""
    return np.diagonal(matrices, axis1=-2, axis2=-1)


@dataclass(frozen=True)
class Moments:
    """Statistics of the columns (features..., label), for one group or a stack of groups.

    Products are mean-centred, so a large offset in a column causes no loss of precision. Columns
    whose minimum equals their maximum get exactly zero variance.

    Attributes:
        n: the number of rows.
        weight: the total row weight, equal to `n` for unweighted rows.
        scatter: the weighted sum of (row - mean)(row - mean)^T.
        low, high: lower and upper bounds on each column.
    """

    n: int | np.ndarray
    weight: float | np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self) -> None:
        object.__setattr__(self, "mean", np.where(self.varies, self.mean, self.low))
        object.__setattr__(
            self, "scatter", np.where(outer(self.varies), self.scatter, 0.0)
        )

    @classmethod
    def of(cls, matrix: np.ndarray, weights: np.ndarray) -> "Moments":
        """Compute the moments of one block of rows."""
        mean = weights @ matrix / weights.sum()
        centred = (matrix - mean) * np.sqrt(weights)[:, None]
        bounds = matrix.min(axis=0), matrix.max(axis=0)
        return cls(len(matrix), weights.sum(), mean, centred.T @ centred, *bounds)

    @classmethod
    def from_products(
        cls, products: np.ndarray, centre: np.ndarray | float = 0.0
    ) -> "Moments":
        """Build moments from sums of z z^T, where z = (row - centre, 1).

        For numerical stability, `centre` should be close to the mean.
        """
        n = products[..., -1, -1]
        sums = products[..., -1, :-1]
        inv_n = safe_reciprocal(n)[..., None]
        scatter = products[..., :-1, :-1] - outer(sums) * inv_n[..., None]
        unbounded = np.full(sums.shape, np.inf)
        return cls(
            n.astype(np.int64), n, centre + sums * inv_n, scatter, -unbounded, unbounded
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Moments":
        """Build stacked moments with one entry per row of a moment table batch."""
        mean, low, high = (to_matrix(batch[name]) for name in ("mean", "low", "high"))
        row_idx, col_idx = np.triu_indices(mean.shape[1])
        scatter = np.empty((*mean.shape, mean.shape[1]))
        scatter[:, row_idx, col_idx] = scatter[:, col_idx, row_idx] = to_matrix(
            batch["scatter"]
        )
        return cls(
            batch["n"].to_numpy(), batch["weight"].to_numpy(), mean, scatter, low, high
        )

    @classmethod
    def from_record(cls, record: dict) -> "Moments":
        """Deserialize a record produced by `to_record`."""
        return cls.from_arrow(pa.RecordBatch.from_pylist([record]))[0]

    def to_record(self) -> dict:
        """Serialize to a moment table row of plain Python values.

        Only the upper triangle of the scatter matrix is stored.
        """
        record = {field.name: getattr(self, field.name) for field in fields(self)}
        record["scatter"] = self.scatter[np.triu_indices(len(self.mean))]
        return {name: np.asarray(value).tolist() for name, value in record.items()}

    def __getitem__(self, index: int | np.ndarray) -> "Moments":
        return Moments(*(getattr(self, field.name)[index] for field in fields(self)))

    def total(self) -> "Moments":
        """Merge the moments of all groups in the stack (Chan, Golub and LeVeque, 1979)."""
        between_groups = Moments.of(self.mean, self.weight)
        scatter = self.scatter.sum(axis=0) + between_groups.scatter
        bounds = self.low.min(axis=0), self.high.max(axis=0)
        return Moments(
            self.n.sum(), between_groups.weight, between_groups.mean, scatter, *bounds
        )

    @classmethod
    def merge(cls, groups: Sequence["Moments"]) -> "Moments":
        """Merge the moments of one or more disjoint groups."""
        stacked = (
            np.array([getattr(group, f.name) for group in groups]) for f in fields(cls)
        )
        return cls(*stacked).total()

    def without(self, removed: "Moments") -> "Moments":
        """Return the moments after removing a proper subset of the rows."""
        weight = self.weight - removed.weight
        mean_diff = self.mean - removed.mean
        between_scatter = outer(mean_diff) * self.weight * removed.weight / weight
        mean = self.mean + mean_diff * removed.weight / weight
        scatter = self.scatter - removed.scatter - between_scatter
        return Moments(self.n - removed.n, weight, mean, scatter, self.low, self.high)

    def of_features(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the selected features and the label."""
        cols = [*indices, self.width]
        bounds = self.low[cols], self.high[cols]
        return Moments(
            self.n, self.weight, self.mean[cols], self.scatter[cols][:, cols], *bounds
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return self.mean.shape[-1] - 1

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return self.low != self.high

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix of all columns."""
        return self.scatter / np.asarray(self.weight)[..., None, None]

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix of all columns, with 0 for constant columns."""
        return self.scatter * outer(safe_reciprocal(np.sqrt(diagonal(self.scatter))))

    @property
    def hessian(self) -> np.ndarray:
        """The Hessian of the loss: the mean of v v^T, where v = (features, 1)."""
        hessian = outer(append_entry(self.mean[..., :-1], 1.0))
        hessian[..., :-1, :-1] += self.covariance[..., :-1, :-1]
        return hessian

    def profile(self) -> Profile:
        """Return per-column summary statistics."""
        return Profile(self.n, self.weight, self.mean, diagonal(self.covariance))

    def gradient(self, terms: np.ndarray) -> Gradient:
        """Compute the loss mean(r^2)/2 and its gradient, equivalent to a pass over the rows."""
        # The residual is r = coeffs @ row + intercept, and mean(r x) = cov(r, x) + mean(r) mean(x).
        coeffs = append_entry(terms[..., :-1], -1.0)
        mean_residual = np.vecdot(self.mean, coeffs) + terms[..., -1]
        residual_cov = np.matvec(self.covariance, coeffs)
        loss = (np.maximum(np.vecdot(residual_cov, coeffs), 0.0) + mean_residual**2) / 2
        grad = residual_cov + self.mean * mean_residual[..., None]
        grad[..., -1] = mean_residual
        return Gradient(self.n, loss, grad)

    def curvature(self, direction: np.ndarray) -> float:
        """Return the mean squared change in predictions when `direction` is added to the terms."""
        coeffs = append_entry(direction[:-1], 0.0)
        return (
            coeffs @ self.covariance @ coeffs
            + (self.mean @ coeffs + direction[-1]) ** 2
        )

    def mse(self, terms: np.ndarray) -> float | np.ndarray:
        """Return a model's mean squared error on these rows."""
        return 2 * self.gradient(terms).loss

    def rmse(self, terms: np.ndarray) -> float | np.ndarray:
        """Return a model's root mean squared error on these rows."""
        return np.sqrt(self.mse(terms))

    def whitening(self, ridge: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Return a whitening matrix W with W W^T = (feature scatter + ridge I)^-1, and its rank.

        Constant and collinear directions become zero columns, as in a pseudo-inverse.
        """
        gram = self.scatter[..., :-1, :-1] + ridge * np.eye(self.width)
        scale = safe_reciprocal(np.sqrt(np.maximum(diagonal(gram), 0.0)))
        eigvals, eigvecs = np.linalg.eigh(np.nan_to_num(gram * outer(scale)))
        is_nonzero = eigvals > COLLINEARITY_TOLERANCE
        inv_sqrt = safe_reciprocal(np.sqrt(np.where(is_nonzero, eigvals, 0.0)))
        return scale[..., :, None] * eigvecs * inv_sqrt[..., None, :], is_nonzero.sum(
            axis=-1
        )

    def least_squares(self, ridge: float = 0.0) -> np.ndarray:
        """Return terms that minimise sum(r^2) + ridge * sum(w^2); they may not be unique."""
        basis, _ = self.whitening(ridge)
        weights = np.matvec(basis, np.vecmat(self.scatter[..., :-1, -1], basis))
        intercept = self.mean[..., -1] - np.vecdot(self.mean[..., :-1], weights)
        return append_entry(weights, intercept)

    def has_unique_fit(self) -> bool | np.ndarray:
        """Return True if no feature is constant or a linear combination of the others."""
        return self.whitening()[1] == self.width

    def variance_factors(self, fit_intercept: bool = True) -> np.ndarray | None:
        """Return the diagonal of (X^T X)^-1, or None if X^T X is singular.

        The intercept's entry, if any, comes last.
        """
        if not fit_intercept:
            uncentred = self.scatter + self.weight * outer(self.mean)
            basis, rank = replace(
                self, scatter=uncentred, low=self.low - np.inf
            ).whitening()
            return np.sum(basis**2, axis=1) if rank == self.width else None
        basis, rank = self.whitening()
        intercept_factor = 1 / self.weight + np.sum((self.mean[:-1] @ basis) ** 2)
        return (
            np.append(np.sum(basis**2, axis=1), intercept_factor)
            if rank == self.width
            else None
        )
