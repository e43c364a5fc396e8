"""Stochastic gradient descent in which every update uses a fresh random sample of the table."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams, NotConvergedError
from slopefit.functions.hashing import DEFAULT_SEED, seeded_hash
from slopefit.operators.moments import Moments
from slopefit.operators.resampling import bernoulli_counts, sampled_moments

# Updates per pass. Large tables converge in the first pass; small samples are noisy and need more.
_SERIES_LENGTHS = (16, 64, 256, 1024, 4096, 4096, 4096, 4096)


class SampledFit(NamedTuple):
    """The fitted weights and intercept, the number of updates, and the MSE over all `n` rows."""

    terms: np.ndarray
    steps: int
    n: int
    mse: float


def _whitening_basis(moments: Moments) -> np.ndarray:
    """Return a basis whose columns are coefficient directions with unit loss curvature."""
    basis = np.eye(moments.width + 1)
    basis[:-1, :-1] = moments.whitening()[0] * np.sqrt(moments.weight)
    basis[-1, :-1] = -moments.mean[:-1] @ basis[:-1, :-1]
    return basis


def _run_sgd(
    terms: np.ndarray, samples: Moments, basis: np.ndarray, expected_rows: float
) -> np.ndarray:
    """Run SGD with full steps for the first quarter of the samples, then 1/t to average noise."""
    warmup_steps = len(samples.n) // 4
    for index in np.flatnonzero(samples.n):
        sample = samples[index]
        # Dividing by the expected size, not the actual one, keeps the gradient unbiased.
        size_ratio = sample.weight / expected_rows
        max_curvature = (
            size_ratio * np.linalg.eigvalsh(basis.T @ sample.hessian @ basis)[-1]
        )
        step_size = 1 / max(index - warmup_steps + 1, max_curvature, 1)
        terms = terms - step_size * size_ratio * basis @ (
            basis.T @ sample.gradient(terms).slope
        )
    return terms


def fit_sampled(
    df: DataFrame,
    columns: Sequence[str],
    fraction: float = 0.1,
    tolerance: float = 0.005,
    seed: int = DEFAULT_SEED,
) -> SampledFit:
    """Run SGD from zero until the MSE is within a relative `tolerance` of its minimum.

    Args:
        columns: finite scalar feature columns, followed by the label column.
        fraction: the probability that a row is included in each update's sample.

    Drawing any sample requires a full scan, so the samples for many updates are drawn in one pass.
    The same pass computes the global moments used for scaling and the convergence check.
    Duplicate rows are sampled together.
    """
    if not 0 < fraction <= 1:
        raise InvalidParams(f"fraction must be above 0 and at most 1, got {fraction}")
    terms = np.zeros(len(columns))
    steps = 0
    for pass_index, num_updates in enumerate(_SERIES_LENGTHS):
        key = seeded_hash(F.lit(pass_index), *columns, seed=seed)
        global_moments, samples = sampled_moments(
            df, columns, key, bernoulli_counts(fraction), num_updates
        )
        basis = _whitening_basis(global_moments)
        terms = _run_sgd(terms, samples, basis, fraction * global_moments.weight)
        steps += num_updates
        # In the whitened basis, the squared gradient norm equals the MSE minus its minimum.
        excess = np.sum((basis.T @ global_moments.gradient(terms).slope) ** 2)
        noise_floor = 1e-24 * global_moments.profile().mean_square[-1]
        if excess <= max(tolerance * (global_moments.mse(terms) - excess), noise_floor):
            return SampledFit(
                terms, steps, int(global_moments.n), float(global_moments.mse(terms))
            )
    raise NotConvergedError(
        f"the error is still {excess:.3g} above its minimum after {steps} updates"
    )
