"""Forward feature selection using moments computed in a single pass."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slopefit.operators.moments import COLLINEARITY_TOLERANCE, Moments, diagonal, outer
from slopefit.operators.scaling import safe_reciprocal

_TIE_TOLERANCE = 1e-9


class SelectionStep(NamedTuple):
    """A selected feature, with least-squares fit metrics for all features selected so far."""

    feature: int
    mse: float
    r2: float


def forward_selection(moments: Moments, min_gain: float) -> Iterator[SelectionStep]:
    """Greedily add the feature with the largest R^2 gain while that gain exceeds `min_gain`.

    Ties are broken by the lowest index. Each selected feature is swept out of the correlation
    matrix, leaving the residual covariance of the remaining features and the label.
    """
    residual = moments.correlation
    while True:
        variances = diagonal(residual)[:-1]
        gains = residual[:-1, -1] ** 2 * safe_reciprocal(
            variances * (variances > COLLINEARITY_TOLERANCE)
        )
        if not gains.max() > max(min_gain, _TIE_TOLERANCE):
            return
        best = int(np.argmax(gains >= gains.max() - _TIE_TOLERANCE))
        residual = residual - outer(residual[best]) / residual[best, best]
        unexplained = max(float(residual[-1, -1]), 0.0)
        yield SelectionStep(
            best, unexplained * float(moments.covariance[-1, -1]), 1 - unexplained
        )
