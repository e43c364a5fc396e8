"""Local gradient descent with periodic model averaging.

Each group takes several steps on its own rows between averaging rounds. For squared error, a step
is an affine map of the model, and so are a sequence of steps and their weighted average over all
groups. Tasks compose and sum these small matrices once, after which any number of rounds can run
without further communication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopefit.errors import NoTrainingRowsError
from slopefit.operators.blocks import block_sums
from slopefit.operators.moments import Moments, outer
from slopefit.operators.scaling import append_entry


@dataclass(frozen=True)
class LocalDescent:
    """A precomputed round of local gradient descent and model averaging.

    Attributes:
        averaging: the matrix that maps (terms, 1) to the next global model.
        moments: the merged moments of all groups.
        groups: the number of groups.
    """

    averaging: np.ndarray
    moments: Moments
    groups: int

    @classmethod
    def of(
        cls, moments_df: DataFrame, width: int, local_steps: int, step_size: float
    ) -> "LocalDescent":
        """Precompute the update on unscaled features from a moment table with one row per group."""
        dim = width + 2

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            groups = Moments.from_arrow(batch)
            step = np.tile(np.eye(dim), (len(batch), 1, 1))
            step[:, :-1, :-1] -= step_size * groups.hessian
            step[:, :-1, -1] = -step_size * groups.gradient(np.zeros(width + 1)).slope
            update_sum = np.tensordot(
                groups.weight, np.linalg.matrix_power(step, local_steps), 1
            )
            merged = groups.total()
            products = merged.weight * outer(append_entry(merged.mean, 1.0))
            products[:-1, :-1] += merged.scatter
            return np.concatenate([[len(batch)], update_sum.ravel(), products.ravel()])

        totals = block_sums(moments_df, aggregate_batch, 1 + 2 * dim**2)
        if not totals[0]:
            raise NoTrainingRowsError("there are no rows to train on")
        update_sum, products = totals[1:].reshape(2, dim, dim)
        moments = Moments.from_products(products)
        return cls(update_sum / moments.weight, moments, int(totals[0]))

    def shared_models(self, num_rounds: int) -> Iterator[np.ndarray]:
        """Yield the global model's terms after each averaging round, starting from zero."""
        augmented_terms = append_entry(np.zeros(len(self.averaging) - 1), 1.0)
        for _ in range(num_rounds):
            augmented_terms = self.averaging @ augmented_terms
            yield augmented_terms[:-1]
