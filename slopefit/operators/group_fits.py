"""Per-group model fitting for large numbers of groups.

Each group is first aggregated to a fixed-size row of a moment table, regardless of its row count.
Tasks then fit thousands of groups at a time with batched matrix operations.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from slopefit.operators.moments import Moments
from slopefit.operators.scaling import Scaling


def term_names(width: int) -> list[str]:
    """Return the coefficient column names of a model table: `w0`, `w1`, ... and `intercept`."""
    return [*(f"w{index}" for index in range(width)), "intercept"]


def _fit_groups(
    moments_df: DataFrame,
    keys: Sequence[str],
    width: int,
    fit: Callable[[Moments], tuple[np.ndarray, np.ndarray]],
    extra_field: StructField,
) -> DataFrame:
    """Apply `fit` to each group and return the keys, `n`, the fitted terms and `extra_field`."""
    passthrough_cols = [*keys, "n"]
    term_fields = [StructField(name, DoubleType()) for name in term_names(width)]
    schema = StructType(
        [
            *(moments_df.schema[name] for name in passthrough_cols),
            *term_fields,
            extra_field,
        ]
    )
    names = schema.names

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            with np.errstate(over="ignore", invalid="ignore"):
                terms, extras = fit(Moments.from_arrow(batch))
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *terms.T, extras], names
            )

    return moments_df.mapInArrow(fit_partition, schema)


def fit_groups_by_descent(
    moments_df: DataFrame, keys: Sequence[str], width: int, steps: int, step_size: float
) -> DataFrame:
    """Fit each group with full-batch gradient descent and add its final `rmse`.

    Features are standardized within each group.
    """

    def run_gradient_descent(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
        scaling = Scaling.standard(moments.profile())
        theta = np.zeros_like(moments.mean)
        for _ in range(steps):
            theta -= step_size * scaling.scale_slope(
                moments.gradient(scaling.to_terms(theta)).slope
            )
        terms = scaling.to_terms(theta)
        return terms, moments.rmse(terms)

    return _fit_groups(
        moments_df, keys, width, run_gradient_descent, StructField("rmse", DoubleType())
    )


def solve_groups(
    moments_df: DataFrame, keys: Sequence[str], width: int, ridge: float = 0.0
) -> DataFrame:
    """Minimise sum(r^2) + ridge * sum(w^2) per group, dropping groups with no unique solution."""

    def solve(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
        is_unique = np.full(len(moments.n), True) if ridge else moments.has_unique_fit()
        return moments.least_squares(ridge), is_unique

    models_df = _fit_groups(
        moments_df, keys, width, solve, StructField("is_unique", BooleanType())
    )
    return models_df.filter("is_unique").drop("is_unique")
