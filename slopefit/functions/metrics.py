"""Regression metrics aggregated from residuals. They ignore nulls and are null on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mse(residual: Column) -> Column:
    """Compute the mean squared error."""
    return F.avg(residual * residual)


def rmse(residual: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(residual))


def mae(residual: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(residual))


def r2(residual: Column, label: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null for a constant label."""
    # Floating-point error can give a constant column nonzero variance, so compare min and max.
    return F.when(
        F.min(label) < F.max(label), 1 - F.try_divide(mse(residual), F.var_pop(label))
    )


def regression_metrics(residual: Column, label: Column) -> list[Column]:
    """Return the aggregate columns `n`, `mse`, `rmse`, `mae` and `r2`."""
    return [
        F.count(residual).alias("n"),
        mse(residual).alias("mse"),
        rmse(residual).alias("rmse"),
        mae(residual).alias("mae"),
        r2(residual, label).alias("r2"),
    ]
