"""Queries on the catalog table of linear models saved by earlier jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.errors import NoUsableModelError
from slopefit.functions.vectors import Features
from slopefit.ml.model import GradientDescentRegressionModel


def filter_usable_models(catalog: DataFrame, num_features: int) -> DataFrame:
    """Return the models with exactly `num_features` finite coefficients and a finite intercept."""
    return catalog.filter(
        Features.of(catalog, "coefficients").is_valid(num_features, label="intercept")
    )


def get_latest_releases(
    catalog: DataFrame, num_features: int, count: int
) -> list[tuple[GradientDescentRegressionModel, datetime]]:
    """Return the latest `count` usable models and release times, by descending time and then ID."""
    released_df = filter_usable_models(catalog, num_features).filter(
        F.isnotnull("released_at")
    )
    sorted_df = released_df.orderBy(F.desc("released_at"), F.desc("model_id"))
    latest_df = sorted_df.select("coefficients", "intercept", "model_id", "released_at")
    # Arrow returns timezone-aware timestamps; `collect` would return naive local times.
    rows = [row.values() for row in latest_df.limit(count).toArrow().to_pylist()]
    if len(rows) < count:
        raise NoUsableModelError(
            f"{len(rows)} released models have {num_features} finite coefficients and an intercept, "
            f"but {count} must"
        )
    return [
        (
            GradientDescentRegressionModel.of(
                coefficients, intercept, modelId=model_id
            ),
            released_at,
        )
        for coefficients, intercept, model_id, released_at in rows
    ]


def get_latest_release(
    catalog: DataFrame, num_features: int
) -> tuple[GradientDescentRegressionModel, datetime]:
    """Return the most recently released usable model and its release time."""
    return get_latest_releases(catalog, num_features, 1)[0]


def get_serving_model(
    catalog: DataFrame, num_features: int
) -> GradientDescentRegressionModel:
    """Return the most recently released usable model."""
    return get_latest_release(catalog, num_features)[0]
