"""Reproducible random matrices, and labels from a known linear model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.hashing import DEFAULT_SEED, portable_uniform
from slopefit.functions.vectors import feature_names, linear_prediction

# Ground-truth weights that the recovery jobs use to generate labels and then try to estimate.
HIDDEN_WEIGHTS = (1.5, 0.3, -0.7)


def random_matrix(
    spark: SparkSession,
    num_rows: int = 100_000,
    width: int = 3,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate a DataFrame `id, x0, x1, ...` of uniform values in [0, 1) on the executors.

    Each value depends only on the seed, row and column, never on the partitioning.
    """
    columns = {
        name: portable_uniform(F.col("id"), name, seed) for name in feature_names(width)
    }
    return spark.range(0, num_rows, numPartitions=partitions).withColumns(columns)


def with_linear_label(
    df: DataFrame,
    feature_cols: Sequence[str],
    weights: Sequence[float] = HIDDEN_WEIGHTS,
    label_col: str = "label",
) -> DataFrame:
    """Add the dot product of features and `weights` as a label; null if a feature isn't finite."""
    return df.withColumn(
        label_col, linear_prediction(feature_cols, map(float, weights))
    )
