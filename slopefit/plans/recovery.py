"""Parameter recovery: generate labels from a known linear model, then estimate its weights.

Because the true weights are known, these jobs validate training end to end on real data of any size.
"""

from collections.abc import Sequence
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import NotConvergedError
from slopefit.functions.checks import all_finite
from slopefit.functions.vectors import Features, feature_array, feature_names
from slopefit.ml.estimator import GradientDescentRegression
from slopefit.operators.evaluation import evaluate_models
from slopefit.plans.inputs import (
    FEATURES,
    make_fixed_step_estimator,
    indexed_terms,
    valid_vectors,
)
from slopefit.sources.synthetic import HIDDEN_WEIGHTS, with_linear_label
from slopefit.sources.tables import read_table, create_dataframe, require_columns

EMBEDDING_WIDTH = 64

_COMPARISON = "hidden double, recovered double, abs_error double, n_rows bigint"


def repeated_weights(num_features: int) -> list[float]:
    """Repeat `HIDDEN_WEIGHTS` to a length of `num_features`."""
    return list(islice(cycle(HIDDEN_WEIGHTS), num_features))


def _with_synthetic_labels(
    df: DataFrame, feature_cols: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Return rows with finite features as `x0, x1, ...`, `features` and a synthetic `label`."""
    require_columns(df, feature_cols)
    names = feature_names(len(feature_cols))
    valid_df = df.select(*feature_cols).toDF(*names).filter(all_finite(names))
    return with_linear_label(valid_df, names, weights).select("*", feature_array(names))


def recover_model(
    df: DataFrame,
    feature_cols: Sequence[str],
    true_weights: Sequence[float] = HIDDEN_WEIGHTS,
) -> DataFrame:
    """Generate labels from `true_weights`, fit from zero, and compare fitted and true terms.

    Every iteration scans the rows to aggregate its gradient. Standardization and an adaptive step
    size give convergence in a few iterations, even on poorly scaled features.
    """
    estimator = GradientDescentRegression.converging(
        solver="scan", accuracy=1e-5, maxIter=1000
    )
    model = estimator.fit(_with_synthetic_labels(df, feature_cols, true_weights))
    names = [*feature_names(len(feature_cols)), "intercept"]
    fit_stats = model.summary.numInstances, model.summary.totalIterations
    return create_dataframe(
        df.sparkSession,
        [
            (name, expected, fitted, abs(fitted - expected), *fit_stats)
            for name, expected, fitted in zip(names, [*true_weights, 0.0], model.terms)
        ],
        f"term string, {_COMPARISON}, n_steps int",
    )


def recover_wide_model(
    df: DataFrame,
    vector_col: str,
    id_col: str,
    true_weights: Sequence[float],
    num_batches: int = 4,
) -> DataFrame:
    """Label a vector column using `true_weights` and recover them by mini-batch gradient descent.

    Each batch is aggregated using matrix products over row blocks. Because the labels are
    noise-free, the optimal step on any batch also moves the model closer to the true weights.
    """
    vectors = df.select(id_col, F.col(vector_col).alias("features"))
    vectors = valid_vectors(vectors, len(true_weights), label_col=None)
    estimator = GradientDescentRegression(
        numBatches=num_batches,
        idCol=id_col,
        optimizer="lineSearch",
        decorrelate=True,
        tol=1e-12,
        maxIter=20_000,
    )
    model = estimator.fit(
        vectors.withColumn("label", Features.of(vectors).dot(true_weights))
    )
    if not model.summary.converged:
        raise NotConvergedError(
            f"the weights still move after {model.summary.totalIterations} steps"
        )
    return create_dataframe(
        df.sparkSession,
        [
            (
                index,
                expected,
                fitted,
                abs(fitted - expected),
                model.summary.numInstances,
            )
            for (index, fitted), expected in zip(
                indexed_terms(model), [0.0, *true_weights]
            )
        ],
        f"feature_index int, {_COMPARISON}",
    )


def recover_planted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the true weights from `lineitem`, whose columns differ in scale 500-fold."""
    line_items = read_table(spark, data_dir, "lineitem")
    return recover_model(line_items, ["l_quantity", "l_discount", "l_tax"])


def recover_planted_wide_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover 64 true weights from stored embeddings by mini-batch gradient descent."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return recover_wide_model(
        embeddings, "embedding", "vec_id", repeated_weights(EMBEDDING_WIDTH)
    )


def hidden_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic label for each observation, or null if any feature isn't finite."""
    observations = read_table(spark, data_dir, "observations")
    labelled = with_linear_label(observations, FEATURES, label_col="hidden_label")
    return labelled.select("obs_id", "hidden_label")


def evaluate_recovery(
    spark: SparkSession, data_dir: str, eval_steps: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Report prediction and weight errors of fixed-step gradient descent at `eval_steps`."""
    df = _with_synthetic_labels(
        read_table(spark, data_dir, "observations"), FEATURES, HIDDEN_WEIGHTS
    )
    with make_fixed_step_estimator(max(eval_steps), standardization=False).start(
        df
    ) as run:
        models = {
            step.number: run.terms.tolist() for step in run if step.number in eval_steps
        }
    true_terms = np.array([*HIDDEN_WEIGHTS, 0.0])
    metrics = evaluate_models(df, FEATURES, list(models.values()))
    return create_dataframe(
        spark,
        [
            (steps, *step_metrics, np.abs(terms - true_terms).max())
            for (steps, terms), step_metrics in zip(models.items(), metrics)
        ],
        "n_steps int, n bigint, mse double, rmse double, mae double, r2 double, "
        "max_weight_error double",
    )
