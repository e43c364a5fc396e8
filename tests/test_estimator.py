"""Tests for the estimator's numerical results and its input and parameter validation."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pytest import approx

from slopefit import GradientDescentRegression
from slopefit.errors import (
    DivergenceError,
    InvalidInputError,
    InvalidParams,
    NotConvergedError,
    NoTrainingRowsError,
)
from slopefit.operators import blocks
from slopefit.operators.examples import MAX_DENSE_WIDTH
from slopefit.sources.tables import create_dataframe
from tests import brute_force
from tests.tables import (
    NOT_FINITE,
    SPARSE_TYPE,
    make_labelled_df,
    make_noisy_matrix,
    sparse,
)

converging = GradientDescentRegression.converging
both_solvers = pytest.mark.parametrize("solver", ["moments", "scan"])


def make_regression_data(n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(width)
    features = rng.random((n_rows, width)) * (rng.random((n_rows, width)) < 0.6)
    return features, features @ rng.standard_normal(width) + 0.1 * rng.standard_normal(
        n_rows
    )


def make_input_variants(spark, features: np.ndarray, labels: np.ndarray) -> list:
    width = features.shape[1]
    labels = labels.tolist()
    sparse_entries = [
        (np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in features
    ]
    mixed_vectors = [
        Vectors.sparse(width, *sparse_entries[i]) if i % 2 else Vectors.dense(row)
        for i, row in enumerate(features)
    ]
    structs = (sparse(*entry, width) for entry in sparse_entries)
    return [
        create_dataframe(
            spark,
            zip(features.tolist(), labels),
            "features array<double>, label double",
        ),
        spark.createDataFrame(
            zip(mixed_vectors, labels), ["features", "label"]
        ).coalesce(2),
        create_dataframe(
            spark, zip(structs, labels), f"features {SPARSE_TYPE}, label double"
        ),
    ]


@pytest.mark.parametrize("width", [3, 6])
@pytest.mark.parametrize(
    "params",
    [
        {"fitIntercept": False, "momentum": 0.5},
        {
            "numBatches": 3,
            "optimizer": "adagrad",
            "regParam": 0.05,
            "elasticNetParam": 0.5,
        },
        {
            "numBatches": 50,
            "idCol": "id",
            "optimizer": "lineSearch",
            "failOnDivergence": False,
        },
        {
            "optimizer": "spectral",
            "weightCol": "weight",
            "validationIndicatorCol": "held_out",
        },
    ],
    ids=["momentum", "adagrad", "line_search", "spectral"],
)
def test_scan_and_moments_solvers_are_equivalent(spark, width, params):
    df = make_labelled_df(spark, *make_regression_data(120, width)).withColumns(
        {"weight": F.col("id") % 3, "held_out": F.col("id") % 5 == 0}
    )
    estimator = GradientDescentRegression(maxIter=4, stepSize=0.2, **params)
    moments_model = estimator.setSolver("moments").fit(df.coalesce(1))
    scan_model = estimator.setSolver("scan").fit(
        df.orderBy(F.desc("id")).repartition(3)
    )
    assert any(moments_model.terms)
    assert scan_model.terms == approx(moments_model.terms, abs=1e-10)
    assert scan_model.summary.objectiveHistory == approx(
        moments_model.summary.objectiveHistory, abs=1e-10
    )
    assert scan_model.summary.numInstances == moments_model.summary.numInstances


@pytest.mark.parametrize("width", [3, 8, MAX_DENSE_WIDTH + 1])
def test_arrays_vectors_and_sparse_structs_give_the_same_model(
    spark, width, tiny_blocks
):
    features, labels = make_regression_data(20, width)
    features[0] = 0.0
    features[:, 1] = 0.0
    scaled = brute_force.with_intercept_column(brute_force.standardized(features))
    expected = np.zeros(width + 1)
    for _ in range(2):
        expected -= 0.01 * (scaled @ expected - labels) @ scaled / len(labels)
    for df in make_input_variants(spark, features, labels):
        model = GradientDescentRegression(maxIter=2, stepSize=0.01).fit(df)
        assert brute_force.with_intercept_column(features) @ model.terms == approx(
            scaled @ expected, abs=1e-10
        )


def test_shuffle_aggregated_gradients_match_directly_collected_gradients(
    spark, monkeypatch
):
    df = make_labelled_df(spark, *make_regression_data(40, 6))
    estimator = GradientDescentRegression(maxIter=2, solver="scan")
    unshuffled_model = estimator.fit(df)
    monkeypatch.setattr(blocks, "MAX_UNSHUFFLED_SUMS", 0)
    assert estimator.fit(df).terms == approx(unshuffled_model.terms, abs=1e-12)


def test_converging_handles_poor_scaling_offsets_and_near_collinearity(spark):
    features, labels = make_noisy_matrix(300)
    features[:, 2] = features[:, 0] + 1e-3 * features[:, 2]
    features = features * [1e4, 1e-3, 1.0] + [1e6, 0.0, 5.0]
    model = converging(accuracy=1e-5).fit(make_labelled_df(spark, features, labels))
    weights = brute_force.least_squares(brute_force.standardized(features), labels)[:-1]
    weights /= brute_force.sample_stddevs(features)
    intercept = labels.mean() - features.mean(axis=0) @ weights
    assert model.summary.converged
    assert model.terms == approx([*weights, intercept], abs=1e-5)


def test_collinear_features_reach_optimal_rmse(spark):
    features, labels = make_noisy_matrix(50)
    features[:, 2] = 2 * features[:, 0]
    model = converging().fit(make_labelled_df(spark, features, labels))
    optimal_rmse = brute_force.rmse(
        features, labels, brute_force.least_squares(features, labels)
    )
    assert brute_force.rmse(features, labels, model.terms) == approx(optimal_rmse)


def test_raises_when_max_iter_is_reached_before_convergence(spark):
    with pytest.raises(NotConvergedError, match="maxIter"):
        converging(maxIter=1).fit(make_labelled_df(spark, *make_noisy_matrix(20)))


def test_stalls_when_accuracy_exceeds_floating_point_precision(spark):
    features, labels = make_noisy_matrix(300)
    features[:, 2] = features[:, 0] + 1e-2 * features[:, 2]
    with pytest.warns(UserWarning, match="stalled"):
        model = converging(accuracy=1e-300).fit(
            make_labelled_df(spark, features, labels)
        )
    assert model.summary.stopReason == "stalled" and not model.summary.converged
    assert model.terms == approx(brute_force.least_squares(features, labels))


def test_accuracy_is_met_at_max_dense_width_and_rejected_for_wider_or_sparse_input(
    spark,
):
    features, _ = make_regression_data(1500, MAX_DENSE_WIDTH + 1)
    features[:, 1] = features[:, 0] + 1e-4 * features[:, 1]
    weights = np.resize([1.5, 0.3, -0.7], MAX_DENSE_WIDTH)
    labels = features[:, :-1] @ weights
    estimator = converging(accuracy=1e-5)
    model = estimator.fit(make_labelled_df(spark, features[:, :-1], labels))
    assert model.summary.converged and model.terms == approx([*weights, 0.0], abs=1e-5)
    too_wide_df = make_labelled_df(spark, features, labels)
    for df in (
        too_wide_df,
        make_input_variants(spark, features[:50, :4], labels[:50])[2],
    ):
        with pytest.raises(InvalidParams, match="accuracy"):
            estimator.fit(df)
    with pytest.raises(InvalidParams, match="decorrelate"):
        GradientDescentRegression(optimizer="spectral", decorrelate=True).fit(
            too_wide_df
        )


def test_ridge_penalty_guarantees_accuracy_on_sparse_input(spark):
    features, labels = make_regression_data(60, 5)
    features[:, 1] = features[:, 0] + 1e-4 * features[:, 1]
    model = converging(accuracy=1e-5, regParam=0.1).fit(
        make_input_variants(spark, features, labels)[2]
    )
    assert model.summary.converged
    assert model.terms == approx(brute_force.ridge(features, labels, 0.1), abs=1e-5)


def test_constant_feature_has_zero_coefficient(spark):
    features, labels = make_noisy_matrix(30)
    features[:, 1] = 0.1
    for df in make_input_variants(spark, features, labels):
        assert GradientDescentRegression(maxIter=2).fit(df).coefficients[1] == 0.0


def test_single_row_gives_intercept_only_model(spark):
    df = make_labelled_df(spark, np.ones((1, 3)), np.array([4.0]))
    model = GradientDescentRegression().fit(df)
    assert model.terms == approx([0.0, 0.0, 0.0, 4.0], abs=1e-5)


def test_all_zero_labels_give_zero_coefficients_and_intercept(spark):
    df = make_labelled_df(spark, make_noisy_matrix(9)[0], np.zeros(9))
    for optimizer in ("constant", "adagrad", "lineSearch", "spectral"):
        assert GradientDescentRegression(optimizer=optimizer).fit(df).terms == [0.0] * 4


def test_empty_batches_do_not_update_model_or_stop_training(spark):
    df = make_labelled_df(spark, *make_noisy_matrix(2), first_id=3)
    estimator = GradientDescentRegression(
        numBatches=6, idCol="id", batchBy="modulo", maxIter=12
    )
    with estimator.setStepSize(0.1).start(df) as run:
        steps = [(step.n, run.terms.tolist()) for step in run]
    assert [n for n, _ in steps] == [0, 0, 0, 1, 1, 0] * 2
    assert steps[2][1] == [0.0] * 4 and steps[4][1] == steps[8][1] != steps[9][1]


def test_random_batches_depend_on_seed_not_partitioning(spark):
    df = make_labelled_df(spark, *make_noisy_matrix(60))
    estimator = GradientDescentRegression(numBatches=4, maxIter=3)
    assert estimator.fit(df).terms == approx(
        estimator.fit(df.repartition(5)).terms, abs=1e-12
    )
    assert estimator.fit(df).terms != approx(
        estimator.fit(df, {estimator.seed: 1}).terms
    )


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    features, labels = make_noisy_matrix(30)
    repeats = np.arange(30) % 3
    df = make_labelled_df(spark, features, labels).withColumn(
        "weight", F.col("id") % 3 * 1e-3
    )
    expected = brute_force.least_squares(
        features.repeat(repeats, axis=0), labels.repeat(repeats)
    )
    assert converging(weightCol="weight").fit(df).terms == approx(expected, abs=1e-8)


@pytest.mark.parametrize("params", [{}, {"momentum": 0.5}, {"optimizer": "adagrad"}])
def test_optimizers_converge_to_same_elastic_net_solution(spark, params):
    features, labels = make_regression_data(80, 6)
    penalty = {"regParam": 0.2, "elasticNetParam": 0.75}
    estimator = GradientDescentRegression(maxIter=5000, tol=1e-12, **penalty, **params)
    model = estimator.fit(make_labelled_df(spark, features, labels))
    assert model.terms == approx(
        brute_force.elastic_net(features, labels, 0.15, 0.05), abs=1e-8
    )
    assert 0.0 in model.terms


@pytest.mark.parametrize("width", [3, 6])
def test_huber_fit_is_invariant_to_outlier_magnitude(spark, width):
    features, labels = make_regression_data(80, width)
    labels[0] = 20.0
    expected = brute_force.huber(features, labels, 0.3)
    estimator = converging(loss="huber", huberThreshold=0.3, accuracy=1e-7)
    iteration_counts = set()
    for outlier in (1e3, 1e18, 1e160):
        labels[0] = outlier
        model = estimator.fit(make_labelled_df(spark, features, labels).coalesce(1))
        assert model.terms == approx(expected, abs=1e-6)
        iteration_counts.add(model.summary.totalIterations)
    assert len(iteration_counts) == 1


def test_warm_start_resumes_training(spark):
    df = make_labelled_df(spark, *make_noisy_matrix(40))
    estimator = GradientDescentRegression(maxIter=3)
    initial_model = estimator.fit(df)
    resumed_model = estimator.fit(df, {estimator.initialTerms: initial_model.terms})
    assert resumed_model.summary.initialLoss == approx(initial_model.summary.loss)
    assert resumed_model.terms == approx(
        estimator.fit(df, {estimator.maxIter: 6}).terms
    )
    with pytest.raises(InvalidInputError, match="initialTerms"):
        estimator.fit(df, {estimator.initialTerms: [1.0]})


@pytest.mark.parametrize(
    "params", [{"stepSize": 2.01, "maxIter": 3}, {"stepSize": 1e200}]
)
def test_raises_on_gradual_and_immediate_divergence(spark, params):
    df = make_labelled_df(spark, *make_noisy_matrix(40))
    with pytest.raises(DivergenceError, match="stepSize"):
        GradientDescentRegression(**params).fit(df)
    GradientDescentRegression(failOnDivergence=False, **params).fit(df)


def test_detects_divergence_while_loss_is_below_zero_model_baseline(spark):
    features, labels = make_noisy_matrix(40)
    df = make_labelled_df(spark, features[:, [0, 0, 0]], labels + 100)
    with pytest.raises(DivergenceError):
        GradientDescentRegression(stepSize=0.9, maxIter=5).fit(df)


def test_huber_fit_uses_huber_loss_for_summary_and_divergence_check(spark):
    features, labels = make_noisy_matrix(40)
    df = make_labelled_df(spark, features, labels)
    estimator = GradientDescentRegression(
        loss="huber", huberThreshold=0.1, maxIter=1, momentum=0.5
    )
    assert estimator.fit(df).summary.initialLoss == approx(0.1 * (labels.mean() - 0.05))
    with pytest.raises(DivergenceError):
        estimator.setStepSize(150.0).fit(df)


@both_solvers
@pytest.mark.parametrize("width", [2, 6])
def test_rejects_invalid_rows(spark, solver, width):
    valid_features = [1.0] * width
    cases = {
        "no_features": (None, 1.0),
        "wrong_width": ([*valid_features, 1.0], 1.0),
        "bad_feature": ([*valid_features[1:], None], 1.0),
        "bad_label": (valid_features, math.nan),
    }
    for reason, row in cases.items():
        df = create_dataframe(
            spark, [(valid_features, 1.0), row], "features array<double>, label double"
        )
        with pytest.raises(InvalidInputError, match=reason):
            GradientDescentRegression(solver=solver).fit(df.coalesce(1))


def test_rejects_null_vectors_and_unsorted_sparse_indices(spark):
    vectors_df = spark.createDataFrame(
        [(Vectors.dense(1.0), 1.0), (None, 1.0)], ["features", "label"]
    )
    schema = f"features {SPARSE_TYPE}, label double"
    unsorted_df = create_dataframe(spark, [(sparse([2, 1], [1.0, 1.0]), 1.0)], schema)
    with pytest.raises(InvalidInputError, match="no_features"):
        GradientDescentRegression().fit(vectors_df)
    with pytest.raises(InvalidInputError, match="bad_indices"):
        GradientDescentRegression().fit(unsorted_df)


def test_rejects_values_that_overflow_when_squared(spark):
    features, labels = make_noisy_matrix(4)
    for df in make_input_variants(spark, features * 1e200, labels):
        with pytest.raises(InvalidInputError, match="too large"):
            GradientDescentRegression().fit(df)


@pytest.mark.parametrize("weight", [-1.0, *NOT_FINITE])
def test_rejects_invalid_weights(spark, weight):
    df = make_labelled_df(spark, *make_noisy_matrix(5)).withColumn(
        "w", F.lit(weight).cast("double")
    )
    with pytest.raises(InvalidInputError, match="bad_weight"):
        GradientDescentRegression(weightCol="w").fit(df)


@both_solvers
def test_rejects_empty_input(spark, solver):
    with pytest.raises(NoTrainingRowsError):
        GradientDescentRegression(solver=solver).fit(
            make_labelled_df(spark, *make_noisy_matrix(0))
        )


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    df = make_labelled_df(spark, *make_noisy_matrix(5)).withColumn(
        "label", F.lit("high")
    )
    with pytest.raises(InvalidInputError, match="'label' is string.*'w' is missing"):
        GradientDescentRegression(weightCol="w").fit(df)


@pytest.mark.parametrize(
    "params",
    [
        {"stepSize": 0.0},
        {"stepSize": math.nan},
        {"maxIter": -1},
        {"numBatches": 0},
        {"momentum": 1.0},
        {"elasticNetParam": 1.5},
        {"optimizer": "newton"},
        {"batchBy": "modulo"},
        {"gapTol": 0.1},
        {"numBatches": 2, "optimizer": "spectral"},
        {"solver": "moments", "loss": "huber"},
    ],
    ids=str,
)
def test_error_message_names_invalid_parameter(spark, params):
    with pytest.raises(ValueError, match=next(iter(params))):
        GradientDescentRegression(**params).fit(
            make_labelled_df(spark, *make_noisy_matrix(5))
        )


def test_failed_fit_unpersists_internal_cache_and_keeps_input_cached(spark):
    df = make_labelled_df(spark, *make_noisy_matrix(20)).cache()
    df.count()
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    with pytest.raises(DivergenceError):
        GradientDescentRegression(solver="scan", stepSize=1e9).fit(df)
    assert set(get_persistent_rdds()) == rdd_ids_before and df.storageLevel.useMemory
    df.unpersist()
