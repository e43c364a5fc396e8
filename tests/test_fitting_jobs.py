"""Test fitting and estimation jobs against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from slopefit import plans
from slopefit.errors import NoTrainingRowsError, NoUniqueSolutionError
from slopefit.functions.hashing import hash_bucket
from slopefit.plans.recovery import recover_model
from slopefit.session import configured
from slopefit.sources.tables import read_table, create_dataframe
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    all_finite,
    has_unique_fit,
    least_squares,
    matrix,
    residuals,
    rmse,
    usable_observations,
    wide_matrix,
    with_intercept_column,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.tables import make_noisy_matrix, make_observations, read_rows, wide_samples


def test_recovers_true_coefficients(spark, data_dir):
    columns = ("l_quantity", "l_discount", "l_tax")
    n = sum(
        all_finite(map(row.get, columns)) for row in read_rows(data_dir, "lineitem")
    )
    true_terms = {"x0": 1.5, "x1": 0.3, "x2": -0.7, "intercept": 0.0}
    actual = plans.recover_planted_model(spark, data_dir)
    expected = [(term, value, value, 0.0, n) for term, value in true_terms.items()]
    assert_same_rows(actual.drop("n_steps"), expected, 1e-5)
    assert 1 <= actual.first().n_steps <= 25


def test_recover_model_accepts_arbitrary_columns_and_weights(spark):
    values = [(i, i**2 % 7 / 100) for i in range(30)]
    df = create_dataframe(spark, values, "label int, features double")
    actual = recover_model(df, ["label", "features"], [-2.0, 40.0]).collect()
    assert [row.recovered for row in actual] == approx([-2.0, 40.0, 0.0], abs=1e-5)


def test_recovers_true_coefficients_of_wide_model(spark, data_dir):
    vectors = [row["embedding"] or [] for row in read_rows(data_dir, "embeddings")]
    n = sum(len(vector) == 64 and all_finite(vector) for vector in vectors)
    true_terms = {-1: 0.0} | {index: (1.5, 0.3, -0.7)[index % 3] for index in range(64)}
    expected = [(index, value, value, 0.0, n) for index, value in true_terms.items()]
    assert_same_rows(plans.recover_planted_wide_model(spark, data_dir), expected, 1e-6)


def test_each_id_maps_to_one_batch_and_batches_are_balanced(spark, data_dir):
    assignments = collect_tuples(plans.minibatch_assign(spark, data_dir))
    ids = Counter(row["obs_id"] for row in read_rows(data_dir, "observations"))
    assert Counter(obs_id for obs_id, _ in assignments) == ids and len(
        set(assignments)
    ) == len(ids)
    sizes = Counter(batch for _, batch in set(assignments))
    assert all(
        abs(sizes[batch] - len(ids) / 10) <= 2 * math.sqrt(len(ids))
        for batch in range(10)
    )


def test_step_size_limit(spark, data_dir):
    features, _, _ = wide_matrix(data_dir)
    scalings = {"raw": features, "standardized": brute_force.standardized(features)}
    expected = []
    for name, scaled in scalings.items():
        curvature = np.linalg.norm(with_intercept_column(scaled), 2) ** 2 / len(
            features
        )
        expected.append((name, curvature, 2 / curvature, len(features)))
    assert_same_rows(plans.step_size_limit(spark, data_dir), expected)


def assert_near_optimal_mse(actual, features, labels):
    assert actual.n == len(labels) and actual.n_steps >= 2
    assert actual.mse == approx(rmse(features, labels, actual[:4]) ** 2)
    assert (
        actual.mse
        <= 1.005 * rmse(features, labels, least_squares(features, labels)) ** 2 + 1e-15
    )


def test_sampled_gd_is_near_optimal_regardless_of_partitioning(
    spark, data_dir, make_data
):
    actual = plans.sampled_gd_fit(spark, data_dir).first()
    assert_near_optimal_mse(actual, *matrix(usable_observations(data_dir)))
    reordered_dir = make_data(observations=read_rows(data_dir, "observations")[::-1])
    assert_same_rows(plans.sampled_gd_fit(spark, reordered_dir), [actual])
    assert plans.sampled_gd_fit(spark, data_dir, seed=1).first().w0 != approx(actual.w0)


@pytest.mark.parametrize(
    ("rows", "noise"), [(1, 0.1), (12, 0.1), (40, 0.0), (400, 0.0)]
)
def test_sampled_gd_handles_small_collinear_and_noiseless_inputs(
    spark, make_data, rows, noise
):
    features, labels = make_noisy_matrix(rows, noise=noise)
    labels += 0.3 * (features[:, 0] - features[:, 1])
    features[:, 1] = features[:, 0]
    actual = plans.sampled_gd_fit(
        spark, make_data(observations=make_observations(features, labels))
    )
    assert_near_optimal_mse(actual.first(), features, labels)


def test_weighted_fit(spark, data_dir):
    rows = usable_observations(data_dir)
    weights = np.array(
        [1.0 if row["weight"] is None else row["weight"] for row in rows]
    )
    valid_mask = np.isfinite(weights) & (weights > 0)
    features, labels = (array[valid_mask] for array in matrix(rows))
    weights = weights[valid_mask]
    terms = np.linalg.lstsq(
        with_intercept_column(features) * weights[:, None] ** 0.5, labels * weights**0.5
    )[0]
    weighted_rmse = (
        np.average(residuals(features, labels, terms) ** 2, weights=weights) ** 0.5
    )
    expected = (*terms, valid_mask.sum(), weights.sum(), weighted_rmse)
    assert_same_rows(plans.weighted_fit(spark, data_dir), [expected])


@pytest.mark.parametrize(("offset", "weight"), [(1e6, 1e-15), (1e7, 1e-18)])
@pytest.mark.parametrize("order", [1, -1], ids=["first", "last"])
def test_weighted_fit_handles_low_weight_outliers_in_any_order(
    spark, make_data, offset, weight, order
):
    features, labels = make_noisy_matrix(1000)
    features[:60, 0] += offset
    sqrt_weights = np.sqrt(np.where(np.arange(1000) < 60, weight, 1.0))
    expected = np.linalg.lstsq(
        with_intercept_column(features) * sqrt_weights[:, None], labels * sqrt_weights
    )[0]
    rows = [
        row | {"weight": sqrt_w**2}
        for row, sqrt_w in zip(make_observations(features, labels), sqrt_weights)
    ]
    actual = plans.weighted_fit(spark, make_data(observations=rows[::order])).first()
    assert actual[:4] == approx(expected, abs=1e-8)


def test_huber_fit(spark, data_dir):
    features, labels = matrix(usable_observations(data_dir))
    terms = brute_force.huber(features, labels, 0.3)
    errors = np.abs(residuals(features, labels, terms))
    loss = np.where(errors <= 0.3, errors**2 / 2, 0.3 * (errors - 0.15)).mean()
    assert_same_rows(
        plans.huber_fit(spark, data_dir), [(*terms, loss, len(labels))], 1e-6
    )


def test_elastic_net_path(spark, data_dir):
    features, labels, _ = wide_matrix(data_dir)
    expected = []
    for kind, l1_ratio in {"ridge": 0.0, "elastic_net": 0.5, "lasso": 1.0}.items():
        for exponent in (-2, -1, 0):
            l1 = l1_ratio * 10.0**exponent
            l2 = (1 - l1_ratio) * 10.0**exponent
            terms = brute_force.elastic_net(features, labels, l1, l2)
            scaled = terms[:-1] * brute_force.sample_stddevs(features)
            penalty = l1 * np.abs(scaled).sum() + l2 * scaled @ scaled / 2
            objective = rmse(features, labels, terms) ** 2 / 2 + penalty
            expected += [
                (kind, exponent, index, terms[index], objective)
                for index in range(-1, 32)
            ]
    assert_same_rows(plans.elastic_net_path(spark, data_dir), expected, 1e-6)


def is_valid_sparse(vector: dict | None) -> bool:
    if (
        not vector
        or None in vector.values()
        or not all_finite([*vector["indices"], *vector["vals"]])
    ):
        return False
    indices = vector["indices"]
    indices_valid = indices == sorted(
        {index for index in indices if 0 <= index < 50_000}
    )
    return (
        vector["width"] == 50_000
        and indices_valid
        and len(indices) == len(vector["vals"])
    )


def test_sparse_ridge_fit_is_near_optimal(spark, data_dir):
    rows = read_rows(data_dir, "sparse_samples")
    rows = [
        row
        for row in rows
        if is_valid_sparse(row["features"]) and all_finite([row["label"]])
    ]
    active_indices = sorted(
        {index for row in rows for index in row["features"]["indices"]}
    )
    features = np.zeros((len(rows), len(active_indices)))
    labels = np.array([row["label"] for row in rows])
    for dense, row in zip(features, rows):
        dense[np.searchsorted(active_indices, row["features"]["indices"])] = row[
            "features"
        ]["vals"]

    def objective(terms: np.ndarray) -> float:
        return (
            rmse(features, labels, terms) ** 2 / 2 + 0.001 * terms[:-1] @ terms[:-1] / 2
        )

    centred = features - features.mean(axis=0)
    kernel = centred @ centred.T + 0.001 * len(rows) * np.eye(len(rows))
    weights = centred.T @ np.linalg.solve(kernel, labels - labels.mean())
    min_objective = objective(
        np.append(weights, labels.mean() - features.mean(axis=0) @ weights)
    )

    indices, coefficients, objectives = zip(
        *sorted(collect_tuples(plans.sparse_ridge_fit(spark, data_dir)))
    )
    assert list(indices) == [-1, *active_indices]
    assert objectives[0] == approx(objective(np.roll(coefficients, -1)), rel=1e-9)
    assert min_objective <= objectives[0] <= min_objective * 1.0005


def test_fit_with_source_kind(spark, data_dir):
    rows = usable_observations(data_dir)
    kind_by_source = {
        source["source_id"]: source["kind"] for source in read_rows(data_dir, "sources")
    }
    kinds = [
        (kind_by_source.get(row["source_id"]) or "").strip(" ").lower() or "unknown"
        for row in rows
    ]
    counts = Counter(kinds)
    features, labels = matrix(rows)
    indicators = [[kind == name for name in counts] for kind in kinds]
    terms = np.linalg.lstsq(np.column_stack([features, indicators]), labels)[0]
    names = [*FEATURES, *(f"kind={name}" for name in counts)]
    expected = zip(names, terms, [len(rows)] * 3 + list(counts.values()))
    assert_same_rows(plans.fit_with_source_kind(spark, data_dir), expected)


def test_least_squares_summary(spark, data_dir):
    features, labels, _ = wide_matrix(data_dir)
    nonconstant_indices = np.flatnonzero(brute_force.sample_stddevs(features))
    design = with_intercept_column(features[:, nonconstant_indices])
    pseudoinverse = np.linalg.pinv(design)
    dof = len(labels) - len(nonconstant_indices) - 1
    terms = pseudoinverse @ labels
    rss = np.sum((design @ terms - labels) ** 2)
    std_errors = np.sqrt(rss / dof * np.sum(pseudoinverse**2, axis=1))
    r2 = 1 - rss / labels.var() / len(labels)
    expected = [
        (
            index,
            term,
            std_error,
            term / std_error,
            dof,
            r2,
            1 - (1 - r2) * (len(labels) - 1) / dof,
        )
        for index, term, std_error in zip([*nonconstant_indices, -1], terms, std_errors)
    ]
    assert_same_rows(plans.least_squares_summary(spark, data_dir), expected)


def test_least_squares_summary_on_degenerate_tables(spark, make_data):
    features = np.random.default_rng(0).random((40, 32))
    constant_label_dir = make_data(
        wide_samples=wide_samples(features, np.full(40, 0.1))
    )
    for row in plans.least_squares_summary(spark, constant_label_dir).collect():
        assert (row.std_error, row.t_value, row.r2, row.adjusted_r2) == (
            0.0,
            None,
            None,
            None,
        )
    for degenerate in (features[:33], features[:, [*range(31), 0]]):
        data_dir = make_data(wide_samples=wide_samples(degenerate, degenerate[:, 5]))
        with pytest.raises(NoUniqueSolutionError):
            plans.least_squares_summary(spark, data_dir)


def test_cross_validate(spark, data_dir):
    features, labels, ids = wide_matrix(data_dir)
    scores = defaultdict(list)
    for exponent in (-2, -1, 0):
        for holdout in (ids % 5 == fold for fold in range(5)):
            terms = brute_force.ridge(
                features[~holdout], labels[~holdout], 10.0**exponent
            )
            scores[exponent].append(rmse(features[holdout], labels[holdout], terms))
    best = min(scores, key=lambda exponent: np.mean(scores[exponent]))
    expected = [
        (key, np.mean(rmses), max(rmses), key == best) for key, rmses in scores.items()
    ]
    assert_same_rows(plans.cross_validate(spark, data_dir), expected)


def test_cross_validate_breaks_ties_by_larger_penalty_and_rejects_empty_folds(
    spark, make_data
):
    rows = wide_samples(np.ones((10, 32)), np.arange(10.0))
    tied_df = plans.cross_validate(spark, make_data(wide_samples=rows))
    assert [row.log_penalty for row in tied_df.filter("is_best").collect()] == [0]
    with pytest.raises(NoTrainingRowsError, match="folds"):
        plans.cross_validate(spark, make_data(wide_samples=rows[:4]))


def test_bootstrap_errors_match_sandwich_estimator_and_are_deterministic(
    spark, data_dir
):
    features, labels = matrix(usable_observations(data_dir))
    terms = least_squares(features, labels)
    influence = np.linalg.pinv(with_intercept_column(features)) * residuals(
        features, labels, terms
    )
    actual = plans.bootstrap_intervals(spark, data_dir).collect()
    assert [row.term for row in actual] == [*FEATURES, "intercept"]
    assert [row.estimate for row in actual] == approx(terms)
    assert [row.std_error for row in actual] == approx(
        np.linalg.norm(influence, axis=1), rel=0.2
    )
    for row in actual:
        assert row.n == len(labels)
        assert row.lower_bound == approx(row.estimate - 1.96 * row.std_error)
        assert row.upper_bound == approx(row.estimate + 1.96 * row.std_error)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_same_rows(plans.bootstrap_intervals(spark, data_dir), actual)


def test_bootstrap_resamples_duplicate_rows_independently(spark, make_data):
    features, labels = (
        np.repeat(array, 16, axis=0) for array in make_noisy_matrix(100)
    )
    errors = residuals(features, labels, least_squares(features, labels))
    expected = np.linalg.norm(
        np.linalg.pinv(with_intercept_column(features)) * errors, axis=1
    )
    actual = plans.bootstrap_intervals(
        spark, make_data(observations=make_observations(features, labels))
    )
    assert [row.std_error for row in actual.collect()] == approx(expected, rel=0.2)


@pytest.mark.parametrize("job", [plans.bootstrap_intervals, plans.per_source_scoring])
def test_jobs_requiring_unique_solution_reject_collinear_features(
    spark, make_data, job
):
    features, labels = make_noisy_matrix(50)
    features[:, 2] = features[:, 0] + features[:, 1]
    with pytest.raises(NoUniqueSolutionError):
        job(
            spark,
            make_data(
                observations=make_observations(features, labels), score_requests=[]
            ),
        )


def test_per_source_scoring(spark, data_dir):
    rows = usable_observations(data_dir)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source_id"]].append(row)
    models = {
        source: ("source", len(source_rows), least_squares(*matrix(source_rows)))
        for source, source_rows in by_source.items()
        if source is not None
        and len(source_rows) >= 30
        and has_unique_fit(matrix(source_rows)[0])
    }
    fallback_model = ("overall", len(rows), least_squares(*matrix(rows)))
    expected = {}
    for request in read_rows(data_dir, "score_requests"):
        scope, n, terms = models.get(request["source_id"], fallback_model)
        values = [*map(request.get, FEATURES), 1.0]
        key = request["request_id"]
        expected[key] = key, scope, n, terms @ values if all_finite(values) else None
    assert_same_rows(plans.per_source_scoring(spark, data_dir), expected.values())


def test_walk_forward_backtest(spark, data_dir):
    by_day = defaultdict(list)
    expected = []
    for row in usable_observations(data_dir):
        if row["observed_at"]:
            by_day[row["observed_at"].date()].append(row)
    for day, test_rows in by_day.items():
        window = (
            row for lag in range(1, 15) for row in by_day.get(day - timedelta(lag), [])
        )
        features, labels = matrix(
            [row for row in window if row["received_at"].date() < day]
        )
        if len(labels) >= 30 and has_unique_fit(features):
            errors = residuals(*matrix(test_rows), least_squares(features, labels))
            metrics = np.mean(errors**2) ** 0.5, np.abs(errors).mean()
            expected.append((day, len(labels), len(test_rows), *metrics))
    assert_same_rows(plans.walk_forward_backtest(spark, data_dir), expected)


def test_residual_quantiles_are_within_rank_error_bound(spark, data_dir):
    by_week = defaultdict(list)
    for row in usable_observations(data_dir):
        if row["observed_at"]:
            predicted = 1.5 * row["x0"] + 0.3 * row["x1"] - 0.7 * row["x2"] + 2
            by_week[brute_force.week_start_of(row["observed_at"])].append(
                abs(row["label"] - predicted)
            )
    actual = collect_tuples(plans.residual_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (week, p) for week in by_week for p in (50, 90, 95, 99)
    }
    for week, percentile, n, value in actual:
        ranks = 1 + np.flatnonzero(np.sort(by_week[week]) == value)
        assert n == len(by_week[week])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_variance_inflation_matches_auxiliary_regressions(spark, data_dir):
    scaled = brute_force.standardized(wide_matrix(data_dir)[0])
    expected = []
    for index in np.flatnonzero(scaled.any(axis=0)):
        target = scaled[:, index]
        predictors = scaled * (np.arange(32) != index)
        unexplained_ratio = (
            rmse(predictors, target, least_squares(predictors, target)) ** 2
            / target.var()
        )
        correlations = target @ predictors / (len(target) - 1)
        most_correlated = np.abs(correlations).argmax()
        expected.append(
            (
                index,
                1 / unexplained_ratio,
                most_correlated,
                correlations[most_correlated],
            )
        )
    assert_same_rows(plans.feature_collinearity(spark, data_dir), expected)


def test_only_duplicate_features_have_infinite_variance_inflation(spark, make_data):
    features = np.random.default_rng(0).random((60, 31))[:, [*range(31), 4]]
    data_dir = make_data(wide_samples=wide_samples(features, features[:, 0]))
    actual = plans.feature_collinearity(spark, data_dir).filter(
        "variance_inflation > 1000"
    )
    assert_same_rows(actual, [(4, math.inf, 31, 1.0), (31, math.inf, 4, 1.0)])


def test_influential_rows_have_largest_cooks_distance(spark, make_data):
    features, labels = make_noisy_matrix(60)
    features[3, 0] = 4.0
    labels[8] = 9.0
    terms = least_squares(features, labels)
    expected = []
    errors = residuals(features, labels, terms)
    pseudoinverse = np.linalg.pinv(with_intercept_column(features))
    for row, leverage in enumerate(
        np.diag(with_intercept_column(features) @ pseudoinverse)
    ):
        leave_one_out_terms = least_squares(
            np.delete(features, row, axis=0), np.delete(labels, row)
        )
        squared_shift = np.sum(
            (with_intercept_column(features) @ (terms - leave_one_out_terms)) ** 2
        )
        expected.append(
            (row, 1, leverage, -errors[row], squared_shift / (4 * errors @ errors / 56))
        )
    rows = make_observations(features, labels) + make_observations(
        features[:1] * np.nan, labels[:1]
    )
    actual = plans.influential_rows(spark, make_data(observations=rows))
    assert_same_rows(actual, sorted(expected, key=lambda row: -row[-1])[:20])


def test_learning_curve(spark, data_dir):
    features, labels, ids = wide_matrix(data_dir)
    samples_df = read_table(spark, data_dir, "wide_samples")
    bucket_by_id = dict(
        collect_tuples(samples_df.select("sample_id", hash_bucket("sample_id", 40)))
    )
    buckets = np.array([bucket_by_id[key] for key in ids])
    expected = []
    test = features[buckets >= 32], labels[buckets >= 32]
    for size in (1, 2, 4, 8, 16, 32):
        training = features[buckets < size], labels[buckets < size]
        terms = brute_force.ridge(*training, 0.01)
        errors = rmse(*training, terms), rmse(*test, terms)
        expected.append((size / 32, len(training[1]), len(test[1]), *errors))
    assert_same_rows(plans.learning_curve(spark, data_dir), expected)
