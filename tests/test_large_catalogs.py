"""Test jobs on large model catalogs and hyperparameter tables."""

import numpy as np
import pytest
from pytest import approx

from slopefit import plans
from slopefit.operators.evaluation import evaluate_catalog
from slopefit.plans.inputs import make_fixed_step_estimator, usable_observations
from slopefit.plans.tuning import TRIAL_PARAMS
from slopefit.sources.tables import create_dataframe
from tests.brute_force import COLUMNS, rmse
from tests.compare import assert_matches_statement
from tests.tables import make_noisy_matrix, make_observations, make_saved_model
from tests.traffic import measuring_traffic


def test_ranks_thousand_models_in_single_pass(spark, make_data):
    terms = np.random.default_rng(0).standard_normal((900, 4)).tolist()
    models = [
        make_saved_model(i, terms[i % 900][:3], terms[i % 900][3], None)
        for i in range(1000)
    ]
    data_dir = make_data(
        observations=make_observations(*make_noisy_matrix(20_000)), saved_models=models
    )
    with measuring_traffic(spark) as row_counts:
        actual = plans.compare_saved_models(spark, data_dir)
        assert_matches_statement(actual, "compare_saved_models", data_dir)
    assert row_counts["read"] < 2 * 20_000


@pytest.mark.parametrize("page_bytes", [60, 1000])
def test_catalog_above_size_limit_is_evaluated_in_pages(spark, page_bytes):
    features, labels = make_noisy_matrix(50)
    df = create_dataframe(
        spark,
        np.column_stack([features, labels]),
        " double, ".join(COLUMNS) + " double",
    )
    models = np.random.default_rng(0).standard_normal((page_bytes // 25, 4)).tolist()
    catalog_df = create_dataframe(spark, zip(models), "terms array<double>")
    actual = evaluate_catalog(df, COLUMNS, catalog_df, page_bytes).collect()
    assert sorted(row.terms for row in actual) == sorted(models)
    assert [row.rmse for row in actual] == approx(
        [rmse(features, labels, r.terms) for r in actual]
    )


def test_five_thousand_trials_match_individual_estimator_fits(spark, make_data):
    trials = [
        {
            "trial_id": i,
            "step_size": 0.01 + i / 10_000,
            "max_iter": i % 40,
            "num_batches": 3 if i % 2 else 1 + i % 140,
            "fit_intercept": i % 3 > 0,
        }
        for i in range(5000)
    ]
    data_dir = make_data(
        observations=make_observations(*make_noisy_matrix(300)), param_maps=trials
    )
    actual = {
        row.trial_id: row for row in plans.fit_param_maps(spark, data_dir).collect()
    }
    assert len(actual) == 5000
    estimator = make_fixed_step_estimator(
        100, standardization=False, idCol="obs_id", batchBy="modulo"
    )
    for trial in trials[::997]:
        param_map = {
            estimator.getParam(name): trial[key] for key, name in TRIAL_PARAMS.items()
        }
        model = estimator.fit(usable_observations(spark, data_dir), param_map)
        assert actual[trial["trial_id"]][2:] == approx(
            (*model.terms, model.summary.loss)
        )
