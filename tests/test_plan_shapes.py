"""Test physical plan properties that determine whether a job scales."""

import re

import pytest

from slopefit import GradientDescentRegression, plans
from slopefit.jobs import JOBS
from tests.compare import get_physical_plan
from tests.tables import make_labelled_df, make_noisy_matrix, make_observations
from tests.traffic import measuring_traffic


@pytest.mark.parametrize(
    "name",
    [
        "assemble_features",
        "explain_predictions",
        "hidden_model_labels",
        "minibatch_assign",
        "predict_dense",
        "predict_sparse",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "error_by_segment",
        "evaluate_late_labels",
        "per_source_scoring",
        "score_with_model_in_force",
        "walk_forward_backtest",
    ],
)
def test_join_jobs_avoid_cross_joins_and_single_partition(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_loss_gradient_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(plans.loss_gradient(spark, sample_dir))
    assert "ReadSchema: struct<x0:double,x1:double,x2:double,label:double>" in plan
    assert "PushedFilters: [IsNotNull(x0)" in plan


def test_worst_residuals_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(plans.worst_residuals(spark, sample_dir)),
    )


def test_late_labels_join_avoids_extra_shuffle(spark, sample_dir, no_automatic_joins):
    plan = get_physical_plan(plans.evaluate_late_labels(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning(request_id") == 2


@pytest.mark.parametrize("solver", ["auto", "scan"])
def test_fit_reads_input_once_regardless_of_iteration_count(spark, solver):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_labelled_df(spark, *make_noisy_matrix(50))
    df = df.mapInArrow(count_rows, df.schema)
    df = df.withMetadata("features", {"ml_attr": {"num_attrs": 3}})
    estimator = GradientDescentRegression(solver=solver, maxIter=4)
    batch_counts = [2] if solver == "scan" else [1, 2, 3]
    estimator.fit(df, [{estimator.numBatches: count} for count in batch_counts])
    assert rows_read.value == 50


@pytest.mark.parametrize(
    "name", ["bootstrap_intervals", "per_source_scoring", "sampled_gd_fit"]
)
def test_observations_are_read_once_and_never_shuffled(spark, make_data, name):
    data_dir = make_data(
        observations=make_observations(*make_noisy_matrix(10_000)), score_requests=[]
    )
    with measuring_traffic(spark) as row_counts:
        JOBS[name](spark, data_dir).collect()
    assert 10_000 <= row_counts["read"] < 10_100 and row_counts["shuffled"] < 100
