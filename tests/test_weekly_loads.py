"""Tests for incremental refits and prediction upserts with new, replayed and failed loads."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pytest import approx

from slopefit import plans
from slopefit.errors import LoadAlreadyClosedError
from slopefit.plans.incremental import IncrementalTrainer
from slopefit.plans.prediction_table import PredictionTable
from slopefit.sources.tables import read_table
from tests.brute_force import (
    COLUMNS,
    has_unique_fit,
    least_squares,
    matrix,
    week_start_of,
    filter_usable,
)
from tests.compare import assert_matches_statement, assert_same_rows
from tests.faults import SimulatedCrash, stopping_before_commit
from tests.tables import (
    at,
    make_noisy_matrix,
    make_observation,
    make_observations,
    read_rows,
)
from tests.traffic import measuring_traffic


def full_refits_by_week(rows: list[dict]) -> list[tuple]:
    """Fit a model from scratch for each week, using the latest row versions as of that week."""
    fits = []
    for week in sorted({week_start_of(row["received_at"]) for row in rows}):
        versions = defaultdict(lambda: defaultdict(dict))
        for row in rows:
            if week_start_of(row["received_at"]) <= week:
                versions[row["obs_id"]][row["received_at"]][
                    tuple(map(row.get, COLUMNS))
                ] = row
        latest_rows = (
            row
            for by_time in versions.values()
            for row in by_time[max(by_time)].values()
        )
        features, labels = matrix(filter_usable(latest_rows))
        terms = (
            least_squares(features, labels) if has_unique_fit(features) else [None] * 4
        )
        fits.append((week, len(labels), *terms))
    return fits


def test_incremental_refit_matches_full_refit(spark, data_dir):
    expected = full_refits_by_week(read_rows(data_dir, "observations"))
    assert_same_rows(plans.incremental_refit(spark, data_dir), expected)


def test_trainer_handles_separate_replayed_and_interrupted_loads(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "observations")
    state_dir = str(tmp_path)
    expected = full_refits_by_week(read_rows(awkward_dir, "observations"))
    for week in (0, 1, 1, 2):
        received_at = F.col("received_at")
        load_df = df.filter(
            (received_at >= at(weeks=week)) & (received_at < at(weeks=week + 1))
        )
        IncrementalTrainer(spark, state_dir).apply(
            load_df if week else df.filter(received_at < at(weeks=1))
        )
    n_committed = IncrementalTrainer(spark, state_dir).history().count()
    with pytest.raises(SimulatedCrash), stopping_before_commit(3):
        IncrementalTrainer(spark, state_dir).apply(df)
    assert_same_rows(
        IncrementalTrainer(spark, state_dir).history(), expected[: n_committed + 2]
    )

    assert_same_rows(plans.incremental_refit(spark, awkward_dir, state_dir), expected)
    for week, _, *terms in expected[-2:]:
        assert IncrementalTrainer(spark, state_dir).model_after(week).terms == approx(
            terms
        )


def test_rows_arriving_after_midweek_run_are_not_lost(spark, make_data, tmp_path):
    early_rows = make_observations(*make_noisy_matrix(20))
    early_rows += make_observations(
        *make_noisy_matrix(20, seed=1), first_id=15, received_at=at(days=8)
    )
    late_rows = make_observations(
        *make_noisy_matrix(20, seed=2), first_id=10, received_at=at(days=12)
    )
    late_rows += make_observations(
        *make_noisy_matrix(5, seed=3), first_id=28, received_at=at(days=15)
    )
    for load_rows in (early_rows, late_rows):
        data_dir = make_data(observations=load_rows)
        models_df = plans.incremental_refit(spark, data_dir, f"{tmp_path}/state")
        predictions_df = plans.upsert_predictions(spark, data_dir, f"{tmp_path}/table")
    assert_same_rows(models_df, full_refits_by_week(early_rows + late_rows))
    full_data_dir = make_data(observations=early_rows + late_rows)
    assert_matches_statement(predictions_df, "upsert_predictions", full_data_dir)


def test_corrections_can_remove_outlier_feature_variance_or_all_rows(spark, make_data):
    features, labels = make_noisy_matrix(12)
    rows = make_observations(features, labels)
    rows += [make_observation(99, (1e9, 0.0, 0.0), -1e9, received_at=at(weeks=1))]
    rows += [make_observation(99, (None, 0.0, 0.0), 0.0, received_at=at(weeks=2))]
    rows += make_observations(
        features * [1, 0, 1] + 0.1, labels, received_at=at(weeks=3)
    )
    rows += [
        make_observation(obs_id, (0.0,) * 3, None, received_at=at(weeks=5))
        for obs_id in range(12)
    ]
    rows += make_observations(features[:3], labels[:3], received_at=at(weeks=6))
    rows += make_observations(features, labels, received_at=at(weeks=7))
    actual_df = plans.incremental_refit(spark, make_data(observations=rows))
    assert [row.n for row in actual_df.orderBy("load_week").collect()] == [
        12,
        13,
        12,
        12,
        0,
        3,
        12,
    ]
    assert_same_rows(actual_df, full_refits_by_week(rows), 1e-6)


def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "observations")
    table = PredictionTable(spark, str(tmp_path))
    for bucket in (2, 0, 1):
        table.apply(df.filter(F.pmod(F.hash("*"), 3) == bucket))
    folders_before_replay = table.live_folders()
    table.apply(df.filter(F.pmod(F.hash("*"), 3) == 0).repartition(5))
    assert table.live_folders() == folders_before_replay
    assert_matches_statement(table.current(), "upsert_predictions", awkward_dir)


def test_interrupted_upsert_leaves_table_consistent_and_resumes(
    spark, make_data, tmp_path
):
    rows = [
        make_observation(
            obs_id, (float(week), 0.0, 0.0), None, received_at=at(weeks=week)
        )
        for week in range(3)
        for obs_id in (0, week + 1)
    ]
    data_dir = make_data(observations=rows)
    table_dir = f"{tmp_path}/table"
    with pytest.raises(SimulatedCrash), stopping_before_commit(3):
        plans.upsert_predictions(spark, data_dir, table_dir)
    committed_df = (
        PredictionTable(spark, table_dir).current().select("obs_id", "prediction")
    )
    assert_same_rows(committed_df, [(0, 3.5), (1, 2.0), (2, 3.5)])
    final_df = plans.upsert_predictions(spark, data_dir, table_dir)
    assert_matches_statement(final_df, "upsert_predictions", data_dir)


def test_interleaved_loads_preserve_all_predictions(
    spark, sample_dir, make_data, tmp_path
):
    rows = read_rows(sample_dir, "observations")
    for load_rows in (rows[0::2], rows[1::2]):
        actual_df = plans.upsert_predictions(
            spark, make_data(observations=load_rows), f"{tmp_path}/table"
        )
    assert_matches_statement(actual_df, "upsert_predictions", sample_dir)


def test_open_week_accepts_out_of_order_rows_and_closed_weeks_reject_new_rows(
    spark, sample_dir, make_data, tmp_path
):
    def refit(rows: list[dict]):
        return plans.incremental_refit(
            spark, make_data(observations=rows), f"{tmp_path}/state"
        )

    rows = sorted(
        read_rows(sample_dir, "observations"), key=lambda row: row["received_at"]
    )
    first_week_rows = [row for row in rows if row["received_at"] < at(weeks=1)][::-1]
    refit(first_week_rows[0::2])
    assert_same_rows(refit(first_week_rows[1::2]), full_refits_by_week(first_week_rows))
    assert_same_rows(refit(rows), full_refits_by_week(rows))
    assert_same_rows(refit(rows[::3]), full_refits_by_week(rows))
    for late_row in (
        make_observation(-1, (0.5,) * 3, 1.0),
        rows[0] | {"received_at": at(weeks=-9)},
    ):
        with pytest.raises(LoadAlreadyClosedError):
            refit([*rows, late_row])
    assert_same_rows(refit([]), full_refits_by_week(rows))


@pytest.mark.parametrize("state", [PredictionTable, IncrementalTrainer])
def test_small_load_does_not_rewrite_or_shuffle_history(
    spark, make_data, tmp_path, state
):
    history_dir = make_data(observations=make_observations(*make_noisy_matrix(20_000)))
    load_rows = make_observations(
        *make_noisy_matrix(20, seed=1), first_id=19_990, received_at=at(weeks=1)
    )
    state(spark, f"{tmp_path}/state").apply(
        read_table(spark, history_dir, "observations")
    )
    load_df = read_table(spark, make_data(observations=load_rows), "observations")
    with measuring_traffic(spark) as row_counts:
        state(spark, f"{tmp_path}/state").apply(load_df)
    assert 20 <= row_counts["written"] < 100 and row_counts["shuffled"] < 500
