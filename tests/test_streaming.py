"""Tests for streaming jobs with out-of-order data, restarts and crashes around commits."""

import random
from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from slopefit import GradientDescentRegressionModel, ModelRegistry, streaming
from slopefit.session import configured
from slopefit.sources import stored_table
from slopefit.sources.tables import read_table
from slopefit.streaming import label_join, learning, model_swap, scoring, window_error
from slopefit.streaming.runtime import await_available_input, start, stream_table
from tests.brute_force import (
    FEATURES,
    all_finite,
    least_squares,
    matrix,
    week_start_of,
    usable_observations,
)
from tests.compare import assert_matches_statement, assert_same_rows
from tests.faults import stopping_after_commit, stopping_before_commit
from tests.tables import (
    add_file,
    at,
    make_noisy_matrix,
    make_observations,
    make_outcome,
    read_rows,
    make_request,
)


@pytest.fixture
def rough_ride(spark, awkward_dir, tmp_path) -> Callable[..., str]:
    """Return a runner that feeds a job randomly ordered rows in four loads, restarting for each.

    The job crashes before its first commit of the second load and after its first commit of the
    third. The last micro-batch is then replayed as if Spark had not committed it to the
    checkpoint. The runner returns the job directory.
    """

    def run_with_faults(
        start_job: Callable[..., StreamingQuery], *table_names: str
    ) -> str:
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        rows_by_table = {name: read_rows(awkward_dir, name) for name in table_names}
        for rows in rows_by_table.values():
            random.Random(0).shuffle(rows)

        def run_once() -> None:
            streams = (
                stream_table(spark, str(input_dir), name) for name in table_names
            )
            start_job(*streams, str(job_dir)).awaitTermination()

        faults = [None, stopping_before_commit, stopping_after_commit, None]
        for load_index, fault in enumerate(faults):
            for name in table_names:
                add_file(input_dir, name, rows_by_table[name][load_index::4])
            if fault:
                with fault(), suppress(StreamingQueryException):
                    run_once()
            run_once()
        delete_last_batch_commit(job_dir)
        run_once()
        return str(job_dir)

    return run_with_faults


def delete_last_batch_commit(job_dir: Path) -> None:
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def ridge_fits(data_dir: str) -> list[tuple]:
    rows_by_source = defaultdict(list)
    fits = []
    for row in usable_observations(data_dir):
        rows_by_source[row["source_id"]].append(row)
    for source_id, rows in rows_by_source.items():
        if source_id is not None and len(rows) >= 10:
            features, labels = matrix(rows)
            design = np.column_stack([features, np.ones(len(rows))])
            regularized_gram = design.T @ design + np.diag([0.1, 0.1, 0.1, 0.0])
            terms = np.linalg.solve(regularized_gram, labels @ design)
            fits.append((source_id, len(rows), *terms))
    return fits


def test_duplicate_requests_are_dropped_before_state_store(spark, tmp_path):
    GradientDescentRegressionModel.of([1.0] * 3).save(f"{tmp_path}/model")
    add_file(tmp_path, "score_requests", [make_request(1)] * 30_000 + [make_request(2)])
    request_stream = stream_table(spark, str(tmp_path), "score_requests")
    query = scoring.start_scoring(
        request_stream, f"{tmp_path}/model", f"{tmp_path}/job"
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
    assert scoring.read_predictions(spark, f"{tmp_path}/job").count() == 2


def test_online_descent_produces_one_update_per_day(spark, rough_ride, awkward_dir):
    job_dir = rough_ride(learning.start_online_descent, "observations")
    updates_df = learning.daily_updates(spark, job_dir).read()
    assert_matches_statement(updates_df, "stream_online_descent", awkward_dir)
    published_model = ModelRegistry(spark, f"{job_dir}/registry").load()
    assert published_model.terms == list(max(updates_df.collect())[3:])
    for update in updates_df.collect():
        assert learning.model_after(spark, job_dir, update.received_day).terms == list(
            update[3:]
        )


def test_models_are_resaved_only_from_earliest_changed_day(spark, tmp_path):
    for days in ([0, 2, 3], [4], [1]):
        rows = [
            row
            for day in days
            for row in make_observations(
                *make_noisy_matrix(5), received_at=at(days=day)
            )
        ]
        add_file(tmp_path, "observations", rows)
        actual_df = streaming.stream_online_descent(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    versions = learning.daily_updates(spark, f"{tmp_path}/job").note["versions"]
    assert [versions[day] for day in sorted(versions)] == [1, 5, 6, 7, 8]
    assert_matches_statement(actual_df, "stream_online_descent", tmp_path)


def test_starting_stream_does_not_modify_session_conf(spark, tmp_path, monkeypatch):
    recorded_conf = []
    key = "spark.sql.shuffle.partitions"

    def record_conf(batch_df, batch_id: int) -> None:
        recorded_conf.extend(
            map(batch_df.sparkSession.conf.get, [key, "spark.sql.session.timeZone"])
        )

    add_file(tmp_path, "score_requests", [make_request(1)])
    request_stream = stream_table(spark, str(tmp_path), "score_requests")
    timezone_conf = {"spark.sql.session.timeZone": "Asia/Tokyo"}
    with configured(spark, timezone_conf), monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *_: pytest.fail("the session was changed")
        )
        start(
            request_stream, record_conf, f"{tmp_path}/job", None, small_state=True
        ).awaitTermination()
    assert recorded_conf == ["4", "Asia/Tokyo"] and spark.conf.get(key) == "8"


def test_streaming_source_fits_match_batch_fits(spark, data_dir):
    assert_same_rows(
        streaming.stream_source_fits(spark, data_dir), ridge_fits(data_dir)
    )


def test_source_fits_count_each_row_exactly_once(spark, rough_ride, awkward_dir):
    job_dir = rough_ride(learning.start_source_fits, "observations")
    assert_same_rows(
        learning.source_models(spark, job_dir).rows(), ridge_fits(awkward_dir)
    )


def test_window_metrics_do_not_double_count_rows(spark, rough_ride, awkward_dir):
    job_dir = rough_ride(window_error.start_window_error, "observations")
    actual_df = window_error.window_metrics(spark, job_dir).rows()
    assert_matches_statement(actual_df, "stream_window_error", awkward_dir)


def test_label_join_emits_each_match_exactly_once(
    spark, rough_ride, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored_table, "_MERGED_AT_ONCE", 2)
    job_dir = rough_ride(label_join.start_label_join, "score_requests", "outcomes")
    actual_df = label_join.label_matches(spark, job_dir).read()
    assert_matches_statement(actual_df, "stream_label_join", awkward_dir)


def test_label_join_matches_at_scan_range_boundaries(spark, tmp_path):
    loads = [
        ([make_request(1)], []),
        ([], [make_outcome(20, 2, at(days=103), 1.0)]),
        ([], [make_outcome(10, 1, at(days=3), 1.0)]),
        ([make_request(3, (None, 0.0, 0.0))], []),
        ([make_request(2, requested_at=at(days=100))], []),
    ]
    for requests, outcomes in loads:
        add_file(tmp_path, "score_requests", requests)
        add_file(tmp_path, "outcomes", outcomes)
        request_stream = stream_table(spark, str(tmp_path), "score_requests")
        outcome_stream = stream_table(spark, str(tmp_path), "outcomes")
        label_join.start_label_join(
            request_stream, outcome_stream, f"{tmp_path}/job"
        ).awaitTermination()
    actual_df = label_join.label_matches(spark, f"{tmp_path}/job").read()
    assert_same_rows(actual_df.select("outcome_id", "request_id"), [(10, 1), (20, 2)])


def test_label_join_prunes_day_partitions_for_late_rows(spark, tmp_path):
    add_file(
        tmp_path,
        "score_requests",
        [make_request(day, requested_at=at(days=day)) for day in range(40)],
    )
    add_file(tmp_path, "outcomes", [])
    streaming.stream_label_join(spark, str(tmp_path), f"{tmp_path}/job")
    partitions = sorted((tmp_path / "job" / "events").rglob("day=*"))
    assert len(partitions) == 40
    for file in (
        file for partition in partitions[5:35] for file in partition.glob("*.parquet")
    ):
        file.write_text("Deliberately corrupted, so that opening it fails the job.")
    add_file(
        tmp_path,
        "outcomes",
        [make_outcome(day, day, at(days=day, hours=1), 1.0) for day in (0, 39)],
    )
    actual_df = streaming.stream_label_join(spark, str(tmp_path), f"{tmp_path}/job")
    assert_same_rows(actual_df.select("outcome_id"), [(0,), (39,)])


def test_requests_are_scored_by_model_trained_on_prior_weeks(spark, data_dir):
    history = sorted(usable_observations(data_dir), key=lambda row: row["received_at"])
    n_train_by_week = {
        week_start_of(row["received_at"]): n for n, row in enumerate(history, start=1)
    }
    models = {n: least_squares(*matrix(history[:n])) for n in n_train_by_week.values()}
    expected = {}
    for request in read_rows(data_dir, "score_requests"):
        eligible_sizes = (
            n for n in models if history[n - 1]["received_at"] < request["requested_at"]
        )
        n, values = max(eligible_sizes, default=None), [
            *map(request.get, FEATURES),
            1.0,
        ]
        status = "no_model" if not n else "ok" if all_finite(values) else "bad_feature"
        request_id = request["request_id"]
        expected[request_id] = (
            request_id,
            status,
            n,
            models[n] @ values if status == "ok" else None,
        )
    actual_df = streaming.stream_model_swap(spark, data_dir)
    assert_same_rows(
        actual_df.select("request_id", "status", "n_train", "prediction"),
        expected.values(),
    )


def test_trainer_and_scorer_resume_after_crash(spark, tmp_path):
    def run():
        return streaming.stream_model_swap(spark, str(tmp_path), f"{tmp_path}/job")

    for day, failing_commit in enumerate([1, 3]):
        add_file(
            tmp_path,
            "observations",
            make_observations(*make_noisy_matrix(20, day), received_at=at(days=day)),
        )
        request = make_request(day, requested_at=at(days=day, hours=1))
        add_file(
            tmp_path,
            "score_requests",
            [request, make_request(-1, requested_at=at(days=-1))],
        )
        with stopping_before_commit(failing_commit), pytest.raises(
            StreamingQueryException
        ):
            run()
        actual_df = run().select("request_id", "status", "n_train")
    assert_same_rows(actual_df, [(-1, "no_model", None), (0, "ok", 20), (1, "ok", 40)])


def test_running_scorer_reloads_model_on_publish_and_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    for intercept in (10.0, 20.0):
        registry.register(GradientDescentRegressionModel.of([0.0] * 3, intercept))
    registry.publish(1)
    add_file(tmp_path, "score_requests", [])
    request_stream = stream_table(spark, str(tmp_path), "score_requests")
    scorer = model_swap.start_scorer(
        request_stream, f"{tmp_path}/registry", f"{tmp_path}/job", interval="0 seconds"
    )
    try:
        for request_id, version in enumerate([1, 2, 1]):
            registry.publish(version)
            add_file(
                tmp_path, "score_requests", [make_request(0), make_request(request_id)]
            )
            await_available_input(scorer)
    finally:
        scorer.stop()
    actual_df = model_swap.versioned_predictions(spark, f"{tmp_path}/job").read()
    expected = [(0, 1, 10.0), (1, 2, 20.0), (2, 1, 10.0)]
    assert_same_rows(
        actual_df.select("request_id", "model_version", "prediction"), expected
    )


def test_replayed_micro_batch_does_not_publish_new_version(spark, tmp_path):
    def run_once() -> int:
        stream = stream_table(spark, str(tmp_path), "observations")
        trainer = model_swap.start_trainer(
            stream, f"{tmp_path}/registry", f"{tmp_path}/job"
        )
        trainer.awaitTermination()
        return ModelRegistry(spark, f"{tmp_path}/registry").published_version()

    add_file(tmp_path, "observations", make_observations(*make_noisy_matrix(20)))
    assert run_once() == 1
    delete_last_batch_commit(tmp_path / "job")
    assert run_once() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
