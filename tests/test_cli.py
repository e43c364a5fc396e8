"""Tests for the command-line interface."""

import pytest

from slopefit import GradientDescentRegressionModel, StoredTable
from slopefit.cli import main
from slopefit.jobs import JOBS
from tests.tables import read_rows


def test_jobs_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_demo_recovers_the_given_weights(spark, capsys):
    main(["demo", "--rows", "500", "--weights", "2", "-3"])
    cells = next(
        line for line in capsys.readouterr().out.splitlines() if "x1" in line
    ).split("|")
    assert float(cells[3]) == pytest.approx(-3.0, abs=1e-5)


def test_train_then_score(spark, sample_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    output_path = f"{tmp_path}/predictions"
    param_args = [
        "--set",
        "optimizer=constant",
        "numBatches=4",
        "fitIntercept=false",
        "stepSize=0.1",
    ]
    main(
        [
            "train",
            f"{sample_dir}/observations.parquet",
            model_path,
            f"{tmp_path}/bad",
            *param_args,
        ]
    )
    main(["score", model_path, f"{sample_dir}/score_requests.parquet", output_path])
    model = GradientDescentRegressionModel.load(model_path)
    assert (model.getNumBatches(), model.intercept) == (4, 0.0)
    assert StoredTable(spark, output_path).read().count() == len(
        read_rows(sample_dir, "score_requests")
    )


def test_run_writes_all_result_rows(spark, sample_dir, tmp_path):
    main(["run", "moment_matrix", sample_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 561


def test_invalid_input_exits_with_one_line_error(spark, sample_dir):
    with pytest.raises(SystemExit, match="slopefit: column 'x0' is missing"):
        main(["recover", f"{sample_dir}/sources.parquet"])
