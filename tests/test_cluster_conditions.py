"""Tests under cluster conditions: separate processes, task retries and cache eviction."""

import json
import subprocess
import sys
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

import slopefit
from slopefit import GradientDescentRegression, GradientDescentRegressionModel
from tests.tables import make_labelled_df

# The script runs in a temporary directory, so its workers can't import the package. Each task
# that reads the input yields all of its rows and then fails on its first attempt, forcing a retry.
FAILING_TASKS_SCRIPT = """
import json, sys
sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext
from slopefit import GradientDescentRegression, GradientDescentRegressionModel, random_matrix
from slopefit.functions.vectors import feature_array
from slopefit.session import build_session

def failing_once(batches):
    yield from batches
    assert TaskContext.get().attemptNumber() > 0

matrix = random_matrix(build_session("local[2,2]"), 40, width=5, partitions=2)
rows = matrix.mapInArrow(failing_once, matrix.schema)
rows = rows.select("id", feature_array(matrix.drop("id").columns))
model = GradientDescentRegressionModel.load("model")
estimator = GradientDescentRegression.converging(labelCol="prediction", weightCol="id")
print(json.dumps([model.terms, estimator.fit(model.transform(rows)).terms]))
"""


def test_subprocess_loads_and_refits_model_despite_task_failures(spark, tmp_path):
    model = GradientDescentRegressionModel.of([0.1, 1 / 3, -2e-300, 4.0, -5.0], np.pi)
    model.save(f"{tmp_path}/model")
    command = [
        sys.executable,
        "-c",
        FAILING_TASKS_SCRIPT,
        Path(slopefit.__file__).parents[1],
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=240
    )
    assert result.returncode == 0 and "AssertionError" in result.stderr, result.stderr
    loaded_terms, refitted_terms = json.loads(result.stdout)
    assert loaded_terms == model.terms and refitted_terms == approx(
        model.terms, abs=1e-8
    )


@pytest.mark.parametrize("width", [3, 6])
def test_cache_eviction_during_training_does_not_change_model(spark, width):
    features = np.random.default_rng(0).random((60, width))
    df = make_labelled_df(spark, features, features.sum(axis=1))
    estimator = GradientDescentRegression(
        solver="scan", numBatches=3, maxIter=4, stepSize=0.2
    )
    with estimator.start(df) as run:
        list(islice(run, 2))
        spark.catalog.clearCache()
        model = estimator.modelOf(run)
    assert model.terms == approx(estimator.fit(df, {estimator.solver: "moments"}).terms)
