"""Check that every job with a reference SQL statement matches that statement's result."""

import pytest

from slopefit.jobs import JOBS
from slopefit.statements import sql_statements
from tests.compare import assert_matches_statement


@pytest.mark.parametrize("name", sql_statements())
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_statement(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", ["gd_fit", "minibatch_gd_fit", "wide_gd_fit"])
def test_scan_solver_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_statement(
        JOBS[name](spark, awkward_dir, solver="scan"), name, awkward_dir
    )
