"""Tests that every job with a reference SQL statement returns exactly that statement's result."""

from fleetfeed.cli import JOBS
from fleetfeed.statements import statement_of
from tests.support.compare import assert_same_table, query
from tests.support.runs import parametrize_runs


@parametrize_runs(*filter(statement_of, JOBS))
def test_job_matches_reference_sql(run):
    assert_same_table(run.table, query(run.archive, statement_of(run.job)))
