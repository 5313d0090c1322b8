"""Tests that every job with an equivalent SQL statement returns the same rows and column types as DuckDB."""

import pytest

from reshelve.cli import JOBS
from reshelve.statements import build_statement, list_statement_names
from tests.support import assert_same_rows, assert_scalable, run_sql

pytestmark = pytest.mark.usefixtures("checked_writes")


@pytest.mark.parametrize("name", sorted(JOBS.keys() & list_statement_names()))
def test_job_matches_reference_sql(spark, delivery, name):
    result_df = JOBS[name](spark, delivery)
    assert_scalable(result_df)
    actual = result_df.toArrow()
    expected = run_sql(delivery, build_statement(name))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
