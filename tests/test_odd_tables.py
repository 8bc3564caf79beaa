"""Every report with a DuckDB statement, over the small tables that hold nulls,
exact repeated rows and repeated keys."""

import pytest

from tests import test_other_reports, test_session_reports, test_tables_and_streams
from tests.oracle import assert_same, duck

CASES = {**test_session_reports.CASES, **test_other_reports.CASES,
         **test_tables_and_streams.CASES}


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_root, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_root), con, sql, name)
