"""Cross-check every query expressible in SQL against its SQL equivalent, run in DuckDB."""

from kerbline.plans.sql import cross_check_sql
from tests.support.compare import assert_matches_sql
from tests.support.runs import query

STATEMENTS = cross_check_sql()


@query(*STATEMENTS)
def test_query_matches_reference_sql(run, name, data_dir):
    assert_matches_sql(run.result, STATEMENTS[name], data_dir)
