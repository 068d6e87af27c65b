"""Check that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from bootroom.catalog import discover_queries
from bootroom.crosscheck import has_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if has_sql(query)
}


@pytest.mark.parametrize("tables", ["sf0.001", "hostile"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, tables):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], tables)
