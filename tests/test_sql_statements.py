"""Test that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from delaycast.catalog import get_query_registry
from tests.support import assert_matches_sql, sql_path

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_query_registry().items()
    if sql_path(query).exists()
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir), QUERIES_WITH_SQL[name], data_dir
    )
