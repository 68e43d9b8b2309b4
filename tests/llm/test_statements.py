"""Tests that corpus queries with a SQL equivalent match DuckDB's results."""

import pytest

from delaycast.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), query, sample)
