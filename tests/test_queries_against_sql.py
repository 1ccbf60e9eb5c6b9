"""Tests that queries match their reference SQL exactly and handle empty input tables."""

from pagepivot.catalog import discover_queries
from pagepivot.expected import load_expected_sql, has_expected_sql
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    only_on_dataset,
    run_sql,
)


@parametrize_queries(*filter(has_expected_sql, discover_queries()))
def test_query_matches_reference_sql(query, tables, result):
    expected = run_sql(tables, load_expected_sql(query))
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(*discover_queries())
@only_on_dataset("no_rows")
def test_empty_input_returns_empty_result(result):
    assert result == []
