"""Compare each query that has a reference SQL statement with DuckDB's result for that statement."""

import inspect

import pytest

from pictopic.cli import QUERIES
from tests.helpers import assert_rows_equal, run_sql, collect_sorted_rows

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
STREAMING_QUERIES = [
    name
    for name in SQL_STATEMENTS
    if "min_batches" in inspect.signature(QUERIES[name]).parameters
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == expected.column_names
    assert expected.num_rows
    assert_rows_equal(result_df, collect_sorted_rows(expected))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql_across_restarts(spark, odd_dir, name):
    assert_rows_equal(
        QUERIES[name](spark, odd_dir, min_batches=3),
        collect_sorted_rows(run_sql(odd_dir, SQL_STATEMENTS[name])),
    )
