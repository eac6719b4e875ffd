"""Test that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pyarrow as pa
import pytest

from playcast.cli import get_named_queries
from playcast.plans import sql
from tests.compare import assert_same_rows, run_named_statement

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if sql.has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_named_statement(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES_WITH_SQL[name](spark, odd_dir), expected)


@pytest.mark.parametrize(
    "other",
    [[[1.0], [2.001]], [[1.0], [None]], [[1.0], None], [[1.0], [2.0, 0.0]], [[1.0]]],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"values": [[1.0], [2.0]]}), pa.table({"values": other})
        )
