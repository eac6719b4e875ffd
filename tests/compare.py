"""Helpers for comparing tables, ignoring row order and floating-point rounding errors."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playcast.plans import sql

TABLES = (
    "tracking",
    "tracking_feed",
    "tracking_csv",
    "play_results",
    "model_forecasts",
    "team_aliases",
    "turf_types",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_named_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement against the tables in ``data_dir``."""
    return run_sql(sql.build_statement(name), data_dir)


def _sort_key(value):
    if isinstance(value, dict):
        return 1, [_sort_key(item) for item in value.values()]
    if isinstance(value, list):
        return 1, len(value)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def is_close(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            map(is_close, actual.values(), expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return False


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    for row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in tables)
    ):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not is_close(row[name], expected_row[name])
        }
        assert not differences, f"in the row that starts {list(row.values())[:3]}"
