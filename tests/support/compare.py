"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last, optionally selecting columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, with a tolerance for floats only."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"{actual_table.column_names}:\n{left} !=\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _column_types(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return (2, 0) if value is None else (0, value)

    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
