"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order. Timestamps keep their time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (0,) if value is None else (1,) if value != value else (2, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Doubles are compared with a tolerance because summation order can vary; floats must match exactly.
    """
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    is_double = [pa.types.is_float64(field.type) for field in table.schema]
    actual_rows = collect_sorted_rows(table)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, is_double, strict=True)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of `sql` over the tables in `data_dir`."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert table.column_names == expected.column_names
    assert table.schema.types == expected.schema.types
    assert_rows_equal(table, collect_sorted_rows(expected))


def _values_match(actual, expected, is_double: bool) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) and math.isnan(expected):
            return True
        if is_double:
            return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
