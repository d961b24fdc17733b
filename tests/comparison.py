"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "zone_trips",
    "late_zone_trips",
    "gps_trips",
    "trip_files",
    "trip_file_lines",
    "zone_lookup",
    "zone_lookup_editions",
    "zone_outlines",
)
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(dataset_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive timestamps independent of the system time zone."""
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column
        ]
        for column in map(lambda column: column.to_pylist(), df.toArrow().columns)
    ]
    return list(zip(*columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert rows are equal, ignoring order and comparing floats to ten significant digits."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert the DataFrame has the same column names, types and rows as the SQL query result."""
    expected = connection.sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    schema = list(
        zip(expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
    )
    assert df.dtypes == schema, f"{df.dtypes} != {schema}"
    assert_rows_equal(collect_rows(df), expected.fetchall())
