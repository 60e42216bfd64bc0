"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from pathlib import Path

import duckdb

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "STRUCT(line_id BIGINT, freq BIGINT, tf DOUBLE)[]": (
        "array<struct<line_id:bigint,freq:bigint,tf:double>>"
    ),
}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir, sql):
    return [
        _normalize_value(row) for row in connect_duckdb(data_dir).sql(sql).fetchall()
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted((_normalize_value(row) for row in df.collect()), key=_row_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _row_sort_key(row):
    """Return a sort key that compares floats last, since their final digits may differ."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, repr(row)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-13)
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(_normalize_value, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's schema and rows match the result of the DuckDB query."""
    sql_schema = connect_duckdb(data_dir).sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, DUCKDB_TYPES[sql_type]) for name, sql_type, *_ in sql_schema
    ]
    assert_rows(df, fetch_sql_rows(data_dir, sql))
