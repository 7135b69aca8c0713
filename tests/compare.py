"""Helpers for comparing Spark results with expected rows and SQL query results."""

import math
import os
from datetime import datetime, timezone

import duckdb

from footfall.sources.dataset import TABLE_SCHEMAS, table_path


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps converted to naive UTC."""
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in df.toArrow().columns])
    ]


def assert_rows_equal(actual, expected):
    """Assert that two collections contain the same rows in any order, comparing doubles to nine significant digits."""
    actual, expected = [
        collect_rows(rows) if hasattr(rows, "toArrow") else list(rows)
        for rows in (actual, expected)
    ]
    actual, expected = [
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir, tables=TABLE_SCHEMAS):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in tables:
            path = table_path(data_dir, table)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as the SQL query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
