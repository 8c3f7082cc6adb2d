"""Assertion helpers that compare a DataFrame with expected rows or with a SQL query over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (2, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def _values_match(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    is_numeric = isinstance(left, float) and isinstance(right, (int, float))
    return is_numeric and math.isclose(
        left, right, rel_tol=tolerance, abs_tol=tolerance
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(plain, df.toArrow().to_pylist()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-12) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
