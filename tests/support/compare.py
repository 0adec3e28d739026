"""Helpers for comparing results against DuckDB or pure-Python reference output."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as timezone-aware datetimes."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list):
        return (1, [_sort_key(element) for element in value])
    return (0,) if value is None else (1, value)


def _normalize_value(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point error does not affect the order."""
    return sorted(
        rows,
        key=lambda row: [
            _sort_key(round(value, 6) if isinstance(value, float) else value)
            for value in row
        ],
    )


def sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(_normalize_value(row[name]) for name in columns or row)
        for row in records(result)
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order. Doubles are compared with a tolerance, other values exactly."""
    actual_rows = sorted_tuples(result)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}\nnot {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the result has the same columns and rows as the query output, and return the row count."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, sorted_tuples(expected))
    return expected.num_rows


def input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
