"""Compare Spark results with independently computed expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import custodymart

SQL_FILES = {
    file.stem: file for file in Path(custodymart.__file__).parent.rglob("*.sql")
}


def read_source_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a relative ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            is_match
        ), f"{len(actual)} rows against {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    columns, rows = run_sql(data_dir, SQL_FILES[query_name].read_text(encoding="utf-8"))
    assert result.columns == columns
    assert_same_rows(result, rows)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Sort by non-float values first, so rounding errors cannot reorder rows that differ in other columns."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
