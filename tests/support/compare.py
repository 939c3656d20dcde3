"""Compare a DataFrame with expected rows, ignoring row order and allowing a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert _columns(actual) == _columns(expected)
    assert_rows_equal(actual, expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the rows being compared."""
    exact_values = [
        (False,) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_values, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
