"""Order-insensitive comparison of result tables, with a tolerance for floats."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect all rows and sort them deterministically by ``repr``."""
    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=repr
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error does not misalign rows."""
    float_indices = {
        i for i, field in enumerate(table.schema) if pa.types.is_floating(field.type)
    }

    def sort_key(row: tuple) -> tuple:
        exact_key = repr(
            [value for i, value in enumerate(row) if i not in float_indices]
        )
        return exact_key, [
            -math.inf if row[i] is None else row[i] for i in sorted(float_indices)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first difference, or return an empty string if the tables match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    count_message = f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_values_match, actual_row, expected_row)):
            cells = zip(actual.column_names, actual_row, expected_row)
            return f"{count_message}; in {actual_row}: {[cell for cell in cells if not _values_match(*cell[1:])]}"
    return "" if actual.num_rows == expected.num_rows else count_message


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, including duplicate counts but ignoring row order."""
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    difference = differences(actual.toArrow(), expected_table)
    assert not difference, difference
