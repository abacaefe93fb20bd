"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.build import TABLE_SCHEMAS


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as sorted tuples, nulls first."""
    return sort_rows(df.selectExpr(*exprs or ["*"]).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def run_sql(query: str, folder: Path) -> pa.Table:
    """Run ``query`` in DuckDB against the snapshot in ``folder``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    assert_same_rows(
        *(zip(*(table[c].to_pylist() for c in columns)) for table in (actual, expected))
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sort_key(value: object) -> tuple:
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected
