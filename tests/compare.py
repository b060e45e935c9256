"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stopgauge.sources.schemas import SCHEMAS


def connect_duckdb(
    tables: str | Path | Mapping[str, pa.Table],
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register each table from a directory or mapping by name."""
    connection = duckdb.connect(config={"threads": 1})
    if isinstance(tables, Mapping):
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
    else:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return connection


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key to ignore floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 3) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, abs_tol: float = 1e-7) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=abs_tol)
        return a == b

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
