"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.catalog import SCHEMAS
from cohortlake.crosscheck import build_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(name: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_sql(name)))


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last. Timestamps are naive UTC, regardless of the local time zone."""
    return _sorted_rows(
        _strip_time_zones((frame.selectExpr(*columns) if columns else frame).toArrow())
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, within a floating-point tolerance."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.schema.names}\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows
