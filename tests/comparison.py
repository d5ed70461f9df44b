"""Compare Spark results with DuckDB's, regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list) and value and isinstance(value[0], tuple):
        return sorted(value)
    return value


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        float_values = [value for value in row if isinstance(value, float)]
        return (
            repr([value for value in row if not isinstance(value, float | list)]),
            float_values,
        )

    return sorted(
        (
            [_normalise_value(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    assert actual_df.columns == expected.column_names
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
