"""Helpers for comparing tables, ignoring row order and allowing for floating-point error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(query)
        types = [DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps converted to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error only affects tie-breaking."""
    flat = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact = ["float" if isinstance(value, float) else repr(value) for value in flat]
    floats = [value for value in flat if isinstance(value, float)]
    return exact, [
        (1, 0) if math.isnan(value) else (0, float(f"{value:.8e}")) for value in floats
    ]


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_approx_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-7)
    return found == wanted
