"""Helpers for comparing job output with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matchlake.schemas import SCHEMAS


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in sorted(value.items())}
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by repr."""
    return sorted(
        (
            tuple(row[name] for name in columns or df.columns)
            for row in collect_dicts(df)
        ),
        key=repr,
    )


@cache
def stored(data_dir: str, name: str) -> list[dict]:
    """Read an input Parquet table and return its rows as dictionaries."""
    return [
        _normalize_value(row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in data_dir and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            files = pq.ParquetDataset(f"{data_dir}/{name}.parquet").files
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})"
            )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def get_sort_key(row: dict) -> tuple[str, list[float]]:
        float_values = [value for value in row.values() if isinstance(value, float)]
        return (
            repr(
                [None if isinstance(value, float) else value for value in row.values()]
            ),
            float_values,
        )

    return sorted(map(_normalize_value, rows), key=get_sort_key)


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_same_rows(
    df: DataFrame, expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats within the tolerance."""
    actual_rows = _sort_rows(collect_dicts(df))
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row.keys() != expected_row.keys() or not all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
