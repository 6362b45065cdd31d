"""Helpers for comparing query results with expected rows or DuckDB, ignoring row order."""

import contextlib
import datetime
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from reelwise import schemas


def plain(value):
    """Normalize a value so Spark, DuckDB and hand-written rows can be compared."""
    if isinstance(value, dict):
        return plain(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC).isoformat()
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(item) for item in value))
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as a sorted list of normalized tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(plain, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert not mismatches, f"found and expected differ, first in {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. This is the final adaptive plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()
