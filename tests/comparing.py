"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from skyledger.queries.catalog import with_shared_tables

_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    left, right = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for one, other in zip(left, right):
        assert len(one) == len(other) and all(
            map(_is_close, one, other)
        ), f"{one} is not {other}"


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("weather_*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_shared_table(name: str, data_dir: str | Path) -> pd.DataFrame:
    """Read one of the intermediate tables shared by the reference SQL queries."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_tables(f"FROM {name}")).df()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [_DUCKDB_TYPES.get(dtype.id, dtype.id) for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, dtypes))
        rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]
