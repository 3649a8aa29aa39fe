"""Helpers for comparing a job's result with its reference SQL query."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sojourn.plain_sql import load_job_sql, with_shared_terms
from sojourn.sources.feeds import FEED_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the feeds in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(feed)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its rows."""
    return table_to_rows(run_sql(data_dir, with_shared_terms(query)))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in row order, with timezone-aware timestamps."""
    return table_to_rows(result.toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with NaNs equal and a small tolerance for doubles."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match the job's reference SQL."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_job_sql(job))
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, "" if isinstance(value, float) else _to_sort_string(value))
        for value in row
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _to_sort_string(value: object) -> str:
    return str(value.timestamp() if hasattr(value, "timestamp") else value)
