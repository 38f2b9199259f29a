"""Helpers for comparing job output with its reference SQL definition."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from holdfast.definitions import get_definition_sql, expand_definitions
from tests.inputs import SCHEMAS

# Maps the DuckDB types returned by the SQL definitions to Spark type names.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _connect(data_dir: str):
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Query the input tables and return all rows. Use ``${name}`` to reference a definition."""
    with _connect(data_dir) as connection:
        return connection.sql(expand_definitions(sql)).fetchall()


def assert_matches_definition(
    actual_df: DataFrame, name: str, data_dir: str, *, in_order: bool = False
) -> None:
    assert_matches_sql(actual_df, get_definition_sql(name), data_dir, in_order=in_order)


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, *, in_order: bool = False
) -> None:
    with _connect(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual_df.collect(), expected.fetchall(), in_order=in_order)


def assert_same_rows(
    actual: Sequence[Sequence], expected: Sequence[Sequence], *, in_order: bool = False
) -> None:
    """Assert that the rows are equal, within a floating-point tolerance far below one cent."""
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_near_rank(
    estimate: float | None,
    sorted_values: Sequence[float] | None,
    quantile: float,
    rank_error: float,
) -> None:
    """Assert that a quantile estimate is within the relative ``rank_error``, plus one position."""
    if not sorted_values:
        assert estimate is None, f"{estimate} estimated from no values"
        return
    n = len(sorted_values)
    low = sorted_values[max(math.floor((quantile - rank_error) * n - 1), 1) - 1]
    high = sorted_values[min(math.ceil((quantile + rank_error) * n + 1), n) - 1]
    assert low <= estimate <= high, f"{estimate} is not between {low} and {high}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-8)
    return got == wanted
