"""Helpers for comparing a Spark result with the SQL definition of the same query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ticketlake.definitions import load_sql_definition

# Maps DuckDB type names to their Spark equivalents.
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL(38,9)": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result's schema and rows match the query's SQL definition run against `data_dir`."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {load_sql_definition(query_name)}")
    schema = connection.sql("DESCRIBE expected").fetchall()
    assert dict(result_df.dtypes) == {
        column: DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for column, dtype, *_ in schema
    }
    columns = ", ".join(f'"{column}"' for column in result_df.columns)
    assert_same_rows(
        result_df.collect(),
        connection.sql(f"SELECT {columns} FROM expected").fetchall(),
    )
