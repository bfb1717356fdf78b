"""Declarative `unique` and `not_null` tests for any column of any table."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from ticketlake.sources.literals import create_literal_df

UNIQUE, NOT_NULL = "unique", "not_null"

_RESULT_SCHEMA = (
    "table_name string, column_name string, test_name string, "
    "tested_rows bigint, failures bigint, failing_rows bigint, outcome string"
)


class ColumnTest(NamedTuple):
    """Specification of a single test on a table column."""

    table: str
    column: str
    test: str


def run_column_tests(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Iterable[ColumnTest]
) -> DataFrame:
    """One verdict per distinct declaration. An unknown table, column or test is refused before any test runs.

    `failures` counts the nulls, or the values that are on several rows, and `failing_rows` the rows concerned. All
    `not_null` tests of a table share one scan, and each `unique` test reads only its column.
    """
    specs = list(dict.fromkeys(specs))
    for table, column, test in specs:
        if (
            table not in tables
            or column not in tables[table].columns
            or test not in (UNIQUE, NOT_NULL)
        ):
            raise ValueError(
                f"cannot run {test} on {table}.{column}: there is no such table, column or test"
            )

    results = []
    for table in dict.fromkeys(spec.table for spec in specs):
        df, table_specs = tables[table], [spec for spec in specs if spec.table == table]
        total, *non_null_counts = df.agg(
            count("*"), *(count(f"`{spec.column}`") for spec in table_specs)
        ).first()
        for spec, non_null in zip(table_specs, non_null_counts):
            failures, bad_rows = (
                _count_duplicates(df, spec.column)
                if spec.test == UNIQUE
                else (total - non_null,) * 2
            )
            results.append(
                (*spec, total, failures, bad_rows, "fail" if failures else "pass")
            )
    return create_literal_df(spark, results, _RESULT_SCHEMA)


def _count_duplicates(df: DataFrame, column: str) -> tuple[int, int]:
    values = df.select(col(f"`{column}`").alias("value")).filter(
        col("value").isNotNull()
    )
    duplicates = values.groupBy("value").count().filter(col("count") > 1)
    return tuple(duplicates.agg(count("*"), zeroifnull(F.sum("count"))).first())
