"""Column-level profiling of the source and the lake. Each profile reads every cell once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, length, when, zeroifnull
from pyspark.sql.types import StringType

from ticketlake.functions.cells import null_if_missing_sql, cast_field_sql
from ticketlake.functions.measures import weighted_mode
from ticketlake.schema import LANDED_TYPES, TICKET_COLUMNS, TYPED_SCHEMA
from ticketlake.sources.literals import create_literal_df


def _audit_columns(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    cast_checks = [
        f"{cast_field_sql(TYPED_SCHEMA[name])} IS NULL AS {name}_unreadable"
        for name in columns
    ]

    def build_stats_sql(name: str) -> str:
        cleaned = null_if_missing_sql(name)
        invalid = (
            f"IF({name}_unreadable, {cleaned}, NULL)" if name in LANDED_TYPES else None
        )
        invalid_count, example = (
            (f"COUNT({invalid})", f"MIN({invalid})")
            if invalid
            else ("0L", "STRING(NULL)")
        )
        return f"""STRUCT(
            '{name}' AS column_name,
            COUNT(*) - COUNT({name}) AS null_cells,
            COUNT({name}) - COUNT({cleaned}) AS token_cells,
            {invalid_count} AS bad_cells,
            COUNT({cleaned}) - {invalid_count} AS good_cells,
            {example} AS bad_example)"""

    stats = expr(f"ARRAY({', '.join(map(build_stats_sql, columns))})")
    return (
        source.selectExpr(*columns, *cast_checks)
        .agg(stats.alias("columns"))
        .select(inline("columns"))
    )


def audit_cells(source: DataFrame) -> DataFrame:
    """Count the nulls, null tokens, cast failures and valid values in each source column."""
    string_cols = [name for name in TICKET_COLUMNS if name not in LANDED_TYPES]
    # The scans read disjoint columns, so nothing is read twice and their generated code stays small enough to compile.
    column_sets = (list(LANDED_TYPES), string_cols[::2], string_cols[1::2])
    return reduce(
        DataFrame.union, (_audit_columns(source, columns) for columns in column_sets)
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null count, exact distinct count, mode, maximum length and space-padded rows."""
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A null value with a zero count guarantees one output row per column, even when the table is empty.
    defaults = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )

    value, count = col("value"), col("count")
    mode = weighted_mode("value", "count")
    return (
        value_counts.unionByName(defaults, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            mode["value"].alias("top_value"),
            zeroifnull(mode["rows"]).alias("top_rows"),
            F.max(length(value)).cast("long").alias("max_length"),
            F.sum(
                when(value.startswith(" ") | value.endswith(" "), count).otherwise(0)
            ).alias("padded_rows"),
        )
    )
