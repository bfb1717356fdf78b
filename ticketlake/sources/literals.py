"""Small DataFrames created from literals, built in the JVM to avoid starting a Python worker."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with the given `schema` from a few literal rows, such as a run log."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def create_month_calendar(
    spark: SparkSession, months: Sequence[date], name: str = "file_month"
) -> DataFrame:
    """Create a DataFrame with one row per month."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(months)).cast("array<date>")).alias(name)
    )
