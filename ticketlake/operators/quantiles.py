"""Exact quantiles of integer values, computed from a histogram instead of a full sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `row_count` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    The shuffle and the window process one row per distinct value, so the work per group is bounded by the range of
    the values, not by the number of rows.
    """
    aggregates = [
        F.min(
            when(col("_reached") * 100 >= col("_all") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        _build_cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("_rows").alias("row_count"), *aggregates)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `median`, averaging the two middle values when the row count is even."""
    lower, upper = (
        F.min(when(col("_reached") * 2 >= col("_all") + offset, col(value_col)))
        for offset in (0, 1)
    )
    return (
        _build_cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    return counts.withColumns(
        {
            "_reached": F.sum("_rows").over(window.orderBy(value_col)),
            "_all": F.sum("_rows").over(window),
        }
    )
