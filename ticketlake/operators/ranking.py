"""Select the top row or top N rows per group, pruning candidates before the shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DataType, IntegralType

from ticketlake.functions.times import EPOCH


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls always sort last."""

    column: str
    descending: bool

    def sort_order(self) -> Column:
        return (
            desc_nulls_last(self.column)
            if self.descending
            else asc_nulls_last(self.column)
        )

    def ascending_fields(self, data_type: DataType) -> list[Column]:
        """Return struct fields whose ascending order is equivalent to this sort order."""
        value = col(self.column)
        if not self.descending:
            return [value.isNull(), value]
        if isinstance(data_type, IntegralType):
            return [value.isNull(), bitwise_not(value)]
        return [value.isNull(), lit(EPOCH).cast(data_type) - value]


def smallest(column: str) -> SortKey:
    """Return an ascending sort key."""
    return SortKey(column, descending=False)


def greatest(column: str) -> SortKey:
    """Return a descending sort key for an integer, date or timestamp column."""
    return SortKey(column, descending=True)


def top_rows(
    rows: DataFrame, keys: Sequence[str], sort_keys: Sequence[SortKey], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered in `rank_no`.

    Spark plans a constant limit on `row_number` as a partial `WindowGroupLimit` below the exchange, so each map task
    emits at most `limit` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(sort_key.sort_order() for sort_key in sort_keys)
    )
    ranked = rows.withColumn("rank_no", row_number().over(window)).filter(
        col("rank_no") <= limit
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("long"))


def get_top_row(
    rows: DataFrame, keys: Sequence[str], sort_keys: Sequence[SortKey]
) -> DataFrame:
    """Return the top row of each group. Ties are broken arbitrarily, so tied rows must be interchangeable."""
    return top_rows(rows, keys, sort_keys, 1).drop("rank_no")


def get_top_row_with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    /,
    **totals: Column,
) -> DataFrame:
    """Return the top row of each group with all its columns, plus aggregates over the group.

    Both come from a single aggregation, which Spark combines map-side before the shuffle. Ties are broken by the
    remaining columns, so the result is deterministic across task retries.
    """
    schema = rows.schema
    payload = [name for name in schema.names if name not in keys]
    sort_fields = [
        field
        for key in sort_keys
        for field in key.ascending_fields(schema[key.column].dataType)
    ]
    # Pack wide rows into a struct before the sort so they are copied as one block of bytes, not field by field.
    packed = rows.select(
        *keys, struct(*sort_fields, struct(*payload).alias("row")).alias("_ranked")
    )
    aggregates = (
        total.alias(name)
        for name, total in {"_best": F.min("_ranked"), **totals}.items()
    )
    grouped = packed.select("*", "_ranked.row.*").groupBy(*keys).agg(*aggregates)
    return grouped.select(*keys, "_best.row.*", *totals).select(*schema.names, *totals)
