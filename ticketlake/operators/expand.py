"""Operators that add rows: filling gaps in a series, replicating rows by count and splitting work into chunks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from ticketlake.settings import rows_per_group


def fill_slots(
    series: DataFrame,
    keys: Sequence[str],
    slot_col: str,
    first: Column | int,
    last: Column | int,
    count_cols: Sequence[str],
) -> DataFrame:
    """Fill gaps so that each key has a row for every integer slot from `first` to `last`, inclusive.

    `series` must have at most one row per key and slot, all within that range. Added rows have 0 in `count_cols` and
    null in other value columns. Each row is exploded over the gap that follows it, which avoids a calendar join.
    """
    window = Window.partitionBy(*keys).orderBy(slot_col)
    start = when(row_number().over(window) == 1, first).otherwise(col(slot_col))
    stop = coalesce(lead(slot_col).over(window) - 1, lit(last))
    spans = series.withColumns({"_start": start, "_stop": stop})
    exploded = spans.withColumn("_slot", explode(sequence("_start", "_stop")))
    values = [
        when(col("_slot") == col(slot_col), col(name))
        .otherwise(0 if name in count_cols else None)
        .alias(name)
        for name in series.columns
        if name not in (*keys, slot_col)
    ]
    return exploded.select(*keys, col("_slot").alias(slot_col), *values)


def split_into_chunks(
    df: DataFrame, total_size: Column, chunk_size: Column
) -> DataFrame:
    """Split each row's positive `total_size` into chunk rows (`share_start`, `share_size`) distributed across tasks."""
    chunks = df.withColumn(
        "share_start", explode(sequence(lit(0), total_size - 1, chunk_size))
    )
    # Chunk rows are tiny until they are expanded; an explicit partition count stops AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = least(total_size - col("share_start"), chunk_size).cast("int")
    return chunks.repartition(num_partitions, *chunks.columns).withColumn(
        "share_size", size
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times. Large counts are split across tasks."""
    chunks = split_into_chunks(
        df.filter(col(count_col) > 0),
        col(count_col),
        lit(rows_per_group(df.sparkSession)),
    )
    repeated = chunks.withColumn(
        "_copy", explode(array_repeat(lit(True), "share_size"))
    )
    return repeated.select(*df.columns).drop(count_col)
