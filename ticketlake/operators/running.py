"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, so oversized groups are range-partitioned into blocks. Each
block computes a local window and combines it with the carry-over from the preceding blocks, which comes from a
second window over one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ticketlake.operators.joins import join_summary
from ticketlake.operators.skew import transform_by_group_size
from ticketlake.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding (or following) rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate of `value` as a plain window expression."""
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows. Acts as `lag` for a struct that starts with the sort keys."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over the following rows. Acts as `lead` for a struct that starts with the sort keys."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by `keys` (global if empty), in ascending `order`.

    Rows that tie on `keys` and `order` have no defined order and land in the same block, so aggregate them first.
    """
    single_window, blockwise = (
        partial(fn, keys=keys, order=order, columns=columns)
        for fn in (_with_running_single_window, _with_running_blockwise)
    )
    return (
        transform_by_group_size(materialize(rows), keys, single_window, blockwise)
        if keys
        else blockwise(rows)
    )


def _with_running_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    no_carry = lit(None)
    return rows.withColumns(
        {
            name: c.combine(c.over(c.value, keys, order), no_carry)
            for name, c in columns.items()
        }
    )


def _with_running_blockwise(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the rows to keep block IDs stable across both passes and retries.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(_BLOCK, spark_partition_id())
    )
    block_keys = [*keys, _BLOCK]

    summaries = partitioned.groupBy(*block_keys).agg(
        *(c.aggregate(c.value).alias(name) for name, c in columns.items())
    )
    carry = struct(
        *(c.over(col(name), keys, [_BLOCK]).alias(name) for name, c in columns.items())
    )
    local = partitioned.withColumns(
        {name: c.over(c.value, block_keys, order) for name, c in columns.items()}
    )
    combined = {
        name: c.combine(col(name), col("_far")[name]) for name, c in columns.items()
    }
    joined = join_summary(
        local, summaries.select(*block_keys, carry.alias("_far")), block_keys
    )
    return joined.withColumns(combined).select(*rows.columns, *columns)
