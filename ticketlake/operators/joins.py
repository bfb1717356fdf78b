"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from ticketlake.settings import broadcast_bytes


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to the `summary` row for its key, using null-safe equality to match `groupBy` semantics.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. A plain
    equi-join would prevent that by reusing the partitioning of the aggregation that produced `summary`; null-safe
    join keys do not. At runtime Spark either splits the hot keys or broadcasts the summary, depending on its size.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed JSON size of `df` is within the session's broadcast threshold."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= broadcast_bytes(df.sparkSession)


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table, broadcasting it if it is small and shuffling otherwise. Null keys never match."""
    valid_lookup = lookup.dropna(subset=list(keys))
    if not fits_broadcast(valid_lookup):
        return join_summary(df, valid_lookup, keys, "left")
    value_cols = [name for name in lookup.columns if name not in keys]
    return df.join(broadcast(valid_lookup), list(keys), "left").select(
        *df.columns, *value_cols
    )
