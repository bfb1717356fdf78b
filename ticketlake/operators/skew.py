"""Skew handling: detect oversized groups so that only they incur the cost of being split across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from ticketlake.settings import rows_per_group

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a group at the size limit. A group twice that size is almost never missed.
_SAMPLES_PER_GROUP = 100

# Maximum number of skewed groups to handle separately. Above this, all groups are treated as skewed.
_MAX_SKEWED_GROUPS = 1000


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], default_fn: Transform, skew_fn: Transform
) -> DataFrame:
    """Apply `skew_fn` to groups that are too large for one task, and the cheaper `default_fn` to the rest.

    Both transforms must produce the same result for any group. Group sizes are estimated from a sample, which only
    affects routing: every row goes through exactly one of the transforms.
    """
    limit = rows_per_group(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_GROUP / limit)
    key_hash = xxhash64(*keys)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    hot_keys = (
        sizes.filter(col("count") > limit * fraction)
        .orderBy(desc("count"))
        .take(_MAX_SKEWED_GROUPS + 1)
    )
    if not hot_keys:
        return default_fn(df)
    if len(hot_keys) > _MAX_SKEWED_GROUPS:
        return skew_fn(df)
    is_skewed = key_hash.isin([row.group for row in hot_keys])
    return default_fn(df.filter(~is_skewed)).unionByName(skew_fn(df.filter(is_skewed)))
