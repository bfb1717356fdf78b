"""Tiled pairwise comparison, and clustering of the resulting edges into connected components.

A task processes at most two tiles at a time, regardless of how many items share a region (blocking key). It emits one
row per matched item rather than one per pair, regardless of how dense the match graph is.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticketlake.operators.components import connected_components, with_component
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize

NO_DENSE_CLUSTER = -1

_CELL_KEY = ["region", "level"]

# Keeps the pairwise matrix of two chunks to a few megabytes.
_CHUNK_ROWS = 512


def build_tile_pairs(items: DataFrame, tile_size: int, reach: int = 0) -> DataFrame:
    """Hash-partition distinct items (`region`, `level`, `member`) into tiles and return the tile pairs to compare.

    A tile holds up to roughly `tile_size` members from a single region and level. Tiles in the same region are paired
    once, unless their levels differ by more than `reach`. Returns `region`, the member arrays `left` and `right`, and
    `diagonal`, which is true when a tile is paired with itself.
    """
    tile_counts = materialize(
        items.groupBy(*_CELL_KEY).agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    bucketed = join_summary(items, tile_counts, _CELL_KEY).withColumn(
        "tile", pmod(xxhash64("member"), "tiles")
    )
    tiles = bucketed.groupBy(*_CELL_KEY, "tile").agg(
        collect_list("member").alias("members")
    )

    candidate_levels = tile_counts.select(
        "region",
        explode(sequence(col("level") - reach, col("level") + reach)).alias("level"),
        col("level").alias("other_level"),
        col("tiles").alias("other_tiles"),
    )
    replicated = join_summary(tiles, candidate_levels, _CELL_KEY).withColumn(
        "other_tile", explode(sequence(lit(0), col("other_tiles") - 1))
    )
    key = _address("level", "tile")
    other_key = _address("other_level", "other_tile")

    def join_side(first: Column, second: Column, name: str) -> DataFrame:
        pair_key = [first.alias("first"), second.alias("second")]
        return replicated.filter(first <= second).select(
            "region", *pair_key, col("members").alias(name)
        )

    pairs = (
        join_side(key, other_key, "left")
        .hint("merge")
        .join(join_side(other_key, key, "right"), ["region", "first", "second"])
    )
    return pairs.select(
        "region", "left", "right", (col("first") == col("second")).alias("diagonal")
    )


def _address(level_col: str, tile_col: str) -> Column:
    return struct(col(level_col).alias("level"), col(tile_col).alias("tile"))


def group_by_tile_pair(
    items: DataFrame, region_cols: Sequence[str], key_col: str, tile_size: Column
) -> GroupedData:
    """Hash-partition each region's items into tiles by `key_col`, and group by tile pair, including self-pairs.

    Use this for items too wide to collect into arrays as `build_tile_pairs` does. An item is shuffled once per tile in
    its region, or not at all if it is the region's only item. `tile_size` may depend on `region_cols`, and is reduced
    if a group would otherwise exceed one core's share of all pairs. Each dense cluster (a `crowd` value other than
    `NO_DENSE_CLUSTER`) gets dedicated tiles, which are paired with every tile outside that cluster and none within it.
    The groups have the added columns `tile`, `first_tile` and `second_tile`.
    """
    cell_key = [*region_cols, "crowd"]
    count = col("count")
    is_dense = col("crowd") != NO_DENSE_CLUSTER
    region_window = Window.partitionBy(*region_cols)
    num_candidates = F.sum(count).over(region_window) - when(is_dense, count).otherwise(
        1
    )
    cell_counts = (
        items.groupBy(*cell_key).count().withColumn("pairs", count / 2 * num_candidates)
    )
    active_cells = materialize(cell_counts.filter(col("pairs") > 0))
    total_pairs = active_cells.agg(F.sum("pairs")).first()[0] or 0
    balanced_size = max(
        _CHUNK_ROWS,
        math.sqrt(total_pairs / items.sparkSession.sparkContext.defaultParallelism),
    )

    num_tiles = ceil(count / least(tile_size, lit(balanced_size)))
    num_skipped = when(is_dense, num_tiles).otherwise(0)
    layout = {
        "tiles": num_tiles,
        "offset": F.sum(num_tiles).over(region_window.orderBy("crowd")) - num_tiles,
        "skipped": num_skipped,
        "visits": F.sum(num_tiles).over(region_window) - num_skipped,
    }
    joined = join_summary(
        items,
        materialize(active_cells.withColumns(layout).select(*cell_key, *layout)),
        cell_key,
    )
    replicated = joined.withColumn(
        "visit", explode(sequence(lit(0), col("visits") - 1))
    )
    tile = col("offset") + pmod(xxhash64(key_col), "tiles")
    other_tile = col("visit") + when(
        col("visit") >= col("offset"), col("skipped")
    ).otherwise(0)
    pair = [
        least(tile, other_tile).alias("first_tile"),
        greatest(tile, other_tile).alias("second_tile"),
    ]
    return replicated.select(*items.columns, tile.alias("tile"), *pair).groupBy(
        *region_cols, "first_tile", "second_tile"
    )


def iter_chunk_pairs(
    group: pa.Table, chunk_rows: int = _CHUNK_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over pairs of row-index chunks that cover all comparisons in a `group_by_tile_pair` group.

    A two-tile group is compared across its tiles, and a single-tile group within its tile. A chunk is paired with
    itself only in the single-tile case.
    """

    def split_tile(tile: int) -> list[np.ndarray]:
        indices = np.flatnonzero(group["tile"].to_numpy() == tile)
        return [
            indices[start : start + chunk_rows]
            for start in range(0, len(indices), chunk_rows)
        ]

    first = group["first_tile"][0].as_py()
    second = group["second_tile"][0].as_py()
    if first == second:
        return combinations_with_replacement(split_tile(first), 2)
    return product(split_tile(first), split_tile(second))


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of undirected edges (`src[i]`, `dst[i]`) and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return nodes, nodes[root]


def with_component_representative(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `leader` to each (`node`, `first`) row: the minimum `first` in its component, given `edges` (`a`, `b`)."""
    clustered = materialize(with_component(nodes, "node", connected_components(edges)))
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    return join_summary(clustered, representatives, ["component"]).drop("component")
