"""Shared helpers for spatiotemporal proximity joins between reports of the same problem.

Pairwise comparison does not scale when tickets are heavily skewed towards one address. Jobs therefore operate on
*tiles*: all reports of a problem in one grid cell and time slot, summarised by their extent. The slot length equals the
time limit, so reports in the same slot are always close enough in time, and only the previous slot also needs checking.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from ticketlake.functions.times import EPOCH, HOUR, MICROSECOND, elapsed, midnight
from ticketlake.spatial.grid import cell_index, get_located_tickets

# The slot comes first because Spark's sort compares a prefix of the first key before comparing full rows.
TILE_KEY = ["slot", "cell_x", "cell_y", "problem"]

_SEARCH_KEY = ["search_slot", "search_x", "search_y", "problem"]


@dataclass(frozen=True)
class ProximityLimits:
    """Maximum distance and time between two reports. Both limits are inclusive."""

    feet: int = 300
    time: timedelta = HOUR

    @property
    def micros(self) -> int:
        return self.time // MICROSECOND

    def covers(self, squared_distance: Column) -> Column:
        return squared_distance <= self.feet**2


def get_comparable_reports(tickets: DataFrame, reach: ProximityLimits) -> DataFrame:
    """Return tickets that have an id, problem, position and creation date, with `time` (microseconds) and `slot`."""
    valid_tickets = get_located_tickets(tickets).dropna(
        subset=["ticket_id", "problem", "created_date"]
    )
    with_time = valid_tickets.withColumn(
        "time", elapsed(midnight(EPOCH), "created_date", MICROSECOND)
    )
    slot = call_function(
        "div", col("time") - pmod("time", reach.micros), lit(reach.micros)
    )
    return with_time.select(
        "ticket_id", "problem", "x", "y", "time", slot.alias("slot")
    )


def extent_aggregates() -> list[Column]:
    """Return the aggregates for a tile's bounding box: `min_x`, `max_x` and likewise for `y` and `time`."""
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        func(axis).alias(f"{name}_{axis}")
        for axis in ("x", "y", "time")
        for name, func in agg_funcs.items()
    ]


def distance_bounds(
    min_prefix: str = "", max_prefix: str = ""
) -> tuple[Column, Column]:
    """Return lower and upper bounds on the squared distance to the reports in the tile `near`.

    Distances are from the point `x`, `y`, or from a bounding box with column prefixes `min_prefix` and `max_prefix`.
    """
    min_dist_sq = max_dist_sq = lit(0)
    for axis in ("x", "y"):
        start = col(f"{min_prefix}{axis}")
        end = col(f"{max_prefix}{axis}")
        near_start = col(f"near.min_{axis}")
        near_end = col(f"near.max_{axis}")
        gap = greatest(start - near_end, near_start - end, lit(0))
        span = greatest(end - near_start, near_end - start)
        min_dist_sq = min_dist_sq + gap * gap
        max_dist_sq = max_dist_sq + span * span
    return min_dist_sq, max_dist_sq


def join_nearby(
    queries: DataFrame, tiles: DataFrame, radius_feet: int, earlier_slots: int = 1
) -> DataFrame:
    """Join query points to tiles (struct `near`) in the same or earlier slots whose corner may be within `radius_feet`.

    Tiles are bucketed into search cells four times as wide as the radius. Each query point probes its own cell, and
    adjacent cells only if it is within the radius of their boundary.
    """
    side = 4 * radius_feet

    def explode_search_cells(axis: str) -> Column:
        cell = cell_index(axis, side)
        offset = col(axis) % side
        return explode(
            when(offset < radius_feet, array(cell, cell - 1))
            .when(offset >= side - radius_feet, array(cell, cell + 1))
            .otherwise(array(cell))
        )

    probes = (
        queries.withColumn("search_x", explode_search_cells("x"))
        .withColumn("search_y", explode_search_cells("y"))
        .withColumn(
            "search_slot",
            explode(array(*(col("slot") - lag for lag in range(earlier_slots + 1)))),
        )
    )
    return probes.join(_index_tiles(tiles, side), _SEARCH_KEY).select(
        *queries.columns, "near"
    )


def join_subtiles(pairs: DataFrame, subtiles: DataFrame, side: int) -> DataFrame:
    """Replace each pair's `near` tile, which is `side` feet wide, with one row per subtile."""
    join_keys = {
        "search_slot": col("near.slot"),
        "search_x": col("near.cell_x"),
        "search_y": col("near.cell_y"),
    }
    return (
        pairs.withColumns(join_keys)
        .drop("near")
        .join(_index_tiles(subtiles, side), _SEARCH_KEY)
        .select(*pairs.columns)
    )


def _index_tiles(tiles: DataFrame, side: int) -> DataFrame:
    return tiles.select(
        col("slot").alias("search_slot"),
        cell_index("min_x", side).alias("search_x"),
        cell_index("min_y", side).alias("search_y"),
        "problem",
        struct(*(name for name in tiles.columns if name != "problem")).alias("near"),
    )
