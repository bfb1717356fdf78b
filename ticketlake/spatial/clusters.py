"""Spatiotemporal clustering of reports into incidents using connected components.

A *patch* is a tile small enough that all its reports are within range of each other. The graph's nodes are patches
rather than tickets, so a high-volume address adds one node per time slot and generates no ticket pairs.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, struct

from ticketlake.operators.components import connected_components, with_component
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize, releases_steps
from ticketlake.spatial.grid import with_cells
from ticketlake.spatial.proximity import (
    TILE_KEY,
    ProximityLimits,
    get_comparable_reports,
    distance_bounds,
    extent_aggregates,
    join_nearby,
)

# Number of subcells per axis when an unresolved cell is subdivided.
_DIVISIONS = 4


@releases_steps
def clusters(
    tickets: DataFrame, reach: ProximityLimits = ProximityLimits()
) -> DataFrame:
    """Cluster transitively linked reports and return each ticket's cluster id (the smallest ticket id) and size."""
    side = max(1, 2 * reach.feet // 3)
    reports = materialize(with_cells(get_comparable_reports(tickets, reach), side))
    # A patch's id is its smallest ticket id. Two patches can share an id only if both contain that ticket.
    patches = materialize(
        reports.groupBy(*TILE_KEY).agg(
            F.min("ticket_id").alias("patch"), *extent_aggregates()
        )
    )
    members = materialize(
        join_summary(reports, patches.select(*TILE_KEY, "patch"), TILE_KEY).select(
            "ticket_id", "patch"
        )
    )
    ticket_patches = materialize(
        members.groupBy("ticket_id").agg(
            F.min("patch").alias("home"), F.max("patch").alias("other")
        )
    )

    multi_patch_tickets = ticket_patches.filter(col("home") != col("other"))
    ticket_edges = (
        join_summary(members, multi_patch_tickets, ["ticket_id"])
        .select("home", "patch")
        .toDF("a", "b")
    )
    components = connected_components(
        _build_patch_edges(patches, reports, reach, side).union(ticket_edges)
    )

    assignments = materialize(
        with_component(ticket_patches, "home", components).select(
            "ticket_id", "component"
        )
    )
    sizes = assignments.groupBy("component").agg(
        F.min("ticket_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_summary(assignments, sizes, ["component"]).drop("component")


def _build_proximity_conditions(reach: ProximityLimits) -> tuple[Column, Column]:
    """Return predicates for whether a match between an extent and `near` is possible and, if so, guaranteed."""
    min_dist_sq, max_dist_sq = distance_bounds("min_", "max_")
    return reach.covers(min_dist_sq) & (
        col("min_time") - col("near.max_time") <= reach.micros
    ), reach.covers(max_dist_sq)


def _build_patch_edges(
    patches: DataFrame, reports: DataFrame, reach: ProximityLimits, side: int
) -> DataFrame:
    """Build edges (`a`, `b`) between patches with a pair of reports in range. A patch has at most a few dozen edges."""
    is_candidate, is_certain = _build_proximity_conditions(reach)
    is_earlier = struct("near.slot", "near.cell_x", "near.cell_y") < struct(
        "slot", "cell_x", "cell_y"
    )
    patch_corners = patches.withColumns({"x": col("min_x"), "y": col("min_y")})
    candidates = join_nearby(patch_corners, patches, reach.feet + side).filter(
        is_earlier & is_candidate
    )
    origin = [lit(0).cast("long")] * 2
    pairs = materialize(
        candidates.select(
            col("patch").alias("a"),
            col("near.patch").alias("b"),
            _subcell_id(*origin).alias("whole"),
            _subcell_id(*origin, prefix="near.").alias("near_whole"),
            is_certain.alias("is_certain"),
        )
    )
    unresolved = pairs.filter(~col("is_certain"))
    return (
        pairs.filter("is_certain")
        .select("a", "b")
        .union(_resolve_candidate_pairs(unresolved, reports, reach, side))
    )


def _subcell_id(x_index: Column, y_index: Column, prefix: str = "") -> Column:
    """Build the struct key that identifies a subcell within a patch."""
    tile_columns = (
        col(prefix + name).alias(name) for name in ("slot", "cell_x", "cell_y")
    )
    return struct(
        *tile_columns, "problem", x_index.alias("across"), y_index.alias("up")
    )


def _resolve_candidate_pairs(
    unresolved: DataFrame, reports: DataFrame, reach: ProximityLimits, side: int
) -> DataFrame:
    """Return the linked patch pairs among those whose bounding boxes were inconclusive.

    Each iteration subdivides both cells of a pair and compares the subcells' bounding boxes. Only subcell pairs that
    straddle the distance limit are subdivided again, and only until their patches are known to be linked. A one-foot
    cell is a single position, so every pair is eventually resolved.
    """

    def subcell_key(cell_feet: int) -> Column:
        return _subcell_id(
            *(floor(col(axis) % side / cell_feet) for axis in ("x", "y"))
        )

    edges = unresolved.select("a", "b").limit(0)
    cell_feet = next(
        _DIVISIONS**level for level in count() if _DIVISIONS**level >= side
    )
    unresolved_cells = unresolved.select(
        explode(array("whole", "near_whole")).alias("whole")
    ).distinct()
    members = materialize(
        join_summary(
            reports.withColumn("whole", subcell_key(cell_feet)),
            unresolved_cells,
            ["whole"],
            "left_semi",
        )
    )
    is_candidate, is_certain = _build_proximity_conditions(reach)
    while not unresolved.isEmpty():
        parent_key, cell_feet = (
            subcell_key(cell_feet).alias("whole"),
            cell_feet // _DIVISIONS,
        )
        subcells = members.groupBy(
            parent_key, subcell_key(cell_feet).alias("part")
        ).agg(*extent_aggregates())
        near_subcells = subcells.select(
            col("whole").alias("near_whole"), struct("*").alias("near")
        )
        subcell_pairs = (
            unresolved.join(subcells, "whole")
            .join(near_subcells, "near_whole")
            .filter(is_candidate)
        )
        next_keys = (col("part").alias("whole"), col("near.part").alias("near_whole"))
        evaluated = materialize(
            subcell_pairs.select("a", "b", *next_keys, is_certain.alias("is_certain"))
        )
        new_edges = evaluated.filter("is_certain").select("a", "b").distinct()
        edges = edges.union(new_edges)
        unresolved = evaluated.join(new_edges, ["a", "b"], "left_anti")
    return edges
