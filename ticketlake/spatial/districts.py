"""Imputation of missing council districts from the nearest position with a known district, at any distance.

The nearest-neighbour search descends a hierarchical grid from a root cell containing all sites to single-site cells.
At each level, any site in a cell gives an upper bound on a position's nearest-site distance, and cells entirely beyond
the tightest bound are pruned. Each position therefore keeps only a few candidate cells, which avoids a cross join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hypot,
    isnull,
    lit,
    shiftright,
    sqrt,
    struct,
    try_add,
)

from ticketlake.operators.joins import join_summary
from ticketlake.operators.ranking import get_top_row, greatest, smallest
from ticketlake.schema import X, Y
from ticketlake.sources.scratch import materialize, releases_steps
from ticketlake.spatial.grid import get_located_tickets

# Each level splits a cell into 2 ** _LEVEL_BITS subcells per axis.
_LEVEL_BITS = 3

# Tolerance for floating-point rounding when comparing distance bounds.
_TOLERANCE_FACTOR = 1 + 1e-12


def fill_districts(tickets: DataFrame) -> DataFrame:
    """Return rows missing a district with the nearest site, its district and its distance (null if there is none).

    A site is a position of rows with a known district, and takes their most frequent one. Ties are broken by the
    smaller district, and between equidistant sites by the smaller x, then y.
    """
    district_counts = (
        get_located_tickets(tickets.dropna(subset="council_district"))
        .groupBy("x", "y", "council_district")
        .count()
    )
    sites = get_top_row(
        district_counts, ["x", "y"], [greatest("count"), smallest("council_district")]
    ).select(
        col("x").alias("site_x"),
        col("y").alias("site_y"),
        col("council_district").alias("filled_district"),
    )
    missing_district = tickets.filter(isnull("council_district")).select(
        "ticket_id", "file_month", X, Y
    )
    nearest = nearest_sites(
        get_located_tickets(missing_district).select("x", "y").distinct(), sites
    )
    return join_summary(
        missing_district, nearest.withColumnsRenamed({"x": X, "y": Y}), [X, Y], "left"
    )


@releases_steps
def nearest_sites(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each distinct position (`x`, `y`) to its nearest site (`site_x`, `site_y`) and add `distance_feet`."""
    sites = materialize(sites)
    max_coordinate = sites.agg(F.max(F.greatest("site_x", "site_y"))).first()[0] or 1
    frontier = positions.withColumn(
        "whole", _cell_at_level(lit(0).cast("long"), lit(0).cast("long"), 0)
    )
    leaf_matches = []
    for shift in reversed(range(0, max_coordinate.bit_length(), _LEVEL_BITS)):
        candidate_cells = materialize(_find_candidate_subcells(frontier, sites, shift))
        leaf_matches.append(
            candidate_cells.filter(col("sites") == 1).select("x", "y", "site.*")
        )
        frontier = candidate_cells.filter(col("sites") > 1).select(
            "x", "y", col("part").alias("whole")
        )
        if frontier.isEmpty():
            break

    # Decimals distinguish distances that floating point cannot. A sum that overflows is null and ranks last.
    dx, dy = ((col(axis) - col(f"site_{axis}")).cast("decimal(19,0)") for axis in "xy")
    distances = {"squared": try_add(dx * dx, dy * dy), "distance_feet": hypot(dx, dy)}
    ranking = [smallest(name) for name in (*distances, "site_x", "site_y")]
    candidates = reduce(DataFrame.union, leaf_matches).withColumns(distances)
    refined = candidates.withColumn(
        "distance_feet", coalesce(sqrt("squared"), "distance_feet")
    )
    return get_top_row(refined, ["x", "y"], ranking).drop("squared")


def _cell_at_level(x: Column, y: Column, shift: int) -> Column:
    return struct(
        shiftright(x, shift).alias("across"), shiftright(y, shift).alias("up")
    )


def _find_candidate_subcells(
    frontier: DataFrame, sites: DataFrame, shift: int
) -> DataFrame:
    """Return the subcells of each position's parent cells (`whole`) that may contain its nearest site."""
    subcells = sites.groupBy(
        _cell_at_level(col("site_x"), col("site_y"), shift).alias("part")
    ).agg(
        count("*").alias("sites"),
        F.min(struct(*sites.columns)).alias("site"),
        *(F.min(f"site_{axis}").alias(f"min_{axis}") for axis in "xy"),
        *(F.max(f"site_{axis}").alias(f"max_{axis}") for axis in "xy"),
    )
    indexed_subcells = subcells.withColumn(
        "whole", _cell_at_level(col("part.across"), col("part.up"), _LEVEL_BITS)
    )
    axis_gaps = (
        expr(f"GREATEST(min_{axis} - {axis}, {axis} - max_{axis}, 0)") for axis in "xy"
    )
    site_distance = hypot(*(col(axis) - col(f"site.site_{axis}") for axis in "xy"))
    with_bounds = join_summary(frontier, indexed_subcells, ["whole"]).select(
        "x",
        "y",
        "part",
        "sites",
        "site",
        hypot(*axis_gaps).alias("least"),
        site_distance.alias("bound"),
    )
    with_min_bound = with_bounds.withColumn(
        "bound", F.min("bound").over(Window.partitionBy("x", "y"))
    )
    return with_min_bound.filter(col("least") <= col("bound") * _TOLERANCE_FACTOR)
