"""Crew depot placement using k-means on request locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, sqrt

from ticketlake.operators.kmeans import assign_clusters, fit_kmeans
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.scratch import materialize
from ticketlake.spatial.grid import get_located_tickets, with_cells

_SITE_SCHEMA = "depot_no bigint, site_x double, site_y double"


def place_depots(
    tickets: DataFrame,
    num_depots: int = 8,
    iterations: int = 10,
    seed_cell_feet: int = 10_000,
) -> DataFrame:
    """Return depot sites with request count and mean distance, using k-means seeded at the densest cells' centres."""
    spark = tickets.sparkSession
    # Tickets at the same position always share a depot, so iterate over distinct positions weighted by ticket count.
    positions = materialize(
        get_located_tickets(tickets).groupBy("x", "y").agg(count("*").alias("weight"))
    )
    points = positions.select(
        array("x", "y").cast("array<double>").alias("vector"), "weight"
    )

    cells = (
        with_cells(positions, seed_cell_feet)
        .groupBy("cell_x", "cell_y")
        .agg(F.sum("weight").alias("rows"))
    )
    densest_cells = cells.orderBy(desc("rows"), "cell_x", "cell_y").take(num_depots)
    if not densest_cells:
        return create_literal_df(
            spark, [], f"{_SITE_SCHEMA}, request_count bigint, avg_distance_feet double"
        )
    seeds = [
        ((cell.cell_x + 0.5) * seed_cell_feet, (cell.cell_y + 0.5) * seed_cell_feet)
        for cell in densest_cells
    ]
    centroids = fit_kmeans(points, seeds, iterations)

    sites = create_literal_df(
        spark,
        [(depot_no, *centroid) for depot_no, centroid in enumerate(centroids, 1)],
        _SITE_SCHEMA,
    )
    depot_stats = (
        assign_clusters(points, centroids)
        .groupBy((col("cluster") + 1).alias("depot_no"))
        .agg(
            F.sum("weight").alias("request_count"),
            (F.sum(col("weight") * sqrt("squared_distance")) / F.sum("weight")).alias(
                "avg_distance_feet"
            ),
        )
    )
    return sites.join(depot_stats, "depot_no", "left").fillna({"request_count": 0})
