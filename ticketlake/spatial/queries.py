"""Query entry points that run the spatial analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.inputs import Inputs
from ticketlake.spatial import depots, districts, grid
from ticketlake.spatial.clusters import clusters
from ticketlake.spatial.forerunners import find_prior_reports


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heat map of requests on a grid of 1000-foot cells.

    Returns one row per non-empty cell, with its top problem, neighborhood request count and a local peak flag.
    """
    return grid.compute_density(Inputs(spark, data_dir).tickets())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot regions of arbitrary shape.

    Returns one row per region of adjacent 500-foot cells with at least average volume, with its size and center.
    """
    return grid.find_hotspot_regions(Inputs(spark, data_dir).tickets())


def nearby_earlier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-duplicates that exact deduplication misses because their location or time differs slightly.

    Returns one row per ticket whose problem was reported within 300 feet in the preceding hour, with the latest
    such report.
    """
    return find_prior_reports(Inputs(spark, data_dir).tickets())


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into incidents by proximity instead of exact matching.

    Reports of the same problem within 300 feet and one hour are linked transitively. Returns one row per ticket,
    with its cluster and the cluster size.
    """
    return clusters(Inputs(spark, data_dir).tickets())


def crew_depot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest eight crew depot locations that keep travel distances short.

    Returns one row per depot, with its location after ten k-means iterations, request count and mean distance.
    """
    return depots.place_depots(Inputs(spark, data_dir).tickets())


def nearest_site_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing council districts so that district metrics cover all years.

    Returns one row per ticket without a district, with the nearest location that has one, its district and the distance.
    """
    return districts.fill_districts(Inputs(spark, data_dir).tickets())
