"""The staging table: all landed rows with warehouse column names and types, partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from ticketlake.functions.points import valid_point_or_null, parse_wkt_point
from ticketlake.functions.times import day_of
from ticketlake.schema import X, Y
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.tables import Table

COORDINATE_TYPE = DecimalType(38, 9)

# The published column order.
STAGING_COLUMNS = (
    "ticket_id",
    "created_date",
    "closed_date",
    "due_date",
    "resolution_action_updated_date",
    "agency",
    "agency_name",
    "problem",
    "problem_detail",
    "additional_details",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "facility_type",
    "status",
    "resolution_description",
    "community_board",
    "council_district",
    "police_precinct",
    "bbl",
    "borough",
    X,
    Y,
    "latitude",
    "longitude",
    "location_lon",
    "location_lat",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "vehicle_type",
    "taxi_company_borough",
    "taxi_pick_up_location",
    "bridge_highway_name",
    "bridge_highway_direction",
    "road_ramp",
    "bridge_highway_segment",
    "created_day",
)


def open_staging(spark: SparkSession, path: str) -> Table:
    """Open the staging table at `path`, partitioned by day (plus a null partition), sorted by problem and borough."""
    return Table(
        spark, path, partition_by="created_day", cluster_by=("problem", "borough")
    )


def with_point(df: DataFrame) -> DataFrame:
    """Parse the WKT in `location` into a `point` struct (`lon`, `lat`), or null if it is not a valid point."""
    # Parse and validate separately so the regex runs once per coordinate instead of once per check.
    return df.withColumn("point", parse_wkt_point(col("location"))).withColumn(
        "point", valid_point_or_null(col("point"))
    )


def stage(landed: DataFrame) -> DataFrame:
    """Rename columns, cast the coordinates to decimal and parse the location. No rows are added or dropped."""
    coordinates = {
        name: col(name).try_cast(COORDINATE_TYPE)
        for name in (X, Y, "latitude", "longitude")
    }
    derived = {
        "location_lon": col("point.lon"),
        "location_lat": col("point.lat"),
        "created_day": day_of("created_date"),
    }
    return (
        with_point(to_warehouse_names(landed))
        .withColumns(coordinates | derived)
        .select(*STAGING_COLUMNS)
    )


def find_tickets(
    staging: DataFrame,
    first_day: date,
    last_day: date,
    problems: Sequence[str],
    borough: str,
) -> DataFrame:
    """Filter tickets by date range, problem and borough. Dates prune partitions; other filters skip Parquet pages."""
    in_range = col("created_day").between(first_day, last_day)
    return staging.filter(
        in_range & col("problem").isin(list(problems)) & (col("borough") == borough)
    )
