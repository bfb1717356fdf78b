"""The ticket data model: columns, schemas for each layer, and special values."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Ticket columns in the order returned by the city's open-data service.
TICKET_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "descriptor_2",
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
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "police_precinct",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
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
    "latitude",
    "longitude",
    "location",
)

X = "x_coordinate_state_plane"
Y = "y_coordinate_state_plane"

# Columns cast to non-string types on landing. IDs, ZIP codes and lot numbers stay strings to preserve leading zeros.
LANDED_TYPES = {
    "created_date": TimestampNTZType(),
    "closed_date": TimestampNTZType(),
    "due_date": TimestampNTZType(),
    "resolution_action_updated_date": TimestampNTZType(),
    "council_district": LongType(),
    X: LongType(),
    Y: LongType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
}

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in TICKET_COLUMNS])
TYPED_SCHEMA = StructType(
    [StructField(name, LANDED_TYPES.get(name, StringType())) for name in TICKET_COLUMNS]
)
LAKE_SCHEMA = StructType([*TYPED_SCHEMA, StructField("file_month", DateType())])
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("pulled_at", TimestampNTZType()),
        *TYPED_SCHEMA,
    ]
)

# Maps source column names to the clearer names used in the warehouse.
WAREHOUSE_NAMES = {
    "unique_key": "ticket_id",
    "complaint_type": "problem",
    "descriptor": "problem_detail",
    "descriptor_2": "additional_details",
}

# Deduplication key: tickets that match on all of these columns (null-safe) report the same incident. The timestamp
# comes first because Spark's sort compares a prefix of the first key before full rows, and timestamps rarely tie.
INCIDENT_KEY = (
    "created_date",
    "problem",
    "problem_detail",
    "additional_details",
    "agency",
    "incident_address",
    X,
    Y,
)

# Null tokens and other values with special meaning.
NULL_TOKENS = ("NA", "N/A", "")
OPEN = "Open"
CLOSED = "Closed"
UNKNOWN_VIEW = "Unknown"
UNSPECIFIED_BOROUGH = "Unspecified"
HOUSING_AGENCY = "Department of Housing Preservation and Development"
