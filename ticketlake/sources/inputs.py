"""Input tables in a data directory, each stored as a Parquet file or directory named `<table>.parquet`.

Schemas are declared rather than inferred, so no Spark job is needed to read footers and missing columns read as null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketlake.schema import LAKE_SCHEMA, RAW_SCHEMA, UPDATE_SCHEMA, WAREHOUSE_NAMES

LINES_SCHEMA = "file_name string, line_no bigint, line string"
SELECTIONS_SCHEMA = "selection_id bigint, report_level string, agencies array<string>, start_date date, end_date date"

SCHEMAS = {
    "source_requests": RAW_SCHEMA,
    "landed_requests": LAKE_SCHEMA,
    "request_updates": UPDATE_SCHEMA,
    "extract_lines": LINES_SCHEMA,
    "lookup_lines": LINES_SCHEMA,
    "agency_complaint_details": (
        "agency string, complaint_type string, descriptor string, public_view string, location_type string"
    ),
    "housing_complaint_details": "complaint_type string, descriptor string, bmp string",
    "dashboard_selections": SELECTIONS_SCHEMA,
}


def to_warehouse_names(df: DataFrame) -> DataFrame:
    """Rename source columns to the names used by the warehouse and all analyses."""
    return df.withColumnsRenamed(WAREHOUSE_NAMES)


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def source(self) -> DataFrame:
        """Read the open-data service's raw records, with all columns as strings."""
        return self.read("source_requests")

    def landed(self) -> DataFrame:
        """Read the typed monthly files published by previous loads, with source column names."""
        return self.read("landed_requests")

    def tickets(self) -> DataFrame:
        """Read the landed rows with warehouse column names."""
        return to_warehouse_names(self.landed())

    def updates(self) -> DataFrame:
        """Read one row per delivered version of a re-pulled ticket, with source column names."""
        return self.read("request_updates")

    def agency_lookup(self) -> DataFrame:
        """Read the loaded lookup table that defines which ticket types are publicly visible."""
        return to_warehouse_names(self.read("agency_complaint_details"))

    def housing_lookup(self) -> DataFrame:
        """Read the loaded lookup table that maps housing problems to building management programs."""
        df = to_warehouse_names(self.read("housing_complaint_details"))
        return df.withColumnRenamed("bmp", "building_management_program")
