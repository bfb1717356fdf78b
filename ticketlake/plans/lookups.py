"""Load the lookup tables and use them to enrich tickets.

A lookup may contain duplicate keys, so joining it directly would fan out tickets. The jobs instead join one aggregated
row per key and carry the entry count along wherever a published metric depends on the fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from ticketlake.operators.joins import join_lookup
from ticketlake.schema import HOUSING_AGENCY, UNKNOWN_VIEW
from ticketlake.sources.lookup_files import (
    AGENCY_FILE,
    HEADERS,
    HOUSING_FILE,
    read_lookup_file,
)
from ticketlake.sources.tables import Table

LOOKUP_KEY = ("agency", "problem", "problem_detail")
PROGRAM = "building_management_program"


@dataclass(frozen=True)
class Lookups:
    """The agency and housing lookups. The housing lookup applies only to tickets whose `agency` is `housing_agency`."""

    agency: DataFrame
    housing: DataFrame
    housing_agency: str = HOUSING_AGENCY

    def agency_entries(self) -> DataFrame:
        """Return the distinct agency lookup entries with a non-null `agency`."""
        valid_df = self.agency.filter(col("agency").isNotNull())
        return valid_df.select(*LOOKUP_KEY, "public_view", "location_type").distinct()

    def housing_entries(self) -> DataFrame:
        """Return the distinct housing lookup entries with a non-null `problem`, keyed like the agency lookup."""
        valid_df = self.housing.filter(col("problem").isNotNull()).withColumn(
            "agency", lit(self.housing_agency)
        )
        return valid_df.select(*LOOKUP_KEY, PROGRAM).distinct()


def load_lookups(
    lines: DataFrame, agency_table: Table, housing_table: Table
) -> Lookups:
    """Overwrite both lookup tables with the records from their source files.

    If a file is missing or blank but its table has entries, raise `FileNotFoundError` and leave both tables unchanged.
    """
    tables = {AGENCY_FILE: agency_table, HOUSING_FILE: housing_table}
    non_empty_lines = lines.filter(col("file_name").isin(*tables) & (col("line") != ""))
    non_empty_files = {
        name for (name,) in non_empty_lines.select("file_name").distinct().collect()
    }
    for name, table in tables.items():
        if (
            name not in non_empty_files
            and table.exists()
            and not table.read().isEmpty()
        ):
            raise FileNotFoundError(
                f"the lookup file {name} is missing or blank, so the loaded edition was kept"
            )
    return Lookups(
        agency_table.replace(read_lookup_file(lines, AGENCY_FILE)),
        housing_table.replace(read_lookup_file(lines, HOUSING_FILE)),
    )


def count_entries(lookups: Lookups) -> DataFrame:
    """Return the distinct keyed records of both lookups, with each record's occurrence count as `copies`."""
    agency = lookups.agency.filter(col("agency").isNotNull()).withColumn(
        "lookup", lit("agency")
    )
    housing = lookups.housing.filter(col("problem").isNotNull()).withColumn(
        "lookup", lit("housing")
    )
    return (
        agency.unionByName(housing)
        .groupBy("lookup", *HEADERS.values())
        .agg(count("*").alias("copies"))
    )


def _view_or_unknown(column: str):
    return coalesce(column, lit(UNKNOWN_VIEW))


def with_public_view(
    df: DataFrame, agency_lookup: DataFrame, name: str = "is_public_view"
) -> DataFrame:
    """Add the minimum `public_view` of each row's lookup matches, treating a null value or no match as `Unknown`."""
    views = agency_lookup.groupBy(*LOOKUP_KEY).agg(
        F.min(_view_or_unknown("public_view")).alias(name)
    )
    return join_lookup(df, views, LOOKUP_KEY).withColumn(name, _view_or_unknown(name))


def enrich(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Add `is_public_view` and the housing program without join fan-out.

    `lookup_matches` is the number of rows that `enrich_with_every_entry` would produce for the ticket.
    """
    views = lookups.agency_entries().withColumn(
        "is_public_view", _view_or_unknown("public_view")
    )
    programs = lookups.housing_entries().withColumn("is_housing", lit(True))
    match_count = greatest(count("is_public_view"), lit(1)) * greatest(
        count("is_housing"), lit(1)
    )
    lookup_df = (
        views.unionByName(programs, allowMissingColumns=True)
        .groupBy(*LOOKUP_KEY)
        .agg(
            F.min("is_public_view").alias("is_public_view"),
            F.min(PROGRAM).alias(PROGRAM),
            match_count.alias("lookup_matches"),
        )
    )
    return join_lookup(tickets, lookup_df, LOOKUP_KEY).fillna(
        {"is_public_view": UNKNOWN_VIEW, "lookup_matches": 1}
    )


def enrich_with_every_entry(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per ticket and combination of matching lookup entries, exposing every candidate value."""
    views = lookups.agency_entries().select(
        *LOOKUP_KEY, col("public_view").alias("is_public_view")
    )
    joined_df = join_lookup(
        join_lookup(tickets, views, LOOKUP_KEY), lookups.housing_entries(), LOOKUP_KEY
    )
    return joined_df.withColumn("is_public_view", _view_or_unknown("is_public_view"))
