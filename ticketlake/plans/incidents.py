"""Deduplicate tickets into incidents, so that an incident reported by several people is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from ticketlake.operators.joins import join_summary
from ticketlake.operators.ranking import (
    get_top_row,
    get_top_row_with_totals,
    greatest,
    smallest,
)
from ticketlake.plans.lookups import PROGRAM, Lookups, enrich
from ticketlake.schema import INCIDENT_KEY

# Keep the most recently closed ticket of each incident. The other columns are deterministic tie-breakers.
DEDUP_ORDER = (
    greatest("closed_date"),
    smallest("ticket_id"),
    smallest("status"),
    smallest("borough"),
)

REPORT_COLUMNS = (*INCIDENT_KEY, *(sort_key.column for sort_key in DEDUP_ORDER))


def deduplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Return one ticket per incident, pruned to the report columns to avoid shuffling long text fields."""
    return get_top_row(tickets.select(*REPORT_COLUMNS), INCIDENT_KEY, DEDUP_ORDER)


def deduplicate(tickets: DataFrame) -> DataFrame:
    """Return one ticket per incident with all columns, plus the incident's count of non-null ids as `report_count`."""
    return get_top_row_with_totals(
        tickets, INCIDENT_KEY, DEDUP_ORDER, report_count=count("ticket_id")
    )


def build_intermediate(staging: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the intermediate table, with one enriched ticket per incident.

    `multiple_tickets_count` is defined over the tickets joined to every matching lookup entry. The lookup key is part
    of the incident key, so all tickets of an incident match the same entries. The count is therefore a product, and
    the lookups can be joined after deduplication without materializing the join fan-out.
    """
    ticket_count = (col("report_count") * col("lookup_matches")).alias(
        "multiple_tickets_count"
    )
    return enrich(deduplicate(staging), lookups).select(
        *staging.columns, "is_public_view", PROGRAM, ticket_count
    )


def with_report_count(
    tickets: DataFrame, name: str = "multiple_tickets_count"
) -> DataFrame:
    """Add a column with the count of non-null ticket ids in each row's incident."""
    # Most incidents have a single row, whose count can be derived directly. Only multi-row incidents are joined back.
    duplicate_counts = (
        tickets.groupBy(*INCIDENT_KEY)
        .agg(count("*").alias("group_rows"), count("ticket_id").alias(name))
        .filter(col("group_rows") > 1)
        .drop("group_rows")
    )
    fallback = col("ticket_id").isNotNull().cast("long")
    return join_summary(tickets, duplicate_counts, INCIDENT_KEY, "left").withColumn(
        name, coalesce(name, fallback)
    )
