"""Audit the rows that deduplication drops and the duplicates it misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ticketlake.functions.measures import percent
from ticketlake.functions.text import normalize_text
from ticketlake.functions.times import year_of
from ticketlake.operators.expand import repeat_rows
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ranking import get_top_row_with_totals
from ticketlake.plans.incidents import DEDUP_ORDER, REPORT_COLUMNS
from ticketlake.schema import INCIDENT_KEY

_FREE_TEXT_COLUMNS = (
    "problem",
    "problem_detail",
    "additional_details",
    "incident_address",
)


def find_dropped_duplicates(tickets: DataFrame) -> DataFrame:
    """Return every row dropped by deduplication, with the retained ticket and the size of its duplicate group."""
    output_cols = ("ticket_id", "status", "closed_date")
    df = tickets.select(*REPORT_COLUMNS)
    groups = (
        get_top_row_with_totals(df, INCIDENT_KEY, DEDUP_ORDER, group_rows=count("*"))
        .filter(col("group_rows") > 1)
        .select(*INCIDENT_KEY, struct(*output_cols).alias("kept"), "group_rows")
    )
    # Exact copies of the retained row are indistinguishable, so count identical rows and subtract the retained one.
    counts = (
        join_summary(df, groups, INCIDENT_KEY)
        .groupBy(*INCIDENT_KEY, *output_cols, "kept", "group_rows")
        .count()
    )
    dropped = counts.select(
        *output_cols,
        col("kept.ticket_id").alias("kept_ticket_id"),
        col("kept.closed_date").alias("kept_closed_date"),
        "group_rows",
        (col("count") - (struct(*output_cols) == col("kept")).cast("int")).alias(
            "copies"
        ),
    )
    return repeat_rows(dropped, "copies")


def compute_duplicate_rates(tickets: DataFrame) -> DataFrame:
    """Count rows and incidents per year and agency, with and without normalizing case and whitespace."""
    exact_counts = tickets.groupBy(*INCIDENT_KEY).agg(count("*").alias("rows"))
    normalized_counts = (
        exact_counts.withColumns(
            {name: normalize_text(col(name)) for name in _FREE_TEXT_COLUMNS}
        )
        .groupBy(*INCIDENT_KEY)
        .agg(F.sum("rows").alias("rows"), count("*").alias("spellings"))
    )
    return normalized_counts.groupBy(
        year_of("created_date").alias("report_year"), "agency"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("spellings").alias("exact_incidents"),
        count("*").alias("loose_incidents"),
        percent(F.sum("rows") - count("*"), F.sum("rows")).alias("duplicate_pct"),
    )
