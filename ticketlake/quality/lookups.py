"""Audits of the manually maintained lookup tables, weighted by the number of affected tickets.

Tickets are pre-aggregated by lookup key, so only the counts are joined to the lookups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    exists,
    isnull,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from ticketlake.functions.text import capitals
from ticketlake.functions.times import year_of
from ticketlake.plans.lookups import LOOKUP_KEY, PROGRAM, Lookups, with_public_view

_KEY = list(LOOKUP_KEY)


def find_coverage_gaps(tickets: DataFrame, agency_lookup: DataFrame) -> DataFrame:
    """Return the tickets' lookup keys that have no public view in the agency lookup, with the reason."""
    normalized_key = {f"loose_{name}": capitals(trim(name)) for name in _KEY}
    ticket_counts = tickets.groupBy(*_KEY).agg(
        count("*").alias("row_count"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )
    lookup_counts = agency_lookup.groupBy(*_KEY).agg(
        count("public_view").alias("values")
    )
    normalized_counts = (
        agency_lookup.withColumns(normalized_key)
        .groupBy(*normalized_key)
        .agg(count("*").alias("near_entries"))
    )
    gaps = (
        ticket_counts.join(lookup_counts, _KEY, "left")
        .filter(zeroifnull("values") == 0)
        .withColumns(normalized_key)
        .join(normalized_counts, list(normalized_key), "left")
    )
    reason = (
        when(exists(array(*_KEY), isnull), "null_key")
        .when(col("values").isNotNull(), "no_value")
        .when(col("near_entries").isNotNull(), "spelling")
        .otherwise("unlisted")
    )
    return gaps.select(
        *_KEY, reason.alias("reason"), "row_count", "first_created", "last_created"
    )


def find_duplicate_keys(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Return duplicate lookup keys and the fan-out (`extra_rows`) they would cause in a plain join with tickets."""
    agency = lookups.agency_entries().select(lit("agency"), *_KEY, "public_view")
    housing = lookups.housing_entries().select(lit("housing"), *_KEY, PROGRAM)
    duplicates = (
        agency.union(housing)
        .toDF("lookup", *_KEY, "value")
        .dropna(subset=_KEY)
        .groupBy("lookup", *_KEY)
        .agg(
            count("*").alias("entries"),
            count_distinct(struct("value")).alias("distinct_values"),
        )
        .filter(col("entries") > 1)
    )
    ticket_rows = zeroifnull("count")
    return duplicates.join(tickets.groupBy(*_KEY).count(), _KEY, "left").select(
        *duplicates.columns,
        ticket_rows.alias("ticket_rows"),
        (ticket_rows * (col("entries") - 1)).alias("extra_rows"),
    )


def compute_revision_impact(
    tickets: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Count the rows whose public view would change under a new agency lookup version, by year and lookup key."""
    counts = tickets.groupBy(year_of("created_date").alias("report_year"), *_KEY).agg(
        count("*").alias("row_count")
    )
    joined = with_public_view(
        with_public_view(counts, old_lookup, "old_view"), new_lookup, "new_view"
    )
    changed = joined.filter(col("old_view") != col("new_view"))
    return changed.select("report_year", *_KEY, "old_view", "new_view", "row_count")
