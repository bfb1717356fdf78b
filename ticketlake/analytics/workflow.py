"""Status and agency transitions and point-in-time snapshots, derived from ticket version history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
)

from ticketlake.functions.times import (
    HOUR,
    MICROSECOND,
    elapsed,
    month_number,
    month_from_number,
)
from ticketlake.operators.ranking import get_top_row
from ticketlake.plans.merging import LATEST_VERSION_ORDER


def summarize_transitions(status_history: DataFrame) -> DataFrame:
    """Count occurrences and distinct tickets per transition, with the mean hours spent in the previous state."""
    transitions = status_history.filter(~col("is_current")).groupBy(
        col("agency").alias("from_agency"),
        col("status").alias("from_status"),
        col("next_agency").alias("to_agency"),
        col("next_status").alias("to_status"),
    )
    return transitions.agg(
        count("*").alias("move_count"),
        count_distinct("ticket_id").alias("ticket_count"),
        avg(
            elapsed("valid_from", "valid_to", MICROSECOND) / (HOUR / MICROSECOND)
        ).alias("avg_wait_hours"),
    )


def build_month_start_snapshots(
    updates: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count tickets by agency and status as of the start of each month.

    Only a ticket's latest version before each cutoff is needed, so deduplicating first limits each window partition
    to one row per cutoff. Each remaining version is then forward-filled until the next one supersedes it.
    """
    first_index = month_number(lit(first_month))
    last_index = month_number(lit(last_month))
    versions = updates.dropna(subset="ticket_id").select(
        "ticket_id",
        "pulled_at",
        "update_id",
        "agency",
        "status",
        "closed_date",
        "due_date",
        greatest(month_number("pulled_at") + 1, first_index).alias("known_from"),
    )
    latest = get_top_row(
        versions.filter(col("known_from") <= last_index),
        ["ticket_id", "known_from"],
        LATEST_VERSION_ORDER,
    )
    next_known_from = lead("known_from").over(
        Window.partitionBy("ticket_id").orderBy("known_from")
    )
    snapshots = (
        latest.withColumn("known_until", coalesce(next_known_from - 1, last_index))
        .withColumn("month", explode(sequence("known_from", "known_until")))
        .withColumn("as_of_date", month_from_number("month"))
    )
    is_past_due = isnull("closed_date") & (
        col("due_date") < col("as_of_date").cast("timestamp_ntz")
    )
    return snapshots.groupBy("as_of_date", "agency", "status").agg(
        count("*").alias("ticket_count"),
        count_if(is_past_due).alias("past_due_tickets"),
    )
