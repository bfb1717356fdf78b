"""Daily backlog counts and aging of open tickets."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)

from ticketlake.functions.measures import is_closed, is_resolved
from ticketlake.functions.times import DAY, EPOCH, day_of, elapsed, midnight
from ticketlake.operators.expand import fill_slots

# Inclusive lower bound of each age bucket, in days.
AGE_BUCKET_BOUNDS = (0, 7, 30, 90, 365)


def compute_daily_backlog(
    tickets_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened tickets, closed tickets and the end-of-day backlog per agency and day.

    The backlog is a running total of open events minus close events, which avoids a row per ticket per open day.
    """
    start_day = (start_date - EPOCH).days
    end_day = (end_date - EPOCH).days
    # Clamp out-of-range events to one extra day at each end of the range.
    clamped_day = least(
        greatest(unix_date(day_of("time")), lit(start_day - 1)), lit(end_day + 1)
    )
    events_df = (
        tickets_df.filter(
            col("created_date").isNotNull() & (isnull("closed_date") | is_resolved())
        )
        .select(
            "agency",
            posexplode(array("created_date", "closed_date")).alias("closes", "time"),
        )
        .dropna(subset="time")
        .groupBy("agency", clamped_day.alias("day"))
        .agg(
            F.sum(1 - col("closes")).alias("opened_rows"),
            F.sum("closes").alias("closed_rows"),
        )
    )
    daily_df = fill_slots(
        events_df,
        ["agency"],
        "day",
        start_day - 1,
        end_day + 1,
        ["opened_rows", "closed_rows"],
    )
    backlog = F.sum(col("opened_rows") - col("closed_rows")).over(
        Window.partitionBy("agency").orderBy("day")
    )
    report_day = date_from_unix_date("day").alias("report_day")
    backlog_df = daily_df.select(
        "agency", report_day, "opened_rows", "closed_rows", backlog.alias("backlog")
    )
    return backlog_df.filter(col("report_day").between(start_date, end_date))


def _age_bucket(age_days: Column) -> Column:
    bounded_buckets = (
        when(age_days < upper, f"{lower}-{upper - 1}")
        for lower, upper in pairwise(AGE_BUCKET_BOUNDS)
    )
    return coalesce(*bounded_buckets, lit(f"{AGE_BUCKET_BOUNDS[-1]}+"))


def compute_backlog_aging(tickets_df: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate tickets open at the start of `as_of_date` by agency, borough and age bucket, with each group's oldest."""
    cutoff = midnight(as_of_date)
    is_open = (
        (col("created_date") < cutoff)
        & ~is_closed()
        & (isnull("closed_date") | (col("closed_date") >= cutoff))
    )
    age_days = elapsed("created_date", cutoff, DAY)
    oldest_ticket = F.min(struct("created_date", isnull("ticket_id"), "ticket_id"))
    return (
        tickets_df.filter(is_open)
        .groupBy("agency", "borough", _age_bucket(age_days).alias("age_band"))
        .agg(
            count("*").alias("open_rows"),
            count_if(col("due_date") < cutoff).alias("past_due_rows"),
            avg(age_days).alias("avg_age_days"),
            oldest_ticket["ticket_id"].alias("oldest_ticket_id"),
        )
    )
