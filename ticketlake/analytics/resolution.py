"""Ticket resolution times and outcomes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    product,
    regr_slope,
    substring_index,
    when,
)

from ticketlake.functions.measures import (
    is_closed,
    is_resolved,
    percent,
    resolution_hours,
)
from ticketlake.functions.times import (
    DAY,
    elapsed,
    midnight,
    month_number,
    month_of,
    year_of,
)
from ticketlake.operators.joins import join_summary
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.operators.ranking import greatest, smallest, top_rows

_AGENCY_PROBLEM_KEY = ("agency", "problem")

# Slopes below this magnitude are floating-point noise and are treated as zero.
_FLAT_SLOPE_TOLERANCE = 0.000001


def _get_resolved_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.filter(is_resolved()).withColumn(
        "resolution_hours", resolution_hours()
    )


def compute_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute exact percentiles of resolution hours per year, agency and problem, without interpolation."""
    resolved = _get_resolved_tickets(tickets).withColumn(
        "report_year", year_of("created_date")
    )
    percentiles = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}
    summary = exact_percentiles(
        resolved, ["report_year", *_AGENCY_PROBLEM_KEY], "resolution_hours", percentiles
    )
    return summary.withColumnRenamed("row_count", "closed_rows")


def find_outliers(
    tickets: DataFrame, min_rows: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return tickets whose resolution time exceeds Q3 + `iqr_multiplier` * IQR for their agency and problem."""
    resolved = _get_resolved_tickets(tickets).select(
        "ticket_id", *_AGENCY_PROBLEM_KEY, "created_date", "resolution_hours"
    )
    quartiles = exact_percentiles(
        resolved, _AGENCY_PROBLEM_KEY, "resolution_hours", {"q1": 25, "q3": 75}
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.filter(col("row_count") >= min_rows).select(
        *_AGENCY_PROBLEM_KEY, upper_fence.alias("fence_hours")
    )
    return join_summary(resolved, fences, _AGENCY_PROBLEM_KEY).filter(
        col("resolution_hours") > col("fence_hours")
    )


def compute_trends(tickets: DataFrame, min_months: int = 3) -> DataFrame:
    """Compute the least-squares slope of monthly mean resolution time per agency and problem, in hours per year."""
    monthly_means = (
        _get_resolved_tickets(tickets)
        .groupBy(*_AGENCY_PROBLEM_KEY, month_of("created_date").alias("month"))
        .agg(avg("resolution_hours").alias("hours"))
    )
    slope = 12 * regr_slope("hours", month_number("month"))
    trends = monthly_means.groupBy(*_AGENCY_PROBLEM_KEY).agg(
        count("*").alias("month_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        avg("hours").alias("mean_hours"),
        when(F.abs(slope) >= _FLAT_SLOPE_TOLERANCE, slope)
        .otherwise(0.0)
        .alias("hours_per_year"),
    )
    return trends.filter(col("month_count") >= min_months)


def compute_survival_curves(tickets: DataFrame, today: date) -> DataFrame:
    """Compute Kaplan-Meier time-to-close curves per agency. Tickets still open as of `today` are right-censored."""
    cutoff = midnight(today)
    closed_before_cutoff = col("closed_date") < cutoff
    counts_by_age = (
        tickets.filter(
            (col("created_date") < cutoff) & (isnull("closed_date") | is_resolved())
        )
        .groupBy(
            "agency",
            elapsed("created_date", least("closed_date", cutoff), DAY).alias(
                "age_days"
            ),
        )
        .agg(
            count("*").alias("rows"),
            count_if(closed_before_cutoff).alias("closed_rows"),
        )
    )
    agency_window = Window.partitionBy("agency")
    risk_table = counts_by_age.withColumn(
        "at_risk", F.sum("rows").over(agency_window.orderBy(desc("age_days")))
    )
    survival_prob = product(1 - col("closed_rows") / col("at_risk")).over(
        agency_window.orderBy("age_days")
    )
    return risk_table.filter(col("closed_rows") > 0).select(
        "agency",
        "age_days",
        "at_risk",
        "closed_rows",
        survival_prob.alias("still_open"),
    )


def get_top_outcomes(tickets: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most common first sentences of closed tickets' resolution descriptions per agency and problem."""
    counts = (
        tickets.filter(is_closed() & col("resolution_description").isNotNull())
        .groupBy(
            *_AGENCY_PROBLEM_KEY,
            substring_index("resolution_description", ".", 1).alias("outcome")
        )
        .agg(count("*").alias("row_count"))
    )
    # Free text has unbounded cardinality, so compute totals with an aggregation instead of a window over the group.
    totals = counts.groupBy(*_AGENCY_PROBLEM_KEY).agg(
        F.sum("row_count").alias("answers")
    )
    top_outcomes = top_rows(
        counts, _AGENCY_PROBLEM_KEY, [greatest("row_count"), smallest("outcome")], top_n
    )
    return join_summary(top_outcomes, totals, _AGENCY_PROBLEM_KEY).select(
        *_AGENCY_PROBLEM_KEY,
        "rank_no",
        "outcome",
        "row_count",
        percent("row_count", "answers").alias("share_pct")
    )
