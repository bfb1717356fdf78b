"""Shared metric definitions that keep "closed" and "resolution time" consistent across all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    try_multiply,
    when,
)

from ticketlake.functions.times import HOUR, elapsed
from ticketlake.schema import CLOSED


def is_closed() -> Column:
    """Return whether the status is exactly `Closed`. Null-safe: a ticket with a null status is not closed."""
    return col("status").eqNullSafe(CLOSED)


def is_resolved() -> Column:
    """Return whether a ticket's `closed_date` is at or after its `created_date`, regardless of status."""
    return col("closed_date") >= col("created_date")


def belongs_to_department(department: str) -> Column:
    """Return whether either agency column equals the department's full name."""
    return (col("agency") == department) | (col("agency_name") == department)


def resolution_hours() -> Column:
    """Return whole hours from creation to closing; negative if the dates are reversed, null for open tickets."""
    return elapsed("created_date", "closed_date", HOUR)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def performance_measures() -> list[Column]:
    """Return the performance report aggregates. Tickets with a null id can count as closed but not toward the total."""
    total = count("ticket_id")
    closed = count_if(is_closed())
    return [
        total.alias("total_requests"),
        closed.alias("closed_requests"),
        percent(closed, total).alias("closure_rate_pct"),
        avg(resolution_hours()).alias("avg_resolution_hours"),
    ]


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to a struct with the most frequent non-null value. Ties go to the smallest value."""
    ranked = struct(
        (-col(count_col)).alias("rank"),
        col(value_col).alias("value"),
        col(count_col).alias("rows"),
    )
    return F.min(when(col(value_col).isNotNull(), ranked))
