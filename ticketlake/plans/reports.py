"""Performance reports. The input has one row per incident, and null dimension values form their own groups.

A ticket is counted in the period it was created, even if it was closed much later.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketlake.functions.measures import performance_measures
from ticketlake.functions.times import month_of, year_of

DIMENSIONS = ("borough", "agency", "problem")


def monthly_figures(incidents: DataFrame, *extra_dimensions: str) -> DataFrame:
    """Compute requests, closures, closure rate and mean resolution hours per month, borough, agency and problem."""
    month = month_of("created_date").alias("report_month")
    return incidents.groupBy(month, *map(col, (*DIMENSIONS, *extra_dimensions))).agg(
        *performance_measures()
    )


def monthly_report(enriched_incidents: DataFrame) -> DataFrame:
    """Compute the monthly metrics with public visibility as an additional dimension."""
    return monthly_figures(enriched_incidents, "is_public_view")


def annual_report(incidents: DataFrame) -> DataFrame:
    """Compute requests, closures and mean resolution hours per year, borough, agency and problem."""
    year = year_of("created_date").alias("report_year")
    return (
        incidents.groupBy(year, *map(col, DIMENSIONS))
        .agg(*performance_measures())
        .drop("closure_rate_pct")
    )
