"""Decomposition of year-over-year changes in each agency's mean resolution time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, explode, least, when

from ticketlake.functions.measures import resolution_hours
from ticketlake.functions.times import year_of
from ticketlake.operators.joins import join_summary

_AGENCY_YEAR_KEY = ["agency", "report_year"]


def decompose_resolution_change(incidents_df: DataFrame) -> DataFrame:
    """Compute the mix effect (`mix_hours`) and rate effect (`speed_hours`) per agency, year and problem.

    The changes in a problem's share and mean resolution time are each weighted by the other's two-year average
    (Kitagawa, 1955), so the effects summed over an agency's problems equal the change in its mean. A problem that
    occurs in only one year is assumed to have the same mean resolution time in both.
    """
    durations_df = incidents_df.withColumn("hours", resolution_hours()).dropna(
        subset="hours"
    )
    yearly_df = durations_df.groupBy(
        "agency", year_of("created_date").alias("year"), "problem"
    ).agg(count("*").alias("rows"), avg("hours").alias("mean"))
    year = col("year")
    row_count = col("rows")
    mean_hours = col("mean")
    is_report_year = col("report_year") == year
    yoy_df = (
        yearly_df.withColumn("report_year", explode(array(year, year + 1)))
        .groupBy(*_AGENCY_YEAR_KEY, "problem")
        .agg(
            F.sum(when(is_report_year, row_count).otherwise(0)).alias("dated_rows"),
            F.sum(when(~is_report_year, row_count).otherwise(0)).alias("prior_rows"),
            F.max(when(is_report_year, mean_hours)).alias("avg_hours"),
            F.max(when(~is_report_year, mean_hours)).alias("prior_avg_hours"),
        )
    )
    totals_df = yoy_df.groupBy(*_AGENCY_YEAR_KEY).agg(
        F.sum("dated_rows").alias("all"), F.sum("prior_rows").alias("prior_all")
    )
    share = col("dated_rows") / col("all")
    prior_share = col("prior_rows") / col("prior_all")
    hours = coalesce("avg_hours", "prior_avg_hours")
    prior_hours = coalesce("prior_avg_hours", "avg_hours")
    return join_summary(
        yoy_df, totals_df.filter(least("all", "prior_all") > 0), _AGENCY_YEAR_KEY
    ).select(
        *yoy_df.columns,
        ((share - prior_share) * (hours + prior_hours) / 2).alias("mix_hours"),
        ((hours - prior_hours) * (share + prior_share) / 2).alias("speed_hours"),
    )
