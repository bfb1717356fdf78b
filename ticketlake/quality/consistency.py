"""Cross-column consistency checks for tickets, and imputation of missing boroughs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, isnull, when

from ticketlake.functions.measures import weighted_mode, is_closed, percent
from ticketlake.functions.times import midnight
from ticketlake.operators.joins import join_summary
from ticketlake.plans.staging import with_point
from ticketlake.schema import UNSPECIFIED_BOROUGH


def count_lifecycle_anomalies(tickets: DataFrame, today: date) -> DataFrame:
    """Count rows with inconsistent dates or status, per agency and check."""
    created = col("created_date")
    closed = col("closed_date")
    checks = {
        "closed_before_created": closed < created,
        "closed_instantly": closed == created,
        "closed_in_future": closed >= midnight(today),
        "closed_without_date": is_closed() & closed.isNull(),
        "dated_but_not_closed": ~is_closed() & closed.isNotNull(),
    }
    anomaly_counts = (count_if(check).alias(name) for name, check in checks.items())
    per_agency = tickets.groupBy("agency").agg(
        count("*").alias("rows"), *anomaly_counts
    )
    return per_agency.unpivot(
        ["agency", "rows"], list(checks), "check_name", "flagged_rows"
    ).select(
        "agency",
        "check_name",
        "flagged_rows",
        percent("flagged_rows", "rows").alias("flagged_pct"),
    )


def check_points(tickets: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """Compare the parsed `location` with the latitude and longitude columns, and count the results per borough."""
    lon, lat = col("point.lon"), col("point.lat")

    def matches(longitude: Column, latitude: Column) -> Column:
        return (F.abs(longitude - col("longitude")) <= tolerance) & (
            F.abs(latitude - col("latitude")) <= tolerance
        )

    def is_missing(name: str) -> Column:
        return isnull(name) | isnan(name)

    status = (
        when(isnull("location"), "no_location")
        .when(isnull("point"), "invalid")
        .when(is_missing("latitude") | is_missing("longitude"), "no_degrees")
        .when(matches(lon, lat), "agrees")
        .when(matches(lat, lon), "swapped")
        .otherwise("differs")
    )
    counts = (
        with_point(tickets)
        .groupBy("borough", status.alias("verdict"))
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share_pct",
        percent("row_count", F.sum("row_count").over(Window.partitionBy("borough"))),
    )


def infer_boroughs(tickets: DataFrame) -> DataFrame:
    """Return rows with an unknown borough, adding the most frequent borough for their ZIP code and its support."""
    has_borough = col("borough").isNotNull() & (col("borough") != UNSPECIFIED_BOROUGH)
    mode = weighted_mode("borough", "count")
    borough_by_zip = (
        tickets.filter(has_borough & col("incident_zip").isNotNull())
        .groupBy("incident_zip", "borough")
        .count()
        .groupBy("incident_zip")
        .agg(
            mode["value"].alias("filled_borough"),
            mode["rows"].alias("support_rows"),
            percent(mode["rows"], F.sum("count")).alias("support_pct"),
        )
    )
    missing_borough = tickets.filter(~has_borough).select(
        "ticket_id", "incident_zip", "borough"
    )
    return join_summary(missing_borough, borough_by_zip, ["incident_zip"], "left")
