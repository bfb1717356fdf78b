"""Entry points for running the data quality audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.months import SNAPSHOT, LoadCalendar
from ticketlake.plans.lookups import Lookups
from ticketlake.quality import (
    consistency,
    deliveries,
    drift,
    duplicates,
    lookups,
    profiling,
    reconciliation,
)
from ticketlake.sources.inputs import Inputs
from ticketlake.sources.lookup_files import AGENCY_FILE, read_lookup_file


def reconcile_source_lake(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Compare source and lake row counts to find the months that need reloading.

    Returns one row per month in the calendar, with both counts, their difference and the outcome.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_months(
        inputs.source(), inputs.landed(), calendar.all_months()
    )


def month_row_cap(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[int, ...] = (10, 1000, reconciliation.DEFAULT_ROW_LIMIT),
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Count the rows that a row limit on the monthly download would silently drop.

    Returns one row per month and limit, with the kept and dropped row counts and the last ID within the limit. The
    actual loads apply no limit.
    """
    return reconciliation.compute_row_limit_losses(
        Inputs(spark, data_dir).source(), calendar.all_months(), limits
    )


def landed_month_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lake's monthly files to detect overlaps and older schemas.

    Returns one row per month with its row count, creation time range, number of IDs shared with other months, and
    all-null columns.
    """
    return reconciliation.build_month_inventory(Inputs(spark, data_dir).landed())


def source_lake_ticket_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that differ between the source and the lake, even when row counts match.

    Returns one row per ticket whose statuses or closing times differ: not landed, withdrawn, closed since or changed.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_stale_tickets(inputs.source(), inputs.landed())


def reload_impact(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Measure how a full reload would change the published metrics, to judge whether it is worth the cost.

    Returns one row per year and agency, with requests, closures, closure rate and mean hours before and after the
    reload. Metrics are null on a side with no matching tickets. Nothing is written.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.compute_restated_metrics(
        inputs.source(), inputs.landed(), calendar.all_months()
    )


def landing_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that loading silently converts to null.

    Returns one row per source column, with counts of nulls, null tokens, cast failures and valid values, plus an
    example of a value that fails to cast.
    """
    return profiling.audit_cells(Inputs(spark, data_dir).source())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lake's string columns, as an initial check before relying on them.

    Returns one row per column: null count, exact distinct count, mode, maximum length and space-padded row count.
    """
    return profiling.profile_text_columns(Inputs(spark, data_dir).landed())


def monthly_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect category values that were renamed, added or removed at the source.

    Returns one row per landed month and category column, comparing its value distribution with that of the preceding
    twelve months.
    """
    return drift.compute_category_drift(Inputs(spark, data_dir).landed())


def lifecycle_anomalies(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Count invalid combinations of dates and status, which the reports use without validation.

    Returns one row per agency and check, such as closed before created or closed without a date.
    """
    return consistency.count_lifecycle_anomalies(
        Inputs(spark, data_dir).tickets(), calendar.today
    )


def location_point_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ticket's location string against its latitude and longitude columns.

    Returns one row per borough and outcome: the location is missing, is invalid, matches the coordinates, has them
    swapped or differs.
    """
    return consistency.check_points(Inputs(spark, data_dir).tickets())


def fill_borough_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a borough for tickets that lack one and are therefore excluded from borough metrics.

    Returns one row per such ticket, with the most common borough for its ZIP code and how strongly other tickets
    support it.
    """
    return consistency.infer_boroughs(Inputs(spark, data_dir).tickets())


def duplicate_ticket_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate tickets, which are excluded from all reports, to the tickets retained in their place.

    Returns each row dropped by deduplication, with the ticket that represents its incident.
    """
    return duplicates.find_dropped_duplicates(Inputs(spark, data_dir).tickets())


def duplicates_ignoring_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many duplicates exact matching misses because of case and whitespace differences.

    Returns one row per year and agency, with the row count and the exact and normalized incident counts.
    """
    return duplicates.compute_duplicate_rates(Inputs(spark, data_dir).tickets())


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agency lookup entries that maintainers need to add or correct.

    Returns one row per lookup key whose public view is unknown, with the reason and the affected row count.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.find_coverage_gaps(inputs.tickets(), inputs.agency_lookup())


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate lookup keys that inflate `multiple_tickets_count`.

    Returns one row per duplicate key, showing whether its entries conflict and how many extra rows a join produces.
    """
    inputs = Inputs(spark, data_dir)
    return lookups.find_duplicate_keys(
        inputs.tickets(), Lookups(inputs.agency_lookup(), inputs.housing_lookup())
    )


def lookup_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of the next agency lookup version, which also affects historical reports.

    Returns one row per year and lookup key whose public view would change, with the old and new values.
    """
    inputs = Inputs(spark, data_dir)
    new_lookup = read_lookup_file(inputs.read("lookup_lines"), AGENCY_FILE)
    return lookups.compute_revision_impact(
        inputs.tickets(), inputs.agency_lookup(), new_lookup
    )


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late updates arrive, which is the delay a watermark would have to allow for.

    Returns one row per pull date, with counts of duplicates and of updates over an hour, a day and a week late.
    """
    return deliveries.compute_delivery_delays(Inputs(spark, data_dir).updates())
