"""Analytics query entry points that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlake.analytics import (
    addresses,
    backlog,
    performance,
    resolution,
    sampling,
    sketches,
    volume,
    workflow,
)
from ticketlake.analytics.changes import decompose_resolution_change
from ticketlake.functions.times import DAY
from ticketlake.months import SNAPSHOT, LoadCalendar
from ticketlake.plans.history import build_status_history
from ticketlake.plans.incidents import deduplicate_tickets
from ticketlake.sources.inputs import Inputs, to_warehouse_names
from ticketlake.sources.scratch import scratch_path
from ticketlake.sources.tables import Table


def performance_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance subtotals by year, borough and agency, since report averages cannot be re-aggregated.

    Returns one row per cube group, computed from deduplicated tickets. Grouping flags mark the rolled-up columns.
    """
    return performance.compute_subtotals(
        deduplicate_tickets(Inputs(spark, data_dir).tickets())
    )


def closure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly incidents are closed, which the overall closure rate does not capture.

    Returns one row per creation month and agency, with the percentage closed in that month and within 1, 7 and 30 days.
    """
    return performance.compute_closure_cohorts(Inputs(spark, data_dir).tickets())


def due_date_compliance(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Measure each agency's compliance with its own due dates.

    Returns one row per due month, agency and borough, counting tickets closed on time, closed late and still overdue.
    """
    return performance.compute_deadline_compliance(
        Inputs(spark, data_dir).tickets(), calendar.today
    )


def borough_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's resolution time across boroughs, adjusted for problem mix.

    Returns one row per agency and borough. A `gap_ratio` above 1 means slower than the citywide mean for the same mix.
    """
    return performance.compute_service_gaps(Inputs(spark, data_dir).tickets())


def housing_program_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the housing department's tickets by building management program.

    Returns one row per year, borough and program. The department is matched on either agency column, because most of
    its tickets have only its acronym in `agency`.
    """
    inputs = Inputs(spark, data_dir)
    return performance.summarize_housing_programs(
        inputs.tickets(), inputs.housing_lookup()
    )


def problem_volume_trends(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Track monthly incident volume per problem, with and without seasonality.

    Returns one row per problem and month in `calendar`, with month-over-month and year-over-year changes and a
    trailing 12-month total.
    """
    months = calendar.all_months()
    return volume.compute_monthly_trends(
        Inputs(spark, data_dir).tickets(), months[0], months[-1]
    )


def top_problems_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most reported problems in each borough.

    Returns the top five problems per year and borough, with their share of requests and prior-year rank.
    """
    return volume.get_top_problems(Inputs(spark, data_dir).tickets())


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily request volume per problem.

    Returns one row per problem and day with at least three requests and over four times the mean of the previous 28
    days. The distinct address count separates widespread events from a single repeat caller.
    """
    return volume.detect_daily_spikes(Inputs(spark, data_dir).tickets())


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by submission channel to track the shift from phone to web and mobile.

    Returns one row per year and borough, with a column per channel.
    """
    return volume.summarize_channels(Inputs(spark, data_dir).tickets())


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each agency's request volume by hour of the week, for shift planning.

    Returns all 168 hours per agency, with the request count and mean resolution time.
    """
    return volume.compute_hour_of_week_profile(Inputs(spark, data_dir).tickets())


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution time percentiles, since a few slow tickets can skew the mean.

    Returns one row per year, agency and problem, with the exact p50, p90, p99 and maximum in hours.
    """
    return resolution.compute_percentiles(Inputs(spark, data_dir).tickets())


def resolution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with unusually long resolution times for review.

    Returns one row per ticket whose resolution time exceeds Q3 + 3 * IQR for its agency and problem. Groups with
    fewer than eight resolved tickets are excluded.
    """
    return resolution.find_outliers(Inputs(spark, data_dir).tickets())


def resolution_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify where resolution times are rising or falling.

    Returns one row per agency and problem with at least three months of data, with the regression slope of its
    monthly means in hours per year.
    """
    return resolution.compute_trends(Inputs(spark, data_dir).tickets())


def resolution_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose changes in each agency's mean resolution time into problem mix and speed effects.

    Returns one row per agency, year and problem, with each effect's contribution to the change in hours.
    """
    return decompose_resolution_change(
        deduplicate_tickets(Inputs(spark, data_dir).tickets())
    )


def time_to_close_survival(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Estimate how long tickets stay open, avoiding the selection bias of using only closed tickets.

    Returns a Kaplan-Meier curve per agency, with one row for each age in days at which a ticket was closed.
    """
    return resolution.compute_survival_curves(
        Inputs(spark, data_dir).tickets(), calendar.today
    )


def resolution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down closed tickets by outcome, since `Closed` can mean anything from a repair to no issue found.

    Returns the top three first sentences of resolution descriptions per agency and problem, with their shares.
    """
    return resolution.get_top_outcomes(Inputs(spark, data_dir).tickets())


def daily_open_backlog(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Track each agency's daily backlog of open tickets.

    Returns one row per agency and day through yesterday, counting tickets opened, closed and still open at end of day.
    """
    return backlog.compute_daily_backlog(
        Inputs(spark, data_dir).tickets(),
        calendar.all_months()[0],
        calendar.today - DAY,
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Bucket currently open tickets by age to help prioritize the backlog.

    Returns one row per agency, borough and age band, with the past-due count and the ID of the oldest ticket.
    """
    return backlog.compute_backlog_aging(
        Inputs(spark, data_dir).tickets(), calendar.today
    )


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often problems recur after closure.

    Returns one row per agency and problem, with the share of closures followed by the same problem at the same
    address within 30 days, and the time to recurrence.
    """
    return addresses.compute_recurrence_rates(Inputs(spark, data_dir).tickets())


def chronic_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings with housing tickets in consecutive months, as candidates for inspection.

    Returns one row per building and streak of at least three months.
    """
    return addresses.find_building_streaks(Inputs(spark, data_dir).tickets())


def problem_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring problems that could be handled in a single visit.

    Returns one row per problem pair that shared an address and month at least twice, with confidence and lift.
    """
    return addresses.compute_problem_cooccurrence(Inputs(spark, data_dir).tickets())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions to show where tickets stall, reopen or are reassigned.

    Returns one row per transition between (agency, status) pairs, with its count and mean time in the previous state.
    """
    return workflow.summarize_transitions(
        build_status_history(to_warehouse_names(Inputs(spark, data_dir).updates()))
    )


def status_as_of_month_start(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 8, 1),
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Build point-in-time snapshots as of the start of each month, unaffected by later updates.

    Returns one row per month start, agency and status, with total and past-due ticket counts.
    """
    updates = to_warehouse_names(Inputs(spark, data_dir).updates())
    return workflow.build_month_start_snapshots(
        updates, first_month, calendar.current_month
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses with complaints.

    Returns one row per borough and period, at monthly, yearly and overall grain. Only monthly sketches are stored;
    they are merged for the coarser grains without rescanning the tickets.
    """
    sketch_table = Table(spark, scratch_path(spark, "address_sketches"))
    monthly_sketches = sketch_table.replace(
        sketches.build_monthly_address_sketches(Inputs(spark, data_dir).tickets())
    )
    return sketches.estimate_distinct_addresses(monthly_sketches)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution time quantiles in a single pass.

    Returns one row per agency and borough, with the p50, p90 and p99 in minutes.
    """
    return sketches.estimate_resolution_quantiles(Inputs(spark, data_dir).tickets())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that skew their borough's metrics.

    Returns every address with at least 0.2% of all requests and none with under 0.1%, each with an estimated count.
    """
    return sketches.find_frequent_addresses(Inputs(spark, data_dir).tickets())


def closed_ticket_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of closed tickets for a manual audit.

    Returns 1 in 50 tickets, rounded up, per agency and year, with sampling weights. The sample is deterministic for
    a given input and seed.
    """
    return sampling.draw_audit_sample(Inputs(spark, data_dir).tickets(), seed=seed)
