"""Query entry points for the streaming jobs. Each streams an input table into new tables and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.months import SNAPSHOT, LoadCalendar
from ticketlake.plans.lookups import Lookups
from ticketlake.sources.inputs import SCHEMAS, Inputs
from ticketlake.sources.scratch import scratch_path
from ticketlake.streaming.counting import (
    DuplicateIncidents,
    HourlyActivity,
    SurgeAlerts,
)
from ticketlake.streaming.current_state import MonthlyReport, OverdueAlerts, TicketState
from ticketlake.streaming.ingest import EnrichUpdates, LandRequests
from ticketlake.streaming.job import read_stream
from ticketlake.streaming.timelines import AddressSessionizer, OpenCloseMatcher


def _read_input_stream(
    spark: SparkSession, data_dir: str, table: str = "request_updates"
) -> DataFrame:
    return read_stream(spark, Inputs(spark, data_dir).path(table), SCHEMAS[table])


def stream_land_requests(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Ingest requests into a lake as a stream instead of in monthly batches.

    Each source row is cast to its column types and written exactly once. Returns counts per month, with a null month
    for quarantined rows.
    """
    job = LandRequests(spark, scratch_path(spark, "landing"), calendar)
    return job.catch_up(_read_input_stream(spark, data_dir, "source_requests"))


def stream_enrich_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and enrich ticket updates.

    Returns one row per distinct update, with its public view and housing program.
    """
    inputs = Inputs(spark, data_dir)
    lookups = Lookups(inputs.agency_lookup(), inputs.housing_lookup())
    return EnrichUpdates(spark, scratch_path(spark, "enrichment"), lookups).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_ticket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of each ticket. Late-arriving older versions never overwrite it.

    Returns one row per ticket, with its latest version and the time it was first pulled.
    """
    return TicketState(spark, scratch_path(spark, "ticket_state")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly performance metrics up to date between warehouse runs.

    Returns one row per month, borough, agency and problem, counting only the latest version of each ticket.
    """
    return MonthlyReport(spark, scratch_path(spark, "live_report")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on open tickets that are past due, even if they receive no further updates.

    Returns one row per overdue ticket, with the hours overdue as of the latest pull.
    """
    return OverdueAlerts(spark, scratch_path(spark, "overdue")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor update volume to detect agencies that stop reporting or close tickets in bulk.

    Returns one row per hourly window and agency, counting each update once.
    """
    return HourlyActivity(spark, scratch_path(spark, "hourly_activity")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when ticket volume for a problem surges in a borough.

    Returns one row per borough, problem and six-hour window (sliding hourly) with at least three tickets created.
    """
    return SurgeAlerts(spark, scratch_path(spark, "surges")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate reports as they arrive, ahead of the next warehouse run.

    Returns one row per incident with multiple tickets, with the ticket count and the most recently closed ticket.
    """
    return DuplicateIncidents(spark, scratch_path(spark, "duplicates")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tickets at each address into episodes.

    Returns one row per episode. A gap of more than 24 hours ends an episode, and a late ticket may merge two episodes.
    """
    return AddressSessionizer(spark, scratch_path(spark, "episodes")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_open_close_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open-status update to the ticket's next close event.

    Returns one row per open-status update, with the first close within a week and the wait time, or nulls if unmatched.
    """
    return OpenCloseMatcher(spark, scratch_path(spark, "open_close")).catch_up(
        _read_input_stream(spark, data_dir)
    )
