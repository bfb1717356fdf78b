"""Tests that streaming results are independent of arrival order, batching and restarts."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import generate_edge_case_tables, landed, write_rows
from ticketlake.months import SNAPSHOT
from ticketlake.plans.lookups import Lookups
from ticketlake.schema import TICKET_COLUMNS, UPDATE_SCHEMA, WAREHOUSE_NAMES
from ticketlake.sources import files
from ticketlake.sources.inputs import SCHEMAS, Inputs
from ticketlake.streaming.counting import (
    DuplicateIncidents,
    HourlyActivity,
    SurgeAlerts,
)
from ticketlake.streaming.current_state import MonthlyReport, OverdueAlerts, TicketState
from ticketlake.streaming.ingest import EnrichUpdates, LandRequests
from ticketlake.streaming.job import read_stream
from ticketlake.streaming.timelines import AddressSessionizer, OpenCloseMatcher

TABLES = generate_edge_case_tables(seed=3)

JOBS = {
    "stream_land_requests": LandRequests,
    "stream_enrich_updates": EnrichUpdates,
    "stream_ticket_state": TicketState,
    "stream_monthly_report": MonthlyReport,
    "stream_overdue_alerts": OverdueAlerts,
    "stream_hourly_activity": HourlyActivity,
    "stream_surge_alerts": SurgeAlerts,
    "stream_duplicate_incidents": DuplicateIncidents,
    "stream_address_episodes": AddressSessionizer,
    "stream_open_close_match": OpenCloseMatcher,
}


def create_job(name: str, tables: Inputs, path):
    extra_args = {
        LandRequests: [SNAPSHOT],
        EnrichUpdates: [Lookups(tables.agency_lookup(), tables.housing_lookup())],
    }
    return JOBS[name](tables.spark, str(path), *extra_args.get(JOBS[name], []))


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise InterruptedError("stopped by the test")

    return wrapper


@pytest.mark.parametrize("name", JOBS)
def test_stream_without_input_files_returns_empty_result(
    spark, empty_dir, tmp_path, name
):
    (tmp_path / "inbox").mkdir()
    schema = SCHEMAS[
        "source_requests" if JOBS[name] is LandRequests else "request_updates"
    ]
    job = create_job(name, Inputs(spark, empty_dir), tmp_path / "job")
    assert (
        job.catch_up(read_stream(spark, str(tmp_path / "inbox"), schema)).collect()
        == []
    )


def test_stored_ticket_state_has_all_columns(spark, tiny_dir, tmp_path):
    job = TicketState(spark, str(tmp_path))
    job.catch_up(
        read_stream(
            spark, Inputs(spark, tiny_dir).path("request_updates"), UPDATE_SCHEMA
        )
    )
    assert {WAREHOUSE_NAMES.get(name, name) for name in TICKET_COLUMNS} <= set(
        job.tickets.read().columns
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that writes test rows to a new input file, runs the job and returns its result."""

    def run_batch(job, rows: list[dict], table: str = "request_updates"):
        input_dir = tmp_path / "inbox"
        write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)
        return job.catch_up(read_stream(spark, str(input_dir), SCHEMAS[table]))

    return run_batch


def test_overdue_alert_fires_on_event_time_retracts_on_late_close_and_refires(
    spark, tmp_path, feed
):
    job = OverdueAlerts(spark, str(tmp_path / "job"))
    due_date = datetime(2025, 7, 2)
    steps = [
        ("1", 1, "Open", []),
        (None, 5, "Open", [("1", 72)]),
        ("1", 3, "Closed", []),
        ("1", 2, "Assigned", []),
        ("1", 6, "Open", [("1", 96)]),
    ]
    for update_id, (ticket_id, day, status, expected) in enumerate(steps):
        update = landed(
            ticket_id,
            status=status,
            due_date=due_date,
            update_id=update_id,
            pulled_at=datetime(2025, 7, day),
        )
        assert (
            feed(job, [update]).select("ticket_id", "overdue_hours").collect()
            == expected
        )


def test_monthly_report_handles_late_duplicate_and_incomplete_updates(
    spark, tmp_path, feed
):
    def make_update(
        update_id: int,
        day: int,
        agency: str | None,
        status: str | None,
        ticket_id: str | None = "1",
    ) -> dict:
        return landed(
            ticket_id,
            None,
            agency=agency,
            status=status,
            update_id=update_id,
            pulled_at=datetime(2025, 7, day),
        )

    close_update = make_update(2, 3, "ROAD", "Closed")
    steps = [
        ([make_update(1, 1, "ROAD", "Open")] * 2, [("ROAD", 1, 0)]),
        ([close_update], [("ROAD", 1, 1)]),
        (
            [close_update, make_update(3, 9, "PARK", "Open", ticket_id=None)],
            [("ROAD", 1, 1)],
        ),
        ([make_update(4, 2, "HSNG", "Open")], [("ROAD", 1, 1)]),
        (
            [
                make_update(7, 5, None, None),
                make_update(6, 5, "PARK", "Closed"),
                make_update(5, 4, "HSNG", "Open"),
            ],
            [(None, 1, 0)],
        ),
        ([make_update(8, 1, "", "Closed", ticket_id="")], [(None, 1, 0), ("", 1, 1)]),
        ([make_update(9, 5, "", "Open")], [("", 2, 1)]),
    ]
    for rows, expected in steps:
        result_df = feed(MonthlyReport(spark, str(tmp_path / "job")), rows)
        assert_same_rows(
            result_df.select("agency", "total_requests", "closed_requests").collect(),
            expected,
        )


def test_monthly_report_avoids_python_udfs_and_aggregates_before_shuffle(
    spark, inputs, tmp_path
):
    rows = [
        landed("1", update_id=update_id, pulled_at=datetime(2025, 7, 1))
        for update_id in range(1000)
    ]
    stream_df = read_stream(
        spark, inputs(request_updates=rows).path("request_updates"), UPDATE_SCHEMA
    )
    query = MonthlyReport(spark, str(tmp_path)).start(stream_df)
    query.awaitTermination()

    plan = query._jsq.explainInternal(False)
    assert not re.search("Pandas|Python|Arrow", plan)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(ticket_id.*\n.*Aggregate", plan)
    assert {
        state["numRowsUpdated"] for state in query.lastProgress["stateOperators"]
    } == {1}
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def count_stored_rows(folder) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in folder.rglob("*.parquet")
        if file.stat().st_size > 4
    )


@pytest.mark.parametrize(
    "kind", [MonthlyReport, OverdueAlerts, AddressSessionizer, OpenCloseMatcher]
)
def test_micro_batch_does_not_read_or_rewrite_history_between_its_events(
    spark, tmp_path, feed, kind
):
    def make_update(update_id: int) -> dict:
        ts = datetime(2024, 1, 15) + timedelta(days=update_id)
        return landed(
            str(update_id % 50),
            str(ts),
            status="Open",
            due_date=ts,
            update_id=update_id,
            pulled_at=ts,
        ) | {
            "borough": "NORTH",
            "incident_address": "1 Main Street",
        }

    job = kind(spark, str(tmp_path / "job"))
    feed(job, [make_update(update_id) for update_id in range(60, 240)])
    # Corrupt the stored history so that the next batch fails if it reads any of it.
    for file in (tmp_path / "job").rglob("*.parquet"):
        file.write_bytes(b"gone")
    feed(job, [make_update(0), make_update(300)])
    assert 0 < count_stored_rows(tmp_path / "job") <= 4


def test_landing_compacts_new_folders_without_rewriting_month(
    spark, tmp_path, feed, merging_often
):
    job = LandRequests(spark, str(tmp_path), SNAPSHOT)
    row = {"created_date": "2026-03-01T00:00:00.000"}
    for batch_size in (1000, 1, 1, 1, 1, 1):
        feed(job, [row] * batch_size, "source_requests")
    assert job.lake.read().count() == 1005 and len(job.lake.read().inputFiles()) == 2
    assert count_stored_rows(tmp_path / "lake") == 2 * 1005
