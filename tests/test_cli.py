"""End-to-end tests of CLI workflows, using synthetic tickets and lookup tables."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import landed, write_rows
from ticketlake import cli
from ticketlake.plans.downloads import open_quarantine
from ticketlake.plans.landing import RowCountMismatch
from ticketlake.plans.loading import open_lake
from ticketlake.plans.warehouse import Warehouse
from ticketlake.sources.tables import Table
from ticketlake.streaming.current_state import TicketState

POTHOLE = {
    "agency": "ROAD",
    "complaint_type": "Pothole",
    "descriptor": "Deep",
    "borough": "NORTH",
}
SOURCE_ROWS = [
    POTHOLE
    | {"unique_key": "1", "created_date": "2024-05-17T08:30:00.000", "status": "Open"},
    POTHOLE
    | {"unique_key": "2", "created_date": "2024-05-17T08:30:00.000", "status": "Open"},
    POTHOLE
    | {"unique_key": "3", "created_date": "2025-01-02T00:00:00.000", "status": "Open"},
]
CLOSING_UPDATE = landed(
    "2",
    closed="2024-05-17 12:30",
    status="Closed",
    update_id=1,
    pulled_at=datetime(2025, 7, 1),
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands `~` to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_rows(tmp_path / "source" / "rows.parquet", "source_requests", SOURCE_ROWS)
    write_rows(
        tmp_path / "updates" / "rows.parquet", "request_updates", [CLOSING_UPDATE]
    )
    (tmp_path / "lookups").mkdir()
    (tmp_path / "lookups" / "agency_details.csv").write_text(
        "Agency|Complaint Type|Descriptor|Public View|Location_Type\r\nROAD|Pothole|Deep|Yes|Street\r\n"
    )
    (tmp_path / "lookups" / "housing_details.csv").write_text(
        "Complaint Type|Descriptor|BMP\n"
    )
    return lambda command, *extra_args: cli.main(
        [*(arg.replace("~", str(tmp_path)) for arg in command.split()), *extra_args]
    )


@pytest.fixture
def lake_rows(spark, tmp_path):
    lake = open_lake(spark, f"{tmp_path}/lake")
    return lambda: sorted(
        (row.unique_key, f"{row.file_month:%Y-%m}") for row in lake.read().collect()
    )


def test_pipeline_runs_from_source_to_dashboard(spark, run, tmp_path, capsys):
    assert (
        run("load-month 2024 5 --source ~/source --lake ~/lake --today 2025-02-01") == 0
    )
    assert run("merge --updates ~/updates --lake ~/lake") == 0
    assert run("load-lookups --lookups ~/lookups --warehouse ~/warehouse") == 0
    assert (
        run(
            "refresh --source ~/source --lake ~/lake --warehouse ~/warehouse --today 2025-02-01"
        )
        == 0
    )

    statement = (
        "SELECT ticket_id, is_public_view, multiple_tickets_count FROM intermediate"
    )
    assert run("sql --warehouse ~/warehouse --save ~/answer", statement) == 0
    assert_same_rows(
        Table(spark, f"{tmp_path}/answer").read().collect(),
        [("2", "Yes", 2), ("3", "Yes", 1)],
    )

    capsys.readouterr()
    assert run("dashboard --warehouse ~/warehouse --agency ROAD --end 2024-12-31") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        "|[ROAD]|2024-05-01|2025-01-01|" in output
        and "|kpi|1|NULL|NULL|1|4.0|" in output
    )


def test_failed_data_test_returns_nonzero_exit_code(spark, run, tmp_path):
    write_rows(
        tmp_path / "files" / "rows.parquet",
        "landed_requests",
        [landed("1"), landed("1")],
    )
    assert run("adopt --files ~/files --lake ~/lake") == 0
    assert (
        run("transform --lake ~/lake --lookups ~/lookups --warehouse ~/warehouse") == 1
    )
    assert run("build --lake ~/lake --warehouse ~/warehouse") == 0
    assert run("build-changes --lake ~/lake --warehouse ~/warehouse") == 0
    assert run("test --warehouse ~/warehouse") == 1
    assert Warehouse(spark, f"{tmp_path}/warehouse").test_failures.read().collect() == [
        ("unique_ticket_id", "1", 2)
    ]


def test_load_csv_overwrites_only_affected_partitions_and_rejects_truncated_files(
    run, tmp_path, lake_rows, capsys
):
    assert (
        run(
            "backfill --source ~/source --lake ~/lake --today 2025-02-01 --months-per-wave 60"
        )
        == 0
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "may.csv").write_text(
        "created_date,unique_key\n2024-05-01T00:00:00.000,4\n"
    )
    assert run("load-csv --csv ~/csv --lake ~/lake --overwrite") == 0
    assert lake_rows() == [("3", "2025-01"), ("4", "2024-05")]

    (tmp_path / "csv" / "june.csv").write_text(
        'created_date,unique_key\n2024-06-01T00:00:00.000,"5'
    )
    with pytest.raises(RowCountMismatch, match="june.csv"):
        run("load-csv --csv ~/csv --lake ~/lake")

    capsys.readouterr()
    assert run("unused --table ~/lake") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_import_files_infers_month_from_file_name_and_allows_missing_columns(
    run, tmp_path, lake_rows
):
    write_rows(
        tmp_path / "files" / "city_2024_05.parquet", "landed_requests", [landed("1")]
    )
    ids_only = pq.read_table(
        tmp_path / "files" / "city_2024_05.parquet", columns=["unique_key"]
    )
    pq.write_table(ids_only, tmp_path / "files" / "city_2020_12.parquet")
    assert run("import-files --files ~/files --lake ~/lake") == 0
    assert lake_rows() == [("1", "2020-12"), ("1", "2024-05")]

    pq.write_table(ids_only, tmp_path / "files" / "city_2020_13.parquet")
    with pytest.raises(ValueError, match="yyyy_MM"):
        run("import-files --files ~/files --lake ~/lake")


def test_streams_process_available_data_and_stop(spark, run, tmp_path, lake_rows):
    assert run("stream-landing --source ~/source --output ~") == 0
    assert run("compact --lake ~/lake") == 0
    assert lake_rows() == [("1", "2024-05"), ("2", "2024-05"), ("3", "2025-01")]

    assert run("stream ticket-state --updates ~/updates --output ~/state") == 0
    assert TicketState(spark, f"{tmp_path}/state").result().select(
        "ticket_id", "status"
    ).collect() == [("2", "Closed")]


def test_queries_can_be_listed_described_and_run(run, tiny_dir, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_queries())
    assert run("describe channel_mix") == 0
    assert "residents" in capsys.readouterr().out
    assert run("query channel_mix --data", tiny_dir) == 0
    assert "digital_pct" in capsys.readouterr().out


def test_load_csv_quarantines_and_counts_records_without_valid_month_in_any_year(
    spark, run, tmp_path, lake_rows
):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "new.csv").write_text(
        "created_date,unique_key\n2027-01-05T00:00:00.000,4\nsoon,5\n"
    )
    (tmp_path / "csv" / "cut.csv").write_text(
        'created_date,unique_key\n2027-01-05T00:00:00.000,6\n"'
    )
    for outcome in ("published", "skipped"):
        assert (
            run(
                "load-csv --csv ~/csv --lake ~/lake --today 2027-02-01 --skip-cut-off --save ~/account"
            )
            == 0
        )
        load_report_df = (
            Table(spark, f"{tmp_path}/account")
            .read()
            .select("outcome", "file_records", "row_count")
        )
        assert_same_rows(
            load_report_df.collect(),
            [(outcome, 2, 1), ("set_aside", 2, 1), ("refused", None, 0)],
        )
    assert lake_rows() == [("4", "2027-01")]
    quarantined_df = open_quarantine(open_lake(spark, f"{tmp_path}/lake")).read()
    assert quarantined_df.select("file_name", "created_date").collect() == [
        ("new.csv", "soon")
    ]


def test_missing_lookup_file_preserves_current_version(spark, run, tmp_path):
    assert run("load-lookups --lookups ~/lookups --warehouse ~/warehouse") == 0
    with pytest.raises(FileNotFoundError, match="agency_details.csv"):
        run(
            "load-lookups --lookups ~/lookups/housing_details.csv --warehouse ~/warehouse"
        )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        warehouse.agency_lookup.read().count()
        == warehouse.housing_lookup.release_number()
        == 1
    )


def test_refresh_is_idempotent_and_supports_downstream_commands(spark, run, tmp_path):
    assert run("load-lookups --lookups ~/lookups --warehouse ~/warehouse") == 0
    snapshots = []
    for _ in range(2):
        assert (
            run(
                "refresh --source ~/source --lake ~/lake --warehouse ~/warehouse --today 2025-01-20"
            )
            == 0
        )
        tables = Warehouse(spark, f"{tmp_path}/warehouse").tables()
        snapshots.append(
            {name: sorted(df.collect(), key=repr) for name, df in tables.items()}
        )
    assert snapshots[0] == snapshots[1] and len(snapshots[1]["staging"]) == 3

    assert (
        run("query staging_range_lookup --data ~/absent --warehouse-dir ~/warehouse")
        == 0
    )
    assert (
        run(
            "test-columns --warehouse ~/warehouse --unique staging.ticket_id --not-null annual_report.agency"
        )
        == 0
    )
    assert (
        run(
            "test-columns --warehouse ~/warehouse --unique staging.ticket_id staging.created_date"
        )
        == 1
    )
    with pytest.raises(ValueError, match="staging.colour"):
        run("test-columns --warehouse ~/warehouse --not-null staging.colour")


def test_saved_model_scores_tickets_in_later_run(spark, run, tiny_dir, tmp_path):
    assert run("query predict_missed_due_date --model-dir ~/risk --data", tiny_dir) == 0
    assert run("score missed-due-date ~/risk --files ~/updates --save ~/scores") == 0
    ((ticket_id, risk),) = Table(spark, f"{tmp_path}/scores").read().collect()
    assert ticket_id == "2" and 0 < risk < 1
