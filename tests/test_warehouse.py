"""Tests for staging, deduplication, reports and the dashboard, using small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import landed, make_line_rows
from ticketlake.plans import dashboard, queries, warehouse
from ticketlake.plans.incidents import build_intermediate
from ticketlake.plans.lookups import Lookups
from ticketlake.plans.staging import STAGING_COLUMNS, open_staging, stage
from ticketlake.plans.warehouse import Warehouse

POTHOLE = {"complaint_type": "Pothole", "descriptor": "Deep"}
AGENCY_HEADER = "Agency|Complaint Type|Descriptor|Public View|Location_Type"
LOOKUP_LINES = [
    *make_line_rows("agency_details.csv", f"{AGENCY_HEADER}\nROAD|Pothole|Deep|Yes|"),
    *make_line_rows("housing_details.csv", "Complaint Type|Descriptor|BMP"),
]


def incidents(tables, housing_agency="HSNG") -> list:
    lookups = Lookups(tables.agency_lookup(), tables.housing_lookup(), housing_agency)
    return (
        build_intermediate(stage(tables.landed()), lookups)
        .orderBy("ticket_id")
        .collect()
    )


def test_staging_rounds_coordinates_and_parses_points(inputs):
    rows = [
        landed("1", longitude=-73.0000000005, location="POINT (-73.9 40.7)"),
        landed("2", longitude=float("nan"), location="POINT(10 95)"),
        landed("3", longitude=1e29, location="LINESTRING (1 2, 3 4)"),
    ]
    staged_df = stage(inputs(landed_requests=rows).landed()).select(
        "longitude", "location_lon", "location_lat"
    )
    assert_same_rows(
        staged_df.collect(),
        [(Decimal("-73.000000001"), -73.9, 40.7), (None,) * 3, (None,) * 3],
    )


def test_staging_is_partitioned_by_day_and_sorted_by_problem_and_borough(
    spark, inputs, tmp_path
):
    sort_keys = [("b", "y"), ("a", "z"), ("b", "x"), ("a", "x")]
    rows = [
        landed("1", complaint_type=problem, borough=borough)
        for problem, borough in sort_keys
    ] + [landed("2", None)]
    open_staging(spark, str(tmp_path)).replace(
        stage(inputs(landed_requests=rows).landed())
    )

    dated_file, null_date_file = sorted(Path(tmp_path).glob("data/*/*/*.parquet"))
    assert (
        dated_file.parent.name == "created_day=2024-05-17"
        and pq.read_metadata(null_date_file).num_rows == 1
    )
    assert [
        (row["problem"], row["borough"])
        for row in pq.ParquetFile(dated_file).read().to_pylist()
    ] == sorted(sort_keys)


def test_deduplication_keeps_entire_row_of_latest_closed_ticket(inputs):
    rows = [
        landed("1", None, None, city="open"),
        landed("2", None, "2024-06-01", city="closed first"),
        landed("4", None, "2024-06-02", city="tied", landmark="Tower"),
        landed("3", None, "2024-06-02", city="closed last"),
        landed(None, None, "2024-06-02", city="no id"),
    ]
    (result,) = incidents(inputs(landed_requests=rows))
    assert (
        result.ticket_id,
        result.city,
        result.landmark,
        result.multiple_tickets_count,
    ) == ("3", "closed last", None, 4)
    assert tuple(result.asDict())[:-3] == STAGING_COLUMNS


def test_ticket_count_includes_lookup_join_fanout(inputs):
    views = [("Yes", "Street"), ("Yes", "Street"), ("Yes", "Bridge"), (None, "Tunnel")]
    tables = inputs(
        landed_requests=[landed("1"), landed("2")],
        agency_complaint_details=[
            POTHOLE | {"agency": "ROAD", "public_view": v, "location_type": t}
            for v, t in views
        ],
        housing_complaint_details=[
            POTHOLE | {"bmp": program} for program in ("B", None)
        ],
    )
    assert incidents(tables)[0][-3:] == ("Unknown", None, 2 * 3)
    assert incidents(tables, housing_agency="ROAD")[0][-3:] == (
        "Unknown",
        "B",
        2 * 3 * 2,
    )


def test_null_lookup_keys_never_match(inputs):
    lookup_row = POTHOLE | {"agency": "ROAD", "public_view": "Yes"}
    tables = inputs(
        landed_requests=[landed("1"), landed("2", descriptor=None)],
        agency_complaint_details=[lookup_row, lookup_row | {"descriptor": None}],
    )
    assert [row.is_public_view for row in incidents(tables)] == ["Yes", "Unknown"]


def test_reports_truncate_hours_and_match_closed_status_exactly(spark, inputs):
    rows = [
        landed(
            "1",
            "2024-03-10 01:30",
            "2024-03-10 02:29:59",
            complaint_type="59 minutes",
            status="Closed",
        ),
        landed(
            "2",
            "2024-03-10 01:30",
            "2024-03-10 03:30",
            complaint_type="clock change",
            status="closed",
        ),
        landed("3", "2024-03-10 01:30", "2024-03-10 00:00", complaint_type="reversed"),
        landed(None, "2024-03-10 01:30", None, complaint_type="no id", status="Closed"),
    ]
    report_df = queries.report_monthly(spark, inputs(landed_requests=rows).folder)
    assert {row.problem: row[-4:] for row in report_df.collect()} == {
        "59 minutes": (1, 1, 100.0, 0.0),
        "clock change": (1, 0, 0.0, 2.0),
        "reversed": (1, 0, 0.0, -1.0),
        "no id": (0, 1, None, None),
    }


def test_monthly_and_annual_totals_match(spark, small_dir):
    monthly_df = queries.report_monthly(spark, small_dir).selectExpr(
        "year(report_month) AS report_year", "total_requests"
    )
    annual_df = queries.report_annual(spark, small_dir)
    assert_same_rows(
        *(
            df.groupBy("report_year").sum("total_requests").collect()
            for df in (monthly_df, annual_df)
        )
    )


def test_kpi_mean_is_unweighted_and_null_boroughs_are_excluded_only_from_ranking(
    spark, inputs
):
    rows = [
        landed(str(n), f"2024-05-0{n} 00:00", f"2024-05-0{n} 01:00") for n in (1, 2, 3)
    ]
    rows.append(landed("4", "2024-05-04 00:00", "2024-05-04 09:00", borough=None))
    selections = [
        {"selection_id": 1, "report_level": "Monthly", "agencies": []},
        {"selection_id": 2, "report_level": "Monthly", "start_date": date(2024, 5, 2)},
    ]
    page_df = queries.dashboard_monthly_page(
        spark, inputs(landed_requests=rows, dashboard_selections=selections).folder
    )
    assert_same_rows(
        page_df.collect(),
        [
            (1, "kpi", 1, None, None, 4, 5.0),
            (1, "over_time", 1, date(2024, 5, 1), None, 4, None),
            (1, "by_borough", 1, None, "NORTH", 3, None),
            (2, "kpi", 1, None, None, 0, None),
        ],
    )


def test_dashboard_logs_warning_for_empty_report(spark, empty_dir, caplog):
    queries.dashboard_yearly_page(spark, empty_dir)
    assert "the yearly report is empty" in caplog.text


def test_missing_lookup_file_logs_warning(spark, empty_dir, caplog):
    queries.load_lookup_files(spark, empty_dir)
    assert "housing_details.csv is missing" in caplog.text


def test_filter_options_from_report_and_tickets_match(spark, awkward_dir):
    selections_df = spark.read.parquet(f"{awkward_dir}/dashboard_selections.parquet")
    report_options_df = dashboard.get_filter_options(
        queries.report_monthly(spark, awkward_dir), selections_df, "report_month"
    )
    assert_same_rows(
        report_options_df.collect(),
        queries.dashboard_filter_options(spark, awkward_dir).collect(),
    )


def test_transform_is_idempotent_and_failed_data_tests_do_not_roll_back(
    spark, inputs, tmp_path
):
    tables = inputs(
        landed_requests=[landed("1"), landed("1"), landed("2", None)],
        lookup_lines=LOOKUP_LINES,
    )
    dwh = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        assert dwh.transform(
            tables.landed(), tables.read("lookup_lines")
        ).collect() == [
            ("agency_lookup", 1, "built"),
            ("housing_lookup", 0, "built"),
            ("staging", 3, "built"),
            ("intermediate", 2, "built"),
            ("monthly_report", 2, "built"),
            ("annual_report", 2, "built"),
            ("unique_ticket_id", 1, "fail"),
            ("not_null_ticket_id", 0, "pass"),
            ("not_null_created_date", 1, "fail"),
        ]
    assert {row.is_public_view for row in dwh.monthly_report.read().collect()} == {
        "Yes"
    }


def test_failed_build_skips_downstream_tables(spark, inputs, tmp_path, monkeypatch):
    tables = inputs(landed_requests=[landed("1")], lookup_lines=LOOKUP_LINES)
    monkeypatch.setattr(
        warehouse,
        "build_intermediate",
        lambda df, _: df.filter("raise_error('broken') IS NULL"),
    )
    dwh = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        dwh.transform(tables.landed(), tables.read("lookup_lines"))
    assert dwh.staging.exists()
    assert not (
        dwh.intermediate.exists()
        or dwh.monthly_report.exists()
        or dwh.annual_report.exists()
    )
