"""Test casting source rows and loading them into the lake. All data is synthetic; malformed values are intentional."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import landed
from ticketlake.months import SNAPSHOT, LoadCalendar
from ticketlake.plans import landing, loading
from ticketlake.plans.landing import (
    RowCountMismatch,
    LandingCounts,
    land_with_quarantine,
    type_rows,
)
from ticketlake.plans.loading import Loader, open_lake, rebuild_lake
from ticketlake.schema import TYPED_SCHEMA
from ticketlake.sources.csv_files import RawArchive
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.tables import Table, list_unused_folders

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
CURRENT = date(2026, 3, 1)

SOURCE_ROWS = [
    {"unique_key": "november", "created_date": "2024-11-30T23:59:59.999"},
    {"unique_key": "december", "created_date": "2024-12-31T23:59:59.999"},
    {"unique_key": "day 32", "created_date": "2024-12-32T00:00:00.000"},
    {"unique_key": "january", "created_date": "2025-01-01T00:00:00.000"},
    {"unique_key": "current", "created_date": "2026-03-01T00:00:00.000"},
    {"unique_key": "too early", "created_date": "2019-12-31T00:00:00.000"},
    {"unique_key": "no month", "created_date": "unknown"},
]


def ids(lake, months=None) -> list[str]:
    return sorted(row.unique_key for row in lake.read(months).collect())


@pytest.fixture
def loader(spark, inputs, tmp_path):
    existing_rows = [landed("stale", "2024-12-05"), landed("old", "2026-03-01")]
    tables = inputs(source_requests=SOURCE_ROWS, landed_requests=existing_rows)
    lake = open_lake(spark, str(tmp_path / "lake"))
    lake.adopt(tables.path("landed_requests"))
    return Loader(tables.source(), lake, SNAPSHOT)


@pytest.mark.parametrize(
    ("column", "cells"),
    [
        (
            "incident_zip",
            {
                "00245": "00245",
                " NA": " NA",
                "n/a": "n/a",
                "NA": None,
                "N/A": None,
                "": None,
            },
        ),
        (
            "council_district",
            {
                "07": 7,
                " +7 ": 7,
                "-7": -7,
                "7.0": None,
                "1e3": None,
                "7\n": None,
                "9" * 20: None,
            },
        ),
        (
            "latitude",
            {
                " 38.5": 38.5,
                "3.85e+1": 38.5,
                ".5": 0.5,
                "38,5": None,
                "1e999": None,
                "NaN": None,
                "1d": None,
            },
        ),
        (
            "due_date",
            {
                "2024-03-10T02:30:00.250": datetime(2024, 3, 10, 2, 30, 0, 250_000),
                "2023-02-29T00:00:00.000": None,
                "2024-03-10T24:00:00.000": None,
                "2024-03-10T02:30:00.25": None,
                "2024-03-10T02:30:00.250Z": None,
            },
        ),
    ],
)
def test_columns_are_cast_by_name_and_invalid_values_become_null(spark, column, cells):
    typed_df = type_rows(
        create_literal_df(
            spark, [(cell, cell) for cell in cells], f"raw string, {column} string"
        )
    )
    assert typed_df.drop("raw").dtypes == [
        (field.name, field.dataType.simpleString()) for field in TYPED_SCHEMA
    ]
    assert dict(typed_df.select("raw", column).collect()) == cells


@pytest.mark.parametrize(
    ("year", "month"), [(2019, 12), (2027, 1), (2024, 0), (2024, 13), (2026, 4)]
)
def test_load_month_rejects_out_of_range_months(loader, year, month):
    with pytest.raises(ValueError):
        loader.load_month(year, month)


def test_calendar_is_bounded_by_current_month_and_last_year():
    assert SNAPSHOT.year(2026) == [date(2026, 1, 1), date(2026, 2, 1), CURRENT]
    assert len(SNAPSHOT.all_months()) == 75
    assert LoadCalendar(date(2028, 5, 1), last_year=2026).all_months()[-1] == date(
        2026, 12, 1
    )
    assert LoadCalendar(date(2027, 1, 6)).all_months()[-1] == date(2027, 1, 1)
    assert LoadCalendar(date(2024, 5, 1)).year(2025) == []
    with pytest.raises(ValueError):
        SNAPSHOT.year(2019)


def test_loaded_month_is_skipped_unless_overwritten_or_current(loader):
    assert loader.load_month(2024, 12) == []
    assert loader.load_month(2026, 3) == [CURRENT]
    assert ids(loader.lake) == ["current", "stale"]

    for _ in range(2):
        assert loader.load_month(2024, 12, overwrite=True) == [DECEMBER]
        assert ids(loader.lake) == ["current", "day 32", "december"]


def test_backfill_loads_missing_months_and_preserves_historical_partitions(loader):
    assert DECEMBER not in loader.backfill_year(2024)
    assert ids(loader.lake) == ["november", "old", "stale"]
    november_files = loader.lake.read([NOVEMBER]).inputFiles()

    loader.backfill()
    assert ids(loader.lake) == ["current", "january", "november", "stale"]
    assert loader.lake.read([NOVEMBER]).inputFiles() == november_files


def test_backfill_publishes_only_months_with_matching_row_counts(loader, monkeypatch):
    monkeypatch.setattr(
        loading,
        "type_rows",
        lambda raw_df: type_rows(raw_df).filter("unique_key != 'day 32'"),
    )
    with pytest.raises(RowCountMismatch, match=r"2024-12 \(served 2, stored 1\)"):
        loader.backfill(overwrite=True)
    assert ids(loader.lake) == ["current", "january", "november", "stale"]


def test_interrupted_backfill_resumes_from_lake_state(spark, inputs, tmp_path):
    def make_loader() -> Loader:
        calendar = LoadCalendar(SNAPSHOT.today, first_year=2024)
        return Loader(
            inputs(source_requests=SOURCE_ROWS).source(),
            open_lake(spark, str(tmp_path)),
            calendar,
            [JANUARY],
        )

    def interrupt_on_january(months):
        if JANUARY in months:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        replace(make_loader(), before_publish=interrupt_on_january).backfill()
    restarted_loader = make_loader()
    assert ids(restarted_loader.lake) == ["day 32", "december", "november"]
    assert len(list_unused_folders(spark, restarted_loader.lake.path)) == 1

    restarted_loader.backfill()
    assert ids(restarted_loader.lake) == [
        "current",
        "day 32",
        "december",
        "january",
        "november",
    ]
    assert restarted_loader.lake.months()[DECEMBER] == 1


def test_csv_download_round_trips_arbitrary_text(spark, inputs, tmp_path):
    rng = random.Random(0)
    fragments = ['"', '""', ",", "\n", "\r", "\r\n", "\\", '\\"', " ", "\t", "#"]
    fragments += ["\x00", "\ufeff", "\uffff", "\U0001f6a7", "a"]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(2000)),
        "long " * 400_000,
    ]
    rows = [
        {"unique_key": text, "location": text, "created_date": "2025-01-"}
        for text in texts
    ]
    loader = Loader(
        inputs(source_requests=rows).source(),
        open_lake(spark, str(tmp_path / "lake")),
        SNAPSHOT,
    )

    loader.load_month(2025, 1, keep_csv_in=str(tmp_path / "csv"))
    assert_same_rows(
        loader.lake.read().select("unique_key", "location").collect(), zip(texts, texts)
    )
    assert list((tmp_path / "csv").rglob("*.csv"))


def test_quarantine_keeps_invalid_rows_raw_and_casts_valid_rows(
    spark, inputs, tmp_path
):
    rows = [
        SOURCE_ROWS[0] | {"latitude": "N/A"},
        SOURCE_ROWS[1] | {"latitude": "38,5", "unique_key": "NA"},
    ]
    accepted, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "quarantine")
    )

    assert land_with_quarantine(
        inputs(source_requests=rows).source(), accepted, quarantine
    ) == LandingCounts(1, 1)
    assert accepted.read().schema == TYPED_SCHEMA
    assert accepted.read().first().created_date == datetime(
        2024, 11, 30, 23, 59, 59, 999_000
    )
    assert tuple(quarantine.read().select("latitude", "faults").first()) == (
        "38,5",
        ["latitude", "unique_key"],
    )


def test_quarantine_publishes_nothing_on_row_count_mismatch(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "type_rows", lambda raw_df: type_rows(raw_df).limit(1))
    accepted, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    with pytest.raises(RowCountMismatch):
        land_with_quarantine(
            inputs(source_requests=SOURCE_ROWS).source(), accepted, quarantine
        )
    assert not accepted.exists() and not quarantine.exists()


def test_csv_archive_tracks_loads_and_rebuilds_lake(spark, loader, tmp_path):
    archive = RawArchive(spark, str(tmp_path / "raw"))
    rebuilt = open_lake(spark, str(tmp_path / "rebuilt"))
    loader.backfill_year(2024, keep_csv_in=archive.path)
    assert archive.months()[NOVEMBER] == 1 and DECEMBER not in archive.months()
    loader.backfill(keep_csv_in=archive.path)
    loader.load_month(2025, 1, overwrite=True, keep_csv_in=archive.path)
    assert [archive.months()[month] for month in (NOVEMBER, CURRENT, JANUARY)] == [
        1,
        2,
        3,
    ]

    rebuild_lake(archive, rebuilt, traced=["created_date"])
    assert_same_rows(
        rebuilt.read().collect(), loader.lake.read(archive.months()).collect()
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_rebuild_preserves_duplicates_and_null_ids_and_allows_empty_input(
    spark, inputs, tmp_path, copies
):
    rows = [
        SOURCE_ROWS[0],
        {"created_date": "2025-01-"},
        {"unique_key": "", "created_date": "2025-01-"},
        {},
    ] * copies
    archive = RawArchive(spark, str(tmp_path / "raw"))
    original, rebuilt = (
        open_lake(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    Loader(inputs(source_requests=rows).source(), original, SNAPSHOT).backfill(
        keep_csv_in=archive.path
    )

    stored_rows = (
        rebuild_lake(archive, rebuilt).select("unique_key", "file_month").collect()
    )
    assert_same_rows(
        stored_rows, [("november", NOVEMBER), (None, JANUARY), (None, JANUARY)] * copies
    )
    assert_same_rows(rebuilt.read().collect(), original.read().collect())
    assert len(rebuilt.read().inputFiles()) == len(archive.months())


def test_load_and_rebuild_fail_when_archived_rows_are_dropped(
    spark, loader, tmp_path, monkeypatch
):
    archive = RawArchive(spark, str(tmp_path / "raw"))
    rebuilt = open_lake(spark, str(tmp_path / "rebuilt"))
    loader.backfill_year(2024, overwrite=True, keep_csv_in=archive.path)
    monkeypatch.setattr(
        loading,
        "type_rows",
        lambda raw_df: type_rows(raw_df.filter("unique_key != 'day 32'")),
    )

    with pytest.raises(RowCountMismatch, match=r"2024-12 \(served 2, stored 1\)"):
        loader.backfill_year(2024, overwrite=True, keep_csv_in=archive.path)
    assert archive.months() == {NOVEMBER: 2, DECEMBER: 1}
    for row_counts in (None, loader.row_counts):
        with pytest.raises(RowCountMismatch):
            rebuild_lake(archive, rebuilt, row_counts=row_counts)
    assert not rebuilt.exists()


def test_rebuild_counts_archived_rows_when_row_counts_are_incomplete(
    spark, loader, tmp_path
):
    archive = RawArchive(spark, str(tmp_path / "raw"))
    rebuilt = open_lake(spark, str(tmp_path / "rebuilt"))
    loader.backfill_year(2024, overwrite=True, keep_csv_in=archive.path)
    assert loader.row_counts == {NOVEMBER: 1, DECEMBER: 2}

    rebuild_lake(archive, rebuilt, row_counts={NOVEMBER: 1})
    assert ids(rebuilt) == ["day 32", "december", "november"]
