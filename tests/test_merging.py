"""Test upserting ticket updates into the lake and refreshing its metrics, using synthetic tickets."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import landed
from ticketlake.plans.loading import open_lake
from ticketlake.plans.merging import (
    compute_lake_metrics,
    merge_updates,
    refresh_metrics,
    deduplicate_by_id,
)
from ticketlake.schema import LAKE_SCHEMA
from ticketlake.settings import ROWS_PER_GROUP, session_settings
from ticketlake.sources.tables import MonthlyTable, Table

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
EXPECTED_MERGED_ROWS = [("stays", JANUARY, None), ("moves", MARCH, "newest")]


@pytest.fixture
def tables(inputs):
    def make_update(update_id: int, day: int, city: str) -> dict:
        return landed(
            "moves",
            "2025-03-01",
            city=city,
            update_id=update_id,
            pulled_at=datetime(2025, 7, day),
        )

    return inputs(
        landed_requests=[
            landed("stays", "2025-01-10"),
            landed("moves", "2025-02-10"),
            landed("moves", "2025-02-11"),
        ],
        request_updates=[
            make_update(1, 2, "tied"),
            make_update(2, 2, "newest"),
            make_update(3, 1, "late"),
            make_update(2, 2, "newest"),
        ],
    )


@pytest.fixture
def lake(spark, tables, tmp_path):
    lake = open_lake(spark, str(tmp_path / "lake"))
    lake.replace(tables.landed())
    return lake


def collect_lake_rows(lake) -> list:
    return lake.read().select("unique_key", "file_month", "city").collect()


def test_merge_moves_ticket_and_rewrites_only_affected_partitions(lake, tables):
    assert merge_updates(lake, tables.updates()).months == {FEBRUARY, MARCH}
    assert_same_rows(collect_lake_rows(lake), EXPECTED_MERGED_ROWS)
    assert lake.months() == {JANUARY: 1, MARCH: 2}
    assert lake.read().schema == LAKE_SCHEMA

    merge_updates(lake, tables.updates())
    assert_same_rows(collect_lake_rows(lake), EXPECTED_MERGED_ROWS)


def test_interrupted_merge_leaves_lake_unchanged_and_can_be_retried(
    lake, tables, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    original_rows = collect_lake_rows(lake)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "publish", interrupt)
        merge_updates(lake, tables.updates())
    assert_same_rows(collect_lake_rows(lake), original_rows)

    merge_updates(lake, tables.updates())
    assert_same_rows(collect_lake_rows(lake), EXPECTED_MERGED_ROWS)


def test_refreshed_metrics_match_full_rebuild(spark, lake, tables, tmp_path):
    metrics = MonthlyTable(spark, str(tmp_path / "figures"), "report_month")
    metrics.replace(compute_lake_metrics(tables.landed()))
    merge_updates(lake, tables.updates())

    for _ in range(2):
        assert refresh_metrics(metrics, tables.landed(), tables.updates()) == {
            FEBRUARY,
            MARCH,
        }
        assert_same_rows(
            metrics.read().collect(), compute_lake_metrics(lake.read()).collect()
        )
    assert metrics.months() == {JANUARY: 1, MARCH: 3}


def test_deduplication_keeps_whole_rows_separates_null_ids_and_is_stable_on_rerun(
    spark, inputs, tmp_path
):
    rows = [
        landed(
            "1",
            "2025-01-10",
            city="fresh",
            resolution_action_updated_date=datetime(2025, 5, 1),
        ),
        landed("1", "2025-02-10", city="stale", landmark="Tower"),
        landed(None, "2025-02-10"),
    ]
    deduplicated = MonthlyTable(spark, str(tmp_path / "repaired"), "file_month")
    null_id_table = Table(spark, str(tmp_path / "unidentified"))
    columns = ("city", "landmark", "file_month", "copies", "file_count")

    deduplicate_by_id(
        inputs(landed_requests=rows).landed(), deduplicated, null_id_table
    )
    assert deduplicated.read().select(*columns).collect() == [
        ("fresh", None, JANUARY, 2, 2)
    ]
    assert null_id_table.read().count() == 1

    deduplicate_by_id(deduplicated.read(), deduplicated, null_id_table)
    assert deduplicated.read().select(*columns).collect() == [
        ("fresh", None, JANUARY, 1, 1)
    ]


@pytest.mark.parametrize("rows_per_group", [1, 100])
def test_deduplication_handles_ties_duplicates_and_nulls_for_any_group_size(
    spark, inputs, tmp_path, rows_per_group
):
    resolution_update = {"resolution_action_updated_date": datetime(2025, 5, 1)}
    rows = [
        *(landed("tied", "2025-01-10", city=city) for city in ("b", "a", "a", "c")),
        landed("refiled", "2025-01-10", "2025-06-01", city="closed last"),
        landed("refiled", "2025-02-10", city="no status"),
        landed("refiled", "2025-02-10", status="Open", city="with status"),
        landed("unfiled", "2025-03-10", city="filed"),
        landed("unfiled", None, file_month=None, city="acted on", **resolution_update),
        landed("", None, file_month=None),
        *[landed(None)] * 2,
    ]
    deduplicated = MonthlyTable(spark, str(tmp_path / "repaired"), "file_month")
    null_id_table = Table(spark, str(tmp_path / "unidentified"))
    with session_settings(spark, {ROWS_PER_GROUP: rows_per_group}):
        deduplicate_by_id(
            inputs(landed_requests=rows).landed(), deduplicated, null_id_table
        )

    assert deduplicated.read().columns == [*LAKE_SCHEMA.names, "copies", "file_count"]
    assert_same_rows(
        deduplicated.read()
        .select("unique_key", "city", "file_month", "copies", "file_count")
        .collect(),
        [
            ("tied", "a", JANUARY, 4, 1),
            ("refiled", "with status", FEBRUARY, 3, 2),
            ("unfiled", "acted on", None, 2, 1),
            ("", None, None, 1, 0),
        ],
    )
    assert null_id_table.read().count() == 2


@pytest.mark.parametrize("deliveries", [(2, 3, 1), (1, 3, 2)])
def test_out_of_order_updates_match_single_merge(
    lake, tables, merging_often, deliveries
):
    for update_id in (*deliveries, 3):
        merge_updates(lake, tables.updates().filter(f"update_id = {update_id}"))
    assert_same_rows(collect_lake_rows(lake), EXPECTED_MERGED_ROWS)
