"""Verify that incremental builds match a full rebuild, using synthetic tickets."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import landed
from ticketlake.plans.incidents import build_intermediate
from ticketlake.plans.incremental import IncrementalWarehouse
from ticketlake.plans.loading import open_lake
from ticketlake.plans.lookups import Lookups
from ticketlake.plans.reports import annual_report, monthly_report
from ticketlake.plans.staging import stage

OLD = date(2024, 6, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)

# Reports the same incident as the January ticket, but is stored in the March partition.
MISPARTITIONED_DUPLICATE = landed(
    "twin", "2025-01-10", "2025-01-11", status="Closed", file_month=MARCH
)


@pytest.fixture
def lookups(inputs):
    tables = inputs()
    return Lookups(tables.agency_lookup(), tables.housing_lookup())


@pytest.fixture
def lake(spark, inputs, tmp_path):
    rows = [
        landed(day, day)
        for day in ("2024-06-10", "2025-01-10", "2025-02-10", "2025-03-10")
    ]
    lake = open_lake(spark, str(tmp_path / "lake"))
    lake.replace(
        inputs(
            landed_requests=[*rows, landed("undated", None, file_month=OLD)]
        ).landed()
    )
    return lake


@pytest.fixture
def warehouse(spark, tmp_path, lake, lookups):
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.update(lake, lookups) == {None, OLD, JANUARY, FEBRUARY, MARCH}
    return warehouse


def assert_matches_full_rebuild(warehouse, lake, lookups) -> None:
    incidents = build_intermediate(stage(lake.read()), lookups)
    assert_same_rows(
        warehouse.intermediate.read().drop("created_month").collect(),
        incidents.collect(),
    )
    assert_same_rows(
        warehouse.monthly_report.read().collect(), monthly_report(incidents).collect()
    )
    assert_same_rows(
        warehouse.annual_report.read().collect(), annual_report(incidents).collect()
    )


def test_update_rebuilds_only_months_affected_by_changed_partitions(
    warehouse, lake, lookups, inputs
):
    assert warehouse.update(lake, lookups) == set()

    lake.replace(inputs(landed_requests=[MISPARTITIONED_DUPLICATE]).landed(), [MARCH])
    assert warehouse.update(lake, lookups) == {JANUARY, MARCH}
    assert warehouse.intermediate.months() == {None: 1, OLD: 1, JANUARY: 2, FEBRUARY: 1}
    assert_matches_full_rebuild(warehouse, lake, lookups)
    assert len(warehouse.update(lake, lookups, everything=True)) == 4


def test_interrupted_update_recovers_after_further_lake_changes(
    warehouse, lake, lookups, inputs, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    lake.replace(inputs(landed_requests=[MISPARTITIONED_DUPLICATE]).landed(), [MARCH])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.annual_report, "replace", interrupt)
        warehouse.update(lake, lookups)

    lake.replace(inputs().landed(), [MARCH])
    assert warehouse.update(lake, lookups) == {JANUARY, MARCH}
    assert_matches_full_rebuild(warehouse, lake, lookups)
