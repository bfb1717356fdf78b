"""Incrementally refresh the intermediate table and the reports without reprocessing the whole lake.

A daily load changes one month of the lake. Each incident belongs to a single creation month, so only the months in
which the changed files have or had rows need rebuilding, along with the corresponding years of the annual report.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date

from ticketlake.functions.times import in_months, month_of
from ticketlake.plans.incidents import build_intermediate
from ticketlake.plans.lookups import Lookups
from ticketlake.plans.reports import annual_report, monthly_report
from ticketlake.plans.staging import stage
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.tables import Month, MonthlyTable, Table

log = logging.getLogger(__name__)

# Sentinel that never matches a real lake release, so any file recorded with it is treated as changed.
_UNFINISHED = 0


class _MonthLineage(NamedTuple):
    """Records that a lake partition, as of a given release, contains rows created in `created_month`."""

    file_month: date
    lake_release: int
    created_month: Month


def _year_start(month: Month) -> Month:
    return month and month.replace(month=1)


def _replace_report_rows(
    report: Table, keep_condition: Column, new_df: DataFrame
) -> None:
    report.replace(
        report.read().filter(keep_condition).unionByName(new_df)
        if report.exists()
        else new_df
    )


class IncrementalWarehouse:
    """Maintains the intermediate table (partitioned by month) and both reports, with the same rows as `Warehouse`.

    Stores no staging table and tracks a single lake. An interrupted update is completed by the next one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.intermediate = MonthlyTable(
            spark, f"{path}/intermediate_by_month", "created_month"
        )
        self.monthly_report = Table(spark, f"{path}/monthly_report")
        self.annual_report = Table(spark, f"{path}/annual_report")
        self._origins = Table(spark, f"{path}/built_from")

    def update(
        self, lake: MonthlyTable, lookups: Lookups, everything: bool = False
    ) -> set[Month]:
        """Sync with the lake and return the rebuilt months. Set `everything` for a full refresh if lookups changed."""
        is_first_run = not self._origins.exists()
        recorded = (
            set()
            if is_first_run
            else {_MonthLineage(*row) for row in self._origins.read().collect()}
        )
        releases = lake.months()
        valid = (
            set()
            if everything
            else {e for e in recorded if e.lake_release == releases.get(e.file_month)}
        )

        changed_df = lake.read(releases.keys() - {entry.file_month for entry in valid})
        pairs = (
            changed_df.select("file_month", month_of("created_date"))
            .distinct()
            .collect()
        )
        current = valid | {
            _MonthLineage(file_month, releases[file_month], created)
            for file_month, created in pairs
        }
        stale = (recorded | current) - valid
        stale_months = {entry.created_month for entry in stale}

        if stale_months or is_first_run:
            self._record(
                valid | {entry._replace(lake_release=_UNFINISHED) for entry in stale}
            )
            source_df = lake.read(
                {
                    entry.file_month
                    for entry in current
                    if entry.created_month in stale_months
                }
            )
            self._rebuild(source_df, lookups, stale_months)
            self._record(current)
        log.info("rebuilt %d month(s)", len(stale_months))
        return stale_months

    def _rebuild(
        self, source_df: DataFrame, lookups: Lookups, months: set[Month]
    ) -> None:
        created_month = month_of("created_date")
        incidents = build_intermediate(
            stage(source_df.filter(in_months(created_month, months))), lookups
        )
        self.intermediate.replace(
            incidents.withColumn("created_month", created_month), months
        )
        stored = self.intermediate.months().keys()
        other_months = in_months("report_month", stored - months)
        _replace_report_rows(
            self.monthly_report,
            other_months,
            monthly_report(self.intermediate.read(months)),
        )

        years = set(map(_year_start, months))
        full_years_df = self.intermediate.read(
            month for month in stored if _year_start(month) in years
        )
        other_years = in_months(
            make_date("report_year", lit(1), lit(1)),
            set(map(_year_start, stored)) - years,
        )
        _replace_report_rows(
            self.annual_report, other_years, annual_report(full_years_df)
        )

    def _record(self, lineage: set[_MonthLineage]) -> None:
        schema = "file_month date, lake_release bigint, created_month date"
        self._origins.replace(create_literal_df(self.spark, list(lineage), schema))
