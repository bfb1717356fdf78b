"""Rebuild the warehouse tables from the lake, as a standalone transformation or as part of a full refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ticketlake.plans.data_tests import StepResult, run_data_tests
from ticketlake.plans.incidents import build_intermediate
from ticketlake.plans.loading import Loader
from ticketlake.plans.lookups import Lookups, load_lookups
from ticketlake.plans.reports import annual_report, monthly_report
from ticketlake.plans.staging import open_staging, stage
from ticketlake.schema import HOUSING_AGENCY
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)


class Warehouse:
    """The warehouse tables under one root directory.

    Tables are built in dependency order. A failed build raises, leaving that table and all subsequent tables at their
    previous release. Data test failures are reported but do not raise or trigger a rollback.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.agency_lookup = Table(spark, f"{path}/agency_lookup")
        self.housing_lookup = Table(spark, f"{path}/housing_lookup")
        self.staging = open_staging(spark, f"{path}/staging")
        self.intermediate = Table(spark, f"{path}/intermediate")
        self.monthly_report = Table(spark, f"{path}/monthly_report")
        self.annual_report = Table(spark, f"{path}/annual_report")
        self.test_failures = Table(spark, f"{path}/test_failures")
        self.run_log = Table(spark, f"{path}/run_log")

    def lookups(self, housing_agency: str = HOUSING_AGENCY) -> Lookups:
        """Return the most recently loaded lookups."""
        return Lookups(
            self.agency_lookup.read(), self.housing_lookup.read(), housing_agency
        )

    def load_lookups(self, lookup_lines: DataFrame) -> list[StepResult]:
        """Overwrite both lookup tables with the records from their source files."""
        loaded = load_lookups(lookup_lines, self.agency_lookup, self.housing_lookup)
        return [
            _record_build_result("agency_lookup", loaded.agency),
            _record_build_result("housing_lookup", loaded.housing),
        ]

    def build(self, landed: DataFrame, lookups: Lookups) -> list[StepResult]:
        """Rebuild staging, the intermediate table and both reports, each from its stored upstream table."""
        staging = self.staging.replace(stage(landed))
        steps = [_record_build_result("staging", staging)]
        incidents = self.intermediate.replace(build_intermediate(staging, lookups))
        steps.append(_record_build_result("intermediate", incidents))
        steps.append(
            _record_build_result(
                "monthly_report", self.monthly_report.replace(monthly_report(incidents))
            )
        )
        steps.append(
            _record_build_result(
                "annual_report", self.annual_report.replace(annual_report(incidents))
            )
        )
        return steps

    def test(self) -> list[StepResult]:
        """Run the data tests on the stored staging table and write failing ids to `test_failures`."""
        return run_data_tests(self.staging.read(), self.test_failures)

    def record(self, steps: list[StepResult]) -> DataFrame:
        """Publish and return the run log."""
        return self.run_log.replace(
            create_literal_df(
                self.spark, steps, "step string, row_count bigint, outcome string"
            )
        )

    def transform(
        self,
        landed: DataFrame,
        lookup_lines: DataFrame,
        housing_agency: str = HOUSING_AGENCY,
    ) -> DataFrame:
        """Reload the lookups, rebuild all tables and run the data tests. Return the run log."""
        steps = self.load_lookups(lookup_lines)
        steps += self.build(landed, self.lookups(housing_agency))
        return self.record(steps + self.test())

    def refresh(
        self, loader: Loader, lookups: Lookups, overwrite: bool = False
    ) -> DataFrame:
        """Run the pipeline end to end: load the pending months, rebuild and test. Return the run log."""
        loader.backfill(overwrite)
        steps = self.build(loader.lake.read(), lookups)
        return self.record(steps + self.test())

    def tables(self) -> dict[str, DataFrame]:
        """Return the published tables, keyed by name."""
        return {
            name: attr.read()
            for name, attr in vars(self).items()
            if isinstance(attr, Table) and attr.exists()
        }

    def create_views(self) -> list[str]:
        """Register each published table as a temporary view for `spark.sql` and return the view names."""
        tables = self.tables()
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return list(tables)


def _record_build_result(step: str, df: DataFrame) -> StepResult:
    result = StepResult(step, df.count(), "built")
    log.info("built %s with %d rows", step, result.row_count)
    return result
