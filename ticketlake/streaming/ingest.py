"""Streaming ingestion jobs that append each row to a table exactly once."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ticketlake.months import LoadCalendar
from ticketlake.plans.landing import fetch_months, has_month_prefix, type_rows
from ticketlake.plans.loading import open_lake
from ticketlake.plans.lookups import Lookups, enrich
from ticketlake.settings import folders_per_merge
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.tables import MicroBatch
from ticketlake.streaming.distinct import deduplicate_stream
from ticketlake.streaming.job import StreamJob
from ticketlake.streaming.sinks import ChangeTable


class LandRequests(StreamJob):
    """Casts raw source rows to their column types and appends them to the lake's monthly partitions.

    Rows that match no month in the calendar are quarantined in `set_aside`, with the raw date kept as `created_text`.
    With `follows_clock`, the calendar advances with the current date so that a long-running job accepts new months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: LoadCalendar,
        follows_clock: bool = False,
    ):
        super().__init__(spark, path)
        self.calendar = calendar
        self.follows_clock = follows_clock
        self.lake = open_lake(spark, f"{path}/lake")
        self.set_aside = ChangeTable(spark, f"{path}/set_aside")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        months = (
            replace(self.calendar, today=date.today())
            if self.follows_clock
            else self.calendar
        ).all_months()
        quarantined = batch_df.filter(~has_month_prefix(months)).withColumn(
            "created_text", col("created_date")
        )
        self.lake.append_batch(type_rows(fetch_months(batch_df, months)), batch)
        self.set_aside.append_batch(type_rows(quarantined), batch)
        self.lake.merge_appended(folders_per_merge(self.spark))

    def result(self) -> DataFrame:
        """Count rows and non-null IDs, created dates and districts per month. Quarantined rows have a null month."""
        stored = self.lake.read().unionByName(
            self.set_aside.read(), allowMissingColumns=True
        )
        return stored.groupBy("file_month").agg(
            count("*").alias("row_count"),
            count("unique_key").alias("id_rows"),
            count("created_date").alias("dated_rows"),
            count("council_district").alias("district_rows"),
        )


class EnrichUpdates(StreamJob):
    """Deduplicates updates, enriches them with their public view and housing program, and appends them."""

    def __init__(self, spark: SparkSession, path: str, lookups: Lookups):
        super().__init__(spark, path)
        self.lookups = lookups
        self.enriched = ChangeTable(spark, f"{path}/enriched_updates")

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = to_warehouse_names(stream).select(
            "update_id",
            "pulled_at",
            "ticket_id",
            "agency",
            "problem",
            "problem_detail",
            "status",
        )
        return enrich(deduplicate_stream(updates, ["update_id"]), self.lookups).drop(
            "lookup_matches"
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.enriched.append_batch(batch_df, batch)

    def result(self) -> DataFrame:
        return self.enriched.read()
