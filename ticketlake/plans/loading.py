"""Load monthly partitions from the source into the lake: a single month, a year or a full backfill.

A month is loaded if it is missing from the lake, if it is the current month, or if `overwrite` is set. All pending
months are processed in one Spark job, and each is published only if its written row count matches the source.
"""

import logging
from bisect import bisect
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, translate

from ticketlake.months import LoadCalendar
from ticketlake.plans.landing import RowCountMismatch, fetch_months, type_rows
from ticketlake.schema import LAKE_SCHEMA, TYPED_SCHEMA
from ticketlake.sources.csv_files import RawArchive
from ticketlake.sources.scratch import temporary_scratch
from ticketlake.sources.tables import MonthlyTable, distinct_months

log = logging.getLogger(__name__)


def open_lake(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the lake at `path`. It reads as empty until a month is published."""
    return MonthlyTable(spark, path, "file_month", LAKE_SCHEMA)


def _count_rows_by_month(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("file_month").count().collect())


@dataclass(frozen=True)
class Loader:
    """Loads raw `source` rows into a `lake`. Each load method returns the months that it published.

    Each month in `wave_starts` begins a separately published backfill batch, which limits the work lost on failure.
    `before_publish` is called with the validated months of each batch and may raise to abort publishing.
    `row_counts` accumulates the validated row count of each non-empty published month.
    """

    source: DataFrame
    lake: MonthlyTable
    calendar: LoadCalendar
    wave_starts: Sequence[date] = ()
    before_publish: Callable[[list[date]], None] | None = None
    row_counts: dict[date, int] = field(default_factory=dict, init=False, compare=False)

    def pending(self, months: Sequence[date], overwrite: bool = False) -> list[date]:
        """Return the subset of `months` that a run would load, without querying the source."""
        completed_months = (
            set()
            if overwrite
            else self.lake.months().keys() - {self.calendar.current_month}
        )
        return [month for month in months if month not in completed_months]

    def load_month(
        self,
        year: int,
        month: int,
        overwrite: bool = False,
        keep_csv_in: str | None = None,
    ) -> list[date]:
        """Download one month as CSV and load it. The CSV is deleted afterwards unless `keep_csv_in` is set."""
        target_month = self.calendar.month(year, month)
        with temporary_scratch(self.lake.spark) as scratch_dir:
            months = self.load_months(
                [target_month], overwrite, keep_csv_in or f"{scratch_dir}/download"
            )
        if not months:
            log.info("%d-%02d is already in the lake", year, month)
        return months

    def backfill_year(
        self, year: int, overwrite: bool = False, keep_csv_in: str | None = None
    ) -> list[date]:
        """Load the pending months of one year, up to the current month."""
        return self.load_months(self.calendar.year(year), overwrite, keep_csv_in)

    def backfill(
        self, overwrite: bool = False, keep_csv_in: str | None = None
    ) -> list[date]:
        """Load all pending months. Rerunning after an interruption resumes with the unpublished months."""
        return self.load_months(self.calendar.all_months(), overwrite, keep_csv_in)

    def load_months(
        self,
        requested_months: Sequence[date],
        overwrite: bool = False,
        keep_csv_in: str | None = None,
    ) -> list[date]:
        """Load the requested months that are pending, via the `RawArchive` at `keep_csv_in` if given."""
        months = self.pending(sorted(requested_months), overwrite)
        batch_starts = sorted(self.wave_starts)
        archive = RawArchive(self.lake.spark, keep_csv_in) if keep_csv_in else None
        for _, batch in groupby(months, key=lambda month: bisect(batch_starts, month)):
            self._land(list(batch), archive)
        return months

    def _land(self, months: list[date], archive: RawArchive | None) -> None:
        raw_df = source_df = fetch_months(self.source, months)
        if archive:
            archive_draft = archive.write(source_df.select(*archive.schema.names))
            raw_df = archive.read_draft(archive_draft)
        lake_draft = self.lake.write(type_rows(raw_df), arranged=archive is not None)
        expected = _count_rows_by_month(source_df)
        actual = self.lake.count_draft(lake_draft)
        valid_months = [
            month for month in months if expected.get(month) == actual.get(month)
        ]

        if self.before_publish:
            self.before_publish(valid_months)
        if valid_months:
            # Publish the lake last, because it alone determines whether a month is reloaded after an interruption.
            if archive:
                archive.publish(archive_draft, valid_months)
            self.lake.publish(lake_draft, valid_months)
            self.row_counts.update(
                {month: expected[month] for month in expected.keys() & valid_months}
            )
            log.info(
                "published %d month(s) from %s to %s",
                len(valid_months),
                valid_months[0],
                valid_months[-1],
            )
        if rejected_months := [month for month in months if month not in valid_months]:
            details = (
                f"{m:%Y-%m} (served {expected.get(m, 0)}, stored {actual.get(m, 0)})"
                for m in rejected_months
            )
            raise RowCountMismatch(f"not published: {', '.join(details)}")


def rebuild_lake(
    archive: RawArchive,
    lake: MonthlyTable,
    traced: Sequence[str] = (),
    row_counts: dict[date, int] | None = None,
) -> DataFrame:
    """Recast all archived months, overwrite them in the lake, and return the written rows.

    For each `traced` column, the files also store its raw string as `raw_<name>`, which is hidden from lake readers.
    If the written counts match `row_counts` from the loader that populated the archive, the archive is not recounted.
    """
    raw_columns = {f"raw_{name}": nullif(col(name), lit("")) for name in traced}
    draft = lake.write(
        type_rows(archive.read().withColumns(raw_columns)), arranged=True
    )
    written_counts = lake.count_draft(draft)
    if written_counts != row_counts and written_counts != _count_rows_by_month(
        archive.read()
    ):
        raise RowCountMismatch(
            f"nothing was rebuilt, because other counts were stored than {archive.path} holds"
        )
    lake.publish(replace(draft, schema=LAKE_SCHEMA), written_counts)
    return lake.read_draft(draft)


def import_monthly_files(path: str, lake: MonthlyTable) -> list[date]:
    """Overwrite lake partitions from typed Parquet files named by month, such as `requests_2024_05.parquet`."""
    month_suffix = regexp_extract(
        "_metadata.file_name", r"([0-9]{4}_[0-9]{2})[.]parquet\z", 1
    )
    month = translate(month_suffix, "_", "-").try_cast("date")
    rows = (
        lake.spark.read.schema(TYPED_SCHEMA)
        .parquet(path)
        .withColumn("file_month", month)
    )
    months = distinct_months(rows, "file_month")
    if None in months:
        raise ValueError(
            f"not all files in {path} have a name that ends in yyyy_MM.parquet"
        )
    lake.replace(rows, months)
    return sorted(months)
