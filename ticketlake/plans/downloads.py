"""Load downloaded CSV files into the lake and reconcile the record counts of every file."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from ticketlake.months import LoadCalendar
from ticketlake.plans.landing import (
    RowCountMismatch,
    fetch_months,
    has_month_prefix,
    type_rows,
)
from ticketlake.plans.loading import Loader
from ticketlake.schema import LAKE_SCHEMA, TICKET_COLUMNS
from ticketlake.sources.csv_files import CsvFiles
from ticketlake.sources.scratch import materialize, releases_steps
from ticketlake.sources.tables import MonthlyTable, distinct_months
from ticketlake.streaming.sinks import ChangeTable

log = logging.getLogger(__name__)


def open_quarantine(lake: MonthlyTable) -> ChangeTable:
    """Open the table of raw records (with `file_name` and `record_no`) whose creation time matches no covered month."""
    return ChangeTable(lake.spark, f"{lake.path}/set_aside", lambda df: df.distinct())


@releases_steps
def load_downloads(
    lines: DataFrame,
    lake: MonthlyTable,
    calendar: LoadCalendar,
    overwrite: bool = False,
    skip_cut_off: bool = False,
) -> DataFrame:
    """Load the pending months found in downloaded CSV files. The files must contain all rows for those months.

    Returns an audit of record counts by file, `outcome` and month. Records are `published`, `skipped` (month already
    loaded) or `set_aside` (quarantined, no matching month). A file without records is `empty`. A truncated file aborts
    the load; with `skip_cut_off`, only that file is `refused`. Nothing is published unless all file counts reconcile.
    """
    files = CsvFiles(lines)
    quarantine = open_quarantine(lake)
    if not skip_cut_off and (
        truncated_file := files.summary.filter("cut_off")
        .agg(F.min("file_name"))
        .first()[0]
    ):
        raise RowCountMismatch(
            f"nothing was loaded, because {truncated_file} is cut off"
        )
    raw_df = materialize(files.select(TICKET_COLUMNS))
    covered_months = calendar.all_months()
    source_months = distinct_months(fetch_months(raw_df, covered_months), "file_month")
    pending_months = Loader(raw_df, lake, calendar).pending(
        sorted(source_months), overwrite
    )

    lake_draft = lake.write(
        type_rows(fetch_months(raw_df, pending_months)).drop("record_no")
    )
    quarantine_draft = quarantine.write(
        raw_df.filter(~has_month_prefix(covered_months))
    )
    audit_df = _build_load_audit(
        files.summary,
        published=lake.read_draft(lake_draft),
        skipped=type_rows(fetch_months(raw_df, source_months - set(pending_months))),
        set_aside=type_rows(quarantine.read_draft(quarantine_draft)).withColumn(
            "file_month", lit(None).cast("date")
        ),
    )
    totals = audit_df.groupBy("file_name", "file_records").agg(
        F.sum("row_count").alias("rows")
    )
    if mismatch := totals.filter(col("rows") != zeroifnull("file_records")).first():
        raise RowCountMismatch(
            "nothing was loaded: {} has {} record(s) but gave {} row(s)".format(
                *mismatch
            )
        )

    quarantine.publish(quarantine_draft)
    if pending_months:
        lake.publish(replace(lake_draft, schema=LAKE_SCHEMA), pending_months)
    counts = dict(audit_df.groupBy("outcome").sum("row_count").collect())
    level = (
        logging.WARNING if counts.keys() & {"set_aside", "refused"} else logging.INFO
    )
    log.log(
        level,
        "records by outcome: %s; those set aside are in %s",
        counts,
        quarantine.path,
    )
    return audit_df


def _build_load_audit(summary: DataFrame, **dfs_by_outcome: DataFrame) -> DataFrame:
    labeled_dfs = (
        df.select(
            "file_name",
            lit(outcome).alias("outcome"),
            "file_month",
            "unique_key",
            "created_date",
        )
        for outcome, df in dfs_by_outcome.items()
    )
    counts = {"row_count": "*", "id_rows": "unique_key", "dated_rows": "created_date"}
    outcome_stats = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("file_name", "outcome", "file_month")
        .agg(
            *(count(column).alias(name) for name, column in counts.items()),
            F.max("created_date").alias("last_created"),
        )
    )
    return materialize(
        summary.join(outcome_stats, "file_name", "left").select(
            "file_name",
            coalesce(
                "outcome", when(col("cut_off"), "refused").otherwise("empty")
            ).alias("outcome"),
            "file_month",
            col("record_count").alias("file_records"),
            *(zeroifnull(name).alias(name) for name in counts),
            "last_created",
        )
    )
