"""Production jobs exposed as ready-to-run queries over a data directory.

Each query runs the real job, publishes its output to a new directory in the shared scratch space and reads the result
back from there. The inputs are never modified.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from ticketlake.functions.measures import is_closed, resolution_hours
from ticketlake.functions.times import in_months
from ticketlake.months import SNAPSHOT, LoadCalendar, add_months
from ticketlake.operators.joins import join_summary
from ticketlake.plans import dashboard, reports
from ticketlake.plans.column_tests import NOT_NULL, UNIQUE, ColumnTest, run_column_tests
from ticketlake.plans.conversion import convert_files, validate_files
from ticketlake.plans.data_tests import run_data_tests
from ticketlake.plans.downloads import load_downloads
from ticketlake.plans.history import build_status_history
from ticketlake.plans.incidents import (
    REPORT_COLUMNS,
    build_intermediate,
    deduplicate,
    deduplicate_tickets,
    with_report_count,
)
from ticketlake.plans.incremental import IncrementalWarehouse
from ticketlake.plans.landing import fetch_months, land_with_quarantine
from ticketlake.plans.loading import Loader, open_lake, rebuild_lake
from ticketlake.plans.lookups import (
    PROGRAM,
    Lookups,
    count_entries,
    enrich,
    enrich_with_every_entry,
    load_lookups,
    with_public_view,
)
from ticketlake.plans.merging import (
    compute_lake_metrics,
    merge_updates,
    refresh_metrics,
    deduplicate_by_id,
)
from ticketlake.plans.staging import find_tickets, stage
from ticketlake.plans.warehouse import Warehouse
from ticketlake.schema import HOUSING_AGENCY, X, Y
from ticketlake.sources.csv_files import RawArchive
from ticketlake.sources.inputs import Inputs, to_warehouse_names
from ticketlake.sources.literals import create_month_calendar
from ticketlake.sources.scratch import materialize, scratch_path
from ticketlake.sources.tables import MonthlyTable, Table

_ENRICHED_COLUMNS = (
    "ticket_id",
    "created_date",
    "agency",
    "problem",
    "problem_detail",
    "is_public_view",
    PROGRAM,
)
_INCIDENT_COLUMNS = (
    "problem",
    "created_date",
    "agency",
    "incident_address",
    X,
    Y,
    "problem_detail",
    "additional_details",
    "ticket_id",
    "closed_date",
    "status",
    "borough",
    "is_public_view",
    PROGRAM,
    "multiple_tickets_count",
)


def _table(spark: SparkSession, name: str) -> Table:
    return Table(spark, scratch_path(spark, name))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _load_lookups(inputs: Inputs, housing_agency: str = HOUSING_AGENCY) -> Lookups:
    return Lookups(inputs.agency_lookup(), inputs.housing_lookup(), housing_agency)


def _create_landed_lake(inputs: Inputs) -> MonthlyTable:
    lake = open_lake(inputs.spark, scratch_path(inputs.spark, "lake"))
    lake.adopt(inputs.path("landed_requests"))
    return lake


def _create_loader(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar
) -> Loader:
    inputs = Inputs(spark, data_dir)
    return Loader(inputs.source(), _create_landed_lake(inputs), calendar)


def _aggregate_by_month(df: DataFrame, months: list[date], *aggs: Column) -> DataFrame:
    """Aggregate by `file_month` for each of `months`, filling counts with 0 for empty months."""
    monthly_stats = df.groupBy("file_month").agg(*aggs)
    return (
        create_month_calendar(df.sparkSession, months)
        .join(monthly_stats, "file_month", "left")
        .fillna(0)
    )


def pending_months(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Dry-run the full backfill to size a load before starting it.

    Returns one row per month that would be loaded, with the reason and the source row count.
    """
    loader = _create_loader(spark, data_dir, calendar)
    months = loader.pending(calendar.all_months())
    reason = when(
        col("file_month") == calendar.current_month, "current_month"
    ).otherwise("not_landed")
    source_counts = _aggregate_by_month(
        fetch_months(loader.source, months), months, count("*").alias("source_rows")
    )
    return source_counts.select("file_month", reason.alias("reason"), "source_rows")


def extract_load_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 1,
    overwrite: bool = True,
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Load one month: download it as CSV, cast its columns, validate the row count and publish it to the lake.

    Returns the month's published rows. A month already in the lake is skipped unless it is the current month or
    `overwrite` is set. Values that fail to cast become null. Nothing is published on a row count mismatch.
    """
    loader = _create_loader(spark, data_dir, calendar)
    loader.load_month(year, month, overwrite)
    return loader.lake.read([calendar.month(year, month)])


def backfill_year(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    overwrite: bool = False,
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Backfill the missing months of one year.

    Returns one row per month of the year that has started, with its load action (loaded or skipped) and current
    statistics. A month with any rows counts as present, even if it is incomplete.
    """
    loader = _create_loader(spark, data_dir, calendar)
    loaded_months = loader.backfill_year(year, overwrite)
    months = calendar.year(year)
    aggs = {
        "row_count": count("*"),
        "dated_rows": count("created_date"),
        "closed_rows": count("closed_date"),
        "last_created": F.max("created_date"),
    }
    stats = _aggregate_by_month(
        loader.lake.read(months),
        months,
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    action = when(in_months("file_month", loaded_months), "loaded").otherwise("skipped")
    return stats.select("file_month", action.alias("load_action"), *aggs)


def backfill_full(
    spark: SparkSession,
    data_dir: str,
    overwrite: bool = False,
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Backfill every month missing from the lake and reload the current month.

    Returns the main columns of the resulting lake, with `loaded` flagging the rows written by this run.
    """
    loader = _create_loader(spark, data_dir, calendar)
    is_loaded = in_months("file_month", loader.backfill(overwrite)).alias("loaded")
    return loader.lake.read().select(
        "file_month",
        is_loaded,
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "complaint_type",
        "descriptor",
        "status",
        "borough",
        "incident_zip",
        "council_district",
    )


def backfill_overwrite(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Reload all months, since landed months do not pick up later closures automatically.

    Returns one row per month with row and closure counts before and after, the latter read from the published lake.
    """
    loader = _create_loader(spark, data_dir, calendar)
    before = loader.lake.read().withColumn("is_new", lit(False))
    months = loader.backfill(overwrite=True)
    after = loader.lake.read().withColumn("is_new", lit(True))

    is_new = col("is_new")
    has_coordinates = (
        isnotnull(X) & isnotnull(Y) & isnotnull("latitude") & isnotnull("longitude")
    )
    return _aggregate_by_month(
        before.union(after),
        months,
        count_if(~is_new).alias("rows_before"),
        count_if(is_new).alias("rows_after"),
        count_if(~is_new & is_closed()).alias("closed_before"),
        count_if(is_new & is_closed()).alias("closed_after"),
        count_if(is_new & col("created_date").isNotNull()).alias("dated_rows"),
        count_if(is_new & has_coordinates).alias("placed_rows"),
    )


def backfill_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: date = date(2023, 1, 1),
    calendar: LoadCalendar = SNAPSHOT,
) -> DataFrame:
    """Test recovery by interrupting a backfill into an empty lake and rerunning it.

    The first run stops after the month `stop_at` is written but before it is published. Returns one row per month with
    the run that published it, showing that completed months were kept and the interrupted month was reloaded.
    """
    lake = open_lake(spark, scratch_path(spark, "lake"))
    loader = Loader(Inputs(spark, data_dir).source(), lake, calendar)

    def inject_failure(months: list[date]) -> None:
        if stop_at in months:
            raise InterruptedError(f"stopped before publishing {stop_at:%Y-%m}")

    with suppress(InterruptedError):
        replace(
            loader,
            wave_starts=(stop_at, add_months(stop_at, 1)),
            before_publish=inject_failure,
        ).backfill()
    last_release_of_first_run = lake.release_number()
    loader.backfill()

    first_run_months = [
        month
        for month, release in lake.months().items()
        if release <= last_release_of_first_run
    ]
    run_number = (
        when(in_months("file_month", first_run_months), 1)
        .otherwise(2)
        .cast("long")
        .alias("published_by")
    )
    return (
        lake.read()
        .groupBy("file_month", run_number)
        .agg(
            count("*").alias("row_count"),
            count_distinct("unique_key").alias("ticket_count"),
            F.max("created_date").alias("last_created"),
        )
    )


def rebuild_lake_from_raw(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Test recovery by archiving the raw CSV during a backfill and building a second lake from the archive alone.

    Returns every row of the rebuilt lake, with its main columns and the raw strings that four of them were cast from.
    """
    original_lake, rebuilt_lake = (
        open_lake(spark, scratch_path(spark, "lake")) for _ in range(2)
    )
    archive_path = scratch_path(spark, "raw_csv")
    loader = Loader(Inputs(spark, data_dir).source(), original_lake, calendar)
    loader.backfill(keep_csv_in=archive_path)
    raw_columns = ("unique_key", "created_date", "council_district", "latitude")
    return rebuild_lake(
        RawArchive(spark, archive_path), rebuilt_lake, raw_columns, loader.row_counts
    ).select(
        "file_month",
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "complaint_type",
        "status",
        "incident_zip",
        "incident_address",
        "resolution_description",
        "council_district",
        "latitude",
        *(f"raw_{name}" for name in raw_columns),
    )


def load_csv_downloads(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Load downloaded CSV files into an empty lake, accounting for every record to prevent silent data loss.

    Returns one row per file, outcome and month. Records outside the covered months are quarantined, and truncated
    files are rejected.
    """
    lines = Inputs(spark, data_dir).read("extract_lines")
    lake = open_lake(spark, scratch_path(spark, "lake"))
    return load_downloads(lines, lake, calendar, skip_cut_off=True)


def convert_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert downloaded CSV files to typed Parquet with a common schema, regardless of each file's columns.

    Returns one row per record, numbered within its file. Columns are matched by header name. Files that end inside a
    quoted field are rejected and listed in a separate table.
    """
    lines = Inputs(spark, data_dir).read("extract_lines")
    return convert_files(
        lines, _table(spark, "converted"), _table(spark, "refused_files")
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate downloaded CSV files before loading them.

    Returns one row per file: whether it is truncated, its record count (lower than the line count, as fields may span
    lines), the number of records with the wrong field count, and any missing or extra header columns.
    """
    return validate_files(Inputs(spark, data_dir).read("extract_lines"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source in strict mode, quarantining rows that would lose a value when cast.

    Returns the quarantined rows as raw strings, with the names of their invalid columns.
    """
    quarantine = _table(spark, "quarantine")
    land_with_quarantine(
        Inputs(spark, data_dir).source(), _table(spark, "accepted"), quarantine
    )
    return quarantine.read().select("unique_key", "created_date", "agency", "faults")


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agency and housing lookups from their pipe-delimited files.

    Returns one row per distinct entry that has a key. `copies` counts its occurrences in the manually maintained file.
    """
    warehouse = _create_scratch_warehouse(spark)
    lines = Inputs(spark, data_dir).read("lookup_lines")
    return count_entries(
        load_lookups(lines, warehouse.agency_lookup, warehouse.housing_lookup)
    )


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table, the source of all downstream warehouse tables.

    Returns every landed row with warehouse column names, decimal coordinates and a parsed location. The table is
    partitioned by day and sorted by problem and borough, the common filter columns.
    """
    return _create_scratch_warehouse(spark).staging.replace(
        stage(Inputs(spark, data_dir).landed())
    )


def staging_range_lookup(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 12, 31),
    problems: tuple[str, ...] = ("COLD FLAT", "Loud Neighbors"),
    borough: str = "CORVANE",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up tickets by date range, problem and borough.

    Reads the staging table in `warehouse_dir` if given, and otherwise builds one first. The date range is inclusive,
    and only its partitions are scanned.
    """
    staging = (
        Warehouse(spark, warehouse_dir).staging.read()
        if warehouse_dir
        else staging_build(spark, data_dir)
    )
    return find_tickets(staging, first_day, last_day, problems, borough).select(
        "ticket_id",
        "created_date",
        "closed_date",
        "problem",
        "problem_detail",
        "incident_address",
        "status",
        resolution_hours().alias("resolution_hours"),
    )


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test that ticket ids are unique and that no id or creation time is null.

    Returns one row per test and failing ticket id, with its row count. Each test's result is logged.
    """
    failures = _create_scratch_warehouse(spark).test_failures
    run_data_tests(Inputs(spark, data_dir).tickets(), failures)
    return failures.read()


def enrich_with_fanout(
    spark: SparkSession, data_dir: str, housing_agency: str = HOUSING_AGENCY
) -> DataFrame:
    """Enrich each ticket with every matching public view and housing program.

    This is a plain left join to both lookups, so duplicate join keys fan a ticket out into multiple rows.
    """
    inputs = Inputs(spark, data_dir)
    return enrich_with_every_entry(
        inputs.tickets(), _load_lookups(inputs, housing_agency)
    ).select(*_ENRICHED_COLUMNS)


def enrich_without_fanout(
    spark: SparkSession, data_dir: str, housing_agency: str = HOUSING_AGENCY
) -> DataFrame:
    """Enrich each ticket with one public view and one housing program, even if the lookups have duplicate keys.

    Returns exactly one row per landed row, so `multiple_tickets_count` is the incident's true report count.
    """
    inputs = Inputs(spark, data_dir)
    enriched = enrich(
        with_report_count(inputs.tickets()), _load_lookups(inputs, housing_agency)
    )
    return enriched.select(*_ENRICHED_COLUMNS, "multiple_tickets_count")


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tickets into incidents, without using the lookups.

    Returns the most recently closed ticket for each incident, with the incident's report count.
    """
    return deduplicate(Inputs(spark, data_dir).tickets().select(*REPORT_COLUMNS))


def intermediate_build(
    spark: SparkSession, data_dir: str, housing_agency: str = HOUSING_AGENCY
) -> DataFrame:
    """Build the intermediate table of enriched incidents that feeds the reports.

    Stores one full ticket row per incident and returns its identifying and derived columns. `multiple_tickets_count`
    counts each report once per matching lookup entry.
    """
    inputs = Inputs(spark, data_dir)
    incidents = build_intermediate(
        stage(inputs.landed()), _load_lookups(inputs, housing_agency)
    )
    return (
        _create_scratch_warehouse(spark)
        .intermediate.replace(incidents)
        .select(*_INCIDENT_COLUMNS)
    )


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly performance report, counting each incident once regardless of how often it was reported.

    Returns one row per creation month, borough, agency, problem and public view, with requests, closures, closure rate
    and mean whole hours to close.
    """
    inputs = Inputs(spark, data_dir)
    incidents = with_public_view(
        deduplicate_tickets(inputs.tickets()), inputs.agency_lookup()
    )
    return _create_scratch_warehouse(spark).monthly_report.replace(
        reports.monthly_report(incidents)
    )


def report_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual performance report, counting each incident once regardless of how often it was reported.

    Returns one row per creation year, borough, agency and problem, with requests, closures and mean whole hours to
    close.
    """
    incidents = deduplicate_tickets(Inputs(spark, data_dir).tickets())
    return _create_scratch_warehouse(spark).annual_report.replace(
        reports.annual_report(incidents)
    )


def declared_column_tests(
    spark: SparkSession, data_dir: str, tests: Sequence[ColumnTest] | None = None
) -> DataFrame:
    """Run not-null and uniqueness tests on any columns of the four warehouse tables.

    Returns one result per test, with its counts. By default, every column that the tables' queries return is tested
    for nulls, and the id, creation time and address in the staging and intermediate tables are tested for uniqueness.
    """
    inputs = Inputs(spark, data_dir)
    staging = stage(inputs.landed())
    incidents = materialize(build_intermediate(staging, _load_lookups(inputs)))
    tables = {
        "staging": staging,
        "intermediate": incidents,
        "monthly_report": reports.monthly_report(incidents),
        "annual_report": reports.annual_report(incidents),
    }
    if tests is None:
        output_columns = {name: df.columns for name, df in tables.items()} | {
            "intermediate": _INCIDENT_COLUMNS
        }
        unique_columns = product(
            ("staging", "intermediate"),
            ("ticket_id", "created_date", "incident_address"),
        )
        tests = [
            ColumnTest(table, column, NOT_NULL)
            for table, columns in output_columns.items()
            for column in columns
        ]
        tests += [ColumnTest(table, column, UNIQUE) for table, column in unique_columns]
    return run_column_tests(spark, tables, tests)


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the lake and a new version of the lookups, then test it.

    Returns the run log: one row per table built and per data test, with its row count and outcome.
    """
    inputs = Inputs(spark, data_dir)
    return _create_scratch_warehouse(spark).transform(
        inputs.landed(), inputs.read("lookup_lines")
    )


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Run the scheduled pipeline: backfill the lake from the source, rebuild the warehouse and test it.

    Returns the published annual report.
    """
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh(
        _create_loader(spark, data_dir, calendar),
        _load_lookups(Inputs(spark, data_dir)),
    )
    return warehouse.annual_report.read()


def warehouse_incremental_build(
    spark: SparkSession, data_dir: str, calendar: LoadCalendar = SNAPSHOT
) -> DataFrame:
    """Incrementally rebuild only the months changed by a load, which is cheap enough to run daily on a large lake.

    Builds from the existing lake, backfills it and builds again. Returns the same monthly report as a full rebuild,
    with `rebuilt` flagging the months recomputed by the second build.
    """
    loader = _create_loader(spark, data_dir, calendar)
    lookups = _load_lookups(Inputs(spark, data_dir))
    warehouse = IncrementalWarehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.update(loader.lake, lookups)
    loader.backfill()
    rebuilt_months = warehouse.update(loader.lake, lookups)
    return warehouse.monthly_report.read().withColumn(
        "rebuilt", in_months("report_month", rebuilt_months)
    )


def dashboard_monthly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's monthly page for every saved selection of agencies and dates.

    Each row belongs to the `kpi`, `over_time` or `by_borough` panel, and `sort_no` is its position in that panel.
    """
    selections = Inputs(spark, data_dir).read("dashboard_selections")
    return dashboard.build_monthly_pages(report_monthly(spark, data_dir), selections)


def dashboard_yearly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's yearly page for every saved selection of agencies.

    Uses the same panels as the monthly page, computed from the annual report. Date ranges do not apply here.
    """
    selections = Inputs(spark, data_dir).read("dashboard_selections")
    return dashboard.build_yearly_pages(report_annual(spark, data_dir), selections)


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter options for the dashboard's sidebar.

    Returns one row per selection, with all agencies and, on the monthly page, the selected agencies' month range.
    """
    inputs = Inputs(spark, data_dir)
    return dashboard.get_filter_options(
        inputs.tickets(), inputs.read("dashboard_selections"), "created_date"
    )


def ticket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-pulled tickets into the lake, which is far cheaper than reloading their months.

    A ticket's latest version replaces its existing rows across all months. Returns the resulting lake, with each row
    marked as updated, inserted or kept.
    """
    inputs = Inputs(spark, data_dir)
    lake = _create_landed_lake(inputs)
    merge_result = merge_updates(lake, inputs.updates())
    rewritten = join_summary(
        lake.read(merge_result.months), merge_result.actions, ["unique_key"], "left"
    )
    unchanged = lake.read(lake.months().keys() - merge_result.months)
    return (
        rewritten.unionByName(unchanged, allowMissingColumns=True)
        .fillna({"merge_action": "kept"})
        .select(
            "unique_key",
            "merge_action",
            "file_month",
            "created_date",
            "closed_date",
            "agency",
            "complaint_type",
            "status",
            "resolution_action_updated_date",
        )
    )


def report_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored monthly metrics after ticket updates.

    Returns the same metrics as a full rebuild, with `refreshed` flagging the recomputed months.
    """
    inputs = Inputs(spark, data_dir)
    metrics = MonthlyTable(
        spark, scratch_path(spark, "monthly_figures"), "report_month"
    )
    metrics.replace(compute_lake_metrics(inputs.landed()))
    refreshed_months = refresh_metrics(metrics, inputs.landed(), inputs.updates())
    return (
        metrics.read()
        .drop("closure_rate_pct")
        .withColumn("refreshed", in_months("report_month", refreshed_months))
    )


def one_row_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a copy of the lake deduplicated by ticket id.

    Keeps the row with the latest agency action and writes rows with a null id to a separate table. Returns one row per
    id, with the number of rows and monthly files it appeared in.
    """
    deduplicated_lake = MonthlyTable(
        spark, scratch_path(spark, "repaired_lake"), "file_month"
    )
    deduplicate_by_id(
        Inputs(spark, data_dir).landed(),
        deduplicated_lake,
        _table(spark, "rows_without_id"),
    )
    return to_warehouse_names(deduplicated_lake.read()).select(
        "ticket_id",
        "resolution_action_updated_date",
        "file_month",
        "closed_date",
        "created_date",
        "status",
        "copies",
        "file_count",
    )


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table for point-in-time lookups of a ticket's status and agency.

    Returns one row per ticket and contiguous period in the same state. Each period ends where the next begins, and the
    last is open-ended.
    """
    periods = build_status_history(
        to_warehouse_names(Inputs(spark, data_dir).updates())
    )
    return _table(spark, "status_history").replace(
        periods.drop("next_status", "next_agency")
    )
