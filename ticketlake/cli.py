"""Run the jobs from a scheduler or a shell. Every command is safe to rerun after a failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from ticketlake.catalog import discover_queries
from ticketlake.models.outcomes import MissedDueDate, ResolutionTime
from ticketlake.months import LoadCalendar
from ticketlake.plans import dashboard
from ticketlake.plans.column_tests import NOT_NULL, UNIQUE, ColumnTest, run_column_tests
from ticketlake.plans.conversion import convert_files
from ticketlake.plans.downloads import load_downloads
from ticketlake.plans.incremental import IncrementalWarehouse
from ticketlake.plans.loading import (
    Loader,
    import_monthly_files,
    open_lake,
    rebuild_lake,
)
from ticketlake.plans.merging import merge_updates
from ticketlake.plans.warehouse import Warehouse
from ticketlake.schema import HOUSING_AGENCY, RAW_SCHEMA, TYPED_SCHEMA, UPDATE_SCHEMA
from ticketlake.settings import build_session
from ticketlake.sources.csv_files import RawArchive, read_lines
from ticketlake.sources.inputs import SELECTIONS_SCHEMA, to_warehouse_names
from ticketlake.sources.literals import create_literal_df
from ticketlake.sources.scratch import temporary_scratch
from ticketlake.sources.tables import Table, list_unused_folders
from ticketlake.streaming.counting import (
    DuplicateIncidents,
    HourlyActivity,
    SurgeAlerts,
)
from ticketlake.streaming.current_state import MonthlyReport, OverdueAlerts, TicketState
from ticketlake.streaming.ingest import EnrichUpdates, LandRequests
from ticketlake.streaming.job import StreamJob, read_stream
from ticketlake.streaming.timelines import AddressSessionizer, OpenCloseMatcher

Options = argparse.Namespace

_UPDATE_STREAMS = {
    "ticket-state": TicketState,
    "monthly-report": MonthlyReport,
    "overdue-alerts": OverdueAlerts,
    "hourly-activity": HourlyActivity,
    "surge-alerts": SurgeAlerts,
    "duplicate-incidents": DuplicateIncidents,
    "address-episodes": AddressSessionizer,
    "open-close-match": OpenCloseMatcher,
}

_ARGUMENTS = {
    "year": {"type": int},
    "month": {"type": int},
    "job": {"choices": _UPDATE_STREAMS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a query that `list` names",
    },
    "model": {"choices": ("resolution-hours", "missed-due-date")},
    "model_dir": {
        "help": "the folder that was given to the model's query as --model-dir"
    },
    "statement": {"help": "a query in Spark SQL"},
    "--source": {
        "required": True,
        "help": "Parquet rows of the open-data service, all cells as text",
    },
    "--updates": {"required": True, "help": "Parquet rows of re-pulled tickets"},
    "--files": {
        "required": True,
        "help": "folder or pattern of existing typed Parquet files",
    },
    "--csv": {"required": True, "help": "folder of downloaded CSV files"},
    "--lookups": {
        "required": True,
        "help": "folder with agency_details.csv and housing_details.csv",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--lake": {"required": True, "help": "folder of the lake"},
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--table": {"required": True, "help": "folder of a published table"},
    "--save": {
        "help": "publish the result as a table in this folder instead of showing its first rows"
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the day to load as of (default: today)",
    },
    "--first-year": {
        "type": int,
        "default": LoadCalendar.first_year,
        "help": "the first year that the lake covers",
    },
    "--last-year": {
        "type": int,
        "default": LoadCalendar.last_year,
        "help": "the last year to load (default: no end)",
    },
    "--year": {"type": int, "help": "load only this year"},
    "--overwrite": {
        "action": "store_true",
        "help": "also reload months that the lake already holds",
    },
    "--everything": {
        "action": "store_true",
        "help": "rebuild all months, as a new edition of the lookups requires",
    },
    "--months-per-wave": {
        "type": int,
        "help": "publish after this many months (default: all at once)",
    },
    "--keep-csv-in": {
        "help": "keep each loaded month's raw CSV in the archive in this folder"
    },
    "--archive": {"required": True, "help": "folder that was given as --keep-csv-in"},
    "--skip-cut-off": {
        "action": "store_true",
        "help": "load the whole files even if others are cut off",
    },
    "--unique": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE.COLUMN",
        "help": "columns without repeated values",
    },
    "--not-null": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE.COLUMN",
        "help": "columns without nulls",
    },
    "--model-dir": {
        "help": "new folder in which a model query keeps its model and errors"
    },
    "--warehouse-dir": {
        "help": "existing warehouse that a lookup query reads instead of building its own"
    },
    "--housing-agency": {
        "default": HOUSING_AGENCY,
        "help": "the agency that the housing lookup applies to",
    },
    "--level": {
        "choices": (dashboard.MONTHLY, dashboard.YEARLY),
        "default": dashboard.MONTHLY,
    },
    "--agency": {"action": "append", "help": "may be repeated (default: all agencies)"},
    "--start": {
        "type": date.fromisoformat,
        "help": "first month shown on the monthly page",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "last month shown on the monthly page",
    },
    "--every": {
        "help": "keep running at this interval, such as '10 minutes' (default: catch up and stop)"
    },
}
_CALENDAR_ARGS = ("--today", "--first-year", "--last-year")
_LOAD_ARGS = ("--source", "--lake", "--overwrite", *_CALENDAR_ARGS)
_BUILD_ARGS = ("--warehouse", "--housing-agency")

_MAX_DISPLAY_ROWS = 200


def _create_calendar(options: Options) -> LoadCalendar:
    return LoadCalendar(
        options.today or date.today(), options.first_year, options.last_year
    )


def _create_loader(
    spark: SparkSession, options: Options, months_per_wave: int | None = None
) -> Loader:
    source_df = spark.read.schema(RAW_SCHEMA).parquet(options.source)
    calendar = _create_calendar(options)
    wave_starts = calendar.all_months()[::months_per_wave] if months_per_wave else ()
    return Loader(source_df, open_lake(spark, options.lake), calendar, wave_starts)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _save_or_show(rows: DataFrame, options: Options) -> None:
    if options.save:
        Table(rows.sparkSession, options.save).replace(rows)
    else:
        _show(rows)


def _get_exit_code(run_log_df: DataFrame) -> int:
    _show(run_log_df)
    return 0 if run_log_df.filter("outcome = 'fail'").isEmpty() else 1


def _run_streaming_job(job: StreamJob, stream: DataFrame, options: Options) -> None:
    if options.every:
        job.start(stream, options.every).awaitTermination()
    else:
        _show(job.catch_up(stream))


def _register_files(spark: SparkSession, options: Options) -> None:
    """Initialise a lake from existing files that have a file_month column, without copying them."""
    open_lake(spark, options.lake).adopt(options.files)


def _import_files(spark: SparkSession, options: Options) -> None:
    """Copy existing files whose names end in yyyy_MM.parquet into the lake's matching month partitions."""
    import_monthly_files(options.files, open_lake(spark, options.lake))


def _load_csv(spark: SparkSession, options: Options) -> None:
    """Load downloaded CSV files into the lake by month and show a load summary for each file."""
    lines_df = read_lines(spark, options.csv)
    lake = open_lake(spark, options.lake)
    summary_df = load_downloads(
        lines_df,
        lake,
        _create_calendar(options),
        options.overwrite,
        options.skip_cut_off,
    )
    _save_or_show(summary_df.orderBy("file_name", "file_month"), options)


def _load_month(spark: SparkSession, options: Options) -> None:
    """Load one month from the source into the lake."""
    _create_loader(spark, options).load_month(
        options.year, options.month, options.overwrite, options.keep_csv_in
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load the months missing from the lake, plus the current month."""
    loader = _create_loader(spark, options, options.months_per_wave)
    if options.year is None:
        loader.backfill(options.overwrite, options.keep_csv_in)
    else:
        loader.backfill_year(options.year, options.overwrite, options.keep_csv_in)


def _rebuild_lake(spark: SparkSession, options: Options) -> None:
    """Rebuild the typed lake from the archived raw CSV files, without fetching from the source."""
    rebuild_lake(RawArchive(spark, options.archive), open_lake(spark, options.lake))


def _convert(spark: SparkSession, options: Options) -> None:
    """Convert downloaded CSV files to typed Parquet."""
    converted, rejected = (
        Table(spark, f"{options.output}/{name}")
        for name in ("converted", "refused_files")
    )
    convert_files(read_lines(spark, options.csv), converted, rejected)


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge ticket updates into the lake."""
    merge_updates(
        open_lake(spark, options.lake),
        spark.read.schema(UPDATE_SCHEMA).parquet(options.updates),
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the lake's month partitions that streaming writes have split across several folders."""
    open_lake(spark, options.lake).compact()


def _load_lookups(spark: SparkSession, options: Options) -> int:
    """Load a new version of the two lookup files into the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    return _get_exit_code(
        warehouse.record(warehouse.load_lookups(read_lines(spark, options.lookups)))
    )


def _build(spark: SparkSession, options: Options) -> int:
    """Rebuild staging, the intermediate table and both reports from the lake."""
    warehouse = Warehouse(spark, options.warehouse)
    lake_df = open_lake(spark, options.lake).read()
    return _get_exit_code(
        warehouse.record(
            warehouse.build(lake_df, warehouse.lookups(options.housing_agency))
        )
    )


def _build_changes(spark: SparkSession, options: Options) -> None:
    """Update both reports for the months that have changed in the lake since this command last ran."""
    lookups = Warehouse(spark, options.warehouse).lookups(options.housing_agency)
    IncrementalWarehouse(spark, options.warehouse).update(
        open_lake(spark, options.lake), lookups, options.everything
    )


def _run_data_tests(spark: SparkSession, options: Options) -> int:
    """Run the data tests on the staging table. Exits with 1 if a test fails."""
    warehouse = Warehouse(spark, options.warehouse)
    return _get_exit_code(warehouse.record(warehouse.test()))


def _run_column_tests(spark: SparkSession, options: Options) -> int:
    """Test the given warehouse columns for duplicates and nulls. Exits with 1 if a test fails."""
    columns_by_test = {UNIQUE: options.unique, NOT_NULL: options.not_null}
    tests = [
        ColumnTest(*name.partition(".")[::2], test)
        for test, names in columns_by_test.items()
        for name in names
    ]
    return _get_exit_code(
        run_column_tests(spark, Warehouse(spark, options.warehouse).tables(), tests)
    )


def _transform(spark: SparkSession, options: Options) -> int:
    """Run `load-lookups`, `build` and `test`."""
    lake_df = open_lake(spark, options.lake).read()
    lines_df = read_lines(spark, options.lookups)
    return _get_exit_code(
        Warehouse(spark, options.warehouse).transform(
            lake_df, lines_df, options.housing_agency
        )
    )


def _refresh(spark: SparkSession, options: Options) -> int:
    """Run `backfill`, `build` and `test`."""
    warehouse = Warehouse(spark, options.warehouse)
    lookups = warehouse.lookups(options.housing_agency)
    return _get_exit_code(
        warehouse.refresh(_create_loader(spark, options), lookups, options.overwrite)
    )


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Query the warehouse tables by name, such as staging, intermediate or monthly_report."""
    Warehouse(spark, options.warehouse).create_views()
    _save_or_show(spark.sql(options.statement), options)


def _show_dashboard(spark: SparkSession, options: Options) -> None:
    """Show the dashboard's filter options and metrics for one selection."""
    warehouse = Warehouse(spark, options.warehouse)
    selection_df = create_literal_df(
        spark,
        [(1, options.level, options.agency, options.start, options.end)],
        SELECTIONS_SCHEMA,
    )
    monthly_df = warehouse.monthly_report.read()
    if options.level == dashboard.MONTHLY:
        page_df = dashboard.build_monthly_pages(monthly_df, selection_df)
    else:
        page_df = dashboard.build_yearly_pages(
            warehouse.annual_report.read(), selection_df
        )
    dashboard.get_filter_options(monthly_df, selection_df, "report_month").drop(
        "selection_id"
    ).show(truncate=False)
    _show(page_df.drop("selection_id").orderBy("panel", "sort_no"))


def _stream_landing(spark: SparkSession, options: Options) -> None:
    """Ingest source rows as their files arrive."""
    job = LandRequests(
        spark,
        options.output,
        _create_calendar(options),
        follows_clock=options.today is None,
    )
    _run_streaming_job(job, read_stream(spark, options.source, RAW_SCHEMA), options)


def _stream_enrichment(spark: SparkSession, options: Options) -> None:
    """Enrich ticket updates from the warehouse's lookups as their files arrive."""
    job = EnrichUpdates(
        spark,
        options.output,
        Warehouse(spark, options.warehouse).lookups(options.housing_agency),
    )
    _run_streaming_job(job, read_stream(spark, options.updates, UPDATE_SCHEMA), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a streaming table up to date as ticket update files arrive."""
    job = _UPDATE_STREAMS[options.job](spark, options.output)
    _run_streaming_job(job, read_stream(spark, options.updates, UPDATE_SCHEMA), options)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query over a data folder."""
    query = discover_queries()[options.name]
    folders = {
        name: folder
        for name in ("model_dir", "warehouse_dir")
        if (folder := getattr(options, name))
    }
    if unsupported_args := folders.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{options.name} takes no {' or '.join(sorted(unsupported_args))}"
        )
    _save_or_show(query(spark, options.data, **folders), options)


def _score(spark: SparkSession, options: Options) -> None:
    """Score tickets with a model saved by an earlier `query --model-dir` run."""
    tickets_df = to_warehouse_names(
        spark.read.schema(TYPED_SCHEMA).parquet(options.files)
    )
    if options.model == "resolution-hours":
        estimator_cls = ResolutionTime
        prediction = expm1("estimate").alias("predicted_hours")
    else:
        estimator_cls = MissedDueDate
        prediction = col("estimate").alias("risk")
    _save_or_show(
        estimator_cls.load(spark, f"{options.model_dir}/model")
        .score(tickets_df)
        .select("ticket_id", prediction),
        options,
    )


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """List the data folders that a table no longer references, so a retention policy can expire them."""
    for folder in list_unused_folders(spark, options.table):
        print(folder)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], int | None], Sequence[str]]
] = {
    "adopt": (_register_files, ("--files", "--lake")),
    "import-files": (_import_files, ("--files", "--lake")),
    "load-month": (_load_month, ("year", "month", *_LOAD_ARGS, "--keep-csv-in")),
    "backfill": (
        _backfill,
        (*_LOAD_ARGS, "--year", "--months-per-wave", "--keep-csv-in"),
    ),
    "rebuild-lake": (_rebuild_lake, ("--archive", "--lake")),
    "load-csv": (
        _load_csv,
        ("--csv", "--lake", "--overwrite", "--skip-cut-off", "--save", *_CALENDAR_ARGS),
    ),
    "convert": (_convert, ("--csv", "--output")),
    "merge": (_merge, ("--updates", "--lake")),
    "compact": (_compact, ("--lake",)),
    "load-lookups": (_load_lookups, ("--lookups", "--warehouse")),
    "build": (_build, ("--lake", *_BUILD_ARGS)),
    "build-changes": (_build_changes, ("--lake", *_BUILD_ARGS, "--everything")),
    "test": (_run_data_tests, ("--warehouse",)),
    "test-columns": (_run_column_tests, ("--warehouse", "--unique", "--not-null")),
    "transform": (_transform, ("--lake", "--lookups", *_BUILD_ARGS)),
    "refresh": (_refresh, (*_LOAD_ARGS, *_BUILD_ARGS)),
    "sql": (_run_sql, ("statement", "--warehouse", "--save")),
    "dashboard": (
        _show_dashboard,
        ("--warehouse", "--level", "--agency", "--start", "--end"),
    ),
    "stream-landing": (
        _stream_landing,
        ("--source", "--output", "--every", *_CALENDAR_ARGS),
    ),
    "stream-enrichment": (
        _stream_enrichment,
        ("--updates", *_BUILD_ARGS, "--output", "--every"),
    ),
    "stream": (_stream, ("job", "--updates", "--output", "--every")),
    "query": (
        _run_query,
        ("name", "--data", "--save", "--model-dir", "--warehouse-dir"),
    ),
    "score": (_score, ("model", "model_dir", "--files", "--save")),
    "unused": (_list_unused_folders, ("--table",)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    commands.add_parser("describe", help="Explain one ready-made query.").add_argument(
        "name", **_ARGUMENTS["name"]
    )
    for name, (handler, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "describe":
        print(inspect.getdoc(discover_queries()[options.name]))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    spark = build_session()
    handler, _ = _COMMANDS[options.command]
    with temporary_scratch(spark):
        return handler(spark, options) or 0
