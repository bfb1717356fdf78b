"""Reconcile the lake with the source by month, by ticket and by aggregate metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    size,
    when,
    zeroifnull,
)

from ticketlake.functions.measures import is_closed, performance_measures
from ticketlake.functions.times import in_months, year_of
from ticketlake.operators.running import sum_before, with_running
from ticketlake.plans.incidents import deduplicate_tickets
from ticketlake.plans.landing import fetch_months, type_rows
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.literals import create_month_calendar

# Default maximum number of rows that the open-data service returns per request.
DEFAULT_ROW_LIMIT = 1_000_000


def reconcile_months(
    source: DataFrame, landed: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compare monthly row counts between the source and the lake. A count is null if that side has no rows."""
    source_counts = (
        fetch_months(source, months)
        .groupBy("file_month")
        .agg(count("*").alias("source_rows"))
    )
    landed_counts = landed.groupBy("file_month").agg(count("*").alias("landed_rows"))
    source_rows = col("source_rows")
    landed_rows = col("landed_rows")
    outcome = (
        when(source_rows == landed_rows, "matched")
        .when(source_rows != landed_rows, "mismatch")
        .when(source_rows.isNotNull(), "not_landed")
        .when(landed_rows.isNotNull(), "no_source")
        .otherwise("empty")
    )
    return (
        create_month_calendar(source.sparkSession, months)
        .join(source_counts, "file_month", "left")
        .join(landed_counts, "file_month", "left")
        .withColumns(
            {
                "difference": zeroifnull(source_rows) - zeroifnull(landed_rows),
                "outcome": outcome,
            }
        )
    )


def compute_row_limit_losses(
    source: DataFrame, months: Sequence[date], limits: Sequence[int]
) -> DataFrame:
    """Count the rows that each row limit would keep and drop per month when fetching in raw ID order."""
    id_counts = (
        fetch_months(source, months)
        .groupBy("file_month", "unique_key")
        .agg(count("*").alias("rows"))
        .withColumn("lacks_id", col("unique_key").isNull())
    )
    offsets = with_running(
        id_counts,
        ["file_month"],
        ["lacks_id", "unique_key"],
        rows_before=sum_before(col("rows")),
    )
    within_limit = col("rows_before") < col("row_limit")
    per_limit = (
        offsets.withColumn(
            "row_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("file_month", "row_limit")
        .agg(
            F.sum("rows").alias("source_rows"),
            F.max(when(within_limit, col("unique_key"))).alias("last_key"),
        )
    )
    kept_rows = least("source_rows", "row_limit")
    return per_limit.select(
        "file_month",
        "row_limit",
        "source_rows",
        kept_rows.alias("kept_rows"),
        (col("source_rows") - kept_rows).alias("dropped_rows"),
        (kept_rows == col("row_limit")).alias("cap_reached"),
        "last_key",
    )


def build_month_inventory(landed: DataFrame) -> DataFrame:
    """Summarize each monthly file: row count, time range, IDs shared with other files and all-null columns."""
    all_null_cols = (when(count(name) == 0, name) for name in sorted(TICKET_COLUMNS))
    month_stats = landed.groupBy("file_month").agg(
        count("*").alias("row_count"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        (count("*") - count("created_date")).alias("undated_rows"),
        array_compact(array(*all_null_cols)).alias("empty_columns"),
    )
    id_counts = (
        landed.dropna(subset="unique_key")
        .groupBy("unique_key")
        .agg(collect_set("file_month").alias("months"))
        .select(
            explode("months").alias("file_month"), (size("months") > 1).alias("shared")
        )
        .groupBy("file_month")
        .agg(
            count("*").alias("ticket_count"), count_if("shared").alias("shared_tickets")
        )
    )
    return (
        month_stats.join(id_counts, "file_month", "left")
        .fillna(0)
        .select(
            "file_month",
            "row_count",
            "ticket_count",
            "shared_tickets",
            "first_created",
            "last_created",
            "undated_rows",
            "empty_columns",
        )
    )


def find_stale_tickets(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return tickets whose set of (status, closing time) pairs differs between source and lake, and the change type."""
    state_cols = ("unique_key", "status", "closed_date")
    source_states = type_rows(source.select(*state_cols)).select(
        *state_cols, lit(True).alias("served")
    )
    landed_states = landed.select(*state_cols, lit(False).alias("served"))
    state_counts = (
        source_states.union(landed_states)
        .dropna(subset="unique_key")
        .groupBy(*state_cols)
        .agg(
            count_if("served").alias("in_source"),
            count_if(~col("served")).alias("in_lake"),
        )
    )
    in_source = col("in_source") > 0
    in_lake = col("in_lake") > 0
    tickets = state_counts.groupBy(col("unique_key").alias("ticket_id")).agg(
        F.sum("in_source").alias("source_rows"),
        F.sum("in_lake").alias("landed_rows"),
        bool_or(in_source != in_lake).alias("differs"),
        (bool_or(in_source & is_closed()) & ~bool_or(in_lake & is_closed())).alias(
            "closed_since"
        ),
    )
    change_type = (
        when(col("landed_rows") == 0, "not_landed")
        .when(col("source_rows") == 0, "withdrawn")
        .when(col("closed_since"), "closed_since")
        .otherwise("changed")
    )
    return tickets.filter("differs").select(
        "ticket_id", change_type.alias("change_type"), "source_rows", "landed_rows"
    )


def compute_restated_metrics(
    source: DataFrame, landed: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute performance metrics per year and agency before (`_now`) and after (`_reloaded`) reloading `months`."""
    reloaded = landed.filter(~in_months("file_month", months)).unionByName(
        type_rows(fetch_months(source, months))
    )
    keys = ["report_year", "agency"]

    def compute_metrics(lake: DataFrame, suffix: str) -> DataFrame:
        incidents = deduplicate_tickets(to_warehouse_names(lake)).withColumn(
            "report_year", year_of("created_date")
        )
        metrics = incidents.groupBy(*keys).agg(*performance_measures())
        return metrics.toDF(
            *(name if name in keys else name + suffix for name in metrics.columns)
        )

    combined = compute_metrics(landed, "_now").unionByName(
        compute_metrics(reloaded, "_reloaded"), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in keys)
    )
