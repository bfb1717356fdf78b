"""Incrementally update the lake and its metrics from re-pulled tickets, without reloading whole months."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    expr,
    lit,
    pmod,
    size,
    struct,
    unix_date,
    xxhash64,
)

from ticketlake.functions.times import in_months, midnight, month_of
from ticketlake.operators.ranking import (
    get_top_row,
    get_top_row_with_totals,
    greatest,
    smallest,
)
from ticketlake.operators.skew import transform_by_group_size
from ticketlake.plans.incidents import REPORT_COLUMNS, deduplicate_tickets
from ticketlake.plans.reports import monthly_figures
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.settings import partition_bytes, session_settings
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import Month, MonthlyTable, Table, distinct_months
from ticketlake.streaming.sinks import ChangeTable

# Sort order that selects a ticket's latest version. Deliveries with the same update id are duplicates.
LATEST_VERSION_ORDER = (greatest("pulled_at"), greatest("update_id"))

# Sort order that selects the latest lake row for a ticket id.
LATEST_ROW_ORDER = (
    greatest("resolution_action_updated_date"),
    greatest("file_month"),
    greatest("closed_date"),
    greatest("created_date"),
    smallest("status"),
)

# Estimated size of a full ticket row in a compressed shuffle. Only used to choose the number of write tasks.
_ROW_BYTES = 256

# Ids compress so well that partitions coalesced by shuffle size would need far more memory than that size suggests.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def latest_versions(updates: DataFrame, key: str = "unique_key") -> DataFrame:
    """Return the latest version of each ticket with a non-null id, regardless of arrival order."""
    return get_top_row(
        updates.filter(col(key).isNotNull()), [key], LATEST_VERSION_ORDER
    )


def _upsert_rows(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert `latest` into `target`, replacing all existing rows of each matching ticket."""
    return (
        target.join(latest, "unique_key", "left_anti")
        .select(*target.columns)
        .union(latest.select(*target.columns))
    )


def _drop_superseded(latest: DataFrame, version_log: ChangeTable) -> DataFrame:
    if not version_log.exists():
        return latest
    version = struct("pulled_at", "update_id")
    merged = version_log.changes().select(
        col("unique_key").alias("merged_key"), version.alias("merged_version")
    )
    is_superseded = (col("unique_key") == col("merged_key")) & (
        version < col("merged_version")
    )
    return latest.join(merged, is_superseded, "left_anti")


@dataclass(frozen=True)
class MergeResult:
    """The months rewritten by a merge and the action (`updated` or `inserted`) for each `unique_key`."""

    months: set[Month]
    actions: DataFrame


def merge_updates(lake: MonthlyTable, updates: DataFrame) -> MergeResult:
    """Upsert each ticket's latest version into the lake, replacing its existing rows across all months.

    Only months that gain or lose a row are rewritten. They are published atomically, so an interrupted merge leaves
    them unchanged. The lake tracks each ticket's latest merged version and skips older ones, so updates may arrive in
    any number of batches and in any order.
    """
    file_month = month_of(coalesce("created_date", "pulled_at")).alias("file_month")
    version_log = ChangeTable(
        lake.spark, f"{lake.path}/merged_versions", latest_versions
    )
    pending_updates = materialize(
        _drop_superseded(latest_versions(updates), version_log)
    )
    # Log versions before applying them. Only strictly older versions are skipped, so a retry reapplies these updates.
    version_log.publish(
        version_log.write(
            pending_updates.select("unique_key", "pulled_at", "update_id")
        )
    )
    latest = pending_updates.select(*TICKET_COLUMNS, file_month)
    key_columns = ("unique_key", "file_month")
    matched = materialize(
        lake.read()
        .select(*key_columns)
        .join(latest, "unique_key", "left_semi")
        .distinct()
    )

    affected_months = distinct_months(
        matched.union(latest.select(*key_columns)), "file_month"
    )
    if affected_months:
        lake.replace(_upsert_rows(lake.read(affected_months), latest), affected_months)

    updated = (
        matched.select("unique_key")
        .distinct()
        .withColumn("merge_action", lit("updated"))
    )
    actions = (
        latest.select("unique_key")
        .join(updated, "unique_key", "left")
        .fillna({"merge_action": "inserted"})
    )
    return MergeResult(affected_months, actions)


def compute_lake_metrics(landed: DataFrame) -> DataFrame:
    """Compute monthly performance metrics from landed rows, without the breakdown that requires the lookups."""
    return monthly_figures(deduplicate_tickets(to_warehouse_names(landed)))


def refresh_metrics(
    metrics: MonthlyTable, landed: DataFrame, updates: DataFrame
) -> set[Month]:
    """Refresh the stored output of `compute_lake_metrics` with `updates` and return the recomputed months.

    An incident belongs to one month, so each month can be recomputed independently. The affected months are the
    creation months of the latest versions and of the rows they replace.
    """
    columns = [
        old
        for old, new in zip(landed.columns, to_warehouse_names(landed).columns)
        if new in REPORT_COLUMNS
    ]
    existing = landed.select(*columns)
    latest = materialize(
        latest_versions(updates.select("update_id", "pulled_at", *columns)).select(
            *columns
        )
    )
    changed = existing.join(latest, "unique_key", "left_semi").unionByName(latest)
    months = distinct_months(
        changed.select(month_of("created_date").alias("month")), "month"
    )
    if months:
        metrics.replace(
            compute_lake_metrics(
                _upsert_rows(existing.filter(_created_in(months)), latest)
            ),
            months,
        )
    return months


def _created_in(months: set[Month]):
    """Build a predicate for rows created in `months`, with a lower bound that lets the scan skip older files."""
    created = col("created_date")
    known_months = months - {None}
    pushdown_filter = (
        created.isNull() | (created >= midnight(min(known_months)))
        if known_months
        else created.isNull()
    )
    return pushdown_filter & in_months(month_of(created), months)


def _get_latest_row_months(df: DataFrame) -> DataFrame:
    """Return the `file_month` of the latest row for each ticket id, with `copies` and `file_count`."""
    # Sort keys after `file_month` only break ties within a month.
    sort_keys = LATEST_ROW_ORDER[: LATEST_ROW_ORDER.index(greatest("file_month")) + 1]
    projected = df.select("unique_key", *(sort_key.column for sort_key in sort_keys))
    totals = {"copies": count("*"), "files": collect_set("file_month")}
    tickets = get_top_row_with_totals(projected, ["unique_key"], sort_keys, **totals)
    return tickets.select(
        "unique_key",
        "file_month",
        "copies",
        size("files").cast("long").alias("file_count"),
    )


def _plan_month_partitions(df: DataFrame) -> tuple[int, Column]:
    """Plan task-sized range partitions in month order. Return the partition count and a partition id expression.

    A row's offset within its month depends only on its id, so rows with the same id and month share a partition.
    """
    month = coalesce(unix_date("file_month"), lit(-(2**31)))
    total_rows, month_ranges = 0, []
    for month_key, row_count in sorted(df.groupBy(month).count().collect()):
        month_ranges += [
            lit(month_key),
            expr(f"named_struct('start', {total_rows}L, 'size', {row_count}L)"),
        ]
        total_rows += row_count
    if not total_rows:
        return 1, lit(0)

    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(total_rows * _ROW_BYTES / partition_bytes(spark)),
    )
    month_range = create_map(*month_ranges)[month]
    offset = month_range["start"] + pmod(xxhash64("unique_key"), month_range["size"])
    return num_partitions, (offset * num_partitions / total_rows).cast("int")


def _get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest full row for each ticket id with its totals, clustered by month.

    Only the columns that determine the latest month are shuffled by id. Full rows are shuffled once, to their write
    task, and joined to that result there. Skewed ids with many rows in a month are first reduced to their latest row.
    """
    keys = ["file_month", "unique_key"]
    reduced = transform_by_group_size(
        df,
        keys,
        lambda regular: regular,
        lambda skewed: get_top_row_with_totals(skewed, keys, LATEST_ROW_ORDER),
    )
    num_partitions, partition_id = _plan_month_partitions(reduced)

    def copartition(join_side: DataFrame) -> DataFrame:
        return join_side.withColumn("part", partition_id).repartitionById(
            num_partitions, "part"
        )

    # With a shuffle hash join, each task hashes only the ids in its partition and avoids sorting the full rows.
    latest_months = (
        copartition(_get_latest_row_months(df))
        .withColumnRenamed("file_month", "kept_month")
        .hint("shuffle_hash")
    )
    candidates = (
        copartition(reduced)
        .join(latest_months, ["part", "unique_key"])
        .filter("file_month <=> kept_month")
    )
    return get_top_row_with_totals(
        candidates.drop("kept_month"), [*keys, "part"], LATEST_ROW_ORDER
    ).drop("part")


def deduplicate_by_id(
    landed: DataFrame, target: MonthlyTable, quarantine: Table
) -> None:
    """Publish the latest full row for each ticket id, partitioned by month, and quarantine rows with a null id.

    `copies` and `file_count` record the number of rows and monthly files the id appeared in before deduplication.
    """
    tickets = landed.select(*TICKET_COLUMNS, "file_month")
    has_id = col("unique_key").isNotNull()
    deduplicated = _get_latest_rows(tickets.filter(has_id))
    quarantine.replace(tickets.filter(~has_id))
    with session_settings(landed.sparkSession, _NO_COALESCE_SETTINGS):
        target.replace(deduplicated, arranged=True)
