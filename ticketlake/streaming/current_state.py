"""Streaming jobs that track each ticket's latest version. Stale or duplicate updates never overwrite it.

Micro-batches do not read the output of earlier batches. Jobs that need a ticket's previous version get it from
Spark's state store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.measures import is_closed, percent, resolution_hours
from ticketlake.functions.times import HOUR, elapsed, month_of
from ticketlake.operators.ranking import get_top_row_with_totals
from ticketlake.plans.merging import LATEST_VERSION_ORDER
from ticketlake.plans.reports import DIMENSIONS
from ticketlake.settings import session_settings
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.tables import MicroBatch
from ticketlake.streaming.job import StreamJob
from ticketlake.streaming.sinks import ChangeTable, KeyedTable
from ticketlake.streaming.versions import (
    CHAINED_AGGREGATIONS_CONF,
    compute_value_changes,
)

_VERSION_COLUMNS = ("ticket_id", "update_id", "pulled_at")
_SUMMARY_COLUMNS = (
    *_VERSION_COLUMNS,
    "created_date",
    "closed_date",
    "agency",
    "problem",
    "borough",
    "status",
)
_ALERT_COLUMNS = ("ticket_id", "agency", "problem", "status", "due_date")

# The monthly metrics as additive measures, so a ticket's contribution can be added and later retracted.
_SUM_COLUMNS = ("total_requests", "closed_requests", "timed_requests", "total_hours")


def _get_latest_with_first_pull(versions: DataFrame) -> DataFrame:
    latest = get_top_row_with_totals(
        versions, ["ticket_id"], LATEST_VERSION_ORDER, earliest=F.min("first_pulled_at")
    )
    return latest.withColumn("first_pulled_at", col("earliest")).drop("earliest")


class TicketState(StreamJob):
    """Maintains the latest version of each ticket, with all its columns and the time it was first pulled."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.tickets = ChangeTable(
            spark, f"{path}/tickets", _get_latest_with_first_pull
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            to_warehouse_names(stream)
            .dropna(subset="ticket_id")
            .withColumn("first_pulled_at", col("pulled_at"))
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.tickets.append_batch(_get_latest_with_first_pull(batch_df), batch)

    def result(self) -> DataFrame:
        return self.tickets.read().select(*_SUMMARY_COLUMNS, "first_pulled_at")


def _contribution() -> Column:
    """Build a struct of a ticket's grouping keys and its contribution to each additive measure."""
    values = (
        lit(1),
        is_closed(),
        resolution_hours().isNotNull(),
        zeroifnull(resolution_hours()),
    )
    measures = (
        value.cast("long").alias(name)
        for name, value in zip(_SUM_COLUMNS, values, strict=True)
    )
    return struct(
        month_of("created_date").alias("report_month"), *DIMENSIONS, *measures
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions or earlier report rows into report rows, dropping groups whose sums are all zero."""
    sums = contributions.groupBy("report_month", *DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return sums.filter(greatest(*map(F.abs, _SUM_COLUMNS)) > 0).withColumns(
        {
            "closure_rate_pct": percent("closed_requests", "total_requests"),
            "avg_resolution_hours": try_divide("total_hours", "timed_requests"),
        }
    )


class MonthlyReport(StreamJob):
    """Incrementally updates the monthly metrics by retracting a ticket's previous version and adding the new one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.report = ChangeTable(spark, f"{path}/report", _sum_contributions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = compute_value_changes(
            to_warehouse_names(stream).dropna(subset="ticket_id"), _contribution()
        )
        return changes.select("sign", "value.*").withColumns(
            {name: col("sign") * col(name) for name in _SUM_COLUMNS}
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.report.append_batch(_sum_contributions(batch_df), batch)

    def result(self) -> DataFrame:
        return self.report.read().drop("timed_requests", "total_hours")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with session_settings(self.spark, CHAINED_AGGREGATIONS_CONF):
            return super().start(stream, trigger_interval)


def _get_latest_pull_time(pulls: DataFrame) -> DataFrame:
    return pulls.agg(F.max("pulled_at").alias("pulled_at"))


class OverdueAlerts(StreamJob):
    """Tracks open tickets that are past due as of the current stream time, the latest `pulled_at` seen so far.

    A ticket can become overdue without receiving an update. The `deadlines` table therefore stores all open tickets
    with a due date, `clock` stores the stream time, and overdue status and duration are derived at read time.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.deadlines = KeyedTable(spark, f"{path}/deadlines", ["ticket_id"])
        self.clock = ChangeTable(spark, f"{path}/clock", _get_latest_pull_time)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Updates with a null ticket ID also advance stream time, so keep them as one group that is never pending.
        is_pending = (
            isnotnull("ticket_id")
            & isnotnull("due_date")
            & isnull("closed_date")
            & ~is_closed()
        )
        version = struct(
            "pulled_at",
            "update_id",
            *_ALERT_COLUMNS[1:],
            is_pending.alias("is_waiting"),
        )
        by_ticket = to_warehouse_names(stream).groupBy("ticket_id")
        return by_ticket.agg(
            F.max(version).alias("latest"), bool_or(is_pending).alias("has_waited")
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        latest = self.hold(batch_df.select("ticket_id", "has_waited", "latest.*"))
        self.deadlines.upsert(
            latest.filter("is_waiting").select(*_ALERT_COLUMNS),
            batch,
            replacing=latest.filter("has_waited"),
        )
        self.clock.append_batch(_get_latest_pull_time(latest), batch)

    def result(self) -> DataFrame:
        deadlines = self.deadlines.read().withColumn(
            "clock", self.clock.read().scalar()
        )
        overdue = deadlines.filter(col("due_date") < col("clock"))
        return overdue.select(
            *_ALERT_COLUMNS, elapsed("due_date", "clock", HOUR).alias("overdue_hours")
        )
