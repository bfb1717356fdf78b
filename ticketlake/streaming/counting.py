"""Streaming aggregations. Running aggregates live in Spark's state store, and changed groups are upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.types import TimestampNTZType

from ticketlake.functions.measures import is_closed
from ticketlake.operators.ranking import greatest
from ticketlake.schema import INCIDENT_KEY, OPEN, X, Y
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.tables import MicroBatch
from ticketlake.streaming.distinct import count_distinct_tickets, deduplicate_stream
from ticketlake.streaming.job import StreamJob
from ticketlake.streaming.sinks import KeyedTable


class _Aggregation(StreamJob):
    """Base class for jobs that maintain a table with one row per combination of `keys`."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/table", self.keys)

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyActivity(_Aggregation):
    """Counts deduplicated updates per agency in one-hour tumbling windows."""

    keys = ("window_start", "agency")

    def prepare(self, stream: DataFrame) -> DataFrame:
        updates = deduplicate_stream(
            stream.select("update_id", "pulled_at", "agency", "status"), ["update_id"]
        )
        hourly_counts = updates.groupBy(F.window("pulled_at", "1 hour"), "agency").agg(
            count("*").alias("update_count"),
            count_if(col("status") == OPEN).alias("open_updates"),
            count_if(is_closed()).alias("closed_updates"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
        return hourly_counts.select(
            col("window.start").alias("window_start"), *hourly_counts.columns[1:]
        )


class SurgeAlerts(_Aggregation):
    """Alerts when tickets created for a borough and problem reach a threshold within a window that slides hourly."""

    keys = ("window_start", "borough", "problem")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_hours: int = 6,
        min_tickets: int = 3,
    ):
        super().__init__(spark, path)
        self.window_hours = window_hours
        self.least_tickets = min_tickets

    def prepare(self, stream: DataFrame) -> DataFrame:
        reports = (
            to_warehouse_names(stream)
            .select("ticket_id", "created_date", "borough", "problem")
            .dropna()
        )
        window = F.window("created_date", f"{self.window_hours} hours", "1 hour")
        windowed = reports.withColumn("window", window).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *reports.columns,
        )
        counts = count_distinct_tickets(
            windowed,
            ["window_start", "window_end", "borough", "problem"],
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )
        return counts.filter(col("ticket_count") >= self.least_tickets)


class DuplicateIncidents(_Aggregation):
    """Tracks incidents reported by multiple tickets, along with the most recently closed ticket for each."""

    keys = INCIDENT_KEY

    def prepare(self, stream: DataFrame) -> DataFrame:
        reports = to_warehouse_names(stream).select(
            *INCIDENT_KEY, "ticket_id", "closed_date", "pulled_at"
        )
        latest_closed_order = greatest("closed_date").ascending_fields(
            TimestampNTZType()
        )
        incidents = count_distinct_tickets(
            reports.dropna(subset="ticket_id"),
            INCIDENT_KEY,
            F.min(struct(*latest_closed_order, "ticket_id"))["ticket_id"].alias(
                "kept_ticket_id"
            ),
            F.max("closed_date").alias("closed_date"),
            F.min("pulled_at").alias("first_pulled_at"),
        )
        return incidents.filter(col("ticket_count") > 1).select(
            "problem",
            "problem_detail",
            "additional_details",
            "created_date",
            "agency",
            "incident_address",
            X,
            Y,
            "ticket_count",
            "kept_ticket_id",
            "closed_date",
            "first_pulled_at",
        )
