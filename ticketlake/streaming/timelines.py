"""Streaming jobs where late data can invalidate earlier results by merging two episodes or adding an earlier close.

Session windows and stream-stream outer joins require a watermark and would drop such rows. Instead, these jobs append
events to a narrow table partitioned by month or week. Each micro-batch reads only the affected partitions and
recomputes only the parts of each timeline adjacent to its own rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ticketlake.functions.measures import is_closed
from ticketlake.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    day_of,
    elapsed,
    midnight,
    month_number,
)
from ticketlake.operators.joins import join_summary
from ticketlake.operators.running import min_after, with_running
from ticketlake.schema import CLOSED, OPEN
from ticketlake.sources.inputs import to_warehouse_names
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import MicroBatch
from ticketlake.streaming.job import StreamJob
from ticketlake.streaming.sinks import ChangeTable, KeyedTable

_ADDRESS_KEY = ["borough", "incident_address"]
_TICKET_KEY = ["ticket_id"]


def _build_partition_filter(partition_col: str, df: DataFrame) -> Column:
    """Build a filter for the partition values in `df`. These are months or weeks, so few enough to collect."""
    return col(partition_col).isin(
        [value for (value,) in df.select(partition_col).distinct().collect()]
    )


def _expand_address_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Expand each row's inclusive date range from `start` to `end` into distinct (address, `day`, `month`) rows."""
    days = df.select(
        *_ADDRESS_KEY, explode(sequence(unix_date(start), unix_date(end))).alias("day")
    ).distinct()
    return days.withColumn("day", date_from_unix_date("day")).withColumn(
        "month", month_number("day")
    )


def _explode_by_month(episodes: DataFrame) -> DataFrame:
    """Replicate each episode for every month it spans, so it can be found in any of those partitions."""
    months = sequence(month_number("first_created"), month_number("last_created"))
    return episodes.withColumn("month", explode(months))


def address_episodes(reports: DataFrame) -> DataFrame:
    """Sessionize reports by address, starting a new episode after a gap of more than one day.

    Reports on the same calendar day always share an episode, so gaps are detected on daily aggregates. Each window
    partition then holds one row per day, regardless of the address's report volume.
    """
    time_bounds = (
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )
    with_day = reports.withColumn("day", day_of("created_date"))
    address_window = Window.partitionBy(*_ADDRESS_KEY).orderBy("day")
    episode_ids = (
        with_day.groupBy(*_ADDRESS_KEY, "day")
        .agg(*time_bounds)
        .withColumn(
            "after_gap",
            col("first_created") - lag("last_created").over(address_window) > DAY,
        )
        .select(
            *_ADDRESS_KEY,
            "day",
            count_if("after_gap").over(address_window).alias("episode"),
        )
    )
    counts = (
        count_distinct("ticket_id").alias("ticket_count"),
        count_distinct("problem").alias("problem_count"),
    )
    sessionized = join_summary(with_day, episode_ids, [*_ADDRESS_KEY, "day"])
    return (
        sessionized.groupBy(*_ADDRESS_KEY, "episode")
        .agg(*time_bounds, *counts)
        .drop("episode")
    )


class AddressSessionizer(StreamJob):
    """Sessionizes the tickets at each address into episodes, using a one-day inactivity gap."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.reports = ChangeTable(spark, f"{path}/reports", partition_by="month")
        self.episodes = KeyedTable(
            spark,
            f"{path}/episodes",
            ["first_created", *_ADDRESS_KEY, "month"],
            "month",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_cols = [*_ADDRESS_KEY, "ticket_id", "created_date"]
        reports = (
            to_warehouse_names(stream)
            .select(*required_cols, "problem")
            .dropna(subset=required_cols)
        )
        return reports.withColumn("month", month_number("created_date"))

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_reports = self.hold(batch_df.distinct())
        day = day_of("created_date")
        self.reports.append_batch(new_reports, batch)
        if not self.episodes.exists():
            self.episodes.upsert(
                _explode_by_month(address_episodes(new_reports)), batch
            )
            return

        # A report can only extend or merge episodes that cover its day or an adjacent day. Recompute those episodes.
        search_days = materialize(_expand_address_days(new_reports, day - 1, day + 1))
        start = day_of("first_created")
        end = day_of("last_created")
        candidates = join_summary(
            self.episodes.read(_build_partition_filter("month", search_days)),
            search_days,
            [*_ADDRESS_KEY, "month"],
        )
        overlapping = candidates.filter(col("day").between(start, end))
        affected = materialize(
            overlapping.select(
                *_ADDRESS_KEY, "first_created", "last_created"
            ).distinct()
        )
        affected_days = materialize(
            _expand_address_days(
                affected.union(
                    new_reports.select(*_ADDRESS_KEY, "created_date", "created_date")
                ),
                start,
                end,
            )
        )

        stored_reports = self.reports.read(
            _build_partition_filter("month", affected_days)
        ).withColumn("day", day)
        episodes = address_episodes(
            join_summary(
                stored_reports, affected_days, [*_ADDRESS_KEY, "day"], "left_semi"
            )
        )
        self.episodes.upsert(
            _explode_by_month(episodes), batch, replacing=_explode_by_month(affected)
        )

    def result(self) -> DataFrame:
        return self.episodes.read(col("month") == month_number("first_created")).drop(
            "month"
        )


def match_open_close_events(events: DataFrame, within: timedelta) -> DataFrame:
    """Match each open event to the ticket's next close `within` the time limit, if any. `events` must be deduplicated."""
    next_close = min_after(when(col("closes"), struct("pulled_at", "update_id")))
    # Open events sort first on ties, so they can match a close event with the same timestamp.
    timeline = with_running(
        events, _TICKET_KEY, ["pulled_at", "closes", "update_id"], closing=next_close
    )
    match = when(col("closing.pulled_at") - col("pulled_at") <= within, col("closing"))
    return timeline.filter(~col("closes")).select(
        col("update_id").alias("open_update_id"),
        "ticket_id",
        "agency",
        col("pulled_at").alias("opened_at"),
        match["update_id"].alias("close_update_id"),
        match["pulled_at"].alias("closed_at"),
        elapsed("pulled_at", match["pulled_at"], MINUTE).alias("wait_minutes"),
    )


class OpenCloseMatcher(StreamJob):
    """Matches each open-status update to the ticket's next closed-status update `within` a time limit."""

    def __init__(self, spark: SparkSession, path: str, within: timedelta = 7 * DAY):
        super().__init__(spark, path)
        self.within = within
        self.events = ChangeTable(spark, f"{path}/events", partition_by="period")
        self.matches = KeyedTable(spark, f"{path}/matches", ["open_update_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = to_warehouse_names(stream).filter(
            isnotnull("ticket_id") & col("status").isin(OPEN, CLOSED)
        )
        # A matching close event always falls in the same period as its open event or in the next one.
        period = elapsed(midnight(EPOCH), "pulled_at", max(self.within, 7 * DAY)).alias(
            "period"
        )
        return events.select(
            "ticket_id",
            "update_id",
            "pulled_at",
            "agency",
            is_closed().alias("closes"),
            period,
        )

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_events = self.hold(batch_df.distinct())
        self.events.append_batch(new_events, batch)
        events = self._reached_by(new_events) if self.matches.exists() else new_events
        self.matches.upsert(match_open_close_events(events, self.within), batch)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _reached_by(self, new_events: DataFrame) -> DataFrame:
        """Return the open events whose match `new_events` may change, plus all their candidate close events."""
        period = col("period")
        open_period = explode(
            when(col("closes"), array(period - 1, period)).otherwise(array(period))
        )
        key_specs = [(period, False), (period, True), (period + 1, True)]
        key_cols = inline(
            array(
                *(
                    struct(p.alias("period"), lit(is_close).alias("closes"))
                    for p, is_close in key_specs
                )
            )
        )
        join_keys = materialize(
            new_events.select("ticket_id", open_period.alias("period"))
            .select("ticket_id", key_cols)
            .distinct()
        )
        return join_summary(
            self.events.read(_build_partition_filter("period", join_keys)),
            join_keys,
            join_keys.columns,
            "left_semi",
        ).distinct()
