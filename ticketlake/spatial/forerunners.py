"""Range search for each ticket's recent, nearby prior reports of the same problem.

An *event* groups all reports of a problem at one position and time. Its prior reports are counted per tile: a tile
entirely within the search radius is handled as a unit, and only tiles that cross the boundary are subdivided.
The cost per event therefore scales with the length of that boundary, not with the number of reports inside it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnull, lit, sqrt, struct, when

from ticketlake.functions.times import MICROSECOND, SECOND
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ranking import get_top_row, smallest
from ticketlake.operators.running import max_before, sum_before, with_running
from ticketlake.settings import rows_per_group
from ticketlake.sources.scratch import materialize
from ticketlake.spatial.grid import with_cells
from ticketlake.spatial.proximity import (
    TILE_KEY,
    ProximityLimits,
    get_comparable_reports,
    distance_bounds,
    extent_aggregates,
    join_nearby,
    join_subtiles,
)

_EVENT_KEY = ["time", "x", "y", "problem"]
_SIZED_TILE_KEY = [*TILE_KEY, "side"]

# Side length of the largest tiles, in feet. Each level splits a tile into 16 subtiles, down to single positions.
_MAX_TILE_SIDE = 4**4

# Expected number of sampled positions for a tile right at the density threshold.
_SAMPLES_PER_DENSE_TILE = 10


def find_prior_reports(
    tickets: DataFrame, reach: ProximityLimits = ProximityLimits()
) -> DataFrame:
    """Return tickets that have prior reports of the same problem within `reach`, with the count and the latest one."""
    ranking = [smallest(name) for name in _EVENT_KEY]
    reports = materialize(
        get_top_row(get_comparable_reports(tickets, reach), ["ticket_id"], ranking)
    )
    events = materialize(
        reports.groupBy(*_EVENT_KEY, "slot").agg(
            count("*").alias("tickets"), F.min("ticket_id").alias("first_id")
        )
    )
    if _has_dense_tile(events):
        prior_stats = _with_nearest_prior_report(
            _count_prior_reports(events, reach, _MAX_TILE_SIDE), events, reach
        )
    else:
        prior_stats = _count_prior_reports(events, reach, side=1)
    return join_summary(reports, prior_stats, _EVENT_KEY).select(
        "ticket_id",
        "problem",
        "forerunner_count",
        col("previous.id").alias("previous_ticket_id"),
        sqrt("previous.square").alias("distance_feet"),
        floor(col("previous.gap") / (SECOND / MICROSECOND)).alias("gap_seconds"),
    )


def _has_dense_tile(events: DataFrame) -> bool:
    """Estimate from a sample whether any tile has too many positions to compare pairwise. Affects only performance."""
    threshold = isqrt(rows_per_group(events.sparkSession))
    fraction = min(1.0, _SAMPLES_PER_DENSE_TILE / threshold)
    positions = (
        with_cells(events.sample(fraction, seed=0), _MAX_TILE_SIDE)
        .select(*TILE_KEY, "x", "y")
        .distinct()
    )
    return (
        not positions.groupBy(*TILE_KEY)
        .count()
        .filter(col("count") > threshold * fraction)
        .isEmpty()
    )


def _assign_tiles(events: DataFrame, side: int) -> DataFrame:
    return with_cells(events, side).withColumn("side", lit(side))


def _aggregate_tiles(tiled_events: DataFrame) -> DataFrame:
    latest = F.min(struct((-col("time")).alias("age"), "first_id"))
    aggregates = (
        F.sum("tickets").alias("tickets"),
        latest["first_id"].alias("latest_id"),
    )
    return tiled_events.groupBy(*_SIZED_TILE_KEY).agg(*aggregates, *extent_aggregates())


@dataclass(frozen=True)
class _TileSearch:
    """Joins query points to successively smaller tiles until `sift` drops each pair or marks it `is_settled`."""

    feet: int
    earlier_slots: int
    sift: Callable[[DataFrame], DataFrame]

    def run(
        self, queries: DataFrame, events: DataFrame, side: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the resolved pairs, and the events with their tile at each level where they were searched."""
        tiled_events = [_assign_tiles(events, side)]
        candidates = join_nearby(
            queries,
            _aggregate_tiles(tiled_events[0]),
            self.feet + side - 1,
            self.earlier_slots,
        )
        pairs = [materialize(self.sift(candidates))]
        while (
            side > 1
            and not (unresolved := pairs[-1].filter(~col("is_settled"))).isEmpty()
        ):
            tiles_to_split = unresolved.select(
                "near.slot", "near.cell_x", "near.cell_y", "problem"
            ).distinct()
            tiled_events.append(
                _assign_tiles(
                    materialize(
                        join_summary(
                            tiled_events[-1], tiles_to_split, TILE_KEY, "left_semi"
                        )
                    ),
                    side // 4,
                )
            )
            pairs.append(
                materialize(
                    self.sift(
                        join_subtiles(
                            unresolved, _aggregate_tiles(tiled_events[-1]), side
                        )
                    )
                )
            )
            side //= 4
        return reduce(DataFrame.unionByName, pairs).filter("is_settled"), reduce(
            DataFrame.unionByName, tiled_events
        )


def _count_prior_reports(
    events: DataFrame, reach: ProximityLimits, side: int
) -> DataFrame:
    """Return events that have prior reports, with `forerunner_count` and the `previous` report (`gap`, `square`, `id`).

    The squared distance and the id are exact only if `side` is 1, where each tile is a single position.
    """
    time = col("time")
    window_start = col("time") - reach.micros
    tile_start = col("near.min_time")
    tile_end = col("near.max_time")
    min_dist_sq, max_dist_sq = distance_bounds()

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(
            reach.covers(min_dist_sq) & (tile_start < time) & (tile_end >= window_start)
        )
        return candidates.withColumns(
            {"square": min_dist_sq, "is_settled": reach.covers(max_dist_sq)}
        )

    pairs, tiled_events = _TileSearch(reach.feet, 1, prune_pairs).run(
        events.select(*_EVENT_KEY, "slot"), events, side
    )
    # Tiles entirely inside the time window can use their aggregates. Partial overlaps need running totals.
    in_window = (tile_start >= window_start) & (tile_end < time)
    full_counts = pairs.filter(in_window).select(
        *_EVENT_KEY,
        "square",
        "near.tickets",
        tile_end.alias("latest"),
        "near.latest_id",
    )
    counts = full_counts.unionByName(
        _count_on_timelines(pairs.filter(~in_window), tiled_events, reach)
    )
    previous = struct(
        (time - col("latest")).alias("gap"), "square", col("latest_id").alias("id")
    )
    return counts.groupBy(*_EVENT_KEY).agg(
        F.sum("tickets").alias("forerunner_count"), F.min(previous).alias("previous")
    )


def _count_on_timelines(
    pairs: DataFrame, tiled_events: DataFrame, reach: ProximityLimits
) -> DataFrame:
    """Return the in-window report count and latest report for tiles that partially overlap an event's time window.

    Each pair becomes a probe row at the window boundary in the tile's timeline and reads the running totals there.
    """
    same_slot = col("near.slot") == col("slot")
    boundary = when(same_slot, col("time")).otherwise(col("time") - reach.micros)
    probe = struct(
        *_EVENT_KEY,
        "square",
        same_slot.alias("ends"),
        "near.tickets",
        "near.max_time",
        "near.latest_id",
    )
    probes = pairs.select(
        "problem", "near.*", boundary.alias("time"), probe.alias("question")
    )
    timelines = (
        join_summary(
            tiled_events,
            probes.select(*_SIZED_TILE_KEY).distinct(),
            _SIZED_TILE_KEY,
            "left_semi",
        )
        .groupBy(*_SIZED_TILE_KEY, "time")
        .agg(F.sum("tickets").alias("tickets"), F.min("first_id").alias("first_id"))
    )
    merged = probes.select(*_SIZED_TILE_KEY, "time", "question").unionByName(
        timelines, allowMissingColumns=True
    )
    # Probes sort before reports with the same timestamp, so the totals include only strictly earlier reports.
    running_totals = with_running(
        merged.withColumn("is_report", isnull("question")),
        _SIZED_TILE_KEY,
        ["time", "is_report"],
        before=sum_before(col("tickets")),
        last_before=max_before(when(col("is_report"), struct("time", "first_id"))),
    )
    is_window_end = col("ends")
    return (
        running_totals.filter(~col("is_report"))
        .select("question.*", "before", "last_before")
        .select(
            *_EVENT_KEY,
            "square",
            when(is_window_end, col("before"))
            .otherwise(col("tickets") - col("before"))
            .alias("tickets"),
            when(is_window_end, col("last_before.time"))
            .otherwise(col("max_time"))
            .alias("latest"),
            when(is_window_end, col("last_before.first_id"))
            .otherwise(col("latest_id"))
            .alias("latest_id"),
        )
    )


def _with_nearest_prior_report(
    prior_counts: DataFrame, events: DataFrame, reach: ProximityLimits
) -> DataFrame:
    """Set `previous` to the nearest of the latest prior reports, using a tile search with one slot per timestamp."""
    min_dist_sq, max_dist_sq = distance_bounds()

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        with_bound = pairs.withColumn(
            "certain", F.min(max_dist_sq).over(Window.partitionBy(*_EVENT_KEY))
        )
        return with_bound.filter(min_dist_sq <= col("certain")).withColumn(
            "is_settled", min_dist_sq == max_dist_sq
        )

    queries = prior_counts.withColumn("slot", col("time") - col("previous.gap")).drop(
        "previous"
    )
    pairs, _ = _TileSearch(reach.feet, 0, prune_pairs).run(
        queries, events.withColumn("slot", col("time")), _MAX_TILE_SIDE
    )
    gap = col("time") - col("slot")
    previous = struct(
        gap.alias("gap"), min_dist_sq.alias("square"), col("near.latest_id").alias("id")
    )
    return pairs.groupBy(*_EVENT_KEY, "forerunner_count").agg(
        F.min(previous).alias("previous")
    )
