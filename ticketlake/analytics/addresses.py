"""Analyses of recurring problems by address. Tickets can be heavily skewed towards a single address."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ticketlake.functions.measures import (
    belongs_to_department,
    is_closed,
    is_resolved,
    percent,
)
from ticketlake.functions.times import DAY, HOUR, elapsed, month_number, month_of
from ticketlake.operators.expand import split_into_chunks
from ticketlake.operators.joins import join_summary
from ticketlake.operators.running import min_after, with_running
from ticketlake.schema import HOUSING_AGENCY
from ticketlake.settings import rows_per_group
from ticketlake.sources.scratch import materialize

_ADDRESS_KEY = ("borough", "incident_address")


def compute_recurrence_rates(
    tickets_df: DataFrame, max_gap: timedelta = 30 * DAY
) -> DataFrame:
    """Compute, per agency and problem, how often a problem recurs at the same address within `max_gap` of closure.

    Create and close events form one timeline per address and problem. Each close event looks ahead to the next
    create event, which avoids comparing tickets pairwise.
    """
    partition_cols = (*_ADDRESS_KEY, "problem")
    create_event = struct(
        col("created_date").alias("time"),
        lit(False).alias("closes"),
        lit(None).alias("agency"),
    )
    close_event = struct(
        col("closed_date").alias("time"), lit(True).alias("closes"), "agency"
    )
    events_df = (
        tickets_df.dropna(subset=[*partition_cols, "created_date"])
        .select(
            *partition_cols,
            inline(array(create_event, when(is_resolved(), close_event))),
        )
        .dropna(subset="time")
        .groupBy(*partition_cols, "time", "closes", "agency")
        .agg(count("*").alias("rows"))
    )
    # Create events sort before close events with the same timestamp, so only strictly later ones count as recurrences.
    next_created = min_after(when(~col("closes"), col("time")))
    closures_df = with_running(
        events_df, partition_cols, ["time", "closes"], next_created=next_created
    ).filter("closes")

    recurring_rows = when(
        col("next_created") - col("time") <= max_gap, col("rows")
    ).otherwise(0)
    total_hours = F.sum(recurring_rows * elapsed("time", "next_created", HOUR))
    return closures_df.groupBy("agency", "problem").agg(
        F.sum("rows").alias("closed_rows"),
        F.sum(recurring_rows).alias("recurring_rows"),
        percent(F.sum(recurring_rows), F.sum("rows")).alias("recurring_pct"),
        try_divide(total_hours, F.sum(recurring_rows)).alias("avg_hours_to_repeat"),
    )


def find_building_streaks(
    tickets_df: DataFrame, min_months: int = 3, department: str = HOUSING_AGENCY
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months in which a building had a housing ticket."""
    monthly_df = (
        tickets_df.filter(belongs_to_department(department))
        .dropna(subset=["bbl", "created_date"])
        .groupBy("bbl", month_of("created_date").alias("month"), "problem")
        .agg(count("*").alias("rows"), count_if(~is_closed()).alias("unclosed"))
    )
    # Gaps and islands: month number minus rank is constant across consecutive months, so it identifies the streak.
    streak_id = month_number("month") - dense_rank().over(
        Window.partitionBy("bbl").orderBy("month")
    )
    streaks_df = (
        monthly_df.withColumn("streak", streak_id)
        .groupBy("bbl", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            (month_number(F.max("month")) - month_number(F.min("month")) + 1)
            .cast("long")
            .alias("month_count"),
            F.sum("rows").alias("request_count"),
            count_distinct("problem").alias("problem_count"),
            F.sum("unclosed").alias("unclosed_rows"),
        )
    )
    return streaks_df.filter(col("month_count") >= min_months).drop("streak")


def compute_problem_cooccurrence(
    tickets_df: DataFrame, min_support: int = 2
) -> DataFrame:
    """Compute support, confidence and lift for problem pairs. A basket holds one address's problems for one month.

    Avoids a self-join on tickets. Problems in fewer than `min_support` baskets are pruned first, which bounds basket
    size by the number of frequent problems. Identical baskets are counted so that each distinct itemset is expanded
    into pairs only once, and large itemsets are split across tasks.
    """
    basket_key = (*_ADDRESS_KEY, "month")
    with_month_df = tickets_df.withColumn("month", month_of("created_date"))
    items_df = materialize(
        with_month_df.select(*basket_key, "problem").dropna().distinct()
    )
    total_baskets = items_df.select(*basket_key).distinct().count()
    support_df = items_df.groupBy("problem").count().filter(col("count") >= min_support)

    itemsets_df = (
        join_summary(items_df, support_df, ["problem"], "left_semi")
        .groupBy(*basket_key)
        .agg(sort_array(collect_list("problem")).alias("problems"))
        .filter(size("problems") > 1)
        .groupBy("problems")
        .agg(count("*").alias("baskets"))
    )
    itemset_size = size("problems")
    chunk_start = col("share_start").cast("int")
    remaining_items = F.slice("problems", chunk_start + col("place") + 2, itemset_size)
    pairs_df = (
        split_into_chunks(
            itemsets_df,
            itemset_size,
            ceil(rows_per_group(tickets_df.sparkSession) / itemset_size),
        )
        .select(
            "*",
            posexplode(F.slice("problems", chunk_start + 1, "share_size")).alias(
                "place", "problem_a"
            ),
        )
        .select("problem_a", explode(remaining_items).alias("problem_b"), "baskets")
        .groupBy("problem_a", "problem_b")
        .agg(F.sum("baskets").alias("both_count"))
        .filter(col("both_count") >= min_support)
    )
    for side in "ab":
        pairs_df = join_summary(
            pairs_df,
            support_df.toDF(f"problem_{side}", f"{side}_count"),
            [f"problem_{side}"],
        )
    confidence_ab = col("both_count") / col("a_count")
    confidence_ba = col("both_count") / col("b_count")
    return pairs_df.withColumns(
        {
            "a_to_b": confidence_ab,
            "b_to_a": confidence_ba,
            "lift": confidence_ab * total_baskets / col("b_count"),
        }
    )
