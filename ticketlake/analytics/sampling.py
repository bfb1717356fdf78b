"""Deterministic stratified sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from ticketlake.functions.measures import is_closed
from ticketlake.functions.times import year_of
from ticketlake.operators.joins import join_summary

_BUCKET_BITS = 14


def draw_stratified_sample(
    df: DataFrame, strata: Sequence[str], downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of each stratum's n distinct rows and add sampling weights.

    The rows with the lowest seeded hashes are selected. The leading hash bits distribute each stratum evenly across
    buckets. Cumulative bucket counts identify the buckets that contain sampled rows, so only those are sorted.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    hashed = (
        df.distinct()
        .withColumn("lot", row_hash)
        .withColumn("bucket", shiftright("lot", 64 - _BUCKET_BITS))
    )

    stratum_window = Window.partitionBy(*strata)
    candidate_buckets = (
        hashed.groupBy(*strata, "bucket")
        .count()
        .withColumn(
            "lower_lots",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("stratum_drawn", ceil(col("stratum_size") / downsample_factor))
        .filter(col("lower_lots") < col("stratum_drawn"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "bucket").orderBy("lot", *df.columns)
    )
    weight = col("stratum_size") / col("stratum_drawn")
    return (
        join_summary(hashed, candidate_buckets, [*strata, "bucket"])
        .withColumn("place", col("lower_lots") + rank_in_bucket)
        .filter(col("place") <= col("stratum_drawn"))
        .select(*df.columns, "stratum_size", "stratum_drawn", weight.alias("weight"))
    )


def draw_audit_sample(
    tickets: DataFrame, downsample_factor: int = 50, seed: int = 0
) -> DataFrame:
    """Sample closed tickets, stratified by agency and year."""
    closed_tickets = tickets.filter(is_closed()).dropna(
        subset=["ticket_id", "created_date"]
    )
    population = closed_tickets.select(
        "agency", year_of("created_date").alias("report_year"), "ticket_id"
    )
    return draw_stratified_sample(
        population, ["agency", "report_year"], downsample_factor, seed
    )
