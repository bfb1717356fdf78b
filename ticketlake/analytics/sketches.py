"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling every address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    trunc,
    when,
    xxhash64,
)

from ticketlake.functions.measures import is_resolved
from ticketlake.functions.times import MINUTE, elapsed, month_of

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Pre-aggregate input partitions into this many groups so that no single task merges a sketch from every partition.
_MERGE_GROUPS = 64


def build_monthly_address_sketches(tickets: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of addresses per borough and month."""
    valid_tickets = tickets.dropna(subset=["created_date", "incident_address"])
    # Hash first because the sketch ignores empty strings, which count as an address here.
    sketch = hll_sketch_agg(xxhash64("incident_address"), HLL_BITS)
    return valid_tickets.groupBy(
        "borough", month_of("created_date").alias("month")
    ).agg(count("*").alias("row_count"), sketch.alias("addresses"))


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct addresses per borough by month, by year and overall."""
    grain = (
        when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("all")
    )
    merged = (
        sketches.withColumn("year", trunc("month", "year"))
        .groupingSets(
            [["borough", "month"], ["borough", "year"], ["borough"]],
            "borough",
            "month",
            "year",
        )
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("address_estimate"),
        )
    )
    period = coalesce("month", "year").alias("period_start")
    return merged.select("borough", "grain", period, "row_count", "address_estimate")


def estimate_resolution_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution minutes per agency and borough."""
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    minutes = elapsed("created_date", "closed_date", MINUTE)
    estimates = percentile_approx(minutes, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        tickets.filter(is_resolved())
        .groupBy("agency", "borough")
        .agg(
            count("*").alias("closed_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def find_frequent_addresses(
    tickets: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return estimated counts for every address with at least `min_support` of the rows and none with under half that.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count. It is sized to keep the
    error below a quarter of `min_support`, and the filter threshold is midway between the two guaranteed bounds.
    """
    max_items_tracked = round(20 / min_support)
    top_k = round(2 / min_support)
    address_key = to_json(array("borough", "incident_address"))
    partial_sketches = (
        tickets.dropna(subset=["borough", "incident_address"])
        .select(
            address_key.alias("address"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("address"), lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    address_parts = from_json("item", "array<string>")
    return (
        merged.select(inline(top_items), "total_rows")
        .filter(col("count") >= 0.75 * min_support * col("total_rows"))
        .select(
            address_parts[0].alias("borough"),
            address_parts[1].alias("incident_address"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
