"""Cluster postal codes by the distribution of their requests across agencies.

Implements sparse k-means. Profiles and centroids are DataFrames with a row per agency, so each agency is a separate
dimension regardless of cardinality, and only a few statistics per segment are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count_if,
    desc,
    floor,
    lit,
    struct,
    when,
    zeroifnull,
)

from ticketlake.operators.joins import join_summary
from ticketlake.operators.running import sum_before, with_running
from ticketlake.sources.scratch import materialize, releases_steps

_MAX_ITERATIONS = 100

# Squared distances are rounded to this precision before comparison to ignore floating-point noise.
_DECIMAL_PLACES = 13

_ZIP_COLUMNS = ["incident_zip", "request_count"]


@releases_steps
def segment_postal_codes(tickets: DataFrame, segments: int = 4) -> DataFrame:
    """Return each five-digit postal code with its request count and k-means segment. Codes are weighted equally."""
    shares = _compute_agency_shares(tickets)
    assignments = materialize(_initialize_segments(shares, segments))
    for _ in range(_MAX_ITERATIONS):
        assignments = materialize(_assign_nearest_segment(shares, assignments))
        num_reassigned, used_ids, farthest = assignments.agg(
            count_if("moved"),
            collect_set("segment"),
            F.max(struct("squared_distance", "incident_zip")),
        ).first()
        if num_reassigned:
            continue
        if len(used_ids) in (0, segments) or farthest.squared_distance <= 0:
            break
        # Reseed an empty segment with the postal code farthest from its centroid.
        is_farthest = col("incident_zip") == farthest.incident_zip
        empty_id = min(set(range(segments)) - set(used_ids))
        assignments = assignments.withColumn(
            "segment", when(is_farthest, empty_id).otherwise(col("segment"))
        )
    return assignments.select(*_ZIP_COLUMNS, col("segment").cast("long"))


def _compute_agency_shares(tickets: DataFrame) -> DataFrame:
    """Compute the request `count` per postal code and agency, and its `share` of the postal code's total."""
    valid_tickets = tickets.dropna(subset="agency").filter(
        col("incident_zip").rlike(r"^[0-9]{5}\z")
    )
    counts = valid_tickets.groupBy("incident_zip", "agency").count()
    totals = counts.groupBy("incident_zip").agg(F.sum("count").alias("request_count"))
    share = col("count") / col("request_count")
    return materialize(
        join_summary(counts, totals, ["incident_zip"]).withColumn("share", share)
    )


def _initialize_segments(shares: DataFrame, segments: int) -> DataFrame:
    """Initialise k-means deterministically with equal-sized buckets, ordered by the busiest agency's share."""
    agency_totals = (
        shares.groupBy("agency")
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"), "agency")
    )
    is_busiest = col("agency").isin([row.agency for row in agency_totals.take(1)])
    zip_codes = shares.groupBy(*_ZIP_COLUMNS).agg(
        F.max(when(is_busiest, col("share")).otherwise(0.0)).alias("share")
    )
    ranked = with_running(
        zip_codes, [], ["share", "incident_zip"], place=sum_before(lit(1))
    )
    return ranked.withColumn(
        "segment", floor(col("place") * segments / max(zip_codes.count(), 1))
    )


def _assign_nearest_segment(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each postal code's nearest `segment` (lowest ID on a tie), `squared_distance` and `moved` flag."""
    sizes = dict(assignments.groupBy("segment").count().collect()) or {0: 1}
    members = join_summary(
        shares, assignments.select("incident_zip", "segment"), ["incident_zip"]
    )
    share = col("share")
    means = {segment: col(f"mean_{segment}") for segment in sizes}
    centroids = members.groupBy("agency").agg(
        *(
            (F.sum(when(col("segment") == segment, share).otherwise(0.0)) / size).alias(
                f"mean_{segment}"
            )
            for segment, size in sizes.items()
        )
    )
    squared_norms = centroids.agg(
        *(zeroifnull(F.sum(mean * mean)) for mean in means.values())
    ).first()

    # ||x - c||^2 = ||c||^2 + sum(x * (x - 2c)), so only a postal code's non-zero dimensions need to be summed.
    candidates = [
        struct(
            F.round(F.sum(share * (share - 2 * mean)) + sq_norm, _DECIMAL_PLACES).alias(
                "gap"
            ),
            lit(segment).alias("to"),
        )
        for (segment, mean), sq_norm in zip(means.items(), squared_norms)
    ]
    by_zip = join_summary(members, centroids, ["agency"]).groupBy(
        *_ZIP_COLUMNS, "segment"
    )
    return by_zip.agg(array_min(array(*candidates)).alias("nearest")).select(
        *_ZIP_COLUMNS,
        col("nearest.to").alias("segment"),
        col("nearest.gap").alias("squared_distance"),
        (col("nearest.to") != col("segment")).alias("moved"),
    )
