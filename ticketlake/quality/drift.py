"""Detect renamed, new and removed category values, which row counts and data tests do not catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence, try_divide, when

from ticketlake.functions.times import month_number, month_from_number
from ticketlake.operators.joins import join_summary

CATEGORY_COLUMNS = (
    "agency",
    "complaint_type",
    "descriptor",
    "descriptor_2",
    "location_type",
    "borough",
    "status",
    "open_data_channel_type",
)

_GROUP_KEY = ["month", "column_name"]


def compute_category_drift(
    landed: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, months_back: int = 12
) -> DataFrame:
    """Compare each column's monthly value distribution with that of the preceding `months_back` calendar months.

    `drift` is the total variation distance, from 0 for identical distributions to 1 for disjoint ones. Null counts as
    a value. Rows are aggregated once; each count is then exploded to its own month and every month whose baseline
    includes it.
    """
    unpivoted = landed.unpivot("file_month", list(columns), "column_name", "value")
    counts = unpivoted.groupBy(
        month_number("file_month").alias("origin"), "column_name", "value"
    ).count()
    is_current = col("month") == col("origin")
    count = col("count")
    value_counts = (
        counts.withColumn(
            "month", explode(sequence("origin", col("origin") + months_back))
        )
        .groupBy(*_GROUP_KEY, "value")
        .agg(
            F.sum(count * is_current.cast("int")).alias("now"),
            F.sum(count * (~is_current).cast("int")).alias("before"),
        )
    )
    current, baseline = col("now"), col("before")
    totals = value_counts.groupBy(*_GROUP_KEY).agg(
        F.sum(current).alias("row_count"), F.sum(baseline).alias("baseline_rows")
    )
    metrics = {
        "drift": F.sum(
            F.abs(current / col("row_count") - try_divide(baseline, "baseline_rows"))
        )
        / 2,
        "new_values": count_if(baseline == 0),
        "new_rows": F.sum(when(baseline == 0, current).otherwise(0)),
        "vanished_values": count_if(current == 0),
    }
    return (
        join_summary(value_counts, totals.filter(col("row_count") > 0), _GROUP_KEY)
        .groupBy(
            month_from_number("month").alias("file_month"),
            "column_name",
            "row_count",
            "baseline_rows",
        )
        .agg(
            *(
                when(col("baseline_rows") > 0, metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
