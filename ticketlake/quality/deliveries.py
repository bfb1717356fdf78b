"""Metrics for late and duplicate deliveries of ticket updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from ticketlake.functions.times import DAY, HOUR, MINUTE, day_of, elapsed
from ticketlake.operators.running import max_before, with_running


def compute_delivery_delays(updates: DataFrame) -> DataFrame:
    """Summarize, per pull day, how far updates lagged behind the latest `pulled_at` seen before they arrived.

    This lag is the watermark delay required to avoid dropping the update as late data.
    """
    deliveries = updates.groupBy("update_id").agg(
        F.min("pulled_at").alias("pulled_at"), count("*").alias("copies")
    )
    with_running_max = with_running(
        deliveries, [], ["update_id"], newest_before=max_before(col("pulled_at"))
    )
    max_event_time = greatest("newest_before", "pulled_at")
    delay = max_event_time - col("pulled_at")
    return with_running_max.groupBy(day_of("pulled_at").alias("pull_day")).agg(
        F.sum("copies").alias("delivered_rows"),
        count("*").alias("update_count"),
        count_if(delay > HOUR).alias("over_hour"),
        count_if(delay > DAY).alias("over_day"),
        count_if(delay > 7 * DAY).alias("over_week"),
        F.max(elapsed("pulled_at", max_event_time, MINUTE)).alias("max_delay_minutes"),
    )
