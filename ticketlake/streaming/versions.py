"""Converts a stream of ticket versions to a changelog, keeping each ticket's latest version in Spark's state store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, stack, struct
from pyspark.sql.internal import InternalFunction

from ticketlake.functions.times import EPOCH, MICROSECOND, elapsed, midnight

# By default, Spark rejects chained aggregations in update mode because the second one sees a key again in every
# micro-batch that updates it. `compute_value_changes` relies on exactly that behavior.
CHAINED_AGGREGATIONS_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _collect_top_n(column: str, n: int) -> Column:
    """Collect the `n` largest values in descending order, including duplicates. The buffer holds at most `n` values."""
    # Spark 4.1 has no public API for this aggregate.
    return InternalFunction.collect_top_k(col(column), n, reverse=False)


def compute_value_changes(updates: DataFrame, value: Column) -> DataFrame:
    """Emit each change to the `value` struct of a ticket's latest version: the old with `sign` -1, the new with +1.

    Stale or duplicate versions emit nothing. Map-side aggregation keeps only the latest version of each ticket per
    input task, so a heavily updated ticket does not cause skew. The stream must run in update mode with the settings
    in `CHAINED_AGGREGATIONS_CONF`.
    """
    pulled_micros = elapsed(midnight(EPOCH), "pulled_at", MICROSECOND).alias("pulled")
    versions = updates.select(
        "ticket_id",
        struct(pulled_micros, "update_id", value.alias("value")).alias("version"),
    )

    # Emit one row for each ticket in the micro-batch, holding its latest version so far.
    latest = versions.groupBy("ticket_id").agg(
        _collect_top_n("version", 1)[0].alias("version")
    )
    # The latest version never decreases, so the top two are the versions after and before this micro-batch.
    last_two = latest.groupBy("ticket_id").agg(
        _collect_top_n("version", 2).alias("versions")
    )

    new_value, old_value = (get("versions", index)["value"] for index in (0, 1))
    signed_values = stack(lit(2), lit(-1), old_value, lit(1), new_value).alias(
        "sign", "value"
    )
    return (
        last_two.filter(~new_value.eqNullSafe(old_value))
        .select(signed_values)
        .dropna(subset="value")
    )
