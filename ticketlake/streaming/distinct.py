"""Skew-tolerant deduplication and distinct counts for streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Unlike an aggregation, streaming `dropDuplicates` has no map-side combine, so all rows for a hot key would be
    shuffled to one task. To avoid this, each input task first deduplicates within each of its Arrow batches.
    """
    keys = list(keys)

    # Nested so that it is serialized by value and executors do not need the package installed.
    def deduplicate_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def count_distinct_tickets(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the exact distinct `ticket_count` per key, plus `aggregates`, which must be duplicate-insensitive.

    Streams do not support distinct counts, and a set of IDs in a key's state would grow without bound. Instead, each
    (key, ticket) pair gets its own state row, and only its first occurrence is counted.
    """
    first_occurrences = deduplicate_stream(stream, [*keys, "ticket_id"]).withColumn(
        "is_first", lit(True)
    )
    flagged = first_occurrences.union(stream.withColumn("is_first", lit(False)))
    return flagged.groupBy(*keys).agg(
        count_if("is_first").alias("ticket_count"), *aggregates
    )
