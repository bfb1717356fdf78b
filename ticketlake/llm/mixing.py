"""Weighted mixing of data sources by Sainte-Lague apportionment, using only Spark SQL functions.

The word budget is split into equal-sized blocks, which are allocated to sources by highest quotient. Each source is
hash-partitioned into shards to spread large sources across the cluster, and its blocks are allocated to its shards
the same way. Given its integer quota, each shard samples independently: it sorts its documents by a seeded hash and
takes that many consecutive blocks from a seeded offset, wrapping around if the quota exceeds its size.

Only tables with one row per source, or per shard of a single source, are ever processed in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ticketlake.llm.columns import (
    let,
    join_lookup,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    words,
)
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize, releases_steps

# Reduce the block size until the smallest target spans this many blocks, limiting rounding error to about 0.2%.
_MIN_BLOCKS = 256

# Maximum shards per source, which bounds the rows in one apportionment. Larger sources get larger shards.
_MAX_SHARDS = 1 << 20


def apportion(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Allocate each group's `house_seats` among its parties by the highest quotients `votes / (2 * seats + 1)`.

    Returns `group_cols`, `party_col` and `seats` for parties with positive votes. Ties go to the party that sorts
    first. Rounding shifts each of n parties by at most half a seat, so a party's allocation is bounded by its rounded
    share of a total n/2 seats smaller and of one n/2 seats larger. Only the quotients between these bounds are
    generated and ranked: a few per party, regardless of the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = col("votes") / F.sum("votes").over(group_window)
    slack = count("*").over(group_window) / 2
    with_bounds = parties.filter(col("votes") > 0).withColumns(
        {
            "sure": greatest(floor(share * (col("house_seats") - slack)), lit(0)),
            "most": ceil(share * (col("house_seats") + slack)),
        }
    )
    with_open_seats = with_bounds.withColumn(
        "open", col("house_seats") - F.sum("sure").over(group_window)
    )
    candidates = with_open_seats.withColumn("held", explode(sequence("sure", "most")))
    quotient = col("votes") / (2 * col("held") + 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), asc_nulls_last(party_col))
    )
    allocated = candidates.withColumn("won", rank <= col("open"))
    return allocated.groupBy(*group_cols, party_col).agg(
        (F.max("sure") + count_if("won")).alias("seats")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `weights`, in code-point order with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weights))[index % len(weights)])
    )


@dataclass(frozen=True)
class Mixer:
    """Samples a mix of `budget` times the corpus word count, using each document at most `max_repeats` times.

    The budget is split across sources by weight. Each target is capped at `max_repeats` times the source size, and the
    excess is redistributed. `weights` has the columns `source` and `weight`; null is a valid source, duplicate sources
    have their weights summed, and sources without a positive weight get nothing. Blocks hold at most `block_words`
    words, and shards about `shard_docs` documents. The result depends on `seed` but not on input partitioning.
    """

    weights: DataFrame
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    shard_docs: int = 1000
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_docs) < 1
        ):
            raise ValueError(
                "budget must not be negative, and max_repeats, block_words and shard_docs be positive"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add the sampling plan to each row (`doc_id`, `text`, `source`), replacing columns with the same names.

        `size` is the word count, `source_size` and `target` describe the source, and `shard` is the assigned shard.
        `spans` lists the word ranges covered by the selected blocks, one per epoch, and `taken` is their total length.
        `copies` rounds that to whole documents, which affects at most two per shard. Texts that are null or have no
        words are never sampled, and duplicate rows count as separate documents.
        """
        planned, plan_col = self._select(docs)
        return with_struct_fields(planned, col(plan_col)).drop(plan_col)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each input row unchanged, repeated `copies` times as computed by `plan`."""
        planned, plan_col = self._select(docs)
        repeats = explode(array_repeat(lit(True), col(plan_col)["copies"]))
        return planned.withColumn(plan_col, repeats).drop(plan_col)

    def _select(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Add the sampling plan as a struct column, and return the DataFrame and that column's name."""
        shard_col, sort_col, quota_col, plan_col = (
            unique_column_name(docs, name)
            for name in ("layout", "place", "quota", "choice")
        )
        num_shards = least(ceil(count("*") / self.shard_docs), lit(_MAX_SHARDS))
        shard_counts = materialize(
            docs.groupBy(col("source").alias("key")).agg(num_shards.alias("shards"))
        )
        doc_hash = xxhash64(lit(self.seed), "doc_id", "text")
        shard_key = struct(
            "source", pmod(doc_hash, col(shard_col)["shards"]).alias("shard")
        )
        sharded = join_lookup(docs, col("source"), shard_counts, shard_col).withColumns(
            {
                shard_col: shard_key,
                sort_col: struct(
                    doc_hash.alias("draw"),
                    F.size(words(sanitize_text())).cast("long").alias("size"),
                ),
            }
        )

        size = col(sort_col)["size"]
        quotas = self._quotas(
            sharded.groupBy(col(shard_col).alias("key")).agg(F.sum(size).alias("words"))
        )
        shard_window = (
            Window.partitionBy(shard_col)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        with_offsets = sharded.withColumn(
            plan_col, F.sum(size).over(shard_window) - size
        )
        quota_lookup = quotas.select(
            col("key").alias(shard_col), struct(*quotas.columns).alias(quota_col)
        )
        plan = self._choice(size, col(plan_col), col(quota_col))
        return (
            with_offsets.join(quota_lookup, shard_col)
            .withColumn(plan_col, plan)
            .drop(shard_col, sort_col, quota_col),
            plan_col,
        )

    @releases_steps
    def _quotas(self, shard_sizes: DataFrame) -> DataFrame:
        """Return each shard's `words`, its source's size and target, and its selected word range `begin` to `end`."""
        shards = materialize(shard_sizes).select("key", "key.*", "words")
        targets = materialize(
            self._targets(
                shards.groupBy("source").agg(F.sum("words").alias("source_size"))
            )
        )
        total_target, min_target = (
            targets.filter(col("target") > 0)
            .agg(F.sum("target"), F.min("target"))
            .first()
        )
        block_size = max(1, min(self.block_words, int(min_target or 0) // _MIN_BLOCKS))
        # Round twice so that floating-point summation order cannot change the result at a .5 boundary.
        total_blocks = math.floor(round((total_target or 0) / block_size, 3) + 0.5)

        sources = targets.withColumns(
            {"votes": col("target"), "house_seats": lit(total_blocks)}
        )
        source_quotas = apportion(sources, [], "source")
        with_source_quota = join_summary(
            shards, source_quotas.withColumnRenamed("seats", "house_seats"), ["source"]
        )
        shard_quotas = apportion(
            with_source_quota.withColumn("votes", col("words")), ["source"], "shard"
        )

        joined = join_summary(
            join_summary(shards, shard_quotas, ["source", "shard"], "left"),
            targets,
            ["source"],
        )
        shard_blocks = greatest(ceil(col("words") / block_size), lit(1))
        begin = pmod(xxhash64(lit(self.seed), "key"), shard_blocks) * block_size
        end = begin + least(
            zeroifnull("seats") * block_size, col("words") * self.max_repeats
        )
        columns = ["key", "words", "source_size", "target"]
        return joined.select(*columns, begin.alias("begin"), end.alias("end"))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each source's target word count by non-iterative water-filling.

        Sources reach their cap in order of cap / weight. Each source gives a candidate level (words per unit weight)
        by assuming that only the sources before it are capped. A wrong assumption underestimates the level, so the
        maximum candidate is the correct one.
        """
        source_weights = (
            self.weights.filter(col("weight") > 0)
            .groupBy("source")
            .agg(F.sum("weight").alias("weight"))
        )
        weight = col("weight").cast("double")
        cap = when(weight.isNotNull(), col("source_size") * self.max_repeats).otherwise(
            0
        )
        global_window = Window.partitionBy()
        fill_window = global_window.orderBy(cap / weight, "source")
        capped_words = (
            F.sum(cap).over(
                fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - cap
        )
        uncapped_weight = F.sum(weight).over(
            fill_window.orderBy((cap / weight).desc(), desc("source"))
        )
        level = (
            F.sum("source_size").over(global_window) * float(self.budget) - capped_words
        ) / uncapped_weight
        with_level = join_summary(
            sources, source_weights, ["source"], "left"
        ).withColumn("level", level)
        target = least(cap.cast("double"), F.max("level").over(global_window) * weight)
        return with_level.select("source", "source_size", target.alias("target"))

    def _choice(self, size: Column, offset: Column, quota: Column) -> Column:
        """Build the sampling plan struct for a document of `size` words that starts at word `offset` of its shard."""

        def build_span(epoch: Column) -> Column:
            start = offset + epoch * quota["words"]
            return struct(
                greatest(quota["begin"] - start, lit(0)).alias("start"),
                least(quota["end"] - start, size).alias("end"),
            )

        def build_plan(spans: Column) -> Column:
            midpoint = shiftright(size, 1)
            return struct(
                size.alias("size"),
                quota["source_size"].alias("source_size"),
                quota["target"].alias("target"),
                aggregate(
                    spans,
                    lit(0).cast("long"),
                    lambda acc, x: acc + x["end"] - x["start"],
                ).alias("taken"),
                F.size(
                    F.filter(
                        spans,
                        lambda x: (x["start"] <= midpoint) & (midpoint < x["end"]),
                    )
                ).alias("copies"),
                quota["key"]["shard"].alias("shard"),
                spans.alias("spans"),
            )

        epochs = sequence(lit(0), lit(self.max_repeats))
        return let(
            F.filter(transform(epochs, build_span), lambda x: x["start"] < x["end"]),
            build_plan,
        )
