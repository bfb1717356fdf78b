"""Exact map-side token counting with a two-tier lookup and no shuffle of pre-tokens.

The first tier is a fixed-size broadcast hash table with the token counts of frequent pre-tokens. Misses fall back to
a worker-local cache, and then to the tokenizer. Pre-token frequencies are estimated from a sample, which affects only
the hit rate, never the counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketlake.llm.columns import bounded_sample, sanitize_text
from ticketlake.llm.pretoken_tables import (
    CACHE_ENTRIES,
    KEY_BYTES,
    PreTokenCache,
    PreTokenTable,
)
from ticketlake.llm.pretokens import Splitter, Vocabulary
from ticketlake.llm.workers import (
    Kernel,
    WorkerLocal,
    as_bytes,
    batch_udf,
    prepare_workers,
    slice_batches,
)

# Number of partitions for the sample. Each task emits at most as many pre-tokens as the lookup table holds.
_NUM_SUMMARIES = 4


def find_frequent_pre_tokens(
    docs: DataFrame, splitter: Splitter, max_entries: int, sample_size: int
) -> list[bytes]:
    """Return up to `max_entries` short pre-tokens that are frequent in a sample of about `sample_size` texts."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slice_batches(batches):
            pre_tokens = splitter.split(batch["text"])
            is_short = pc.binary_length(pre_tokens.distinct).to_numpy() <= KEY_BYTES
            batch_counts = np.bincount(pre_tokens.order)[is_short].tolist()
            counts.update(
                dict(zip(as_bytes(pre_tokens.distinct.filter(is_short)), batch_counts))
            )
            if len(counts) > 4 * max_entries:
                counts = Counter(dict(counts.most_common(2 * max_entries)))
        if top_counts := dict(counts.most_common(max_entries)):
            yield pa.record_batch(
                {"pre_token": list(top_counts), "times": list(top_counts.values())}
            )

    prepare_workers(docs.sparkSession)
    sample = bounded_sample(docs.select("text"), sample_size).select(
        sanitize_text().alias("text")
    )
    summaries = (
        sample.repartition(_NUM_SUMMARIES)
        .mapInArrow(count_pre_tokens, "pre_token binary, times long")
        .toArrow()
    )
    totals = summaries.group_by("pre_token").aggregate([("times", "sum")])
    return totals.sort_by([("times_sum", "descending")])["pre_token"][
        :max_entries
    ].to_pylist()


def with_token_count(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 1 << 17,
    sample_size: int = 5000,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` using the tokenizer file at `tokenizer_path`.

    No BOS or EOS token is added, nothing is truncated, and special tokens in the text get the library's default
    handling. Null or empty text counts as 0, duplicate rows get the same count, and an existing `n_tokens` column is
    overwritten. The broadcast uses at most 44 bytes for each of the `table_entries`.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    splitter, encode = vocabulary.open()
    frequent_pre_tokens = find_frequent_pre_tokens(
        docs, splitter, table_entries, sample_size
    )
    table = PreTokenTable(len(frequent_pre_tokens), pa.int32())
    lengths = [len(encode(pre_token.decode())) for pre_token in frequent_pre_tokens]
    table.put(
        pa.array(frequent_pre_tokens, pa.large_binary()), pa.array(lengths, pa.int32())
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)
    counter = WorkerLocal(
        lambda: _make_token_counter(vocabulary, broadcast_table.value, cache_entries)
    )
    return docs.withColumn(
        "n_tokens", batch_udf(docs.sparkSession, counter.get, "long")(sanitize_text())
    )


def _make_token_counter(
    vocabulary: Vocabulary, lookup_table: PreTokenTable, cache_entries: int
) -> Kernel:
    splitter, encode = vocabulary.open()
    cache = PreTokenCache(
        lambda pre_token: len(encode(pre_token)), pa.int32(), cache_entries
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = splitter.split(texts)
        lengths = lookup_table.get(pre_tokens.distinct, otherwise=cache.get)
        return pa.array(pre_tokens.totals(lengths.to_numpy()))

    return count_tokens
