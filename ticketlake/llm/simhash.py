"""Near-duplicate text detection with SimHash (Charikar, 2002), using an exact Hamming distance search.

Distinct fingerprints are bucketed into tiles by popcount. The difference between two popcounts is a lower bound on
the Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are
distributed across the cluster and compared with XOR and popcount.

Pruning alone only reduces the quadratic cost by a constant factor. Large inputs are therefore first partitioned by
blocking key into regions, which are tiled separately with no loss of recall: given `radius + k` disjoint bit blocks,
near-duplicate fingerprints match on at least k (Manku, Jain and Das Sarma, 2007). A larger k puts each fingerprint in
more but smaller regions, and is chosen when it reduces comparisons, starting at about ten billion fingerprints.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    md5,
    shiftright,
    struct,
    to_json,
)

from ticketlake.llm.columns import unique_column_name, sanitize_text
from ticketlake.llm.tiles import (
    find_connected_components,
    build_tile_pairs,
    with_component_representative,
)
from ticketlake.llm.workers import as_bytes, batch_udf, prepare_workers
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize, releases_steps

FINGERPRINT_BITS = 64

# Maximum number of bit blocks in a region's blocking key.
_MAX_MATCHING_BLOCKS = 3

# Number of 64-bit values per working array, sized to fit in the CPU cache.
_CHUNK_VALUES = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Detects near-duplicate texts, whose fingerprints differ in at most `radius` bits.

    Each fingerprint bit is a strict majority vote over the XXH64 hashes of the text's shingles of `shingle_words`
    words, with A-Z lowercased and repeated shingles counted. A shorter text is a single shingle. Null texts and texts
    with no words get fingerprint zero and are matched like any other. `tile_size` and `region_size` are target
    fingerprint counts; they affect performance only, never the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 8192
    region_size: int = 65536

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(
                f"shingle_words must be positive and radius from 0 to {FINGERPRINT_BITS - 1}"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning only `doc_id`, `fingerprint` (a signed long) and `component_id`.

        `component_id` is the smallest `doc_id` in the connected component, and is null only if all its ids are null.
        There is one output row per input row, including duplicate rows and ids. Empty input gives an empty result.
        """
        fingerprints = materialize(
            docs.select("doc_id", self._fingerprint(docs).alias("node"))
        )
        clustered = join_summary(
            fingerprints, self._leaders(fingerprints, col("doc_id")), ["node"]
        )
        return clustered.select(
            "doc_id",
            col("node").alias("fingerprint"),
            col("leader").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` (nulls last) in each cluster, preserving all columns.

        Ties are broken by row digest, and identical rows are reduced to one.
        """
        digest_col = unique_column_name(docs, "digest")
        hashed_docs = docs.withColumn(digest_col, md5(to_json(struct("*"))))
        sort_key = struct(
            isnull("doc_id").alias("unnamed"), "doc_id", col(digest_col).alias("digest")
        )
        fingerprints = materialize(
            hashed_docs.select(
                sort_key.alias("rank"), self._fingerprint(docs).alias("node")
            )
        )
        representatives = self._leaders(fingerprints, col("rank")).filter(
            col("first") == col("leader")
        )
        retained_digests = representatives.select(
            col("leader.digest").alias(digest_col)
        )
        return (
            hashed_docs.dropDuplicates([digest_col])
            .join(retained_digests, digest_col)
            .drop(digest_col)
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) that span the near-duplicate clusters of the distinct fingerprints in `node`."""
        prepare_workers(fingerprints.sparkSession)
        items = fingerprints.select(
            explode(self.regions(col("node"), fingerprints.count())).alias("region"),
            bit_count("node").alias("level"),
            col("node").alias("member"),
        )
        return build_tile_pairs(items, self.tile_size, reach=self.radius).mapInArrow(
            self._compare, "a long, b long"
        )

    def regions(self, fingerprint: Column, num_fingerprints: int) -> Column:
        """Return a fingerprint's blocking keys. Any two fingerprints within the radius share at least one key.

        There is one key per combination of k bit blocks, with just enough bits to split `num_fingerprints` into
        regions of `region_size`.
        """
        key_bits = math.ceil(math.log2(max(num_fingerprints / self.region_size, 1)))
        widths = {
            k: min(FINGERPRINT_BITS // (self.radius + k), math.ceil(key_bits / k))
            for k in range(1, _MAX_MATCHING_BLOCKS + 1)
        }
        relative_cost, k = min(
            (math.comb(self.radius + k, k) / 2 ** (k * width), k)
            for k, width in widths.items()
        )
        if relative_cost >= 1:
            return array(lit(0))
        radix = 2 ** widths[k]
        block_sets = list(combinations(range(self.radius + k), k))

        def append_block(key: Column, block: int) -> Column:
            return key * radix + shiftright(fingerprint, block * widths[k]).bitwiseAND(
                radix - 1
            )

        return array(
            *(
                reduce(append_block, blocks, lit(i).cast("long"))
                for i, blocks in enumerate(block_sets)
            )
        )

    @releases_steps
    def _leaders(self, fingerprints: DataFrame, sort_key: Column) -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
        )
        return with_component_representative(distinct, self.links(distinct))

    def _fingerprint(self, docs: DataFrame) -> Column:
        return batch_udf(docs.sparkSession, lambda: self._fingerprint_all, "long")(
            sanitize_text()
        )

    def _fingerprint_all(self, texts: pa.Array) -> pa.Array:
        majority_bits = np.array(
            [self._majority_bits(text.lower().split()) for text in as_bytes(texts)]
        )
        return pa.array(np.packbits(majority_bits).view("<i8"))

    def _majority_bits(self, words: list[bytes]) -> np.ndarray:
        shifted = (
            islice(words, shift, None)
            for shift in range(min(self.shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed)
            ),
            "<u8",
        )
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _CHUNK_VALUES):
            bits = np.unpackbits(hashes[start : start + _CHUNK_VALUES].view(np.uint8))
            votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
        return 2 * votes > len(hashes)

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                nodes, roots = find_connected_components(
                    *self._close_pairs(left.values.to_numpy(), right.values.to_numpy())
                )
                if len(nodes):
                    yield pa.record_batch(
                        {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                    )

    def _close_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of the unequal fingerprint pairs from two tiles that are within the radius."""
        matches = [np.empty((2, 0), np.int64)]
        chunk_size = max(1, _CHUNK_VALUES // len(right))
        for start in range(0, len(left), chunk_size):
            chunk = left[start : start + chunk_size]
            distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
            if distances.min() <= self.radius:
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= self.radius), len(right)
                )
                matches.append(np.stack([chunk[rows], right[columns]]))
        pairs = np.concatenate(matches, axis=1)
        return pairs[:, pairs[0] != pairs[1]]
