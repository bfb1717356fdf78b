"""Near-duplicate detection for embeddings using randomly rotated binary codes (Gao and Long, "RaBitQ", 2024).

Each distinct vector is normalized, randomly rotated and stored as its sign bits plus a correction factor, the cosine
between the vector and its code. The inner product of a code with another rotated vector, divided by that factor, is
an unbiased estimate of their cosine similarity with a known tail bound. Only pairs whose confidence bound reaches the
threshold are candidates. These are verified in double precision, so there are no false positives.

The search has two passes. The first approximates each vector with a sketch of four bits per coordinate and widens all
bounds by the stored quantization error, so the sketch causes no false negatives. The second shuffles full vectors,
but only for the candidates.

Estimating all pairs within a label is quadratic, so labels with many distinct vectors are first bucketed by
random-hyperplane locality-sensitive hashing (LSH). The number of bands is chosen so that the probability of missing a
matching pair in every band is as low as the failure probability of the confidence bound. LSH cannot split a dense
cluster of near duplicates, so a cluster larger than a tile is connected through its center and compared only with
vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    lpad,
    posexplode,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ticketlake.llm.crowds import (
    build_dense_cluster_edges,
    normalize_vectors,
    with_dense_cluster,
)
from ticketlake.llm.tiles import (
    NO_DENSE_CLUSTER,
    find_connected_components,
    iter_chunk_pairs,
    group_by_tile_pair,
    with_component_representative,
)
from ticketlake.llm.workers import to_offsets_and_bytes, prepare_workers, slice_batches
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize, releases_steps

_ENCODED_SCHEMA = (
    "node binary, block string, vector {}, copies long, crowd int, planes int, "
    "code binary, factor float, sketch binary, blur float, sides array<long>"
)
_REGION_KEY = ("block", "length", "planes", "band", "side")

# Approximate cap on vector components per tile, so high-dimensional vectors get smaller tiles.
_TILE_VALUES = 1 << 21


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry that maps row vectors into the next multiple of 64 dimensions."""
    padded_dims = -(-dimensions // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal(
            (padded_dims, dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def compute_binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates between encoded vectors (rows) and rotated unit vectors (columns)."""
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1.0
    corrected = signs / (factors[:, None] * math.sqrt(signs.shape[1]))
    return corrected.astype(np.float32) @ rotated.astype(np.float32).T


def encode_sketches(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors to four bits per coordinate, returning the sketches and their L2 error bounds."""
    step = np.abs(rotated).max(axis=1, keepdims=True) / 8
    levels = np.clip(np.floor(rotated / step) + 8, 0, 15).astype(np.uint8)
    packed = levels[:, 0::2] << 4 | levels[:, 1::2]
    return packed, np.linalg.norm(decode_sketches(packed) - rotated, axis=1) + 1e-6


def decode_sketches(packed: np.ndarray) -> np.ndarray:
    """Decode packed sketches into unit vectors."""
    levels = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1) - 7.5
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)


class _ApproximateVectors(NamedTuple):
    """A group's vectors in one pass: `units` with L2 error at most `blur`, and the same in the codes' rotated space."""

    units: np.ndarray
    rotated: np.ndarray
    blur: np.ndarray


def _to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return to_offsets_and_bytes(values.combine_chunks().cast(pa.large_binary()))[
        1
    ].reshape(len(values), -1)


def _is_comparable(vector: Column) -> Column:
    finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(
        col("label").isNotNull() & finite & exists(vector, lambda value: value != 0),
        lit(False),
    )


@dataclass(frozen=True)
class EmbeddingDedup:
    """Deduplicates vectors with the same label and length whose cosine similarity is at least `threshold`.

    `miss_chance` bounds the probability that the confidence bound misses a given match in one of the two passes, and
    separately that LSH banding does. `tile_size` and `region_size` are the target numbers of distinct vectors per tile
    and per LSH bucket.
    """

    threshold: float = 0.93
    miss_chance: float = 1e-9
    seed: int = 0
    tile_size: int = 16384
    region_size: int = 8192

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")

    @releases_steps
    def classes(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`, `label`).

        `n_links` counts the other rows that match directly, `component_id` is the smallest `vec_id` in the connected
        component, and `kept` is true if that is the row's own id (never for a null id). A row has no matches if its
        label is null or its vector is null, empty, zero or has a null or non-finite component. Duplicate rows count as
        separate vectors that match each other. Other columns are dropped, and empty input returns no rows.
        """
        vector = col("embedding")
        # Exact duplicates collapse into one node, identified by a 128-bit hash.
        hash_parts = (
            lpad(F.hex(xxhash64(lit(salt), "label", vector)), 16, "0")
            for salt in range(2)
        )
        node_id = unhex(concat(*hash_parts))
        rows = vectors.select(
            "vec_id",
            when(_is_comparable(vector), node_id).alias("node"),
            to_json(struct("label", size(vector).alias("length"))).alias("block"),
            vector.alias("vector"),
        )
        nodes = materialize(
            rows.filter(col("node").isNotNull())
            .groupBy("node")
            .agg(
                first("block").alias("block"),
                first("vector").alias("vector"),
                count("*").alias("copies"),
                F.min("vec_id").alias("first"),
            )
        )
        edges = materialize(self._links(nodes))
        degrees = edges.groupBy(col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        components = with_component_representative(
            nodes.select("node", "first", "copies"), edges.select("a", "b")
        )
        joined = join_summary(
            rows.select("vec_id", "node"),
            components.join(degrees, "node", "left"),
            ["node"],
            "left",
        )
        component_id = coalesce("leader", "vec_id")
        return joined.select(
            "vec_id",
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )

    def lowest_estimates(self, factors: np.ndarray, num_bits: int) -> np.ndarray:
        """Return each code's cutoff: a true match is estimated below it with probability at most `miss_chance`.

        The error at cosine c and factor f is sqrt(1 - c^2) * sqrt(1 - f^2) / f times one coordinate of a random unit
        vector in `num_bits - 1` dimensions, so the worst case is a pair exactly at the threshold.
        """
        coordinate_bound = min(
            1.0, math.sqrt(-2 * math.log(self.miss_chance) / (num_bits - 1))
        )
        error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        rounding_error = num_bits * np.finfo(np.float32).eps / factors
        return (
            self.threshold
            - math.sqrt(1 - self.threshold**2) * error_scale * coordinate_bound
            - rounding_error
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return one edge per matched node `a` and dense cluster or tile pair.

        `b` is a node in the same component, and `partners` counts the rows matching `a` in that cluster or tile pair.
        """
        prepare_workers(nodes.sparkSession)
        nodes = with_dense_cluster(nodes, self.threshold, self.tile_size)
        sketch_tiles = self._meetings(nodes, "sketch", "blur")
        # Use lambdas because Spark counts a bound method's `self` as a parameter and would also pass the grouping key.
        candidates = materialize(
            sketch_tiles.applyInArrow(
                lambda group: self._screen(group), "node binary"
            ).distinct()
        )
        vector_tiles = self._meetings(
            materialize(nodes.join(candidates, "node", "semi")), "vector", "copies"
        )
        edges = vector_tiles.applyInArrow(
            lambda group: self._count_links(group), "a binary, b binary, partners long"
        )
        return edges.unionByName(build_dense_cluster_edges(nodes))

    def _meetings(self, nodes: DataFrame, *extra_cols: str) -> GroupedData:
        """Encode the nodes and group their codes and `extra_cols` by the tile pairs that need to be compared."""
        splittable_count = F.sum("count") - F.max(
            when(col("crowd") != NO_DENSE_CLUSTER, col("count")).otherwise(0)
        )
        required_planes = ceil(
            log2(greatest(splittable_count / self.region_size, lit(1.0)))
        ).cast("int")
        effective_planes = lit(
            [planes if 2**planes > self._bands(planes) else 0 for planes in range(48)]
        )
        sizes = nodes.groupBy("block", "crowd").count()
        blocks = materialize(
            sizes.groupBy("block").agg(
                get(effective_planes, required_planes).alias("planes")
            )
        )
        inputs = join_summary(nodes, blocks, ["block"]).select(
            "node", "block", "vector", "copies", "crowd", "planes"
        )
        encoded = inputs.mapInArrow(
            self._encode, _ENCODED_SCHEMA.format(dict(nodes.dtypes)["vector"])
        )
        columns = [
            "node",
            "block",
            "length",
            "crowd",
            "planes",
            "code",
            "factor",
            *extra_cols,
        ]
        materialized = materialize(
            encoded.withColumn("length", size("vector")).select(*columns, "sides")
        )
        bucketed = materialized.select(
            *columns, posexplode("sides").alias("band", "side")
        )
        return group_by_tile_pair(
            bucketed,
            _REGION_KEY,
            "node",
            least(lit(self.tile_size), _TILE_VALUES / col("length")),
        )

    def _bands(self, planes: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** planes
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
            if planes
            else 1
        )

    def _sides(self, normalized: np.ndarray, planes: int, band: int) -> np.ndarray:
        """Return each vector's LSH bucket id in a band, with one sign bit per hyperplane."""
        normals = np.random.default_rng([self.seed, planes, band + 1]).standard_normal(
            (normalized.shape[1], planes)
        )
        return (normalized @ normals > 0) @ (1 << np.arange(planes))

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shapes = np.column_stack(
                [pc.list_value_length(batch["vector"]), batch["planes"]]
            )
            for dimensions, planes in np.unique(shapes, axis=0).tolist():
                sub_batch = batch.filter((shapes == (dimensions, planes)).all(axis=1))
                normalized = normalize_vectors(sub_batch["vector"])
                rotated = normalized @ rotation(dimensions, self.seed)
                (codes, factors), (sketches, error_bounds) = compute_binary_codes(
                    rotated
                ), encode_sketches(rotated)
                buckets = np.column_stack(
                    [
                        self._sides(normalized, planes, band)
                        for band in range(self._bands(planes))
                    ]
                )
                new_columns = {
                    "code": list(map(bytes, codes)),
                    "factor": factors.astype(np.float32),
                    "sketch": list(map(bytes, sketches)),
                    "blur": error_bounds.astype(np.float32),
                    "sides": list(buckets),
                }
                yield pa.record_batch(
                    dict(zip(sub_batch.column_names, sub_batch.columns)) | new_columns
                )

    def _screen(self, group: pa.Table) -> pa.Table:
        """Return the candidate nodes whose sketches indicate a possible match within the group."""
        decoded = decode_sketches(_to_byte_matrix(group["sketch"]))
        is_candidate = np.zeros(len(group), bool)
        for rows, columns, matches in self._close(
            group, _ApproximateVectors(decoded, decoded, group["blur"].to_numpy())
        ):
            is_candidate[rows[matches.any(axis=1)]] = is_candidate[
                columns[matches.any(axis=0)]
            ] = True
        return group.select(["node"]).filter(is_candidate)

    def _count_links(self, group: pa.Table) -> pa.Table:
        """Compute the `_links` rows for one group, counting each pair only in the first band where it collides."""
        normalized = normalize_vectors(group["vector"].combine_chunks())
        copies = group["copies"].to_numpy()
        vectors = _ApproximateVectors(
            normalized,
            normalized @ rotation(normalized.shape[1], self.seed),
            np.zeros(len(group)),
        )
        earlier_bands = [
            self._sides(normalized, group["planes"][0].as_py(), band)
            for band in range(group["band"][0].as_py())
        ]
        degrees = np.zeros(len(group), np.int64)
        root = np.arange(len(group))
        for rows, columns, matches in self._close(group, vectors):
            for buckets in earlier_bands:
                if matches.any():
                    matches &= buckets[rows, None] != buckets[columns]
            degrees[rows] += matches @ copies[columns]
            degrees[columns] += copies[rows] @ matches
            a, b = np.nonzero(matches & (root[rows, None] != root[columns]))
            old_roots, new_roots = find_connected_components(
                root[rows[a]], root[columns[b]]
            )
            root[old_roots] = new_roots
            root = root[root]
        return pa.table(
            {"a": group["node"], "b": group["node"].take(root), "partners": degrees}
        ).filter(degrees > 0)

    def _close(
        self, group: pa.Table, vectors: _ApproximateVectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidate row and column indices of each chunk pair, with a mask of the pairs that match.

        A pair matches if its recomputed cosine reaches the threshold, allowing for both vectors' quantization error.
        """
        codes = _to_byte_matrix(group["code"])
        factors = group["factor"].to_numpy()
        cutoffs = self.lowest_estimates(factors, vectors.rotated.shape[1])
        radius = math.sqrt(2 - 2 * self.threshold)
        for rows, columns in iter_chunk_pairs(group):
            estimates = estimate_cosines(
                codes[rows], factors[rows], vectors.rotated[columns]
            )
            is_candidate = (
                estimates
                >= (cutoffs[rows] - vectors.blur[columns].max() / factors[rows])[
                    :, None
                ]
            )
            if rows[0] == columns[0]:
                is_candidate = np.triu(is_candidate, 1)
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if row_mask.any():
                rows = rows[row_mask]
                columns = columns[column_mask]
                error = vectors.blur[rows, None] + vectors.blur[columns]
                matches = vectors.units[rows] @ vectors.units[
                    columns
                ].T >= self.threshold - error * (radius + error / 2)
                yield rows, columns, matches & is_candidate[row_mask][:, column_mask]
