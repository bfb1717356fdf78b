"""Dense clusters of near-duplicate vectors, whose members need no pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centroid meet the similarity
threshold. A cluster covering a large share of a table therefore costs one exact cosine per member instead of one per
pair. Centroids are found in a bounded sample, which affects which comparisons are skipped, never which edges are found.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from ticketlake.llm.columns import bounded_sample
from ticketlake.llm.tiles import NO_DENSE_CLUSTER
from ticketlake.llm.workers import prepare_workers
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize

# Each cluster removes at least _LEAST_SAMPLED of at most 2 * _SAMPLE_SIZE sampled vectors, giving at most 512 clusters.
_LEAST_SAMPLED, _SAMPLE_SIZE = 8, 2048


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise same-dimension vectors into matrix rows, pre-scaling by the largest component to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def with_dense_cluster(
    nodes_df: DataFrame, threshold: float, min_cluster_size: int
) -> DataFrame:
    """Add `crowd`, the dense cluster id or `NO_DENSE_CLUSTER`, to distinct vectors (`block`, `vector`).

    All members of a cluster are in the same block and have a pairwise cosine similarity of at least `threshold`. The
    search ignores clusters with fewer than about `min_cluster_size` vectors.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
    centroids = _find_cluster_centres(nodes_df, min_cosine, min_cluster_size)
    if not centroids:
        return nodes_df.withColumn("crowd", lit(NO_DENSE_CLUSTER))

    def assign_clusters(blocks: pa.Array, vectors: pa.Array) -> pa.Array:
        labels = np.full(len(blocks), NO_DENSE_CLUSTER, np.int32)
        for block in centroids.keys() & pc.unique(blocks).to_pylist():
            indices = np.flatnonzero(pc.equal(blocks, block))
            cluster_ids, block_centroids = map(np.array, zip(*centroids[block]))
            is_near = (
                normalize_vectors(vectors.take(indices)) @ block_centroids.T
                >= min_cosine
            )
            labels[indices] = np.where(
                is_near.any(axis=1),
                cluster_ids[is_near.argmax(axis=1)],
                NO_DENSE_CLUSTER,
            )
        return pa.array(labels)

    return materialize(
        nodes_df.withColumn(
            "crowd", arrow_udf(assign_clusters, "int")("block", "vector")
        )
    )


def build_dense_cluster_edges(nodes_df: DataFrame) -> DataFrame:
    """Build an edge from each dense cluster member `a` to the cluster's smallest node `b`.

    Expects the columns `node`, `copies` and `crowd`. `partners` is the total row count of the cluster's other members.
    """
    members_df = nodes_df.filter(col("crowd") != NO_DENSE_CLUSTER).select(
        "node", "copies", "crowd"
    )
    totals_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("b"), F.sum("copies").alias("rows")
    )
    neighbour_count = (col("rows") - col("copies")).alias("partners")
    return join_summary(members_df, totals_df, ["crowd"]).select(
        col("node").alias("a"), "b", neighbour_count
    )


def _find_cluster_centres(
    nodes_df: DataFrame, min_cosine: float, min_cluster_size: int
) -> dict[str, list[tuple[int, list[float]]]]:
    """Return the (cluster id, unit centroid) pairs for each block, largest cluster first."""
    node_count = nodes_df.count()
    if node_count < min_cluster_size:
        return {}
    min_samples = max(
        _LEAST_SAMPLED, min_cluster_size * min(1.0, _SAMPLE_SIZE / node_count)
    )

    def find_block_centroids(group: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(group["vector"].combine_chunks()).astype(
            np.float32
        )
        block_centroids = []
        # Members deviate from the centroid in independent directions, so the cosine between two members is roughly
        # the product of their cosines with the centroid.
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine**2
        while adjacency.sum(axis=1).max(initial=0) >= min_samples:
            member_mask = adjacency[adjacency.sum(axis=1).argmax()]
            direction = unit_vectors[member_mask].sum(axis=0, dtype=np.float64)
            block_centroids.append((direction / np.linalg.norm(direction)).tolist())
            unit_vectors = unit_vectors[~member_mask]
            adjacency = adjacency[~member_mask][:, ~member_mask]
        return pa.table(
            {
                "block": group["block"][: len(block_centroids)],
                "centre": pa.array(block_centroids, pa.list_(pa.float64())),
            }
        )

    prepare_workers(nodes_df.sparkSession)
    sample_df = bounded_sample(nodes_df.select("block", "vector"), _SAMPLE_SIZE)
    rows = (
        sample_df.groupBy("block")
        .applyInArrow(find_block_centroids, "block string, centre array<double>")
        .collect()
    )
    centroids = {}
    for cluster_id, (block, centroid) in enumerate(rows):
        centroids.setdefault(block, []).append((cluster_id, centroid))
    return centroids
