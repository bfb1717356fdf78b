import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_definition
from tests.llm.made_up import create_dataframe, with_conflicting_columns, write_table
from ticketlake.llm.crowds import with_dense_cluster
from ticketlake.llm.embeddings import (
    EmbeddingDedup,
    compute_binary_codes,
    estimate_cosines,
    rotation,
    decode_sketches,
    encode_sketches,
)
from ticketlake.llm.queries import embedding_duplicates
from ticketlake.llm.tables import read_table
from ticketlake.llm.tiles import NO_DENSE_CLUSTER, iter_chunk_pairs, group_by_tile_pair

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_with_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture
def vectors_dir(spark, tmp_path):
    """Write vector chains that straddle the cosine threshold, a dense cluster with duplicates, and edge-case rows."""
    rng, labelled = np.random.default_rng(0), []
    for chain in range(40):
        vector = rng.standard_normal(64 if chain % 4 else 100)
        for step in range(6):
            vector = 5 * make_vector_with_cosine(
                vector, 0.9301 if step % 3 else 0.9299, rng
            )
            labelled.append((vector.tolist(), chain % 2))
    centre = rng.standard_normal(64)
    labelled += [
        (make_vector_with_cosine(centre, 0.968, rng).tolist(), 1) for _ in range(150)
    ]
    labelled += [(centre.tolist(), label) for label in [1] * 20 + [2, None, None]]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [3e38, 3e38],
        [1e-40, 1e-40],
        [2.0],
    ]
    labelled += [(vector, 0) for vector in edge_cases * 2]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    rows += [
        rows[0],
        (None, *rows[7][1:]),
        (None, [1.0, -1.0], 0),
        (rows[20][0], [-1.0, 1.0], 0),
    ]
    return write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)


def test_query_matches_brute_force(spark, vectors_dir):
    assert_matches_definition(
        embedding_duplicates(spark, vectors_dir), "embedding_duplicates", vectors_dir
    )


def test_banding_with_small_tiles_finds_each_edge_exactly_once(spark, vectors_dir):
    vectors_df = with_conflicting_columns(
        read_table(spark, vectors_dir, "embeddings"),
        "kept",
        "vector",
        "block",
        "copies",
    )
    components_df = EmbeddingDedup(tile_size=40, region_size=8).classes(vectors_df)
    assert_matches_definition(components_df, "embedding_duplicates", vectors_dir)


@pytest.mark.parametrize("region_size", [10_000, 8])
def test_adjacent_dense_clusters_and_border_points_match_brute_force(
    spark, tmp_path, region_size
):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    nearby_centre = make_vector_with_cosine(centre, 0.935, rng)
    clusters = [
        (centre, 0.999, 120, 0),
        (nearby_centre, 0.99, 90, 0),
        (centre, 0.932, 25, 0),
        (centre, 0.999, 60, 1),
    ]
    samples = [
        (make_vector_with_cosine(centroid, cosine, rng).tolist(), label)
        for centroid, cosine, size, label in clusters
        for _ in range(size)
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(samples + samples[::10])]
    data_dir = write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    vectors_df = read_table(spark, data_dir, "embeddings")

    clustered_df = with_dense_cluster(
        vectors_df.selectExpr("string(label) AS block", "embedding AS vector"), 0.93, 40
    )
    assert (
        clustered_df.filter(clustered_df.crowd != NO_DENSE_CLUSTER)
        .select("crowd")
        .distinct()
        .count()
        == 3
    )
    components_df = EmbeddingDedup(tile_size=40, region_size=region_size).classes(
        vectors_df
    )
    assert_matches_definition(components_df, "embedding_duplicates", data_dir)


def test_items_in_region_are_paired_once_unless_in_same_dense_cluster(spark):
    rows = [
        (item_id, item_id % 2, (NO_DENSE_CLUSTER, 4, 9)[item_id % 3])
        for item_id in range(90)
    ]
    rows += [(90, 2, NO_DENSE_CLUSTER), (91, 3, 4), (92, 3, 4)]

    def generate_pairs(group):
        ids = group["item"].to_numpy()
        pairs = {
            (min(a, b), max(a, b))
            for xs, ys in iter_chunk_pairs(group, 3)
            for a in ids[xs]
            for b in ids[ys]
            if a != b
        }
        return pa.table({"pair": pa.array(list(pairs), pa.list_(pa.int64()))})

    items_df = create_dataframe(spark, rows, "item long, region int, crowd int")
    pairs_df = group_by_tile_pair(
        items_df, ["region"], "item", 4 + col("region")
    ).applyInArrow(generate_pairs, "pair array<long>")
    expected = [
        [a[0], b[0]]
        for a in rows
        for b in rows
        if a < b and a[1] == b[1] and not a[2] == b[2] != NO_DENSE_CLUSTER
    ]
    assert sorted(row.pair for row in pairs_df.collect()) == expected


def test_finds_cluster_and_chain_spanning_many_chunks_among_unrelated_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    chain = [rng.standard_normal(64)]
    for _ in range(60):
        chain.append(make_vector_with_cosine(chain[-1], 0.9301, rng))
    cluster = [make_vector_with_cosine(centre, 0.955, rng) for _ in range(1500)]
    vectors = rng.permutation(
        np.vstack([chain, cluster, rng.standard_normal((1500, 64))])
    ).astype(np.float32)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = np.arange(len(unit_vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(unit_vectors)).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_ids

    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    vectors_df = read_table(
        spark,
        write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA),
        "embeddings",
    )
    actual = sorted(EmbeddingDedup(tile_size=1200).classes(vectors_df).collect())
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == component_ids.tolist()


@pytest.mark.parametrize("dimensions", [1, 2, 64, 300])
def test_sketch_reconstruction_error_is_within_reported_bound(dimensions):
    vectors = np.random.default_rng(4).standard_normal((200, dimensions))
    rotated = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ rotation(dimensions, 0)
    )
    packed, error_bounds = encode_sketches(rotated)
    assert 2 * packed.nbytes == rotated.size
    assert (
        np.linalg.norm(decode_sketches(packed) - rotated, axis=1)
        <= error_bounds.astype(np.float32)
    ).all()
    assert error_bounds.max() < 0.2


def test_cosine_estimates_are_unbiased_and_bound_holds_at_stated_confidence():
    rng = np.random.default_rng(1)
    first = np.eye(64)[0]
    pair = np.stack([first, make_vector_with_cosine(first, 0.93, rng)])
    estimates, failures = [], 0
    for seed in range(1000):
        rotated = pair @ rotation(64, seed)
        codes, factors = compute_binary_codes(rotated[:1])
        estimates.append(estimate_cosines(codes, factors, rotated[1:])[0, 0])
        failures += (
            estimates[-1]
            < EmbeddingDedup(miss_chance=0.05).lowest_estimates(factors, 64)[0]
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.004)
    assert failures <= 50


def test_lower_bound_prunes_nearly_all_unrelated_pairs():
    unit_vectors = np.random.default_rng(2).standard_normal((1000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    codes, factors = compute_binary_codes(unit_vectors[:500])
    lower_bounds = EmbeddingDedup().lowest_estimates(factors, 64)
    assert (
        estimate_cosines(codes, factors, unit_vectors[500:]) >= lower_bounds[:, None]
    ).mean() < 1e-4
