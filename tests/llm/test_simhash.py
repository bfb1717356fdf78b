import random
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    make_edge_case_documents,
    are_columns_preserved,
    prose,
    read_rows,
    with_conflicting_columns,
    write_table,
)
from ticketlake.llm.queries import simhash_duplicates
from ticketlake.llm.simhash import SimHash
from ticketlake.llm.tiles import build_tile_pairs


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def cluster_by_brute_force(fingerprints, radius=3):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def test_simhash_duplicates_matches_brute_force_on_sample_and_edge_case_rows(
    spark, tiny_dir, tmp_path
):
    rows = [
        (1000 + row["doc_id"], row["text"], None)
        for row in read_rows(tiny_dir, "documents")
    ] + make_edge_case_documents()
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text, _ in rows
    ]
    components = cluster_by_brute_force({value for _, value in fingerprints})

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    result = simhash_duplicates(spark, write_table(tmp_path, "documents", rows))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        result.collect(),
        [
            (doc_id, f"{value:016x}", get_component_id(value))
            for doc_id, value in fingerprints
        ],
    )


@pytest.mark.parametrize("radius, region_size", [(3, 10_000), (3, 8), (0, 8), (5, 1)])
def test_small_tiles_and_regions_preserve_connected_components(
    spark, radius, region_size
):
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius, radius + 1))
            )
            fingerprints.add(value - 2**63)
    simhash = replace(SimHash(), radius=radius, tile_size=16, region_size=region_size)
    edges = simhash.links(
        create_dataframe(spark, [(value,) for value in fingerprints], "node long")
    ).collect()
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, radius
    )


@pytest.mark.parametrize(
    "count, regions", [(10**5, 1), (10**9, 4), (5 * 10**10, 10), (10**13, 20)]
)
def test_regions_scale_with_corpus_size_and_colocate_near_duplicates(
    spark, count, regions
):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(5000)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for value in values
    ]
    rows = [
        tuple(value - 2**63 for value in row)
        for row in zip(values, near_duplicates, reversed(values))
    ]
    fingerprints_df = create_dataframe(
        spark, rows, "own long, linked long, unrelated long"
    )
    region_rows = fingerprints_df.select(
        *(SimHash().regions(col(name), count) for name in fingerprints_df.columns)
    ).collect()
    assert all(
        len(set(own)) == regions and set(own) & set(linked)
        for own, linked, _ in region_rows
    )
    assert (
        regions == 1
        or sum(bool(set(own) & set(unrelated)) for own, _, unrelated in region_rows)
        < 10
    )


def test_tile_pairs_cover_only_pairs_within_level_distance_exactly_once(spark):
    items_df = create_dataframe(
        spark,
        [(0, number % 6, number) for number in range(120)],
        "region int, level int, member int",
    )
    candidate_pairs = []
    for _, left, right, is_diagonal in build_tile_pairs(
        items_df, tile_size=7, reach=2
    ).collect():
        assert len(left) < 20
        candidate_pairs += [
            (min(a, b), max(a, b))
            for a in left
            for b in right
            if not is_diagonal or a < b
        ]
    assert sorted(candidate_pairs) == [
        (a, b) for a in range(120) for b in range(a + 1, 120) if abs(a % 6 - b % 6) <= 2
    ]


def test_deduplicate_keeps_one_row_per_component(spark):
    long_text = prose(5, 3000)
    rows = [
        (9, long_text, "a"),
        (4, f"{long_text} more", "a"),
        (None, long_text, "a"),
        (None, prose(6), None),
    ]
    rows += [(7, prose(7), "a")] * 3 + [
        (7, prose(7), "b"),
        (7, prose(8), "a"),
        (2, None, "a"),
        (1, "", "a"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "fingerprint", "rank", "first", "leader"
    )
    deduplicated_df = SimHash().deduplicate(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and are_columns_preserved(actual)
    expected = [
        (4, f"{long_text} more"),
        (None, prose(6)),
        (7, prose(7)),
        (7, prose(8)),
        (1, ""),
    ]
    assert_same_rows([row[:2] for row in actual], expected)
