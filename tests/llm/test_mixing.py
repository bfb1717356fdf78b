import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    make_edge_case_documents,
    are_columns_preserved,
    prose,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from ticketlake.llm import recipe
from ticketlake.llm.mixing import Mixer, apportion
from ticketlake.llm.queries import source_mix


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while uncapped:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in uncapped.items()
        }
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(planned_docs):
    """Assert that each source meets its word target, given a (source, text, plan row) tuple per document."""
    sizes = defaultdict(int)
    allocated = defaultdict(int)
    for source, text, row in planned_docs:
        assert (
            row.size == len(split_words(text))
            and 0 <= row.taken <= 2 * row.size
            and 0 <= row.copies <= 2
        )
        sizes[source] += row.size
        allocated[source] += row.taken
    targets = compute_reference_targets(sizes)
    assert all(
        (row.source_size, row.target) == (sizes[s], pytest.approx(targets[s]))
        for s, _, row in planned_docs
    )
    assert allocated == pytest.approx(targets, rel=0.01, abs=1)


def test_apportion_matches_sequential_sainte_lague_allocation(spark):
    rng, rows, expected = random.Random(0), [], []
    for house in range(60):
        votes = [
            rng.choice([1, 3, 5, 15, rng.randint(1, 5000)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, 40, 500]), [0] * len(votes)
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda p: (Fraction(votes[p], 2 * seats[p] + 1), -p),
                )
            ] += 1
        rows += [
            (house, party, count, total_seats)
            for party, count in enumerate([*votes, 0])
        ]
        expected += [(house, party, count) for party, count in enumerate(seats)]
    parties_df = create_dataframe(
        spark, rows, "house int, party int, votes long, house_seats long"
    )
    assert_same_rows(apportion(parties_df, ["house"], "party").collect(), expected)


def test_query_meets_source_targets(spark, tiny_dir):
    plan_by_id = {row.doc_id: row for row in source_mix(spark, tiny_dir).collect()}
    docs = read_rows(tiny_dir, "documents")
    assert_meets_targets(
        [(doc["source"], doc["text"], plan_by_id[doc["doc_id"]]) for doc in docs]
    )


def test_handles_edge_cases_and_shards_skewed_source(spark, as_if_huge):
    rows = [
        (doc_id, prose(doc_id, 300), "hot") for doc_id in range(100, 400)
    ] + make_edge_case_documents()
    rows += [
        (500, "", "wordless"),
        (501, "tiny", "\U0001f600"),
        (502, "tiny too", "\uffee"),
        (503, prose(9), "Z"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "size", "taken", "shard", "target"
    )
    mixer = replace(recipe.build_mixer(docs), shard_docs=40)
    plan = mixer.plan(docs).collect()
    assert len(plan) == len(rows) and are_columns_preserved(plan)
    assert_meets_targets([(row.source, row.text, row) for row in plan])
    assert len({row.shard for row in plan if row.source == "hot"}) == 8
    assert (
        max(
            Counter(
                (row.source, row.shard)
                for row in plan
                if row.taken != row.copies * row.size
            ).values()
        )
        <= 2
    )

    mixed_df = mixer.mix(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        [row[:3] for row in mixed_df.collect()],
        [row[:3] for row in plan for _ in range(row.copies)],
    )


def test_seed_controls_sampling_and_unweighted_sources_are_excluded(spark):
    docs = create_dataframe(
        spark, [(doc_id, prose(doc_id, 20), "abc"[doc_id % 3]) for doc_id in range(300)]
    )
    weights_df = create_dataframe(
        spark,
        [("a", 1.0), ("a", 1.0), ("b", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    first, second = (
        Mixer(weights_df, budget=0.1, seed=seed).mix(docs).collect() for seed in (1, 2)
    )
    assert len(first) == len(second) == 30 and set(first) != set(second)
    assert {row.source for row in first + second} == {"a"}
