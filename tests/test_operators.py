"""Validate DataFrame operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.comparing import assert_same_rows
from ticketlake.operators.components import connected_components
from ticketlake.operators.expand import fill_slots, repeat_rows
from ticketlake.operators.kmeans import fit_kmeans
from ticketlake.operators.quantiles import exact_percentiles
from ticketlake.operators.ranking import (
    get_top_row,
    get_top_row_with_totals,
    greatest,
    smallest,
)
from ticketlake.operators.running import max_before, min_after, sum_before, with_running
from ticketlake.settings import EDGES_PER_TASK, session_settings


@pytest.fixture(params=["small", "huge"])
def either_path(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_path, keys):
    rng = random.Random(0)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [None, *range(-50, 50)]
    rows = [
        (rng.choice(groups), position, rng.choice(values)) for position in range(400)
    ]
    value = col("value")
    actual_df = with_running(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, value int"
        ),
        keys,
        ["place"],
        total=sum_before(value),
        highest=max_before(value),
        lowest=min_after(value),
    )

    def compute_expected_row(row: tuple) -> tuple:
        group = [
            other
            for other in rows
            if other[2] is not None and (not keys or other[0] == row[0])
        ]
        preceding = [o[2] for o in group if o[1] < row[1]]
        following = [o[2] for o in group if o[1] > row[1]]
        return (
            *row,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_same_rows(actual_df.collect(), map(compute_expected_row, rows))


def test_top_row_is_the_same_with_and_without_totals(spark):
    rng = random.Random(0)
    days = [date(1900, 1, 1), date(2024, 1, 1), None]
    column_values = (
        [*range(40), None],
        days,
        [-(2**63), 0, 2**63 - 1, None],
        ["", "a", None],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(150)]
    df = spark.createDataFrame(rows, "key int, day date, number long, text string")
    ranking = [greatest("day"), greatest("number"), smallest("text")]

    def get_sort_key(row: tuple) -> tuple:
        _, day, number, text = row
        return (
            day is None,
            -day.toordinal() if day else 0,
            number is None,
            -(number or 0),
            text is None,
            text or "",
        )

    group_sizes = Counter(row[0] for row in rows)
    top_rows = [
        min((row for row in rows if row[0] == key), key=get_sort_key)
        for key in group_sizes
    ]
    assert_same_rows(get_top_row(df, ["key"], ranking).collect(), top_rows)
    with_totals_df = get_top_row_with_totals(df, ["key"], ranking, rows=count("*"))
    assert_same_rows(
        with_totals_df.collect(), [(*row, group_sizes[row[0]]) for row in top_rows]
    )


@pytest.mark.parametrize("edges_per_task", [40, 100_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [*chain, *star, *random_edges, *random_edges[:20], (3000, 3000)]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    with session_settings(spark, {EDGES_PER_TASK: edges_per_task}):
        for node, component in connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect():
            actual[component].append(node)
    assert all(
        sorted(members) == sorted(component_by_node[component])
        for component, members in actual.items()
    )
    assert sum(map(len, actual.values())) == len(component_by_node) - 1


def test_missing_slots_are_filled(spark):
    rows = [("a", 1, 5, "x"), ("a", 3, 7, "y"), (None, 0, 1, "z")]
    series = spark.createDataFrame(rows, "key string, slot int, n int, t string")
    assert_same_rows(
        fill_slots(series, ["key"], "slot", 0, 3, ["n"]).collect(),
        [
            ("a", 0, 0, None),
            ("a", 1, 5, "x"),
            ("a", 2, 0, None),
            ("a", 3, 7, "y"),
            (None, 0, 1, "z"),
        ]
        + [(None, slot, 0, None) for slot in (1, 2, 3)],
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark, as_if_huge):
    counts = {"none": 0, "one": 1, "full": 7, None: 8, "many": 500}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, copies long"), "copies"
    )
    actual = repeated_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.name for row in actual) == Counter(counts)
    assert len({row.task for row in actual if row.name == "many"}) > 4


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(30) for _ in range(size))
        for size in (1, 2, 4, 10, 99, 100, 101)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    actual_df = exact_percentiles(
        spark.createDataFrame(rows, "size int, v int"),
        ["size"],
        "v",
        {"q1": 25, "p99": 99},
    )
    expected = [
        (n, n, *(values[-(-percent * n // 100) - 1] for percent in (25, 99)))
        for n, values in groups.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("dimensions", [2, 20])
def test_kmeans_matches_reference_and_preserves_empty_cluster_centroid(
    spark, dimensions
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, dimensions))
    weights = rng.integers(1, 9, 200)
    initial_centroids = np.vstack([points[:3], np.full(dimensions, 99.0)])

    centroids = initial_centroids.copy()
    for _ in range(3):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = np.average(
                points[nearest == cluster], axis=0, weights=weights[nearest == cluster]
            )

    df = spark.createDataFrame(
        zip(points.tolist(), weights.tolist()), "vector array<double>, weight long"
    )
    assert np.allclose(
        fit_kmeans(
            df, [tuple(centroid) for centroid in initial_centroids.tolist()], steps=3
        ),
        centroids,
    )
