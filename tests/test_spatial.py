"""Tests that compare spatial jobs with brute-force pairwise results on synthetic reports."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_matches_definition, assert_same_rows, connect_duckdb
from tests.made_up import landed
from ticketlake.schema import X, Y
from ticketlake.spatial import queries


def report(ticket_id, seconds: float, x: int, y: int) -> dict:
    return landed(
        str(ticket_id),
        str(datetime(1969, 12, 31, 20) + timedelta(seconds=seconds)),
        **{X: x, Y: y},
    )


def crowd(seed: int, positions: int, feet: int, hours: int) -> list[dict]:
    rng = random.Random(seed)
    points = [
        (rng.randrange(1, feet), rng.randrange(1, feet)) for _ in range(positions)
    ]
    return [
        report(
            rng.randrange(5000), 300 * rng.randrange(12 * hours), *rng.choice(points)
        )
        for _ in range(500)
    ]


DENSITY_SCENARIOS = {
    "few busy addresses": crowd(0, positions=12, feet=900, hours=90),
    "scattered": crowd(1, positions=500, feet=4500, hours=6),
    "one dense block": crowd(2, positions=300, feet=700, hours=150),
    "long chain": [
        report(f"{step:03d}", 3600 * step, 1 + 180 * step, 1 + 240 * step)
        for step in range(60)
    ],
    "far out": [
        report(1, 0, 2**63 - 1, 1),
        report(2, 1, 2**63 - 301, 1),
        report(3, 2, 2**63 - 602, 1),
    ],
}


@pytest.mark.parametrize("layout", DENSITY_SCENARIOS)
@pytest.mark.parametrize(
    "query", [queries.nearby_earlier_reports, queries.incident_clusters]
)
def test_proximity_queries_match_reference(spark, inputs, query, layout):
    data_dir = inputs(landed_requests=DENSITY_SCENARIOS[layout]).folder
    assert_matches_definition(query(spark, data_dir), query.__name__, data_dir)


def test_nearby_earlier_reports_with_tiled_search_in_dense_area(spark, inputs):
    rng = random.Random(3)
    rows = [
        report(n, 600 * rng.randrange(12), rng.randrange(1, 450), rng.randrange(1, 450))
        for n in range(2500)
    ]
    data_dir = inputs(landed_requests=rows).folder
    assert_matches_definition(
        queries.nearby_earlier_reports(spark, data_dir),
        "nearby_earlier_reports",
        data_dir,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_depot_sites_match_reference_kmeans_after_ten_iterations(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    geolocated = connect_duckdb(data_dir).sql(
        f"SELECT {X}, {Y} FROM landed_requests WHERE {X} > 0 AND {Y} > 0"
    )
    points = np.array(geolocated.fetchall())
    cell_counts = Counter(map(tuple, points // 10_000))
    centroids = (
        np.array(sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:8])
        + 0.5
    ) * 10_000

    def get_distances() -> np.ndarray:
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    for _ in range(10):
        nearest = get_distances().argmin(axis=1)
        for depot in set(nearest):
            centroids[depot] = points[nearest == depot].mean(axis=0)

    distances = [
        get_distances().min(axis=1)[get_distances().argmin(axis=1) == depot]
        for depot in range(len(centroids))
    ]
    expected = [
        (n + 1, *centroids[n], len(dists), dists.mean() if len(dists) else None)
        for n, dists in enumerate(distances)
    ]
    assert_same_rows(queries.crew_depot_sites(spark, data_dir).collect(), expected)


def test_depot_count_does_not_exceed_occupied_cells(spark, inputs):
    data_dir = inputs(
        landed_requests=[
            report(1, 0, 100, 100),
            report(2, 0, 100, 300),
            report(3, 0, 0, 0),
        ]
    ).folder
    assert queries.crew_depot_sites(spark, data_dir).collect() == [
        (1, 100.0, 200.0, 2, 100.0)
    ]


@pytest.mark.parametrize(("beyond", "clusters"), [(230, 2), (222, 2), (221, 1)])
def test_dense_clusters_merge_only_within_distance_threshold(
    spark, inputs, beyond, clusters
):
    grid = list(product(range(200), repeat=2))
    points = [(1000 + dx, 1000 + dy) for dx, dy in grid if 160 < dx + dy < 199]
    points += [(1200 + dx, 1200 + dy) for dx, dy in grid if beyond < dx + dy < 260]
    data_dir = inputs(
        landed_requests=[
            report(ticket_id, 0, *point) for ticket_id, point in enumerate(points)
        ]
    ).folder
    assert (
        queries.incident_clusters(spark, data_dir)
        .select("cluster_id")
        .distinct()
        .count()
        == clusters
    )


def test_nearest_site_handles_ties_and_distant_points(spark, inputs):
    rng = random.Random(4)
    points = [
        (rng.randrange(feet), rng.randrange(feet))
        for feet in (25, 3000, 10**7)
        for _ in range(400)
    ]
    rows = [
        report(1, 0, *point)
        | {"council_district": rng.choice([None, None, None, 1, 2])}
        for point in points
    ]
    data_dir = inputs(landed_requests=rows).folder
    assert_matches_definition(
        queries.nearest_site_districts(spark, data_dir),
        "nearest_site_districts",
        data_dir,
    )
