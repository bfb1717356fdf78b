"""Validate sketch-based estimates and samples against exact results."""

import math
import random

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from ticketlake.analytics import queries
from ticketlake.analytics.sampling import draw_audit_sample
from ticketlake.analytics.sketches import find_frequent_addresses
from ticketlake.sources.inputs import Inputs


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, key_length: int, sql: str) -> dict[tuple, tuple]:
    return {
        row[:key_length]: row[key_length:]
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def test_approx_distinct_addresses_are_within_five_percent(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        3,
        """SELECT borough, grain, CASE grain WHEN 'all' THEN NULL WHEN 'year' THEN date_trunc('year', created_date)
                                  ELSE date_trunc('month', created_date) END::DATE,
                  count(*), count(DISTINCT incident_address)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM landed_requests)
           WHERE created_date IS NOT NULL AND incident_address IS NOT NULL GROUP BY ALL""",
    )
    actual = queries.approx_distinct_addresses(spark, data_dir).collect()
    assert_same_rows(
        (row[:4] for row in actual),
        ((*key, row_count) for key, (row_count, _) in exact.items()),
    )
    for row in actual:
        _, distinct_count = exact[row[:3]]
        assert row.address_estimate >= 1 and abs(
            row.address_estimate - distinct_count
        ) <= max(2, 0.05 * distinct_count)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_exact_results(
        data_dir,
        2,
        """SELECT agency, borough, list_sort(list(date_sub('minute', created_date, closed_date)))
           FROM landed_requests WHERE closed_date >= created_date GROUP BY ALL""",
    )
    actual = queries.approx_resolution_quantiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in actual),
        ((*key, len(minutes)) for key, (minutes,) in exact.items()),
    )
    for row in actual:
        (minutes,), count = exact[row[:2]], row.closed_rows
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                minutes[max(min_rank, 1) - 1]
                <= estimate
                <= minutes[min(max_rank, count) - 1]
            )


def assert_frequency_estimates(actual: list, exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    estimates = {row[:2]: row.estimated_rows for row in actual}
    assert len(estimates) == len(actual) and {row.total_rows for row in actual} == {
        total
    }
    assert estimates.keys() >= {
        address for address, count in exact_counts.items() if count >= 0.002 * total
    }
    for address, estimate in estimates.items():
        assert (
            exact_counts[address] >= 0.001 * total
            and abs(estimate - exact_counts[address]) <= 0.001 * total
        )


def test_finds_frequent_addresses(spark, data_dir):
    sql = "SELECT borough, incident_address, count(*) FROM landed_requests GROUP BY ALL"
    exact = {
        address: count
        for address, (count,) in query_exact_results(data_dir, 2, sql).items()
        if None not in address
    }
    assert_frequency_estimates(
        queries.approx_frequent_addresses(spark, data_dir).collect(), exact
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(inputs):
    exact = {("NORTH", f"{number} RARE ST"): 1 for number in range(95_000)}
    exact |= {
        ("SOUTH", f'{count} "BUSY" ST'): count
        for count in (99, 101, 150, 200, 201, 4249)
    }
    rows = [
        {"borough": b, "incident_address": a}
        for (b, a), count in exact.items()
        for _ in range(count)
    ]
    random.Random(0).shuffle(rows)
    assert_frequency_estimates(
        find_frequent_addresses(
            inputs(landed_requests=rows).tickets().repartition(3)
        ).collect(),
        exact,
    )


def test_audit_sample_has_exact_stratum_sizes_and_no_month_bias(spark, data_dir):
    population = query_exact_results(
        data_dir,
        3,
        """SELECT agency, year(created_date) AS report_year, unique_key, min(month(created_date)),
                  count(*) OVER (PARTITION BY agency, report_year)
           FROM landed_requests WHERE status = 'Closed' AND unique_key IS NOT NULL AND created_date IS NOT NULL
           GROUP BY agency, report_year, unique_key""",
    )
    sample = queries.closed_ticket_audit_sample(spark, data_dir).collect()
    sizes = {key[:2]: size for key, (_, size) in population.items()}
    quotas = {stratum: math.ceil(size / 50) for stratum, size in sizes.items()}
    expected = [
        (*s, sizes[s], quota, sizes[s] / quota)
        for s, quota in quotas.items()
        for _ in range(quota)
    ]
    assert_same_rows((row[:2] + row[3:] for row in sample), expected)
    assert len({row[:3] for row in sample}) == len(sample)

    for month in range(1, 13):
        expected_n = sum(
            quotas[key[:2]] / size
            for key, (row_month, size) in population.items()
            if row_month == month
        )
        assert (
            abs(sum(population[row[:3]][0] == month for row in sample) - expected_n)
            <= 5 * math.sqrt(expected_n) + 3
        )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, small_dir):
    tickets = Inputs(spark, small_dir).tickets()
    sample = set(draw_audit_sample(tickets).collect())
    assert (
        set(draw_audit_sample(tickets.union(tickets).repartition(5)).collect())
        == sample
    )
    assert set(draw_audit_sample(tickets, seed=1).collect()) != sample
