"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    junk,
    are_columns_preserved,
    prose,
    with_conflicting_columns,
    write_table,
)
from ticketlake.llm.queries import url_verdicts
from ticketlake.llm.recipe import URL_RULES
from ticketlake.llm.urls import RULE_SCHEMA, UrlFilter, estimate_prior_strength

OUTCOMES_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "https://Shop.EXAMPLE.com/en/1?x=/#y",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", "block"),
        ("http://É.example.net/es", "É.example.net", "/es", None, "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("http://tie.test/a", "tie.test", "/a", "tie.test/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    rules = [
        *URL_RULES,
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        ("net", None, "block"),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, cases, "url string"),
        "host",
        "path",
        "rule",
        "verdict",
        "bad",
        "rules",
    )
    actual = (
        UrlFilter()
        .judge(
            pages_df,
            create_dataframe(spark, [], OUTCOMES_SCHEMA),
            create_dataframe(spark, rules, RULE_SCHEMA),
        )
        .collect()
    )
    assert are_columns_preserved(actual)
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual], cases
    )


def test_host_reputation_shrinks_toward_domain_prior_for_small_samples(spark):
    counts = {
        f"h{host}.good{domain}.co.uk": (1, 20)
        for domain in range(6)
        for host in range(6)
    }
    counts |= {f"h{host}.farm.co.uk": (19, 20) for host in range(12)}
    counts |= {
        "once.good0.co.uk": (1, 1),
        "few.farm.co.uk": (5, 5),
        "huge.good1.co.uk": (3000, 3000),
    }
    outcomes = [
        (f"http://{host}/", page < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for page in range(page_count)
    ]
    outcomes += [
        (f"http://{host}/", None)
        for host in ("new.farm.co.uk", "new.good1.co.uk", "me@h0.farm.co.uk.:8080")
    ]
    reputations = {
        row.host: row
        for row in UrlFilter()
        .reputation(create_dataframe(spark, outcomes, OUTCOMES_SCHEMA))
        .collect()
    }
    blocked_hosts = {
        host for host, row in reputations.items() if row.bad_rate_low > 0.5
    }
    assert blocked_hosts >= {
        "h0.farm.co.uk",
        "me@h0.farm.co.uk.:8080",
        "huge.good1.co.uk",
    }
    assert not blocked_hosts & {"once.good0.co.uk", "new.good1.co.uk", "h0.good1.co.uk"}
    assert (
        reputations["new.farm.co.uk"].bad_rate
        > 0.8
        > 0.4
        > reputations["new.good1.co.uk"].bad_rate
    )
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in reputations.values())


def test_estimates_prior_strength(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 80, 4000)
    rows = list(
        zip(
            page_counts.tolist(),
            rng.binomial(page_counts, rng.beta(6, 14, len(page_counts))).tolist(),
        )
    )
    assert estimate_prior_strength(
        create_dataframe(spark, rows, "pages double, bad double"), []
    ) == pytest.approx(20, rel=0.15)


def test_url_verdicts_blocks_low_quality_hosts_unless_allowlisted(spark, tmp_path):
    text_generators = {
        "fine.example.org": prose,
        "junk.example.org": junk,
        "junk.example.com": junk,
    }
    rows = [
        (
            page,
            f"https://{host}/de/{page}",
            f"<script>a && b</script><p>{generate_text(page)}</p>" if page else None,
        )
        for host, generate_text in text_generators.items()
        for page in range(25)
    ]
    data_dir = write_table(
        tmp_path, "pages", rows, "page_id long, url string, html string"
    )
    actual = url_verdicts(spark, data_dir).collect()
    expected = {
        ("fine.example.org", "allow"),
        ("junk.example.org", "block"),
        ("junk.example.com", "allow"),
    }
    assert (
        len(actual) == len(rows)
        and {(row.host, row.verdict) for row in actual} == expected
    )
