"""Filter URLs by manual rules, falling back to host reputation, using Spark SQL functions.

Reputation is an empirical Bayes estimate. A host's bad-page rate has a beta prior centred on the rate of its registered
domain, which in turn shrinks toward the rate of its public suffix, and that toward the global rate. The prior strength
at each level is estimated from the variance between siblings. Hosts with few or no labelled pages are therefore scored
mainly by the prior, and hosts with many by their own data. A host is blocked only if the lower bound of its posterior
exceeds the threshold.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from ticketlake.llm.columns import (
    let,
    join_lookup,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from ticketlake.llm.quality_rules import RULES, Rule, with_rule_verdict
from ticketlake.operators.joins import join_summary
from ticketlake.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

# Common multi-label public suffixes. Top-level domains are implicitly treated as suffixes.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "site")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*>?"
)

# Prior strength in pseudo-counts of pages: minimum, maximum, and the default when sibling variance cannot be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_UNKNOWN_PRIOR = 10.0


def url_host(url: Column) -> Column:
    """Extract the host from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased; empty if missing."""
    return translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?`, `#` or the end; empty if the URL has no `://`."""
    return regexp_extract(url, _URL_PATTERN, 2)


def label_page_quality(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Label pages (`url`, `html`) as `bad` if their visible text fails the quality rules, skipping null `html`."""
    visible_text = regexp_replace(sanitize_text("html"), _MARKUP_PATTERN, "\n").alias(
        "text"
    )
    evaluated = with_rule_verdict(
        pages.filter(col("html").isNotNull()).select("url", visible_text), rules
    )
    return evaluated.select("url", (~col("kept")).alias("bad"))


def estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the concentration of the beta prior over sibling rates by the method of moments.

    `counts` has `pages` and `bad` per child. Variance beyond binomial noise (overdispersion) is attributed to the
    intraclass correlation 1 / (1 + concentration) between pages of the same child (Kleinman, 1973).
    """
    pages, bad = col("pages"), col("bad")
    rate = F.sum(bad) / F.sum(pages)
    degrees_of_freedom = F.count("*") - 1
    variance = rate * (1 - rate)
    parent_stats = (
        counts.filter(pages > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(bad * bad / pages)
                - F.sum(bad) * rate
                - variance * degrees_of_freedom
            ).alias("excess"),
            (
                variance
                * (
                    F.sum(pages)
                    - F.sum(pages * pages) / F.sum(pages)
                    - degrees_of_freedom
                )
            ).alias("room"),
        )
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("room")).first()
    if not max_excess or max_excess < 1e-3:
        return _UNKNOWN_PRIOR
    return (
        min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


@dataclass(frozen=True)
class UrlFilter:
    """Blocks hosts whose bad-page rate exceeds `max_bad_rate` with a probability of at least `confidence`."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES

    def judge(
        self, pages: DataFrame, page_labels: DataFrame, rules: DataFrame
    ) -> DataFrame:
        """Evaluate each row's `url`, adding `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low`.

        `page_labels` has `url` and `bad`; every row with a non-null label is counted. `rules` follows `RULE_SCHEMA`. A
        rule matches its host and all subdomains by path prefix. The longest rule takes precedence, then the one with
        the longer host, then `block`; rules with a null field are ignored. A null or malformed URL gets an empty host
        and path and uses the empty host's reputation. Duplicate rows get the same result, and existing columns with
        the output names are overwritten.
        """
        host = url_host(sanitize_text("url"))
        path = url_path(sanitize_text("url"))
        unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
        hosts = self.reputation(
            page_labels.select("url", "bad").unionByName(unlabelled)
        )
        host_lookup = materialize(
            hosts.join(_match_host_rules(hosts.select("host"), rules), "host", "left")
        )

        lookup_col = unique_column_name(pages, "host")
        host_info = col(lookup_col)

        def build_result(rule: Column) -> Column:
            reputation_verdict = when(
                host_info["bad_rate_low"] > self.max_bad_rate, "block"
            ).otherwise("allow")
            return struct(
                host.alias("host"),
                path.alias("path"),
                concat(rule["host"], rule["path"]).alias("rule"),
                coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
                host_info["bad_rate"].alias("bad_rate"),
                host_info["bad_rate_low"].alias("bad_rate_low"),
            )

        best_rule = let(
            path,
            lambda p: array_max(
                F.filter(host_info["rules"], lambda rule: p.startswith(rule["path"]))
            ),
        )
        joined = join_lookup(
            pages, host, host_lookup.withColumnRenamed("host", "key"), lookup_col
        )
        return with_struct_fields(joined, let(best_rule, build_result)).drop(lookup_col)

    def reputation(self, page_labels: DataFrame) -> DataFrame:
        """Return the count of labelled `pages`, posterior mean `bad_rate` and lower bound `bad_rate_low` per `host`."""
        host_counts = page_labels.groupBy(
            url_host(sanitize_text("url")).alias("host")
        ).agg(
            F.count("bad").cast("double").alias("pages"),
            count_if("bad").cast("double").alias("bad"),
        )
        hosts = materialize(host_counts.withColumns(self._ancestors(col("host"))))

        # Roll up each child's effective sample size so that a high-volume host cannot dominate its domain.
        levels, counts, weight = [], hosts, lit(1.0)
        for depth in range(len(_LEVELS), 0, -1):
            keys = _LEVELS[:depth]
            counts = _aggregate_weighted_counts(counts, keys, weight)
            strength = estimate_prior_strength(counts, keys[:-1])
            levels.append((keys, counts, strength))
            weight = (strength + 1) / (strength + col("pages"))
        totals = _aggregate_weighted_counts(counts, (), weight).fillna(0).first()

        estimates = None
        for keys, level_counts, strength in reversed(levels):
            if estimates is None:
                with_prior = level_counts.withColumn(
                    "bad_rate", lit((totals.bad + 1) / (totals.pages + 2))
                )
            else:
                with_prior = join_summary(
                    level_counts, estimates.drop("weight"), keys[:-1]
                )
            weight = col("pages") + strength
            posterior = (col("bad") + strength * col("bad_rate")) / weight
            estimates = with_prior.select(
                *keys, posterior.alias("bad_rate"), weight.alias("weight")
            )

        # Beta(a, b) is sub-Gaussian with variance proxy 1 / (4 (a + b + 1)) (Marchal and Arbel, 2017).
        margin = sqrt(-math.log1p(-self.confidence) / (2 * (col("weight") + 1)))
        lower_bound = greatest(col("bad_rate") - margin, lit(0.0)).alias("bad_rate_low")
        return join_summary(hosts, estimates, _LEVELS).select(
            "host", col("pages").cast("long"), "bad_rate", lower_bound
        )

    def _ancestors(self, host: Column) -> dict[str, Column]:
        """Derive `site` (without userinfo, port or trailing dot), `domain` and `suffix`. An IP is its own domain."""
        site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
        depth = lit(1)
        for labels in sorted(
            {suffix.count(".") + 1 for suffix in self.public_suffixes}
        ):
            depth = when(
                substring_index(site, ".", -labels).isin(*self.public_suffixes), labels
            ).otherwise(depth)
        is_ip_address = site.rlike(r"\A(\[.*\]|[\d.]+)\z")
        return {
            "suffix": when(is_ip_address, "").otherwise(_last_labels(site, depth)),
            "domain": when(is_ip_address, site).otherwise(
                _last_labels(site, depth + 1)
            ),
            "site": site,
        }


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _aggregate_weighted_counts(
    counts: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    weighted = counts.select(
        *keys, *((col(name) * weight).alias(f"_{name}") for name in ("pages", "bad"))
    )
    return weighted.groupBy(*keys).agg(
        F.sum("_pages").alias("pages"), F.sum("_bad").alias("bad")
    )


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` matching each host or its parent domains, as structs that sort by precedence.

    The rule list can be arbitrarily large.
    """
    rule_host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rule = struct(
        (length("host") + length("path")).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule_host.alias("host"),
        "path",
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        rule_host.alias("owner"), rule.alias("rule")
    )
    max_dots = valid_rules.agg(F.max(regexp_count("owner", lit(r"\.")))).first()[0] or 0
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_dots + 2)))
    )
    matched = hosts.withColumn("owner", explode(host_suffixes)).join(
        valid_rules, "owner"
    )
    return matched.groupBy("host").agg(collect_list("rule").alias("rules"))
