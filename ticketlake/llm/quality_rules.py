"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL functions.

Each rule's cost and rejection rate are profiled on a sample. The rules then run in a single CASE expression, in
descending order of rejections per unit cost, so evaluation stops at the first rule that rejects a document. The sample
only affects rule order, not which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ticketlake.llm.columns import (
    WORD_PATTERN,
    bounded_sample,
    let,
    sanitize_text,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# The metrics that `with_rule_verdict` reports for every document.
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over the output of `compute_text_metrics`. A null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)

# Based on Rae et al., "Scaling language models" (2021), appendix A.1, excluding the English-specific rules.
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule(
        "odd_word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"]),
    ),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("mostly_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule("few_letters", lambda m: 100 * m["n_non_letters"] > 50 * m["word_chars"]),
)


def compute_text_metrics(text: Column, text_words: Column) -> dict[str, Column]:
    """Return expressions for the text, its words and its counts. Each is evaluated only when a rule needs it."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(text_words),
        "word_chars": length(concat_ws("", text_words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines,
            lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines)),
        ),
        "n_repeat_words": _count_words_in_repeated_windows(text_words),
    }
    return {"text": text, "words": text_words} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _count_words_in_repeated_windows(text_words: Column) -> Column:
    """Count the words covered by any window (word n-gram) that occurs more than once, in O(n log n) for n words.

    Candidates are found by sorting integers that pack a window's hash in the high bits and its position in the low
    bits. Only the candidates are built as strings and sorted again, which rules out hash collisions.
    """

    def pack_hash_and_start(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(
                    *(text_words[start + offset] for offset in range(WINDOW_WORDS))
                ),
                32,
            )
            + start
        )

    def to_window_struct(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(
            " ", *(text_words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda total, increment: total + increment)

    last_start = size(text_words) - WINDOW_WORDS
    candidates = _items_with_duplicate_keys(
        transform(sequence(lit(0), last_start), pack_hash_and_start),
        lambda x: shiftright(x, 32),
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, to_window_struct), lambda x: x["window"]
    )
    return when(
        last_start > 0, let(sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def select_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: (key(x) == key(get(sorted_items, i - 1)))
            | (key(x) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), select_adjacent_duplicates)


def _evaluate_with_metrics(body: Callable[[TextMetrics], Column]) -> Column:
    return let(
        sanitize_text(),
        lambda text: let(
            words(text), lambda text_words: body(compute_text_metrics(text, text_words))
        ),
    )


def _first_failed_rule(rules: Sequence[Rule], metrics: TextMetrics) -> Column:
    empty_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda case, rule: case.when(rule.rejects(metrics), rule.name),
        rules,
        empty_case,
    )


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and cost in seconds per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    cost: float


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> list[RuleProfile]:
    """Profile each rule separately on about `sample_size` texts, excluding the time spent splitting texts into words.

    Rates are smoothed so that rules that reject nothing in the sample can still be ranked by cost.
    """
    sample_df = bounded_sample(docs.select("text"), sample_size).persist()

    def run_trial(predicate: Callable[[TextMetrics], Column]) -> tuple[int, float]:
        rejected_count_df = sample_df.agg(count_if(_evaluate_with_metrics(predicate)))
        start_time = time.perf_counter()
        return rejected_count_df.first()[0], time.perf_counter() - start_time

    try:
        n_docs = sample_df.count()
        overhead = min(
            run_trial(lambda metrics: metrics["n_words"] < 0)[1] for _ in range(2)
        )
        trials = [run_trial(rule.rejects) for rule in rules]
    finally:
        sample_df.unpersist()
    return [
        RuleProfile(
            rule,
            (n_rejected + 0.5) / (n_docs + 1),
            max(seconds - overhead, overhead / 20) / (n_docs + 1),
        )
        for rule, (n_rejected, seconds) in zip(rules, trials)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Stable-sort rules by descending rejection rate per unit cost, which is optimal for independent rules."""
    return [
        profile.rule
        for profile in sorted(
            profiles, key=lambda profile: -profile.rejection_rate / profile.cost
        )
    ]


def filter_passing_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Rules are evaluated in the given order.

    Null text has no words, so `too_short` rejects it. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        _evaluate_with_metrics(
            lambda metrics: _first_failed_rule(rules, metrics).isNull()
        )
    )


def with_rule_verdict(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `REPORTED_METRICS`, `base_failed`, `kept` and `rejected_by`, overwriting any columns with those names.

    `base_failed` is true if any of the `BASE_RULES` rejects the text, `kept` is true if it passes all `rules`, and
    `rejected_by` names the first of those that it fails. All counts are 0 for null or empty text, and a count exactly
    at a threshold passes. Duplicate rows get identical results.
    """

    def build_verdict(metrics: TextMetrics, counts: Column) -> Column:
        metrics = {**metrics, **{name: counts[name] for name in REPORTED_METRICS}}
        report = counts.withField(
            "base_failed", _first_failed_rule(BASE_RULES, metrics).isNotNull()
        )
        return let(
            _first_failed_rule(rules, metrics),
            lambda rule_name: report.withField("kept", rule_name.isNull()).withField(
                "rejected_by", rule_name
            ),
        )

    def build_report(metrics: TextMetrics) -> Column:
        return let(
            struct(*(metrics[name].alias(name) for name in REPORTED_METRICS)),
            lambda counts: build_verdict(metrics, counts),
        )

    return with_struct_fields(docs, _evaluate_with_metrics(build_report))
