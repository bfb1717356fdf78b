import random

import pytest
from pyspark.sql.functions import assert_true

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    junk,
    make_edge_case_documents,
    are_columns_preserved,
    prose,
    read_rows,
    with_conflicting_columns,
    write_table,
)
from ticketlake.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    order_rules_by_efficiency,
    filter_passing_documents,
    profile_rules,
    with_rule_verdict,
)
from ticketlake.llm.queries import quality_rule_verdicts


def test_query_matches_sql_definition_without_python_udfs_or_shuffles(
    spark, tiny_dir, tmp_path
):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("abc   \n", k=length)) for length in range(150)]
    texts = [*random_texts, *(row["text"] for row in read_rows(tiny_dir, "documents"))]
    data_dir = write_table(
        tmp_path, "documents", [*enumerate(texts, 100), *make_edge_case_documents()]
    )
    result_df = quality_rule_verdicts(spark, data_dir)
    assert_matches_definition(result_df, "quality_rule_verdicts", data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_each_rule_rejects_violations_and_accepts_boundary_values(spark):
    unique_words = [
        first + second + "ing" for first in "abcdefghij" for second in "klmnopqrst"
    ]
    cases = [
        (None, prose(0)),
        (None, " ".join(unique_words[:50])),
        (None, " ".join(unique_words[:75] + unique_words[:25])),
        ("too_short", None),
        ("too_short", " ".join(unique_words[:49])),
        ("repetitive", " ".join(unique_words[:74] + unique_words[:26])),
        ("many_symbols", junk(0)),
        ("odd_word_length", " ".join(word * 3 for word in unique_words)),
        ("repeated_lines", " ".join(unique_words) + "\nmenu" * 5),
        ("mostly_capitals", prose(0).upper()),
        ("few_letters", " ".join(map(str, range(1000, 1100)))),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, cases * 2, "reason string, text string"),
        "kept",
        "n_words",
    )
    verdicts = with_rule_verdict(docs, RULES).collect()
    assert len(verdicts) == 2 * len(cases) and are_columns_preserved(verdicts)
    assert all(
        row.rejected_by == row.reason and row.kept == (row.reason is None)
        for row in verdicts
    )
    assert_same_rows(
        filter_passing_documents(docs, RULES[::-1]).collect(),
        docs.filter("reason IS NULL").collect(),
    )


def test_rules_short_circuit_after_first_rejection(spark):
    raises_on_short_text = Rule(
        "failing", lambda metrics: assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    docs = create_dataframe(spark, [(1, "short", "a"), (2, prose(0), "a")])
    assert [
        row.doc_id
        for row in filter_passing_documents(
            docs, [RULES[0], raises_on_short_text]
        ).collect()
    ] == [2]


def test_rules_are_profiled_on_a_sample_and_ordered_by_rejections_per_cost(spark):
    docs = create_dataframe(
        spark,
        [
            (doc_id, prose(doc_id, 10 if doc_id % 4 else 60), "a")
            for doc_id in range(800)
        ],
    )
    too_short, repetitive = profile_rules(docs, RULES[:2], sample_size=200)
    assert (
        too_short.rejection_rate == pytest.approx(0.75, abs=0.1)
        and 0 < repetitive.rejection_rate < 0.01
    )
    assert too_short.cost > 0
    profiles = [
        RuleProfile(RULES[0], 0.5, 10.0),
        RuleProfile(RULES[1], 0.1, 1.0),
        RuleProfile(RULES[2], 0.2, 2.0),
    ]
    assert order_rules_by_efficiency(profiles) == [RULES[1], RULES[2], RULES[0]]
