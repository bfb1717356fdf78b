import zlib

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    junk,
    make_edge_case_documents,
    are_columns_preserved,
    prose,
    read_rows,
    with_conflicting_columns,
)
from ticketlake.llm import recipe
from ticketlake.llm.quality_ranker import (
    FEATURES,
    Ranker,
    fit_preferences,
    rank_corpus,
    extract_text_features,
    train_classifier,
)
from ticketlake.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"
DOCS = [
    (doc_id, prose(doc_id) if doc_id % 4 else junk(doc_id), "a")
    for doc_id in range(100, 300)
]
TRUE_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 300)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels(spark, small_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, small_dir).collect()}
    assert len(scored) == len(read_rows(small_dir, "documents"))
    for doc_id, held_out, score, predicted in scored.values():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    held_out_labels = [
        row for row in read_rows(small_dir, "labels") if is_held_out(row["doc_id"])
    ]
    for quality in (0, 1):
        correct = [
            scored[row["doc_id"]].predicted == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert np.mean(correct) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    flipped = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in TRUE_LABELS
    ]
    first, second = (
        recipe.quality_classifier(
            create_dataframe(spark, DOCS), create_dataframe(spark, x, LABELS_SCHEMA)
        )
        for x in (TRUE_LABELS, flipped)
    )
    assert first == second


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights, (a, b) = rng.standard_normal(len(FEATURES)), rng.standard_normal(
        (2, 20_000, len(FEATURES))
    )
    a_wins = (rng.random(len(a)) < 1 / (1 + np.exp((b - a) @ true_weights)))[:, None]
    assert Ranker.fit(
        np.where(a_wins, a, b), np.where(a_wins, b, a)
    ).weights == pytest.approx(true_weights, abs=0.12)


def test_learns_ranking_from_pairwise_preferences(spark):
    pairs = [(prose(seed), junk(seed)) for seed in range(30)] + [(prose(0), None)]
    ranker = fit_preferences(
        create_dataframe(spark, pairs, "preferred string, other string")
    )
    clean_strength, *junk_strengths = ranker.strengths(
        [
            extract_text_features(text.encode())
            for text in (prose(50), *map(junk, (51, 52, 53)))
        ]
    )
    assert clean_strength > max(junk_strengths)


def test_rejects_configured_fraction_of_documents(spark):
    docs = create_dataframe(spark, DOCS)
    classifier = train_classifier(
        docs,
        create_dataframe(spark, TRUE_LABELS, LABELS_SCHEMA),
        reject_share=0.6,
        max_examples=50,
    )
    assert classifier.keep(docs).count() == pytest.approx(80, abs=1)


def test_handles_edge_case_documents_and_labels(spark):
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS + make_edge_case_documents()),
        "score",
        "predicted",
        "quality",
        "grade",
    )
    labels = TRUE_LABELS[:100] * 2 + [
        (None, 0),
        (101, None),
        (101, 0),
        (250, 0),
        (250, 1),
        (-7, 1),
        (999, 0),
    ]
    classifier = train_classifier(docs, create_dataframe(spark, labels, LABELS_SCHEMA))
    scored = classifier.score(docs).collect()
    assert (
        len(scored) == docs.count()
        and are_columns_preserved(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    assert set(TRUE_LABELS) <= {(row.doc_id, row.predicted) for row in scored}
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert classifier.keep(docs).count() == sum(row.predicted for row in scored)


def test_single_class_labels_give_equal_scores_and_keep_all_documents(spark):
    docs = create_dataframe(spark, DOCS[:8])
    scored_df = train_classifier(
        docs, create_dataframe(spark, [(100, 0)], LABELS_SCHEMA)
    ).score(docs)
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [1]


def test_precomputed_strengths_match_classifier_without_recomputing_features(
    spark, capsys
):
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS + make_edge_case_documents()), "score", "_strength"
    )
    ranked = rank_corpus(docs, create_dataframe(spark, TRUE_LABELS, LABELS_SCHEMA))
    assert ranked.kept().columns == docs.columns
    for precomputed_df, classify in (
        (ranked.scores(), ranked.classifier.score),
        (ranked.kept(), ranked.classifier.keep),
    ):
        assert_same_rows(precomputed_df.collect(), classify(docs).collect())
        precomputed_df.explain()
        assert "Python" not in capsys.readouterr().out
