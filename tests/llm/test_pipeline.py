from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    junk,
    make_edge_case_documents,
    are_columns_preserved,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.llm.tokenizing import compute_expected_digests
from ticketlake.llm import queries
from ticketlake.llm.cli import main as run_query
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import Table

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 400), "abc"[doc_id % 3]) for doc_id in range(100, 190)
]
JUNK_DOCS = [(doc_id, junk(doc_id), "a") for doc_id in range(200, 230)]
SHORT_DOCS = [(doc_id, prose(doc_id, 30), "b") for doc_id in range(300, 320)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "c"),
    (401, CLEAN_DOCS[1][1].replace(" ", "  "), "c"),
    CLEAN_DOCS[2],
]


@pytest.fixture
def labelled_dir(spark, tmp_path):
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2] + SHORT_DOCS[::2]] + [
        (row[0], 0) for row in JUNK_DOCS[::2]
    ]
    return write_table(tmp_path, "labels", labels, "doc_id long, quality int")


@pytest.fixture
def empty_corpus_dir(spark, tmp_path):
    write_table(tmp_path, "labels", [], "doc_id long, quality int")
    write_table(tmp_path, "pages", [], "page_id long, url string, html string")
    write_table(
        tmp_path, "embeddings", [], "vec_id long, embedding array<float>, label int"
    )
    return write_table(tmp_path, "documents", [])


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    docs = create_dataframe(spark, CLEAN_DOCS + JUNK_DOCS + SHORT_DOCS + DUPLICATE_DOCS)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, labelled_dir))
        results.append(docs.collect())
    classifier_filtered, rule_filtered, deduplicated, mixed, encoded = results
    assert_same_rows(classifier_filtered, CLEAN_DOCS + SHORT_DOCS + DUPLICATE_DOCS)
    assert_same_rows(rule_filtered, CLEAN_DOCS + DUPLICATE_DOCS)
    assert_same_rows(deduplicated, CLEAN_DOCS)
    assert set(mixed) < set(CLEAN_DOCS) and max(Counter(mixed).values()) == 2
    assert Counter(row.source for row in mixed) == {"a": 60, "b": 25, "c": 50}
    assert_same_rows(
        [row[:4] for row in encoded],
        [(row.doc_id, *compute_expected_digests(row.text)) for row in mixed],
    )


def test_cli_publishes_same_result_as_run(spark, labelled_dir, tmp_path, capsys):
    write_table(
        tmp_path, "documents", CLEAN_DOCS + JUNK_DOCS + SHORT_DOCS + DUPLICATE_DOCS
    )
    corpus_pipeline.main(["--data", labelled_dir, "--output", f"{tmp_path}/out"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        "113",
        "93",
        "90",
        "135",
        "135",
    ]
    published_df = Table(spark, f"{tmp_path}/out/bpe_encoding").read()
    assert sorted(published_df.collect()) == sorted(
        corpus_pipeline.run(spark, labelled_dir).collect()
    )


def test_cli_runs_single_query(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", CLEAN_DOCS + SHORT_DOCS)
    run_query(
        ["quality_rule_verdicts", "--data", data_dir, "--save", f"{tmp_path}/verdicts"]
    )
    passing_df = Table(spark, f"{tmp_path}/verdicts").read().filter("kept")
    assert sorted(row.doc_id for row in passing_df.collect()) == [
        row[0] for row in CLEAN_DOCS
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, labelled_dir, name, stage
):
    rows = (
        CLEAN_DOCS[:20] + JUNK_DOCS + make_edge_case_documents() + [(None, None, None)]
    )
    output_columns = (
        "score",
        "kept",
        "fingerprint",
        "size",
        "copies",
        "ids",
        "n_tokens",
    )
    docs = with_conflicting_columns(create_dataframe(spark, rows), *output_columns)
    result_df = stage(spark, docs, labelled_dir)
    actual = result_df.collect()
    if stage is corpus_pipeline.encode_tokens:
        assert_same_rows(
            [row[:4] for row in actual],
            [
                (doc_id, *compute_expected_digests(text or ""))
                for doc_id, text, _ in rows
            ],
        )
    else:
        assert result_df.dtypes == docs.dtypes and are_columns_preserved(actual)
        assert actual and {row[:3] for row in actual} <= set(rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_duplicates,
        queries.page_main_text,
        queries.quality_rule_verdicts,
        queries.embedding_duplicates,
        queries.quality_scores,
        queries.url_verdicts,
        queries.token_counts,
        queries.source_mix,
        queries.token_file_digests,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
