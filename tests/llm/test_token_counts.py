import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    make_edge_case_documents,
    are_columns_preserved,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import TEXTS_STRATEGY, library
from ticketlake.llm.pretoken_tables import KEY_BYTES, PreTokenCache, PreTokenTable
from ticketlake.llm.pretokens import (
    Splitter,
    TextEncoder,
    Vocabulary,
    select_splitter,
    tokenizer_path,
)
from ticketlake.llm.queries import token_counts
from ticketlake.llm.recipe import BYTE_TOKENIZER, WORD_TOKENIZER
from ticketlake.llm.token_counts import with_token_count

TOKENIZERS = [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]


@cache
def piecewise(name):
    splitter, encode = Vocabulary.load(tokenizer_path(name)).open()
    assert splitter.separators
    return TextEncoder(splitter, encode)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_pretokenization_preserves_token_ids(name, texts):
    encoded = pa.ListArray.from_arrays(
        *piecewise(name).encode(pa.array(["skipped", *texts]).slice(1))
    )
    assert encoded.to_pylist() == list(map(library(name), texts))


def test_texts_are_not_split_when_tokenizer_may_merge_across_words():
    tokenizer_config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    assert select_splitter(tokenizer_config | {"pre_tokenizer": None}) == Splitter()
    assert (
        select_splitter(tokenizer_config | {"normalizer": {"type": "Strip"}})
        == Splitter()
    )
    assert Splitter().split(pa.array(EDGE_CASE_TEXTS[2:])).distinct.to_pylist() == [
        text.encode() for text in EDGE_CASE_TEXTS[2:]
    ]


def binary(values):
    return pa.array(values, pa.large_binary())


def test_pretoken_table_returns_only_stored_entries():
    stored_keys = [
        b"",
        b"a\x00",
        b"x" * KEY_BYTES,
        *(b"%d" % number for number in range(0, 9000, 3)),
    ]
    missing_keys = [
        b"x" * (KEY_BYTES + 1),
        b"a",
        b"a\x00\x00",
        *(b"%d" % number for number in range(1, 9000, 3)),
    ]
    table = PreTokenTable(len(stored_keys), pa.large_binary())
    for batch in (
        missing_keys[:1],
        stored_keys[:1000],
        stored_keys[1000:] + missing_keys,
    ):
        table.put(binary(batch), binary(batch))
    actual = table.get(
        binary(missing_keys + stored_keys),
        otherwise=lambda misses: binary([None] * len(misses)),
    )
    assert actual.to_pylist() == [None] * len(missing_keys) + stored_keys


def test_full_cache_retains_initial_entries_until_input_distribution_shifts():
    cache_misses = []
    pretoken_cache = PreTokenCache(
        lambda text: cache_misses.append(text) or int(text), pa.int32(), entries=3
    )
    for batch in ([1, 2], [2, 3, 4], [1, 4], range(10, 20), [1], [1]):
        assert pretoken_cache.get(
            binary([b"%d" % number for number in batch])
        ).to_pylist() == list(batch)
    assert list(map(int, cache_misses)) == [1, 2, 3, 4, 4, *range(10, 20), 1]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_counts_match_reference_tokenizer_with_small_caches(spark, name):
    docs = with_conflicting_columns(
        create_dataframe(spark, make_edge_case_documents()), "n_tokens"
    )
    actual = with_token_count(
        docs, tokenizer_path(name), table_entries=50, cache_entries=500
    ).collect()
    assert len(actual) == len(make_edge_case_documents()) and are_columns_preserved(
        actual
    )
    assert [row.n_tokens for row in actual] == [
        len(library(name)(row.text or "")) for row in actual
    ]


def test_token_counts_matches_reference_tokenizer_without_shuffle(spark, tiny_dir):
    result = token_counts(spark, tiny_dir)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(library(WORD_TOKENIZER)(row["text"])),
            count > 2048,
        )
        for row in read_rows(tiny_dir, "documents")
    ]
    assert_same_rows(result.collect(), expected)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
