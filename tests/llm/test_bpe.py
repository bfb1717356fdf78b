import random
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    create_dataframe,
    make_edge_case_documents,
    are_columns_preserved,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import TEXTS_STRATEGY, compute_expected_digests, library
from ticketlake.llm import bpe
from ticketlake.llm.pretokens import Vocabulary, tokenizer_path
from ticketlake.llm.queries import bpe_round_trip
from ticketlake.llm.recipe import BYTE_TOKENIZER, WORD_TOKENIZER


@cache
def codec():
    return bpe.BpeCodec(Vocabulary.load(tokenizer_path(BYTE_TOKENIZER)))


@cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def merge_by_rank(symbols, merges):
    parts = list(symbols)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(parts))
        if pair in merges
    ]:
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def test_backtracking_matches_merge_by_rank_for_random_merges():
    rng = random.Random(0)
    for _ in range(150):
        vocab, merges = ["a", "b", "c"], []
        while len(merges) < 25:
            pair = tuple(rng.choice(vocab[: rng.choice([3, 8, 99])]) for _ in range(2))
            if "".join(pair) not in vocab:
                merges.append(pair)
                vocab.append("".join(pair))
        encoder = bpe.BacktrackingEncoder(
            {token: token_id for token_id, token in enumerate(vocab)}, merges
        )
        for _ in range(15):
            text = "".join(rng.choices(vocab, k=rng.randint(0, 6)))
            assert [
                vocab[token_id] for token_id in encoder.encode(text)
            ] == merge_by_rank(text, merges)


def test_compatibility_checks_are_linear_in_word_length():
    vocab = ["a", "b", "ba", "ab", "baba", "abab"]
    merges = [("b", "a"), ("a", "b"), ("ba", "ba"), ("ab", "ab")]
    encoder = bpe.BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    assert encoder.encode("ab" * 20_001) == [0, *[4] * 10_000, 1]
    assert sum(encoder.compatible.cache_info()[:2]) < 3 * 40_000


@settings(deadline=None, max_examples=200)
@given(TEXTS_STRATEGY)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    expected = [
        {"ids": library(BYTE_TOKENIZER)(text), "decoded": text} for text in texts
    ]
    assert codec().round_trip(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(ids):
    decoded = codec().decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer().decode(ids, skip_special_tokens=False)]


def test_separate_encode_and_decode_handle_edge_cases(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(
        create_dataframe(spark, make_edge_case_documents()), "ids", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(make_edge_case_documents()) and are_columns_preserved(rows)
    assert all(
        row.ids == library(BYTE_TOKENIZER)(row.text or "")
        and row.decoded == (row.text or "")
        for row in rows
    )
    edge_case_ids_df = create_dataframe(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(edge_case_ids_df, path).collect()] == [
        "",
        "",
        "ab",
    ]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(docs, tokenizer_path(WORD_TOKENIZER))


def test_query_digests_match_reference_tokenizer(spark, tiny_dir):
    expected = [
        (row["doc_id"], *compute_expected_digests(row["text"]))
        for row in read_rows(tiny_dir, "documents")
    ]
    assert_same_rows(bpe_round_trip(spark, tiny_dir).collect(), expected)
