"""Linear-time byte-level BPE using backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that BPE
encodes the pair's concatenated text as those same two tokens. The encoder therefore takes the longest Aho-Corasick
match at each position, falls back to shorter tokens until one is compatible with its predecessor, and backtracks when
none is. No merge queue is needed. The tokenizers library supplies only the pre-tokenisation pattern, so that both
implementations classify letters the same way. Decoding gathers bytes through an offset table.
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from ticketlake.llm.columns import sanitize_text, with_struct_fields
from ticketlake.llm.pretokens import TextEncoder, Vocabulary, select_splitter
from ticketlake.llm.workers import (
    WorkerLocal,
    as_bytes,
    batch_udf,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
)

_COMPATIBILITY_CACHE_SIZE = 1 << 16

# Size of a token id in bytes. In the worst case, every input byte produces one id.
_ID_BYTES = 4

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class BacktrackingEncoder:
    """Encodes strings of `vocabulary` symbols, with the same result as applying `merges` in rank order."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._length = {
            token: len(token_text) for token_text, token in vocabulary.items()
        }
        self._born = {
            token: -1 for token, length in self._length.items() if length == 1
        }
        self._parts, self._merge_rank = {}, {}
        defined_tokens = set(self._born)
        for rank, (first, second) in enumerate(merges):
            pair, token = (vocabulary[first], vocabulary[second]), vocabulary[
                first + second
            ]
            if not defined_tokens.issuperset(pair):
                raise ValueError(
                    f"the merge of {first!r} and {second!r} comes before that of one of its parts"
                )
            defined_tokens.add(token)
            # Skip unreachable merges, which are always pre-empted by an earlier merge.
            if all(part in self._born for part in pair) and self._stay_apart(*pair):
                self._parts[token], self._born[token], self._merge_rank[pair] = (
                    pair,
                    rank,
                    rank,
                )

        reachable = {
            token_text: token
            for token_text, token in vocabulary.items()
            if token in self._born
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = {}
        for token_text, token in reachable.items():
            self._matcher.add_word(token_text, token)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
        self._matcher.make_automaton()
        # Compute pair compatibility lazily and cache it, since the full table would have billions of entries.
        self.compatible = lru_cache(_COMPATIBILITY_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary would apply earlier."""
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._born[left] > self._born[right]:
                rank_limit = self._born[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so a boundary merge also wins a tie with the right token.
                rank_limit = self._born[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, symbols: str) -> list[int]:
        """Encode a string as token ids. A prefix has only one compatible encoding, so no position is entered twice."""
        longest_match = [None] * (len(symbols) + 1)
        for end_index, token in self._matcher.iter(symbols):
            longest_match[end_index + 1 - self._length[token]] = token
        tokens, position, token = [], 0, longest_match[0]
        while position < len(symbols):
            if token is None:
                popped_token = tokens.pop()
                position = position - self._length[popped_token]
                token = self._shorter[popped_token]
            elif not tokens or self.compatible(tokens[-1], token):
                tokens.append(token)
                position += self._length[token]
                token = longest_match[position]
            else:
                token = self._shorter[token]
        return tokens


def _parse_byte_level_config(vocabulary: Vocabulary) -> dict:
    """Parse the tokenizer file and validate that it is plain byte-level BPE, which reversible encoding requires."""
    if not vocabulary.is_sentencepiece:
        config = json.loads(vocabulary.content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                added[key]
                for added in config["added_tokens"]
                for key in ("single_word", "lstrip", "rstrip")
            ),
        ]
        is_plain = (
            model["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and not any(unsupported_options)
        )
        if is_plain and model["vocab"].keys() >= set(ByteLevel.alphabet()):
            return config
    raise ValueError("the tokenizer is not plain byte-level BPE")


class BpeCodec:
    """Encodes and decodes Arrow batches with a byte-level BPE tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        config = _parse_byte_level_config(vocabulary)
        token_to_id = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merger = BacktrackingEncoder(token_to_id, merges)
        self._pattern = ByteLevel(
            add_prefix_space=False,
            use_regex=config["pre_tokenizer"].get("use_regex", True),
        )
        self._special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._texts = TextEncoder(select_splitter(config), self._encode_pre_token)

        id_to_bytes = {
            token: token_text.translate(_SYMBOL_TO_BYTE).encode("latin-1", "replace")
            for token_text, token in token_to_id.items()
        }
        id_to_bytes |= {
            token: content.encode() for content, token in self._special.items()
        }
        # Token bytes are stored contiguously with an offset table. The last entry is an empty sentinel for unknown ids.
        self._pieces = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def _encode_pre_token(self, pre_token: str) -> list[int]:
        ids = []
        for part in self._around_special.split(pre_token):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for symbols, _ in self._pattern.pre_tokenize_str(part):
                    ids += self._merger.encode(symbols)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(*self._texts.encode(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._pieces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        offsets, data = to_offsets_and_bytes(
            self._pieces.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        starts = np.cumulative_sum(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), include_initial=True
        )
        texts = as_bytes(from_offsets_and_bytes(offsets[starts], data))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _apply_codec(
    df: DataFrame, tokenizer: str, method: Callable, values: Column, return_type: str
) -> Column:
    vocabulary = Vocabulary.load(tokenizer)
    _parse_byte_level_config(vocabulary)
    kernel = WorkerLocal(lambda: partial(method, BpeCodec(vocabulary)))
    return batch_udf(df.sparkSession, kernel.get, return_type, growth=_ID_BYTES)(values)


def encode(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Encode the full `text` with the tokenizer file `tokenizer`, adding or replacing the `ids` column.

    No extra ids are inserted, and special tokens in the text map to their ids. Null or empty text produces no ids, and
    duplicate rows produce identical ids. No shuffle is required.
    """
    return docs_df.withColumn(
        "ids",
        _apply_codec(
            docs_df, tokenizer, BpeCodec.encode, sanitize_text(), "array<int>"
        ),
    )


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode the `ids` array to text, including special tokens, adding or replacing the `decoded` column.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    return df.withColumn(
        "decoded",
        _apply_codec(
            df, tokenizer, BpeCodec.decode, col("ids").cast("array<int>"), "string"
        ),
    )


def round_trip(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Compute `decode(encode(docs_df))` in a single Python UDF pass."""
    result = _apply_codec(
        docs_df,
        tokenizer,
        BpeCodec.round_trip,
        sanitize_text(),
        "struct<ids array<int>, decoded string>",
    )
    return with_struct_fields(docs_df, result)
