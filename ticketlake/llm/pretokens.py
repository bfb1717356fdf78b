"""Load tokenizer files and split texts into pre-tokens that can be encoded independently.

A pre-token here is a word with its leading whitespace, or the punctuation after a word. Common tokenizers never merge
across word boundaries, so a text's token ids are the concatenated ids of its pre-tokens, and each distinct pre-token
only needs to be encoded once. If a tokenizer is not known to have this property, each text is treated as a single
pre-token, which is slower but still exact.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ticketlake.llm.pretoken_tables import PreTokenCache
from ticketlake.llm.workers import (
    as_bytes,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
)

Encode = Callable[[str], Sequence[int]]

_ASCII_SPACE = b" \t\n\x0b\x0c\r"
_PIECE_SPACE = "\u2581"

# The last two UTF-8 bytes of each non-ASCII character that a tokenizer may merge with a following space.
_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == _PIECE_SPACE
]

# Required settings of the tokenizer pipeline steps that never look past a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded batch of texts, where text `i` consists of `distinct[order[starts[i] : starts[i + 1]]]`."""

    distinct: pa.LargeBinaryArray
    order: np.ndarray
    starts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, given one value for each distinct pre-token."""
        return np.diff(
            np.cumulative_sum(values[self.order], dtype=np.int64, include_initial=True)[
                self.starts
            ]
        )


@dataclass(frozen=True)
class Splitter:
    """Prepends `prefix` to non-empty texts, then splits before each byte in `separators` that follows a word.

    With `at_punctuation`, it also splits between a lowercase ASCII letter and a period or comma.
    """

    separators: bytes = b""
    at_punctuation: bool = False
    prefix: bytes = b""

    def split(self, texts: pa.Array) -> PreTokens:
        texts = texts.cast(pa.large_binary())
        if self.prefix:
            texts = pa.array(
                [text and self.prefix + text for text in as_bytes(texts)],
                pa.large_binary(),
            )
        text_offsets, data = to_offsets_and_bytes(texts)
        is_blank = data <= ord(" ")
        word_ends = np.flatnonzero(is_blank[1:] & ~is_blank[:-1]) + 1
        suffixes = (
            data[np.maximum(word_ends - 2, 0)].astype(np.uint16) << 8
            | data[word_ends - 1]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[
            word_ends[
                np.isin(data[word_ends], list(self.separators))
                & ~np.isin(suffixes, _SPACE_ENDINGS)
            ]
        ] = True
        if self.at_punctuation:
            before_punct = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_split[
                before_punct[
                    (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
                ]
                + 1
            ] = True
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        encoded = pc.dictionary_encode(from_offsets_and_bytes(split_offsets, data))
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, text_offsets),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, read on the driver and serialized to the executors."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    def size(self) -> int:
        """Return the maximum token id plus one."""
        if self.is_sentencepiece:
            return len(sentencepiece.SentencePieceProcessor(model_proto=self.content))
        return (
            max(tokenizers.Tokenizer.from_buffer(self.content).get_vocab().values()) + 1
        )

    def open(self) -> tuple[Splitter, Encode]:
        """Return the splitter and the library's pre-token encoder, without special tokens, truncation or padding."""
        return (
            _load_sentencepiece_tokenizer(self.content)
            if self.is_sentencepiece
            else _load_json_tokenizer(self.content)
        )


def select_splitter(config: dict) -> Splitter:
    """Return the most fine-grained splitter that is safe for a parsed `.json` tokenizer config."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def matches_any(step: dict, allowed_steps: Sequence[dict]) -> bool:
        return any(required.items() <= step.items() for required in allowed_steps)

    first_step, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    can_split_by_word = (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and matches_any(first_step, _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )
    return (
        Splitter(_ASCII_SPACE, at_punctuation=True) if can_split_by_word else Splitter()
    )


def _load_json_tokenizer(content: bytes) -> tuple[Splitter, Encode]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        select_splitter(json.loads(content)),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def _load_sentencepiece_tokenizer(content: bytes) -> tuple[Splitter, Encode]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    preserves_whitespace = model.normalize("a\xa0\t  b ") == " a\xa0\t  b ".replace(
        " ", _PIECE_SPACE
    )
    merges_words = any(
        _PIECE_SPACE in model.id_to_piece(token).lstrip(_PIECE_SPACE)
        for token in range(len(model))
    )
    if merges_words or not preserves_whitespace:
        return Splitter(), model.encode
    # SentencePiece prepends a space to its input. Add a dummy word to absorb that space, then drop the word's ids.
    prefix_length = len(model.encode("a"))
    return (
        Splitter(b" ", prefix=b" "),
        lambda pre_token: model.encode(f"a{pre_token}")[prefix_length:],
    )


class TextEncoder:
    """Encodes batches of texts using a splitter and a cached pre-token encoder."""

    def __init__(self, splitter: Splitter, encode: Encode):
        self._splitter = splitter
        self._packed_ids = PreTokenCache(
            lambda pre_token: array("i", encode(pre_token)).tobytes(), pa.binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return `(offsets, ids)`, where the token ids of text `i` are `ids[offsets[i] : offsets[i + 1]]`."""
        pre_tokens = self._splitter.split(texts)
        packed_ids = self._packed_ids.get(pre_tokens.distinct).cast(pa.large_binary())
        offsets, data = to_offsets_and_bytes(packed_ids.take(pre_tokens.order))
        return offsets[pre_tokens.starts] // 4, data.view(np.int32)
