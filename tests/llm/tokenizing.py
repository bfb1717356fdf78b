"""Reference tokenizers that encode whole texts, and edge-case inputs for encoder tests."""

import hashlib
from collections.abc import Callable
from functools import cache

from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ticketlake.llm.pretokens import tokenizer_path
from ticketlake.llm.recipe import BYTE_TOKENIZER

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t.,'asA1\xa0\x85\x1f\u0301\u2003\u2581é",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    max_size=6,
)


@cache
def library(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_expected_digests(text: str) -> tuple[int, str, str]:
    """Return the byte-level token count and the SHA-256 digests of the token IDs and the text."""
    token_ids = library(BYTE_TOKENIZER)(text)
    return len(token_ids), *(
        hashlib.sha256(payload.encode()).hexdigest()
        for payload in (",".join(map(str, token_ids)), text)
    )
