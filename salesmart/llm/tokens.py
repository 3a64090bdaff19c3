"""Token ids of texts under a byte-level vocabulary of 50,257 tokens."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 0  # closes every document
#: The fast encoder looks back over a run of white space one character at a time, and fails on very long ones.
LONG_BLANK = 50_000
_LONG_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache(maxsize=2)
def fast_encoder(folder: str) -> tiktoken.Encoding:
    """The vocabulary from its rank file: the same ids as its JSON form, about four times as fast."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def full_encoder(folder: str) -> Tokenizer:
    """The vocabulary from its JSON form."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encoder(folder: str | None = None) -> Callable[[str | None], list[int]]:
    """A function from a text to its ids; a null text counts as empty.

    ``folder`` holds the vocabulary; it defaults to the environment variable
    TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    encode = fast_encoder(folder).encode

    def ids(text: str | None) -> list[int]:
        if not text:
            return []
        if len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
            return full_encoder(folder).encode(text, add_special_tokens=False).ids
        return encode(text, allowed_special="all")

    return ids
