"""Tokenisers built from public vocabulary files, loaded once in each Python worker."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

# The published split pattern of the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=2)
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokeniser of a rank file; no string is special to it."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def partial_characters(path: str) -> np.ndarray:
    """For each token of a rank file, whether it isn't a run of whole characters."""
    def partial(token: bytes) -> bool:
        try:
            token.decode()
        except UnicodeDecodeError:
            return True
        return False

    tokens = ranks(path)
    out = np.zeros(max(tokens.values()) + 1, bool)
    for token, rank in tokens.items():
        out[rank] = partial(token)
    return out
