"""Token ids from public tokenizer files."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encoder(ranks: bytes) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids; strings of special tokens are ordinary text."""
    def encode(texts: list[str]) -> list[np.ndarray]:
        encoding = _encoding(ranks)
        return [np.array(encoding.encode_ordinary(t), np.uint32) for t in texts]
    return encode
