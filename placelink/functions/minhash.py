"""MinHash signatures of gram sets, vectorized with numpy inside each batch.

Each gram is hashed once (CRC-32 of its UTF-8 bytes); the k signature
values are the minima of k universal hash functions (a * h + b) mod p over
the gram hashes, computed as one k-by-n array per name.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIME = 4294967311  # smallest prime above 2**32


def coefficients(k: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2 ** 31, size=k, dtype=np.uint64)
    b = rng.integers(0, 2 ** 31, size=k, dtype=np.uint64)
    return a, b


def signature_of(grams, a: np.ndarray, b: np.ndarray) -> list[int]:
    h = np.fromiter((zlib.crc32(g.encode("utf-8")) for g in grams), dtype=np.uint64, count=len(grams))
    return ((a[:, None] * h[None, :] + b[:, None]) % np.uint64(PRIME)).min(axis=1).astype(np.int64).tolist()


def signature(grams: Column, k: int) -> Column:
    """Array of k MinHash values of a non-empty array of grams."""
    a, b = coefficients(k)

    def run(col: pd.Series) -> pd.Series:
        return pd.Series([signature_of(g, a, b) for g in col])

    return F.pandas_udf(run, T.ArrayType(T.LongType()))(grams)
