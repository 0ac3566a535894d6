"""Token-sort ratio of two names, the 0-100 name-similarity score.

Both inputs are expected to be token-sorted already (``text.sort_tokens``),
so the score is the normalized insert/delete similarity of the two strings:

    score = (1 - (n - 2 * L) / n) * 100,   100 when n == 0

with ``n`` the sum of both lengths in code points and ``L`` their longest
common subsequence. Spark has no built-in LCS, so this is the one Python
stage of the matcher: an Arrow-batched pandas UDF running the bit-parallel
LCS of Hyyrö (2004), one big-integer step per character of the second string.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's row helpers to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of code points."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    s = full
    for ch in a:
        m = masks.get(ch)
        if m:
            u = s & m
            s = ((s + u) | (s - u)) & full
    return len(b) - s.bit_count()


def ratio(a: str | None, b: str | None) -> float:
    """Insert/delete similarity of two strings on a 0-100 scale."""
    a = a or ""
    b = b or ""
    n = len(a) + len(b)
    if n == 0:
        return 100.0
    return (1.0 - (n - 2 * lcs_length(a, b)) / n) * 100.0


def _ratio_series(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([ratio(x, y) for x, y in zip(a, b)], dtype="float64")


_ratio_udf = F.pandas_udf(_ratio_series, T.DoubleType())


def _scored_series(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    scores = [ratio(x, y) for x, y in zip(a, b)]
    return pd.DataFrame({"score": scores, "score_text": [f"{s:.1f}" for s in scores]})


_scored_udf = F.pandas_udf(
    _scored_series,
    T.StructType([T.StructField("score", T.DoubleType()),
                  T.StructField("score_text", T.StringType())]))


def token_sort_ratio(sorted_a: Column, sorted_b: Column) -> Column:
    """Score of two token-sorted names, 0 to 100."""
    return _ratio_udf(sorted_a, sorted_b)


def token_sort_ratio_with_text(sorted_a: Column, sorted_b: Column) -> Column:
    """Struct of the score and its one-decimal text (half to even on the exact
    binary value, as Python's format does)."""
    return _scored_udf(sorted_a, sorted_b)


def _marks(name: str) -> int:
    """Marks of the first four letters of each of 32 kinds."""
    seen, marks = [0] * 32, 0
    for ch in name:
        kind = ord(ch) % 32
        if seen[kind] < 4:
            marks |= 1 << (4 * kind + seen[kind])
            seen[kind] += 1
    return marks


def _marks_series(names: pd.Series) -> pd.DataFrame:
    marks = [_marks(name or "") for name in names]
    return pd.DataFrame({half: np.array([m >> shift & (1 << 64) - 1 for m in marks], np.uint64).view(np.int64)
                         for half, shift in (("low", 0), ("high", 64))})


letter_marks = F.pandas_udf(
    _marks_series, T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]))


def may_score(marks_a: str, marks_b: str, letters: Column, least_score: float) -> Column:
    """Whether two names with so many ``letters`` together can score ``least_score``, by their ``letter_marks``.

    Every mark that only one name has stands for a letter to insert or delete, so no such pair is missed.
    """
    apart = sum(F.bit_count(F.col(f"{marks_a}.{half}").bitwiseXOR(F.col(f"{marks_b}.{half}"))) for half in ("low", "high"))
    return 100 * apart <= (100 - least_score) * letters + 1e-6
