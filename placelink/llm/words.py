"""Hashes of words and word n-grams, computed for many texts at once.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage
return). Each word gets a 64-bit polynomial hash of its UTF-8 bytes, and an
n-gram a 64-bit mix of its words' hashes, so counting and comparing n-grams
needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
#: Texts are handled together up to about this many bytes; a longer text is handled alone, whole.
SLAB_BYTES = 1_000_000


def slabs(texts: list[bytes] | list[str], size: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """(from, to) ranges of texts that hold about ``size`` bytes together."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def portions(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds little at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()  # workers live on after their task


def most_frequent(counts: DataFrame, most: int) -> Column:
    """Whether a row's ``count`` is among the highest: a cut that leaves at most ``most`` rows.

    The cut comes from a histogram of the counts, so no task and no driver
    gathers more rows than are asked for.
    """
    level = F.floor(F.log2("count") * 16)
    kept, cut = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows")).collect(), reverse=True):
        kept += row["rows"]
        if kept > most:
            break
        cut = row["level"]
    return F.lit(False) if cut is None else level >= cut


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> _SHIFT)) * _RADIX
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word of all texts, first word of each text plus the total, last two bytes of each word)."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[joined]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    firsts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    bounds = np.searchsorted(starts, firsts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, np.zeros(0, np.int64)
    lengths = ends - starts
    at = np.flatnonzero(~blank)
    offsets = np.cumsum(lengths) - lengths
    within = np.arange(len(at)) - np.repeat(offsets, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _RADIX, np.uint64))
    hashes = np.add.reduceat((joined[at].astype(np.uint64) + np.uint64(1)) * powers[within], offsets)
    tails = np.where(lengths > 1, joined[ends - 2].astype(np.int64), 0) * 256 + joined[ends - 1]
    return mix(hashes), bounds, tails


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; of a shorter text the whole sequence, of an empty one nothing."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    grams = words[:count].copy()
    for k in range(1, size):
        grams = mix(grams * _RADIX + words[k:k + count])
    return grams
