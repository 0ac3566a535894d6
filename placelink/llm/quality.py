"""Quality rules: how well a text compresses tells repetitive and incompressible text from prose.

Prose of a given length compresses within a narrow band. Text that repeats
itself compresses far better; random strings, encoded binaries and keys far
worse. The whole text is judged by a band for its length, since a longer text
offers the compressor more to refer back to, and its fixed-size chunks by one
band, which finds long texts that are only partly bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.words import ngram_hashes, slabs, word_hashes

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


@dataclass(frozen=True)
class CompressionBands:
    """Allowed ratios of raw to compressed bytes.

    ``whole`` lists (bytes up to, lowest, highest ratio) by rising length. A
    text is rejected when its ratio leaves its band, or when more than
    ``bad_share`` of its full chunks leave the chunk band.
    """

    whole: tuple[tuple[float, float, float], ...] = (
        (256, 0.0, 2.5), (1024, 1.15, 2.75), (4096, 1.3, 3.25), (16384, 1.4, 4.0), (float("inf"), 1.4, 5.0))
    chunk_bytes: int = 2048
    chunk: tuple[float, float] = (1.35, 3.5)
    bad_share: float = 0.25
    level: int = 3


_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, bad_chunk_share double, verdict string")


def repeated_words(words: np.ndarray) -> int:
    """Words inside 3-word windows that occur twice or more, first occurrence included."""
    if len(words) < 4:
        return 0
    _, which, counts = np.unique(ngram_hashes(words, 3), return_inverse=True, return_counts=True)
    hit = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(hit)] |= hit
    return int(covered.sum())


def compression(data: bytes, bands: CompressionBands, packer: zstandard.ZstdCompressor) -> tuple[float, float, str]:
    """(ratio of the whole text, share of bad chunks, verdict)."""
    if not data:
        return 0.0, 0.0, "empty"
    ratio = len(data) / len(packer.compress(data))
    size = bands.chunk_bytes
    chunks = [size / len(packer.compress(data[i:i + size])) for i in range(0, len(data) - size + 1, size)]
    low, high = bands.chunk
    bad = sum(not low <= c <= high for c in chunks) / len(chunks) if chunks else 0.0
    low, high = next((lo, hi) for most, lo, hi in bands.whole if len(data) <= most)
    verdict = ("repetitive" if ratio > high else "incompressible" if ratio < low
               else "bad chunks" if bad > bands.bad_share else "ok")
    return ratio, bad, verdict


def measure(texts: list[str], bands: CompressionBands) -> list[tuple]:
    """One row of measures for each text."""
    packer = zstandard.ZstdCompressor(level=bands.level)
    rows = []
    for a, b in slabs(texts):
        encoded = [t.encode("utf-8", "replace") for t in texts[a:b]]
        hashes, bounds, _ = word_hashes(encoded)
        for i, (text, data) in enumerate(zip(texts[a:b], encoded, strict=True)):
            words = hashes[bounds[i]:bounds[i + 1]]
            lines = [x for x in data.split(b"\n") if x.strip()]
            rows.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(words), *compression(data, bands, packer)))
    return rows


def score_quality(docs: DataFrame, text: str = "text", bands: CompressionBands = CompressionBands()) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 50 words, or over half of the words in repeated
    3-word windows. ``kept``: not base_failed, and the compression bands
    accept the text. A null or empty text has zero measures, the verdict
    'empty' and is not kept. Columns of the same names are replaced; all
    others stay. Repeated rows are judged alike and all returned.
    """
    names = [f.split()[0] for f in _FIELDS.split(", ")]

    @F.pandas_udf(_FIELDS)
    def measures(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(measure(["" if v is None else v for v in values], bands), columns=names)

    found = docs.withColumn("_measures", measures(F.col(text).cast("string")))
    found = found.withColumns({n: F.col(f"_measures.{n}") for n in names}).drop("_measures")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("verdict") == "ok"))
