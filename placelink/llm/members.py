"""Picking out rows whose key is in another table, without shuffling all rows.

The keys of the other table are marked in a bitmap that goes to every worker. Rows
with an unmarked key are surely not in it; of the marked ones a few may be wrong.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and the least and the most bits of a bitmap. A table with more
#: keys than the largest one suits only lets more of the others through.
BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29


def _marked(key: str, wanted: DataFrame) -> Column:
    """Whether a row's ``key`` is probably among those of ``wanted``."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * wanted.count()).bit_length()))
    slot = F.pmod(F.xxhash64(key), F.lit(size))
    maps = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    held = np.zeros(size // 8 + 8192, np.uint8)
    for part, bits in maps:
        # part p holds the slots from (p - 1) * 32768 + 1 on; slot 0 is in part 0 or 1
        held[part * 4096:part * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(held)

    @F.pandas_udf("boolean")
    def listed(part: pd.Series, bit: pd.Series) -> pd.Series:
        at = bit.to_numpy(np.int64)
        return pd.Series((shared.value[part.to_numpy(np.int64) * 4096 + at // 8] >> (at % 8) & 1).astype(bool))

    return listed(F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot))


def probably_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and few others. Keys must not be null."""
    return rows.where(_marked(key, wanted))


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``; only rows that may be in it are shuffled. Keys must not be null."""
    marked = _marked(key, dropped)
    return rows.where(~marked).unionByName(rows.where(marked).join(dropped, key, "left_anti"))
