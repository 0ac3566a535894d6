"""Sharding by jump consistent hashing: a stable key and the shard count decide the shard.

The published algorithm (Lamping and Veach, 2014) needs no table of ring
positions. When shards are appended, a row either stays or moves to one of the
new shards. Slots number the rows of a shard without gaps; they are counted in
small buckets and shifted by the buckets before, so no task ever holds a whole
shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.plans.storage import materialize

#: Rows that one numbering bucket holds on average.
BUCKET_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key among ``shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    candidate = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = candidate[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1.0
        candidate[active] = ((shard[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        active = active[candidate[active] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; nulls are one more key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in its shard) and ``grown_shard`` (with one shard more).

    Equal keys share a shard and get slots of their own; which of them comes
    first is open. Null keys are kept like any other. Columns of the same
    names are replaced.
    """
    placed = materialize(rows.withColumns({
        "shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1),
        "_bucket": F.xxhash64(F.monotonically_increasing_id())}), "placed")
    buckets = max(1, placed.count() // (shards * BUCKET_ROWS))
    placed = placed.withColumn("_bucket", F.pmod("_bucket", F.lit(buckets)))
    within = W.partitionBy("shard", "_bucket")
    numbered = placed.withColumn("slot", F.row_number().over(within.orderBy(key)) - 1)
    sizes = placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("shard", "_bucket", (F.sum("_rows").over(
        W.partitionBy("shard").orderBy("_bucket")) - F.col("_rows")).alias("_before"))
    return (numbered.join(before, ["shard", "_bucket"])
            .withColumn("slot", F.col("slot") + F.col("_before")).drop("_bucket", "_before"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, ``shard=<n>``."""
    placed.write.partitionBy("shard").parquet(path)
