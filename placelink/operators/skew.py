"""Fan-out joins that stay balanced when one key holds a large share of rows.

Listings are joined back to results computed once per normalized name. A
chain name can hold a tenth or more of all listings, so a plain shuffle join
would send all of them to one task. A name with more than ``piece_rows``
listings is cut into pieces of about that size by a hash of ``listing_id``, and
its (few) name-level rows are copied once per piece. Every other name is one
piece and joins as usual.

The set of cut names is broadcast. It holds the ``MOST_HOT`` largest names at
most; any other name has less than one part in ``MOST_HOT`` of all listings,
which no task notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
MOST_HOT = 10_000


def hot_keys(counts: DataFrame, key: str, count_col: str, piece_rows: int) -> DataFrame:
    """The largest keys with more than ``piece_rows`` rows, and their number of pieces."""
    return (counts.where(F.col(count_col) > piece_rows).orderBy(F.desc(count_col), key).limit(MOST_HOT)
            .select(key, F.ceil(F.col(count_col) / piece_rows).cast("int").alias("_pieces")))


def salted_fanout_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                       spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``big`` (many rows per key) to ``small`` (few rows per key) on ``key``.

    ``hot`` lists the keys to cut (from ``hot_keys``); ``spread_by`` is a
    column of ``big`` that spreads a hot key's rows over its pieces.
    """
    pieces = F.coalesce("_pieces", F.lit(1))
    big_s = (big.join(F.broadcast(hot), key, "left")
             .withColumn(SALT, F.pmod(F.xxhash64(F.col(spread_by)), pieces).cast("int")).drop("_pieces"))
    small_s = (small.join(F.broadcast(hot), key, "left")
               .withColumn(SALT, F.explode(F.sequence(F.lit(0), pieces - 1))).drop("_pieces"))
    return big_s.join(small_s, [key, SALT], how)
