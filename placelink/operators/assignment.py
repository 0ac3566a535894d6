"""One-to-one assignment from ranked claims.

Both sides rank claims by the same order, so the stable assignment is unique: a
claim is granted when it is the best one left for both its sides, which then
leave the market with all their other claims. Every round grants at least the
best claim of all, and usually most of those that can be granted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.plans.storage import materialize


def stable_assignment(claims: DataFrame, left: str, right: str, better_first: list[Column]) -> DataFrame:
    """The granted ones of ``claims``: at most one per ``left`` and per ``right`` value.

    ``better_first`` orders claims, the best lowest, and must tell all of them apart.
    """
    open_claims = materialize(claims.withColumn("_order", F.struct(*better_first)), "claims")
    granted = open_claims.limit(0)
    while not open_claims.isEmpty():
        firsts = [materialize(open_claims.groupBy(side).agg(F.min("_order").alias("_order")), "firsts") for side in (left, right)]
        won = materialize(open_claims.join(firsts[0], [left, "_order"], "left_semi")
                          .join(firsts[1], [right, "_order"], "left_semi"), "granted")
        granted = granted.unionByName(won)
        open_claims = materialize(open_claims.join(won.select(left), left, "left_anti")
                                  .join(won.select(right), right, "left_anti"), "claims")
    return granted.drop("_order")
