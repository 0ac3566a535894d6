"""Groups of records that share values, by label propagation.

Every record starts in a group of its own and moves, round by round, to the
group with which it shares most. A value held by ``h`` records weighs
``1,000,000 / h²``, rounded down, so values with more than 1,000 holders weigh
nothing and are left out. That bounds the groups a record is compared with,
however common a value is. Records meet the groups of a value as counts, never
each other.

A record need not meet all groups of its most common value. Of those that it
shares nothing else with, only the one with most members there can be its best.
The groups of its rarer values are all compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.plans.storage import materialize


def weighted_values(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """(id, value, weight, common, common_weight) for every value that counts; null and empty ones do not.

    Each column is a kind of its own. Values are numbered; ``common`` is the most common value of the record.
    """
    kinds = [F.struct(F.lit(i).alias("kind"), F.col(c).alias("text")) for i, c in enumerate(values)]
    held = materialize(records.select(F.col(key).alias("id"), F.explode(F.array(*kinds)).alias("text"))
                       .where("text.text != ''").distinct(), "held")
    weights = materialize(held.groupBy("text").agg(F.count(F.lit(1)).alias("holders"))
                          .where("holders between 2 and 1000")
                          .select("text", F.monotonically_increasing_id().alias("value"),
                                  F.expr("1000000 div (holders * holders)").alias("weight")), "weights")
    first = F.min(F.struct("weight", "value")).over(Window.partitionBy("id"))
    return materialize(held.join(weights, "text").withColumn("first", first).select(
        "id", "value", "weight", F.col("first.value").alias("common"), F.col("first.weight").alias("common_weight")), "weighted")


def group_scores(placed: DataFrame, members: DataFrame) -> DataFrame:
    """(id, group, other, score): the group each record shares most with is among these, with its full score.

    ``members`` counts the holders (n) of each value in each group (other).
    """
    def without_self(n: str) -> Column:
        return F.col(n) - (F.col("other") == F.col("group")).cast("int")

    rarer = (placed.where("value != common").join(members, "value").groupBy("id", "group", "other", "common", "common_weight")
             .agg(F.sum(F.col("weight") * without_self("n")).alias("rarer")))
    there = members.select(F.col("value").alias("common"), "other", F.col("n").alias("more"))
    full = rarer.join(there, ["common", "other"], "left").select(
        "id", "group", "other", (F.col("rarer") + F.coalesce(F.col("common_weight") * without_self("more"), F.lit(0))).alias("score"))
    # two groups, since the first may be the record's own
    place = F.row_number().over(Window.partitionBy("value").orderBy(F.desc("n"), "other"))
    largest = members.withColumn("place", place).where("place <= 2").drop("place")
    common = placed.where("value = common")
    own = common.join(members.withColumn("group", F.col("other")), ["value", "group"])
    return reduce(DataFrame.unionByName, [full, *[
        rows.select("id", "group", "other", (F.col("weight") * without_self("n")).alias("score"))
        for rows in (common.join(largest, "value"), own)]])


def _choice(own: Column, best: Column, odd: bool) -> Column:
    """The group of a record after a round; in odd rounds groups only move to smaller names, so that pairs do not swap for ever."""
    return F.when(best < own, best).otherwise(own) if odd else best


def shared_value_groups(records: DataFrame, key: str, values: list[str], rounds: int = 20) -> DataFrame:
    """(key, group_id, group_size) of every record after ``rounds`` rounds.

    A group is named by the key of one of its first members. In each round all
    records choose at once, by the groups before it: the group whose other
    members share the most weight, ties to the smallest name. Rounds that could
    change nothing more are left out. Keys must be unique texts.
    """
    held = weighted_values(records, key, values)
    groups = materialize(held.select("id", F.col("id").alias("group")).distinct(), "groups-0")
    for step in range(1, rounds + 1):
        placed = materialize(held.join(groups, "id"), "placed")
        members = materialize(placed.groupBy("value", F.col("group").alias("other")).agg(F.count(F.lit(1)).alias("n")), "members")
        best = group_scores(placed, members).where("score > 0").groupBy("id", "group").agg(
            F.min(F.struct(-F.col("score"), F.col("other").alias("name"))).alias("best"))
        chosen = materialize(best.select("id", F.col("group").alias("before"),
                                         _choice(F.col("group"), F.col("best.name"), step % 2 == 1).alias("group")), f"groups-{step}")
        groups = chosen.select("id", "group")
        # an even round allows every move that an odd one does
        if step % 2 == 0 and chosen.where("group != before").isEmpty():
            break
    # every value left has two holders at least, so every record above has a score in each round
    named = materialize(records.select(F.col(key)).join(groups.withColumnRenamed("id", key), key, "left")
                        .select(key, F.coalesce("group", key).alias("group_id")), "named")
    sizes = materialize(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "sizes")
    return named.join(sizes, "group_id").select(key, "group_id", "group_size")
