"""Joins of moments with the state that was valid then.

States of one key follow each other in time. A key may have very many of them,
or very many rows that ask for its state, so nothing here gathers a whole key:
rows and states meet within one day, and each day hands its last state on to the
next ones as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.plans.storage import materialize


def as_of(rows: DataFrame, states: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Add ``state``: the last of ``states`` with the row's ``key`` that began at or before ``at``.

    ``states`` has the key, ``since`` and ``values``; the added column is a struct
    of ``since`` and the values, null where nothing had begun.
    """
    marks = states.select(key, F.col("since").alias(at), F.struct("since", *values).alias("state"))
    both = (rows.withColumn("_asks", F.lit(True)).unionByName(marks, allowMissingColumns=True)
            .withColumn("_day", F.to_date(at)))
    before = W.partitionBy(key, "_day").orderBy(at, F.col("_asks").isNotNull()).rowsBetween(W.unboundedPreceding, 0)
    days = W.partitionBy(key).orderBy("_day").rowsBetween(W.unboundedPreceding, -1)
    last = materialize(both.groupBy(key, "_day").agg(F.max("state").alias("state"))
                       .select(key, "_day", F.last("state", ignorenulls=True).over(days).alias("_earlier")), "last-states")
    found = both.withColumn("state", F.last("state", ignorenulls=True).over(before)).where("_asks")
    return (found.join(last, [key, "_day"]).withColumn("state", F.coalesce("state", "_earlier"))
            .drop("_asks", "_day", "_earlier"))


def running_counts(changes: DataFrame, key: str) -> DataFrame:
    """(key, since, n): how many rows are alive from each moment on, from changes (key, since, delta)."""
    moments = materialize(changes.groupBy(key, "since").agg(F.sum("delta").alias("delta"))
                          .withColumn("_day", F.to_date("since")), "changes")
    days = W.partitionBy(key).orderBy("_day")
    earlier = materialize(moments.groupBy(key, "_day").agg(F.sum("delta").alias("_sum"))
                          .select(key, "_day", (F.sum("_sum").over(days) - F.col("_sum")).alias("_earlier")), "counts")
    within = F.sum("delta").over(W.partitionBy(key, "_day").orderBy("since"))
    return moments.withColumn("n", within).join(earlier, [key, "_day"]).select(
        key, "since", (F.col("n") + F.col("_earlier")).alias("n"))
