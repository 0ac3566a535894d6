"""Connected components of records linked by shared keys.

Records sharing a key value are linked to that group's smallest record id
(a star), never pairwise, so the edge count is linear in the records however
large a group is. Components come from alternating two steps until nothing
changes: every record's neighbours are tied to its smallest neighbour, then
every edge skips to its lower end's own smallest neighbour. Paths halve each
time, so a chain of n records needs about log2(n) rounds. The minima and the
edges are written to the shared folder between steps: lineage stays one step
deep, and joins against a written table can be split where one record has very
many neighbours.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.plans import storage


def star_edges(records: DataFrame, id_col: str, keys: list[Column]) -> DataFrame:
    """Edges (src, dst) from each record to the smallest id sharing a key.

    ``keys`` are link keys; a null key links nothing.
    """
    parts = []
    for k in keys:
        keyed = records.select(F.col(id_col).alias("id"), k.alias("_k")).where(F.col("_k").isNotNull())
        # written, so that Spark can split the records of a frequent key in the join
        centers = storage.materialize(keyed.groupBy("_k").agg(F.min("id").alias("center")), "centers")
        parts.append(keyed.join(centers, "_k").where(F.col("id") != F.col("center"))
                     .select(F.col("id").alias("src"), F.col("center").alias("dst")))
    return reduce(DataFrame.unionByName, parts).distinct()


def component_labels(edges: DataFrame, work_dir: str) -> DataFrame:
    """(id, component) for every id with an edge; component is the smallest id reachable.

    ``edges`` has columns src and dst in any order and direction.
    """
    spark = edges.sparkSession
    run = f"{work_dir.rstrip('/')}/components-{uuid.uuid4().hex}"

    def lowest(table: DataFrame, name: str) -> DataFrame:
        return storage.cut_lineage(spark, table.groupBy("hi").agg(F.min("lo").alias("least")), f"{run}/{name}")

    def fingerprint(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    links = storage.cut_lineage(
        spark, edges.where("src != dst").select(F.greatest("src", "dst").alias("hi"),
                                                F.least("src", "dst").alias("lo")).distinct(), f"{run}/links-0")
    before, step = fingerprint(links), 0
    while before[0]:
        step += 1
        least = lowest(links, f"near-{step}")
        tied = (links.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                .unionByName(least.withColumnRenamed("least", "lo")).distinct())
        tied = storage.cut_lineage(spark, tied, f"{run}/tied-{step}")
        parent = lowest(tied, f"far-{step}").select(F.col("hi").alias("lo"), "least")
        links = storage.cut_lineage(
            spark, tied.join(parent, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo")).distinct(),
            f"{run}/links-{step}")
        after = fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)


def connected_components(records: DataFrame, id_col: str, edges: DataFrame, work_dir: str) -> DataFrame:
    """(id_col, cluster_id, cluster_size): cluster_id is the smallest id of the component."""
    labels = component_labels(edges, work_dir)
    found = (records.select(F.col(id_col).alias("id")).join(labels, "id", "left")
             .select("id", F.coalesce("component", "id").alias("cluster_id")))
    sizes = storage.materialize(labels.groupBy(F.col("component").alias("cluster_id")).agg(F.count(F.lit(1)).alias("_n")), "sizes")
    return (found.join(sizes, "cluster_id", "left")
            .select(F.col("id").alias(id_col), "cluster_id", F.coalesce("_n", F.lit(1)).alias("cluster_size")))
