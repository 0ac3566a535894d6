"""A Merkle manifest of a dataset: digests that prove every row unchanged.

Each row is a leaf. The leaves of a group, in order, form a tree in which up to
``FANOUT`` consecutive nodes have one parent; the roots of all groups form one
more tree, whose root stands for the whole dataset.

Trees are stored as blocks, each an aligned subtree of ``HEIGHT`` steps. A block
keeps its nodes in van Emde Boas order: the upper half of its levels first, then
each lower subtree, split in the same way. The way from a leaf to the root thus
touches few stretches of memory, whatever their size, and a node's place follows
from arithmetic alone. The roots of the blocks are the leaves of the next blocks,
so no task ever holds more than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.plans.storage import materialize

#: Nodes under one parent. A place among them is written as one hexadecimal digit.
FANOUT = 16
#: Steps from a block's leaves to its root.
HEIGHT = 3
BLOCK = FANOUT ** HEIGHT


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' texts, each after its length in bytes and a colon; a null is a dash."""
    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(framed, columns)), 256))


def size_of(levels: int) -> int:
    """Nodes of a full subtree."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of one depth in a subtree stored in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FANOUT ** (depth - upper)
    return (size_of(upper) + index // width * size_of(levels - upper)
            + address(levels - upper, depth - upper, index % width))


def levels_for(leaves: int) -> int:
    """Levels of a block in a tree with so many leaves: a small tree is one block of its own height."""
    levels = 1
    while FANOUT ** (levels - 1) < min(leaves, BLOCK):
        levels += 1
    return levels


def build_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes of a block at their places, from its leaves' digests, one row of 32 bytes each."""
    nodes = np.zeros((size_of(levels), 32), np.uint8)
    row = leaves
    for depth in range(levels - 1, -1, -1):
        nodes[address(levels, depth, np.arange(len(row)))] = row
        if depth:
            text, run = row.tobytes().hex().encode(), 64 * FANOUT
            row = np.frombuffer(b"".join(sha256(text[i:i + run]).digest() for i in range(0, len(text), run)),
                                np.uint8).reshape(-1, 32)
    return nodes


def sibling_steps(nodes: np.ndarray, levels: int, leaves: int) -> Iterator[list[str]]:
    """For each leaf its steps to the block's root: its place among its siblings, then their digests."""
    runs = []
    for depth in range(levels - 1, 0, -1):
        text = nodes[address(levels, depth, np.arange(leaves))].tobytes().hex()
        runs.append([text[i:i + 64 * FANOUT] for i in range(0, len(text), 64 * FANOUT)])
        leaves = len(runs[-1])
    for leaf in range(len(runs[0]) * FANOUT if runs else 1):
        steps, index = [], leaf
        for run in runs:
            index, place = divmod(index, FANOUT)
            steps.append(f"{place:x}{run[index][:64 * place]}{run[index][64 * place + 64:]}")
        yield steps


def climb(digest: str, steps: list[str]) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for step in steps:
        at = 1 + 64 * int(step[0], 16)
        digest = sha256(f"{step[1:at]}{digest}{step[at:]}".encode()).hexdigest()
    return digest


@dataclass(frozen=True)
class Manifest:
    """``rows`` with their place in their group's tree, and the blocks of all trees, lowest first."""

    rows: DataFrame
    groups: list[DataFrame]
    top: list[DataFrame]


_BLOCKS = "tree string, block long, size long, leaves int, levels int, nodes binary, digest binary"


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a row in its tree, and ``size``, the tree's rows; no task holds a whole tree."""
    keys = ["tree", *order, "tie"]
    rows = rows.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))  # spreads rows of equal order
    rows = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
                       .withColumn("line", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("part", F.shiftright("line", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = W.partitionBy("tree")
    shifts = parts.select("tree", "part", F.sum("held").over(tree).alias("size"), (
        F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"))
    return rows.join(shifts, ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _write_block(table: pa.Table) -> pa.Table:
    table = table.take(pc.sort_indices(table["at"]))
    size = table["size"][0].as_py()
    levels = levels_for(size)
    leaves = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
    nodes = build_block(leaves, levels)
    return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "size": [-(-size // BLOCK)],
                     "leaves": pa.array([len(leaves)], pa.int32()), "levels": pa.array([levels], pa.int32()),
                     "nodes": [nodes.tobytes()], "digest": [nodes[0].tobytes()]})


def _build(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves (tree, at, size, digest), then over the blocks' roots, until each tree has one root."""
    levels = []
    while not levels or (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        cut = leaves.select("tree", "at", "size", "digest", F.expr(f"at div {BLOCK}").alias("block"))
        levels.append(materialize(cut.groupBy("tree", "block").applyInArrow(_write_block, _BLOCKS), "blocks"))
        leaves = levels[-1].withColumnRenamed("block", "at")
    return levels


def build_manifest(rows: DataFrame, group: str, order: str, digest: Column, found: Column | None = None) -> Manifest:
    """Manifest of ``rows`` by their ``digest`` (see ``row_digest``).

    Groups are ordered by name, null first, and rows within a group by ``order``,
    null first, then by digest, so repeated rows are leaves of their own.
    ``found`` is a later digest of the same row, to be checked; by default the
    same one. The rows' own columns are kept whatever their names. An empty table
    has a manifest without blocks.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), digest.alias("digest"),
                         (digest if found is None else found).alias("found"), F.struct(*rows.columns).alias("row"))
    leaves = materialize(_numbered(leaves, ["order", "digest"]).drop("order"), "leaves")
    groups = _build(leaves)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest")
    roots = materialize(_numbered(roots, ["order"]), "roots")
    return Manifest(leaves, [*groups, roots], _build(roots))


_PATHS = "tree string, block long, path string, subroot string, root string"


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path to the root for every leaf of each block, from the path of the block's own root."""
    for batch in batches:
        for b in batch.to_pylist():
            nodes = np.frombuffer(b["nodes"], np.uint8).reshape(-1, 32)
            steps = sibling_steps(nodes, b["levels"], b["leaves"])
            above = [b["path"]] if b["path"] else []
            paths = [".".join(s + above) for _, s in zip(range(b["leaves"]), steps, strict=False)]
            first, many = b["block"] * BLOCK, len(paths)
            yield pa.record_batch([pa.array([b["tree"]] * many, pa.string()), pa.array(range(first, first + many), pa.int64()),
                                   pa.array(paths, pa.string()), pa.array([b["subroot"]] * many, pa.string()),
                                   pa.array([b["root"]] * many, pa.string())], ["tree", "block", "path", "subroot", "root"])


def _down(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the lowest of ``levels``' leaves, from those of the highest blocks' roots."""
    for blocks in reversed(levels):
        paths = materialize(blocks.select("tree", "block", "leaves", "levels", "nodes").join(paths, ["tree", "block"])
                            .mapInArrow(_expand, _PATHS), "paths")
    return paths


def _check_block(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Every row of a block with its proof and the root that its present digest leads to."""
    block = blocks.to_pylist()[0]
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
    above = block["path"].split(".") if block["path"] else []
    rows = rows.take(pc.sort_indices(rows["at"]))
    proofs, folded = [], []
    for found, steps in zip(rows["found"].to_pylist(), sibling_steps(nodes, block["levels"], block["leaves"]), strict=False):
        steps += above
        proofs.append(sha256("".join(s[1:] for s in steps).encode()).hexdigest())
        folded.append(climb(found.hex(), steps))
    many = len(proofs)
    return pa.table({"row": rows["row"], "leaf": [d.hex() for d in rows["digest"].to_pylist()],
                     "subroot": [block["subroot"]] * many, "root": [block["root"]] * many, "proof_sha256": proofs, "folded_root": folded})


def check_rows(manifest: Manifest) -> DataFrame:
    """Every row's proof, and whether the digest found for it still leads to the manifest's root.

    Returns ``row`` (all columns of the row), leaf, subroot, root, proof_sha256
    (over the siblings' digests up to the root), folded_root and verified.
    """
    *groups, roots = manifest.groups
    ends = manifest.top[-1].select("tree", "block", F.lit("").alias("path"), F.lit("").alias("subroot"),
                                   F.lower(F.hex("digest")).alias("root"))
    ways = _down(manifest.top, ends).withColumnRenamed("block", "at").select("at", "path", "root")
    ways = roots.join(ways, "at").select(F.col("order").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
                                         F.lower(F.hex("digest")).alias("subroot"), "root")
    blocks = groups[0].select("tree", "block", "leaves", "levels", "nodes").join(_down(groups[1:], ways), ["tree", "block"])
    rows = manifest.rows.select("tree", F.expr(f"at div {BLOCK}").alias("block"), "at", "digest", "found", "row")
    kind = manifest.rows.schema["row"].dataType.simpleString()
    checked = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _check_block, f"row {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
