"""The Merkle manifest against a plain version, on rows made up for the tests."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from placelink.llm.manifest import address, build_manifest, check_rows, row_digest, size_of


def digest(*values):
    framed = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(framed).encode()).hexdigest()


def fold(nodes, proofs):
    """Root of ``nodes``; adds to each leaf's list in ``proofs`` its siblings at every level."""
    own = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i:i + 16]
            for k, leaves in enumerate(own[i:i + 16]):
                for leaf in leaves:
                    proofs[leaf] += run[:k] + run[k + 1:]
            parents.append(sha256("".join(run).encode()).hexdigest())
            below.append([leaf for leaves in own[i:i + 16] for leaf in leaves])
        nodes, own = parents, below
    return nodes[0]


def plain_manifest(rows):
    """{(source, id, text): (leaf, subroot, proof)} and the root."""
    groups = {}
    for source, key, text in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, digest(key, text), text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots, proofs = [], {}
    for name in names:
        group = sorted(groups[name], key=lambda r: r[:3])
        proofs[name] = [[] for _ in group]
        subroots.append(fold([r[2] for r in group], proofs[name]))
        groups[name] = group
    above = [[] for _ in names]
    root = fold(subroots, above)
    found = {}
    for name, subroot, more in zip(names, subroots, above, strict=True):
        for (some, key, leaf, text), proof in zip(groups[name], proofs[name], strict=True):
            found.setdefault((name, key if some else None, text), []).append(
                (leaf, subroot, sha256("".join(proof + more).encode()).hexdigest()))
    return found, root


def test_manifest_equals_a_plain_tree(spark):
    rows = [("big", i, f"text {i}") for i in range(4100)]  # more than one block
    rows += [("one", 7, "alone"), (None, 1, None), (None, None, "no id"), ("", 3, ""), ("é", 4, "ü" * 3000)]
    rows += [("same", 5, "twice")] * 2 + [(f"s{i}", i, "x") for i in range(20)] + [("run", i, str(i)) for i in range(17)]
    table = spark.createDataFrame(rows, "source string, id long, text string").withColumn("tree", F.lit("own column"))
    changed = F.when(F.col("id") % 7 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = check_rows(build_manifest(table, "source", "id", row_digest(F.col("id"), F.col("text")),
                                      row_digest(F.col("id"), changed))).select("row.*", "*").drop("row").collect()
    expected, root = plain_manifest(rows)
    assert len(found) == len(rows)
    got = {}
    for r in found:
        got.setdefault((r.source, r.id, r.text), []).append((r.leaf, r.subroot, r.proof_sha256))
        assert r.root == root and r.tree == "own column"
        assert r.verified == (r.folded_root == root) == (r.id is None or r.text is None or r.id % 7 != 3)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "source string, id long, text string")
    assert check_rows(build_manifest(table, "source", "id", row_digest(F.col("text")))).count() == 0


def test_every_node_of_a_subtree_has_its_own_place():
    for levels in range(1, 5):
        places = np.concatenate([address(levels, d, np.arange(16 ** d)) for d in range(levels)])
        assert sorted(places) == list(range(size_of(levels)))
    # a lower subtree lies in one stretch: its root, then its leaves
    assert address(4, 2, np.array([5]))[0] + 1 == address(4, 3, np.array([80]))[0]
