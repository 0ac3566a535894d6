"""Vector links and licence scans against brute force, on rows made up for the tests."""

import textwrap

import numpy as np

from placelink.llm.licenses import BRIEF, HEADERS, TEMPLATES, full_texts, scan_licenses
from placelink.llm.vector_graph import GraphSettings, near_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1, (300, 16))
    near = centres[rng.integers(0, 40, 500)] + rng.normal(0, 0.12, (500, 16))
    vectors = [v.tolist() for v in np.vstack([centres, near])] + [near[0].tolist()] * 60
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id int")
    found = {r.vec_id: r for r in near_vectors(rows, settings=GraphSettings(shard_rows=200)).collect()}
    units = np.array(vectors[:-6]) / np.linalg.norm(vectors[:-6], axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    exact = linked.sum(1) - 1
    assert len(found) == len(vectors) and all(found[i].n_links <= n for i, n in enumerate(exact))
    assert sum(found[i].n_links for i in range(len(exact))) >= 0.95 * exact.sum()
    assert found[0].audited_recall >= 0.9
    for i in range(len(exact)):
        assert linked[i].any() and found[found[i].component_id].kept
    for i in range(len(exact), len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert near_vectors(rows.limit(0)).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(1)
    group = rng.normal(0, 1, 32) + rng.normal(0, 0.2, (1500, 32))
    vectors = np.vstack([group, rng.normal(0, 1, (1500, 32))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(rows, settings=GraphSettings(shard_rows=100, block_rows=400)).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (units @ units.T >= 0.95).sum(1) - 1
    assert exact[:1500].mean() > 500 and all(found[i].n_links <= n for i, n in enumerate(exact))
    assert sum(r.n_links for r in found.values()) >= 0.98 * exact.sum()
    assert len({found[i].component_id for i in range(1500) if exact[i]}) == 1


def test_licences_are_read_or_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", TEMPLATES["MIT"]), ("a/b/COPYING", "x\n" + TEMPLATES["GPL-3.0"]), ("a/b/c/d.txt", "no word of it"),
            ("a/e.txt", None), ("a/b/f.txt", TEMPLATES["Apache-2.0"] + "\nmore"), ("g.txt", ""), (None, "text"),
            ("ab/h.txt", "the licence to drive was lost on a long and winding road"), ("a/e.txt", None)]
    files = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, path string, text string, license int")
    found = {r.doc_id: (r.license, r.origin, r.inherited_from) for r in scan_licenses(files).collect()}
    own, none = ("own", None), (None, None, None)
    assert found == {0: ("MIT", *own), 1: ("GPL-3.0", *own), 2: ("GPL-3.0", "inherited", "a/b/COPYING"),
                     3: ("MIT", "inherited", "a/LICENSE"), 4: ("Apache-2.0", *own), 5: none, 6: none, 7: none,
                     8: ("MIT", "inherited", "a/LICENSE")}
    assert scan_licenses(files.limit(0)).count() == 0


def test_whole_texts_wrapped_headers_and_tags_are_read(spark):
    rows = [(name, f"{name}/LICENSE", content) for name, content in full_texts().items()]
    for name, header in HEADERS.items():
        comment = "\n".join(f"# {line}" for line in textwrap.wrap(header, 60))
        rows.append((name, "x.py", f"#!/bin/python\n# Copyright (C) 2020 Some One\n#\n{comment}\n\nprint(1)\n"))
    rows += [(name, "y.txt", f"some words before\n{notice}.\nand after") for name, notice in BRIEF.items()]
    mit = "\n".join(f" * {line}" for line in full_texts()["MIT"].splitlines())
    rows += [("MIT", "a.c", f"/*\n{mit}\n */\n" + "int next(int a) { return a + 1; }\n" * 300),
             ("MIT", "b.c", "/* SPDX-License-Identifier: MIT */"), ("GPL-3.0", "c.c", "// SPDX-License-Identifier: GPL-3.0-only\nint a;"),
             ("BSD-3-Clause", "d.py", "# SPDX-License-Identifier: BSD-3-Clause"),
             ("MIT OR Apache-2.0", "e.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0"), ("GPL-2.0", "GPL-2.0/f.txt", "no word of it")]
    files = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in scan_licenses(files).collect()}
    assert [(r[1], found[i]) for i, r in enumerate(rows)] == [(r[1], r[0]) for r in rows]
