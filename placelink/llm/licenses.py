"""License scan: which licence a file states, or inherits from its directory.

SPDX tags are taken at their word. Otherwise the passages of a file that speak of
licences, with their lines joined, are compared with short notices and standard
headers, and its comment blocks and the whole file with full licence texts, by the
cosine of their TF-IDF vectors; words that many such files share weigh little. A
file without a licence of its own takes that of the licence file in its nearest
ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.plans.storage import materialize

#: Notices by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD style license. Redistribution and use in source and "
                    "binary forms, with or without modification, are permitted",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution International",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial International",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
#: The shortest usual notices; the longer ones above weigh too much against them.
BRIEF = {"MIT": "Released under the MIT License", "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
         "CC-BY-4.0": "Licensed under CC BY 4.0", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0"}
_GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_CREATIVE = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
             "this Creative Commons {} 4.0 International Public License (\"Public License\").")
#: Opening paragraphs of the standard headers, by SPDX identifier.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0": _GNU.format("program", "General Public License", 3),
    "GPL-2.0": _GNU.format("program", "General Public License", 2),
    "LGPL-3.0": _GNU.format("library", "Lesser General Public License", 3),
    "LGPL-2.1": _GNU.format("library", "Lesser General Public License", 2.1),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": _CREATIVE.format("Attribution"),
    "CC-BY-NC-4.0": _CREATIVE.format("Attribution-NonCommercial"),
}
NOTICE = r"(?i)licen[sc]e|copyright|spdx|permission is hereby|public domain|redistribution and use"
LICENCE_FILES = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(\.[a-z]+)?$"
_WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)?")
_NOTICE = re.compile(NOTICE)
_COMMENT = re.compile(r"^\s*(?:#+|//+|/?\*+/?|;+|--+|%+|<!--|\"{3})\s?|\s*(?:\*+/|-->)\s*$")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", re.I)


def full_texts() -> dict[str, str]:
    """Whole licence texts by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(
        (package_files("placelink.llm") / "license_texts").iterdir(), key=lambda f: f.name)}


def tagged_license(text: str, known: dict[str, str]) -> str | None:
    """The licence expression of the first SPDX tag; versions 'only' and 'or later' go by the licence's name."""
    found = _TAG.search(text)
    if not found:
        return None
    words = found[1].split("--")[0].replace("(", " ( ").replace(")", " ) ").split()
    names = [known.get(re.sub(r"(-only|-or-later|\+)$", "", w.lower()), w) for w in words]
    return " ".join(names).replace("( ", "(").replace(" )", ")") or None


def passages(text: str) -> tuple[set[str], set[str], set[str]]:
    """(lines that speak of licences, these joined with the lines around them, comment blocks with them and the whole text)."""
    raw = text.splitlines()
    lines = [_COMMENT.sub("", line).strip() for line in raw]
    spoken = [i for i, line in enumerate(lines) if _NOTICE.search(line)]
    joined = {" ".join(lines[max(0, i - before):i + after]) for i in spoken for before in (0, 1) for after in (1, 2, 3)}

    def runs(inside: list[bool]) -> Iterator[str]:
        """Lines of each run that holds a line that speaks of licences."""
        end = 0
        for i in spoken:
            if i >= end and inside[i]:
                start = end = i
                while start and inside[start - 1]:
                    start -= 1
                while end < len(lines) and inside[end]:
                    end += 1
                yield " ".join(lines[start:end])

    joined.update(runs([bool(line) for line in lines]))
    return {lines[i] for i in spoken}, joined, {" ".join(lines), *runs([bool(_COMMENT.match(line)) for line in raw])}


def _pairs(text: str) -> Counter:
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:], strict=False))


def scan_licenses(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
                  least: float = 0.5) -> DataFrame:
    """(key, path, license, score, origin, inherited_from) for every row.

    ``origin`` is 'own' where the file's notice reaches the cosine ``least``,
    'inherited' where an ancestor directory has a licence file that does, else
    null. A null text has no notice, a null path no ancestors. Of several
    licence files in one directory the best match counts, then the first name.
    Repeated rows are judged alike and all returned; other columns are not read.
    """
    words = [(name, Counter(_WORD.findall(notice.lower()))) for name, notice in
             [*TEMPLATES.items(), *BRIEF.items(), *HEADERS.items()]]
    known = sorted(set().union(*(counts for _, counts in words)))
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"),
                        F.when(F.col(text).rlike(NOTICE), F.col(text)).otherwise("").alias("notice"))
    noticed = rows.where("notice != ''")
    # how many files that speak of licences hold each word of the templates
    spread = noticed.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("notice"), F.lit(_WORD.pattern), F.lit(0)))).alias("word")).where(F.col("word").isin(known))
    seen = {r["word"]: r["files"] for r in spread.groupBy("word").agg(F.count(F.lit(1)).alias("files")).collect()}
    total = noticed.count()
    weight = {w: math.log((1 + total) / (1 + seen.get(w, 0))) + 1 for w in known}

    whole = {name: _pairs(content) for name, content in full_texts().items()}
    held = Counter(pair for counts in whole.values() for pair in counts)
    pair_weight = {pair: math.log((1 + len(whole)) / (1 + n)) + 1 for pair, n in held.items()}
    # a pair of words that no licence has counts in full, so that running text is not taken for a licence
    other = math.log(1 + len(whole)) + 1

    def vector(counts: Counter, weights: dict, unknown: float = 0.0) -> dict:
        own = {w: n * weights.get(w, unknown) for w, n in counts.items()}
        size = math.sqrt(sum(x * x for x in own.values())) or 1.0
        return {w: x / size for w, x in own.items() if x}

    notices = [(name, vector(counts, weight)) for name, counts in words]
    texts = [(name, vector(counts, pair_weight)) for name, counts in whole.items()]
    identifiers = {name.lower(): name for name in [*TEMPLATES, *HEADERS, *whole]}

    def best(content: str) -> tuple[str | None, float]:
        """The licence that a tag names, else the best template for any passage."""
        tagged = tagged_license(content, identifiers)
        if tagged:
            return tagged, 1.0
        found: tuple[str | None, float] = (None, 0.0)
        alone, joined, long = passages(content)
        # words that no notice has do not count within a line, but they tell joined lines of running text from a notice
        compared = [(vector(Counter(_WORD.findall(p.lower())), weight, unknown), notices)
                    for group, unknown in ((alone, 0.0), (joined, 2.0)) for p in group]
        for own, templates in compared + [(vector(_pairs(p), pair_weight, other), texts) for p in long]:
            for name, template in templates:
                cosine = sum(x * template.get(w, 0.0) for w, x in own.items())
                if cosine > found[1] + 1e-9:
                    found = name, cosine
        return found

    @F.pandas_udf("license string, score double")
    def match(notices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(n) if n else (None, 0.0) for n in notices], columns=["license", "score"])

    matched = materialize(rows.withColumn("_match", match("notice")).select(
        "key", "path", F.when(F.col("_match.score") >= least, F.col("_match.license")).alias("license"), "_match.score"), "matched")
    folder = F.regexp_replace("path", "[^/]*$", "")
    given = materialize(matched.where(F.col("path").rlike(LICENCE_FILES) & F.col("license").isNotNull()).groupBy(folder.alias("folder"))
                        .agg(F.min(F.struct(-F.col("score"), "path", "license")).alias("file"))
                        .select("folder", F.col("file.path").alias("from"), F.col("file.license").alias("given")), "given")
    # the ancestors of each directory, once however many files it holds
    folders = matched.where("license is null and path is not null").select(folder.alias("own")).distinct()
    parts = F.split("own", "/")
    ancestors = folders.select("own", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.concat(
        F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))).alias("folder"))
    nearest = materialize(ancestors.join(given, "folder").groupBy("own").agg(
        F.max_by(F.struct("given", "from"), F.length("folder")).alias("up")), "nearest")
    found = matched.withColumn("own", F.when(F.col("license").isNull(), folder)).join(nearest, "own", "left")
    return found.select(
        F.col("key").alias(key), "path", F.coalesce("license", "up.given").alias("license"), "score",
        F.when(F.col("license").isNotNull(), "own").when(F.col("up").isNotNull(), "inherited").alias("origin"),
        F.col("up.from").alias("inherited_from"))
