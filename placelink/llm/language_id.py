"""Language identification that weighs the text against what its page and its host say.

For every language the posterior combines four kinds of evidence: the text's
byte trigrams, the language that the markup declares, the suffix of the address,
and a prior for the host. How far declarations and suffixes can be trusted, and
what a host publishes, is learned from the rows themselves: each row first
counts for the languages its text suggests, and grouped sums of these shares
give the tables. A host with few pages leans on its domain, a domain with few
pages on all rows.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.words import portions, slabs
from placelink.plans.storage import materialize

BUCKETS = 1 << 14
#: Labelled texts of each language that the trigram table is fitted on, about; a language with fewer gives all.
SAMPLE_TEXTS = 20_000
#: A text says no more than so many trigrams would, as its trigrams depend on each other.
TEXT_WEIGHT = 60
#: Rows that a domain's shares count for in its hosts, and those of all rows in a domain.
PRIOR_ROWS = 20.0


@dataclass(frozen=True)
class TrigramModel:
    languages: tuple[str, ...]
    logs: np.ndarray  # bucket x language


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each trigram of all texts, where each text's trigrams start, and the total)."""
    data = np.frombuffer(b"  ".join(texts) + b"    ", np.uint8).astype(np.uint32)
    codes = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(0x9E3779B1)
    return (codes >> np.uint32(18)).astype(np.int32), np.cumsum([0, *(len(t) + 2 for t in texts)])


def fit_trigrams(labelled: DataFrame, text: str = "text", language: str = "lang") -> TrigramModel:
    """Trigram shares by language, from about ``SAMPLE_TEXTS`` labelled texts of each, chosen by a hash.

    Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language is not null and text is not null")
    texts = rows.groupBy("language").agg(F.count(F.lit(1)).alias("texts"))
    share = F.lit(1_000_000) * F.least(F.lit(1.0), SAMPLE_TEXTS / F.col("texts"))
    sample = rows.join(F.broadcast(texts.select("language", share.alias("share"))), "language").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in portions(batches):
            for label, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams, _ = _trigrams([value.lower().encode("utf-8", "replace")])
                sums[label] = sums.get(label, 0) + np.bincount(grams, minlength=BUCKETS)
        for label, counts in sums.items():
            yield pa.record_batch([pa.array([label] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(counts)],
                                  ["language", "bucket", "count"])

    found = sample.mapInArrow(count, "language string, bucket long, count long").groupBy("language", "bucket").agg(
        F.sum("count").alias("count")).toPandas()
    if found.empty:
        return TrigramModel((), np.zeros((BUCKETS, 0), np.float32))
    table = found.pivot(index="bucket", columns="language", values="count").sort_index().to_numpy(np.float64) + 0.5
    return TrigramModel(tuple(sorted(found["language"].unique())), np.log(table / table.sum(0)).astype(np.float32))


def text_shares(model: TrigramModel, texts: list[str]) -> np.ndarray:
    """Log likelihood of each text by language, tempered to at most ``TEXT_WEIGHT`` trigrams; zeros without letters."""
    found = np.zeros((len(texts), len(model.languages)))
    for a, b in slabs(texts):
        grams, starts = _trigrams([t.lower().encode("utf-8", "replace") for t in texts[a:b]])
        sums = np.add.reduceat(model.logs[grams], starts[:-1], axis=0)
        sizes = np.diff(starts)[:, None]
        found[a:b] = sums * np.minimum(1, TEXT_WEIGHT / sizes)
    found[[not any(map(str.isalpha, t)) for t in texts]] = 0
    return found


def page_parts(pages: DataFrame, url: str = "url", markup: str = "html") -> DataFrame:
    """Replace ``markup`` by text, declared, host, domain and suffix; what a page lacks is null."""
    hidden = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
    language = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", re.I)

    @F.pandas_udf("text string, declared string, host string, domain string, suffix string")
    def parts(urls: pd.Series, pages: pd.Series) -> pd.DataFrame:
        rows = []
        for address, page in zip(urls, pages, strict=True):
            try:
                host = urlsplit(address or "").hostname
            except ValueError:
                host = None
            labels = (host or "").split(".")
            said = language.search(page or "")
            rows.append((None if page is None else " ".join(html.unescape(hidden.sub(" ", page)).split()),
                         said and said[1].lower(), host, ".".join(labels[-2:]) if host else None, labels[-1] or None))
        return pd.DataFrame(rows, columns=["text", "declared", "host", "domain", "suffix"], dtype=object)

    found = pages.withColumn("_parts", parts(F.col(url).cast("string"), F.col(markup).cast("string"))).drop(markup)
    return found.withColumns({c: F.col(f"_parts.{c}") for c in ("text", "declared", "host", "domain", "suffix")}).drop("_parts")


def identify_languages(rows: DataFrame, model: TrigramModel, key: str, text: Column, declared: Column, suffix: Column,
                       host: Column, domain: Column, least: float = 0.6) -> DataFrame:
    """(key, language, probability, text_language, kept) for every row.

    ``kept``: the text has letters and the language's posterior is at least
    ``least``. A null or empty text gets the language that the other evidence
    suggests and is not kept. Null evidence is a value of its own: it says as
    much as it proves to. Repeated rows are judged alike and all returned. A
    model without languages tells nothing: every row is kept, with null results.
    """
    if not model.languages:
        none = F.lit(None).cast("string")
        return rows.select(F.col(key).alias(key), none.alias("language"), F.lit(None).cast("double").alias("probability"),
                           none.alias("text_language"), F.lit(True).alias("kept"))
    codes = range(len(model.languages))

    @F.pandas_udf("array<double>")
    def likelihoods(values: pd.Series) -> pd.Series:
        return pd.Series(list(text_shares(model, ["" if v is None else v for v in values])), dtype=object)

    none = F.lit("")
    logs = rows.select(F.col(key).alias("key"), likelihoods(text.cast("string")).alias("logs"),
                       *(F.coalesce(c.cast("string"), none).alias(n) for n, c in
                         (("declared", declared), ("suffix", suffix), ("host", host), ("domain", domain))))
    highest = F.array_max("logs")
    weights = [F.exp(F.col("logs")[k] - highest) for k in codes]
    total = reduce(Column.__add__, weights)
    seen = materialize(logs.select("*", *((w / total).alias(f"p{k}") for k, w in zip(codes, weights, strict=True))), "seen")

    def shares(name: str) -> DataFrame:
        return seen.groupBy(name).agg(*(F.sum(f"p{k}").alias(f"{name}{k}") for k in codes),
                                      F.count(F.lit(1)).alias(f"{name}_rows"))

    whole = seen.agg(F.count(F.lit(1)), *(F.sum(f"p{k}") for k in codes)).first()
    count, sums = max(whole[0], 1), [(s or 0.0) + 1e-6 for s in whole[1:]]
    # how often a language comes with this declaration or suffix, smoothed by how often any does
    for name in ("declared", "suffix"):
        table = shares(name).select(name, *(F.log((F.col(f"{name}{k}") + F.col(f"{name}_rows") / count) / (sums[k] + 1))
                                            .alias(f"{name}{k}") for k in codes))
        seen = seen.join(materialize(table, name), name)
    domains = shares("domain").select("domain", *(((F.col(f"domain{k}") + PRIOR_ROWS * sums[k] / count)
                                                   / (F.col("domain_rows") + PRIOR_ROWS)).alias(f"domain{k}") for k in codes))
    seen = seen.join(materialize(domains, "domain"), "domain").join(materialize(shares("host"), "host"), "host")
    # a row's own share is left out of its host's prior
    scores = [F.col("logs")[k] + F.col(f"declared{k}") + F.col(f"suffix{k}") + F.log(
        (F.greatest(F.col(f"host{k}") - F.col(f"p{k}"), F.lit(0.0)) + PRIOR_ROWS * F.col(f"domain{k}"))
        / (F.col("host_rows") - 1 + PRIOR_ROWS)) for k in codes]
    names = F.array(*map(F.lit, model.languages))
    found = seen.select("key", "logs", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    return found.select(
        F.col("key").alias(key), F.element_at(names, F.array_position("scores", best).cast("int")).alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("probability"),
        F.when(F.array_min("logs") < 0, F.element_at(names, F.array_position("logs", F.array_max("logs")).cast("int")))
        .alias("text_language")).withColumn("kept", F.col("text_language").isNotNull() & (F.col("probability") >= least))
