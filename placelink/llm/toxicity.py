"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so there are no negative examples. The
classifiers are trained by non-negative positive-unlabelled learning (Kiryo et
al., 2017): the risk on harmless texts is that on unlabelled texts less the share
that toxic texts have in it, which the class prior gives. Where this difference
falls below zero, the classifier has begun to learn the unlabelled toxic texts by
heart, and steps back.

A text is described by the words in it and their first letters. Several
classifiers learn from the toxic texts and a part of the unlabelled ones each;
their logits are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.words import mix, portions, slabs, word_hashes

#: Everything but ASCII letters, digits and the bytes of other letters separates words.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_STEM = re.compile(rb"([^ ]{5})[^ ]+")


@dataclass(frozen=True)
class Training:
    """Bounds of the sample that the classifiers learn from, and how they learn.

    About ``toxic`` confirmed texts and ``unlabelled`` others are drawn by a hash;
    ``features`` are the words kept by each of the ``members``.
    """

    toxic: int = 6_000
    unlabelled: int = 32_000
    members: int = 4
    features: int = 4_000
    steps: int = 1_000
    rate: float = 0.05
    decay: float = 2e-5


def text_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Distinct hashes of each text's words, and of the first five bytes of longer ones."""
    plain = [(t or "").encode("utf-8", "replace").translate(_SPACED) for t in texts]
    for a, b in slabs(plain):
        words, ends, _ = word_hashes(plain[a:b])
        stems, stem_ends, _ = word_hashes([_STEM.sub(rb"\1", t) for t in plain[a:b]])
        stems = mix(stems + np.uint64(1))
        for i in range(b - a):
            yield np.unique(np.concatenate([words[ends[i]:ends[i + 1]], stems[stem_ends[i]:stem_ends[i + 1]]]))


def corrected_risk(logits: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Non-negative risk of the logits and the direction to leave them in, from toxic and unlabelled texts."""
    chance = 1 / (1 + np.exp(-logits))
    weight = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    as_toxic, as_harmless = np.logaddexp(0, -logits), np.logaddexp(0, logits)
    harmless = (weight * as_harmless)[~toxic].sum() - (weight * as_harmless)[toxic].sum()
    by_harmless = np.where(toxic, -weight, weight) * chance
    if harmless < 0:
        return (weight * as_toxic)[toxic].sum(), -by_harmless
    return (weight * as_toxic)[toxic].sum() + harmless, by_harmless + np.where(toxic, weight * (chance - 1), 0)


def telling_features(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Features that toxic texts hold clearly more or less often than unlabelled ones, sorted."""
    found, place = np.unique(features, return_inverse=True)
    held = [np.bincount(place[own], minlength=len(found)) for own in (toxic[rows], ~toxic[rows])]
    sizes = [max(toxic.sum(), 1), max((~toxic).sum(), 1)]
    mean = sum(held) / sum(sizes)
    distance = (held[0] / sizes[0] - held[1] / sizes[1]) / np.sqrt(mean * (1 - mean) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    strength = np.where((held[0] >= 3) | (held[1] >= 30), np.abs(distance), 0)
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(found[best[strength[best] > 4]])


def train_classifier(texts: list[np.ndarray], toxic: np.ndarray, prior: float,
                     training: Training) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, their weights, bias) of a logistic classifier with the least corrected risk."""
    rows, features = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    kept = telling_features(features, rows, toxic, training.features)
    at = np.minimum(np.searchsorted(kept, features), max(len(kept) - 1, 0))
    hit = kept[at] == features if len(kept) else np.zeros(len(features), bool)
    rows, at = rows[hit], at[hit]
    weights = np.zeros(len(kept) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, training.steps + 1):
        logits = np.bincount(rows, weights[at], len(texts)) + weights[-1]
        _, slope = corrected_risk(logits, toxic, prior)
        slope = np.append(np.bincount(at, slope[rows], len(kept)) + training.decay * weights[:-1], slope.sum())
        first += 0.1 * (slope - first)
        second += 0.001 * (slope * slope - second)
        weights -= training.rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return kept, weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        logits = np.full(len(texts), self.bias)
        for i, own in enumerate(text_features(texts)):
            if len(self.features) and len(own):
                at = np.minimum(np.searchsorted(self.features, own), len(self.features) - 1)
                logits[i] += self.weights[at[self.features[at] == own]].sum()
        return 1 / (1 + np.exp(-logits))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        own = [f.view(np.int64) for f in text_features(batch.column(1).to_pylist())]
        yield pa.record_batch([batch.column(0), pa.array(own, pa.list_(pa.int64()))], ["toxic", "features"])


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, training: Training = Training(),
                 key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Classifiers from the texts whose key is in ``confirmed`` and from a sample of all ``docs``.

    ``prior`` is the share of toxic texts among ``docs``. Nulls, empty texts and
    repeated rows are examples like any other. Without a confirmed text the
    model gives every text the prior as its score.
    """
    prior = min(max(prior, 0.001), 0.999)
    spark = docs.sparkSession
    ids = confirmed.select(F.col(confirmed.columns[0]).alias("key")).where("key is not null").distinct()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    drawn = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    # at most about ``toxic`` keys are broadcast
    ids = ids.where(drawn * ids.count() < training.toxic).withColumn("toxic", F.lit(True))
    again = F.pmod(F.xxhash64("key", F.octet_length("text"), F.lit(8)), F.lit(1_000_000)) / 1_000_000
    # a confirmed text can also be drawn as one of all texts
    roles = F.array_compact(F.array("toxic", F.when(again * rows.count() < training.unlabelled, F.lit(False))))
    sample = rows.join(F.broadcast(ids), "key", "left").select(F.explode(roles).alias("toxic"), "text")
    members = F.array(*map(F.lit, range(training.members)))
    # every member gets all toxic texts and its part of the others
    part = F.array(F.pmod(F.xxhash64("features"), F.lit(training.members)).cast("int"))
    dealt = sample.mapInArrow(_featured, "toxic boolean, features array<long>").withColumn(
        "member", F.explode(F.when(F.col("toxic"), members).otherwise(part)))

    def train(table: pa.Table) -> pa.Table:
        toxic = np.array(table["toxic"].to_pylist(), bool)
        texts = [np.array(f, np.int64).view(np.uint64) for f in table["features"].to_pylist()]
        known, weights, bias = train_classifier(texts, toxic, prior, training)
        return pa.table({"features": pa.array([known.view(np.int64)], pa.list_(pa.int64())),
                         "weights": pa.array([weights], pa.list_(pa.float64())), "bias": [bias]})

    found = dealt.groupBy("member").applyInArrow(train, "features array<long>, weights array<double>, bias double").collect()
    if not found:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    features, place = np.unique(np.concatenate([np.array(m.features, np.int64).view(np.uint64) for m in found]), return_inverse=True)
    weights = np.bincount(place, np.concatenate([m.weights for m in found]), len(features)) / len(found)
    return ToxicityModel(features, weights, float(np.mean([m.bias for m in found])))


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Chance, 0 to 1, that a text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return score(text)
