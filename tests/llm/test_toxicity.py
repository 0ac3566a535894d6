"""The toxicity classifier on held-out texts, all made up for the tests: its insults are invented words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelink.llm.toxicity import corrected_risk, fit_toxicity, text_features, toxicity


def invented_texts(count, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeimnort") for _ in range(5)) for _ in range(400)]
    insults = ["grubblik", "snarfo", "plövk"]
    rows = []
    for i in range(count):
        text, bad = [rng.choice(words) for _ in range(rng.randint(5, 80))], rng.random() < 0.15
        for _ in range(rng.randint(1, 3) if bad else 0):
            text.insert(rng.randrange(len(text)), rng.choice(insults).upper() + rng.choice(["", "!", "s"]))
        rows.append((i, " ".join(text), bad))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = invented_texts(3000, 1)
    docs = spark.createDataFrame([*rows, (None, None, None), (9999, "", None), (9999, "", None)], "doc_id long, text string, toxic boolean")
    learned = docs.where("doc_id % 3 != 1")
    # only half of the toxic texts are confirmed
    model = fit_toxicity(learned, docs.where("toxic and doc_id % 2 = 0 and doc_id % 3 != 1").select("doc_id"), 0.15)
    found = docs.select("*", toxicity(F.col("text"), model, spark).alias("score")).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.toxic is not None and r.doc_id % 3 == 1]
    assert np.mean([r.score >= 0.7 for r in held if r.toxic]) > 0.9
    assert np.mean([r.score >= 0.7 for r in held if not r.toxic]) < 0.02
    assert len({r.score for r in found if not r.text}) == 1


def test_without_examples_the_prior_is_the_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        model = fit_toxicity(rows, docs.limit(0).select("doc_id"), 0.1)
        scores = [r[0] for r in docs.select(toxicity(F.col("text"), model, spark)).collect()]
        assert len(set(scores)) == 1 and scores[0] < 0.7


def test_slope_of_the_corrected_risk():
    rng = np.random.default_rng(0)
    toxic = np.arange(12) < 4
    for shift in (0.0, -6.0):  # the second makes unlabelled texts look harmless beyond what the prior allows
        logits = rng.normal(0, 1, 12) + np.where(toxic, -shift, shift)
        risk, slope = corrected_risk(logits, toxic, 0.3)
        if shift:
            assert (slope[toxic] >= 0).all() and (slope[~toxic] <= 0).all()
        else:
            for i in range(12):
                moved = logits.copy()
                moved[i] += 1e-6
                assert (corrected_risk(moved, toxic, 0.3)[0] - risk) / 1e-6 == pytest.approx(slope[i], abs=1e-5)


def test_features_are_whole_words_and_their_beginnings():
    one, same, other, none, missing = text_features(["Grubblik, ab", "ab GRUBBLIK", "grubbels", "", None])
    assert list(one) == list(same) and len(one) == 4 and len(np.intersect1d(one, other)) == 1
    assert len(none) == len(missing) == 0
