"""The recurrent model's gradients, probabilities and held-out scores, on invented text."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placelink.llm.gru import WINDOW, GatedModel, Shape, start_weights, stretches
from placelink.llm.language_model import Training, score_documents

SMALL = Shape(heads=3, words=4, tails=2, embedding=5, hidden=6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: (v + rng.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in
               start_weights(SMALL, np.arange(1, SMALL.symbols + 1)).items()}
    inputs, symbols = rng.integers(0, SMALL.symbols, (2, 7, 3))
    opens, live = rng.random((7, 3)) < 0.2, rng.random((7, 3)) < 0.9
    state = np.zeros((3, SMALL.hidden))

    def loss():
        return GatedModel(SMALL, weights).gradients(inputs, opens, symbols, live, state)[0] * live.sum()

    gradients = GatedModel(SMALL, weights).gradients(inputs, opens, symbols, live, state)[1]
    for name, values in weights.items():
        for _ in range(4):
            at = tuple(int(rng.integers(n)) for n in values.shape)
            kept = values[at]
            values[at] = kept + 1e-3
            high = loss()
            values[at] = kept - 1e-3
            low = loss()
            values[at] = kept
            assert math.isclose((high - low) / 2e-3, gradients[name][at], rel_tol=0.02, abs_tol=2e-3), name


def test_probabilities_sum_to_one_and_long_texts_carry_their_state():
    weights = start_weights(SMALL, np.ones(SMALL.symbols), seed=3)
    weights["class"] += np.random.default_rng(1).normal(0, 1, weights["class"].shape).astype(np.float32)
    model = GatedModel(SMALL, weights)
    start = np.arange(100) % SMALL.symbols
    whole = model.score([np.append(start, s).astype(np.int32) for s in range(SMALL.symbols)], 0)
    alone = model.score([start.astype(np.int32)], 0)
    assert math.isclose(np.exp(whole - alone).sum(), 1, rel_tol=1e-3)
    several = model.score([start.astype(np.int32), start[:3].astype(np.int32), start.astype(np.int32)], 0)
    assert np.allclose(several[[0, 2]], alone, rtol=1e-4)


def test_a_long_text_is_learned_whole_without_leaving_lanes_idle(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, SMALL.symbols, n).astype(np.int32) for n in (20_000, *[100] * 600)]
    parts = list(stretches(texts, 500))
    assert np.array_equal(np.concatenate([p[p >= 0] for p in parts]), np.concatenate(texts))
    assert np.array_equal(~parts[1][:WINDOW], texts[0][500 - WINDOW:500])
    learned, own = [], GatedModel.gradients
    monkeypatch.setattr(GatedModel, "gradients", lambda self, inputs, opens, symbols, live, state: (
        learned.append(live.sum()), own(self, inputs, opens, symbols, live, state))[1])
    GatedModel(SMALL, start_weights(SMALL, np.ones(SMALL.symbols))).train(texts, 0, 0.01)
    assert sum(learned) == 80_000 and len(learned) < 40


def test_held_out_scores_beat_the_unigram_base(spark):
    rng = random.Random(0)
    tongues = [[f"{a}{b}" for b in "abcdefghijklmnopqrst"] for a in "xyz"]
    texts = [" ".join(rng.choice(tongue) for _ in range(rng.randint(40, 160))) for tongue in tongues * 150]
    texts += [None, "", "never seen WORDS", "XA xa"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in score_documents(
        docs, F.col("doc_id") % 5 == 0, Shape(8, 8, 4), Training(60_000, 1, 10, 0.05)).collect()}
    assert len(rows) == len(texts)
    tokens = {i: [*(t or "").lower().split(), "<end>"] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0
    held = [r for r in rows.values() if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_every_training_document_shapes_the_network(spark):
    # two words always come in pairs, in a corpus many times larger than one portion
    rng = random.Random(1)
    pairs = [f"{a}{b} {b}{a}" for a in "abcdefgh" for b in "stuvwxyz"]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(pairs) for _ in range(100))) for i in range(600)], "doc_id long, text string")
    training = Training(5_000, 2, 3, 0.05)
    workers, rounds = training.rounds(120_000)
    assert workers > training.workers and rounds > 1 and workers * rounds * 2_500 >= 120_000
    rows = score_documents(docs, F.col("doc_id") % 5 == 0, Shape(12, 12, 4), training).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.465 * sum(r.base_score for r in rows)
