"""Operators on documents against brute force, on small rows made up for the tests."""

import itertools
import random
import re

import numpy as np

from placelink.llm.jaccard import similar_documents
from placelink.llm.quality import repeated_words, score_quality
from placelink.llm.sharding import assign_shards, jump_hash
from placelink.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts(count=60, seed=3):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß日") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "x " * 500]
    while len(texts) < count:
        texts.append(" ".join(rng.choice(vocabulary) for _ in range(rng.choice([2, 40, 120]))))
        for edits in (0, 1, 3):  # copies with a few words exchanged
            words = texts[-1].split(" ")
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper() if edits == 1 else " ".join(words))
    return texts


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size_here = min(size, len(words))
        sets.append({tuple(words[i:i + size_here]) for i in range(len(words) - size_here + 1)} if words else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_similar_documents_match_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, cls string")
    for size, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
        assert found == brute_components(texts, size, percent)


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_split_only_at_ascii_blanks():
    texts = ["a b c\x0bd", "", "é"]
    hashes, bounds, _ = word_hashes([t.encode() for t in texts])
    assert np.diff(bounds).tolist() == [len(WORD.findall(t)) for t in texts]
    assert len(set(hashes.tolist())) == 4


def test_repeated_words_match_brute_force():
    rng = random.Random(5)
    for _ in range(50):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 25))]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        assert repeated_words(word_hashes([" ".join(words).encode()])[0]) == len(covered)


def test_quality_rules_keep_prose_and_reject_noise(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(4000)]
    prose = " ".join(rng.choice(words[:int(4 * 10 ** rng.uniform(0, 3))]) for _ in range(900))
    noise = " ".join("".join(chr(rng.randint(0x4e00, 0x9fff)) for _ in range(5)) for _ in range(900))
    rows = [(1, prose, "keep me"), (2, noise, None), (3, None, None), (4, "", None), (5, prose[:60], None),
            (6, "same line again\n" * 300, None), (7, prose + " ab" * 4000, None), (7, prose + " ab" * 4000, None)]
    scored = score_quality(spark.createDataFrame(rows, "doc_id long, text string, verdict string"))
    found = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == 8 and {i for i, r in found.items() if r.kept} == {1}
    assert found[3].n_words == 0 and found[3].base_failed and found[6].n_dup_lines == 299
    assert found[2].verdict == "incompressible"


def test_shards_move_only_into_new_ones_and_slots_have_no_gaps(spark):
    keys = np.arange(20000)
    for count in (1, 2, 23, 24):
        old, new = jump_hash(keys, count), jump_hash(keys, count + 1)
        assert set(new[old != new]) <= {count}
        assert abs(np.bincount(new).max() / (len(keys) / (count + 1)) - 1) < 0.2
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, id % 500) doc_id", "id row", "'a' slot")
    placed = assign_shards(rows, "doc_id", 7).toPandas()
    assert len(placed) == 3000
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
