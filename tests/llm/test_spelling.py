"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random

from placelink.llm.spelling import spelling_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"a", "b", "ab", "ba", "aab", "aaaaaaaa", "aaaaaaaaa", "aaaaaaa", "𝒳yzzyxyz", "yzzyxyz", "l'été", "chain", "chian"}
    for _ in range(60):
        word = "".join(rng.choice("abéß") for _ in range(rng.randint(1, 14)))
        for _ in range(6):  # a walk of single edits
            words.add(word)
            i, how = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:i] + (rng.choice("abéß") if how else "") + word[i + (how < 2):] or "a"
    counts = {w: rng.choice([1, 2, 2, 20, 30, 300, 4000]) for w in words}
    table = spark.createDataFrame([(w, n, "?") for w, n in counts.items()] + [(None, 9, "?")], "word string, n int, root string")
    found = spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == plain_variants(counts)


def test_forms_lead_to_the_last_one(spark):
    counts = {"separat": 1, "separate": 10, "seperate": 1, "separated": 100, "separatedd": 1000, "lonely": 5}
    found = {r.word: r.root for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {w: "lonely" if w == "lonely" else "separatedd" for w in counts}


def test_no_words_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_letters(spark):
    text = "Été-long, x_wordsABC1two 漢字extraordinary" + " filler" * 3
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(word_runs("text", 6).alias("w")).collect()
    assert [r.w for r in rows] == [["wordsABC", "extraordinary", "filler", "filler", "filler"], None, []]
