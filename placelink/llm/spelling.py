"""Spelling variants: words that differ by one letter, and the usual form of each.

Words one edit apart are found by asymmetric chunks. The shorter word is cut into
two disjoint chunks, of which one edit leaves one whole. The longer word gives its
positional grams: those that stand where such a chunk does, or one place further
if a letter was put in before it. A chunk such as a frequent ending is common to
very many words, so the other half is cut once more in the same way: the words
must also share one of its two chunks. Equal chunks are joined, and each pair is
verified by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.plans.storage import materialize

#: Letters of a word: those of Western European languages.
LETTERS = r"A-Za-zÀ-ÿ"


def word_runs(text: Column, least: int) -> Column:
    """All words of a text that have at least ``least`` letters; none for a null text."""
    return F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least},}})"))


def _chunk_keys(length: Column, shift: int) -> Column:
    """What a word keeps outside of each quarter, as one number a quarter.

    ``length`` is that of the shorter word of a pair, and ``shift`` how much longer this word is.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, F.floor((half + length) / 2), length]
    word = F.col("word")
    return F.array(*[F.xxhash64(length, F.lit(k), word.substr(F.lit(1), cuts[k].cast("int")),
                                word.substr((cuts[k + 1] + shift + 1).cast("int"), F.char_length(word)))
                     for k in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all words one inserted, deleted or replaced letter apart, in both directions."""
    length = F.char_length("word")
    short = words.select("word", "n", F.explode(_chunk_keys(length, 0)).alias("key"))
    long = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(
        F.transform(_chunk_keys(length, 0), lambda k: F.struct(k.alias("key"), F.lit(0).alias("shift"))),
        F.transform(_chunk_keys(length - 1, 1), lambda k: F.struct(k.alias("key"), F.lit(1).alias("shift"))))).alias("gram"))
    long = long.select("near", "near_n", "gram.*")
    pairs = (short.join(long, "key").where((F.col("shift") == 1) | (F.col("word") < F.col("near")))
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct())
    pairs = materialize(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the last one reached from form to form; the way halves each round."""
    ways = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        moved = ways.where("moved").limit(1).count()
        ways = ways.drop("moved")
        if not moved:
            return ways


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Usual form of every word, from the distinct words and their counts (``word``, ``n``).

    A word's ``form`` is its most frequent near word, the first in code-point
    order among equals, if that is at least ``times`` as frequent; ``root`` is
    the form's form and so on, or the word itself. Also returned are ``n_near``,
    the number of near words, and ``form_n``. Null words are left out; other
    columns are not read.
    """
    words = materialize(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
