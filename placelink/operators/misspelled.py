"""Candidates whose name words are one typing slip away from a listing's.

Two words one slip apart (a letter more, less or replaced, or two neighbours
swapped) become equal when each loses one letter or none. So words are joined on
what is left of them without one letter, and every pair found is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import text
from placelink.operators.candidates import registry_tokens, same_name_pairs, strongest_pairs
from placelink.plans.storage import materialize

#: Shorter words must be equal.
LEAST_LETTERS = 4


def without_one_letter(word: str) -> Column:
    """The word itself and all that is left of it without one letter."""
    whole = F.col(word)
    cut = F.transform(F.sequence(F.lit(1), F.char_length(word)),
                      lambda i: F.concat(whole.substr(F.lit(1), i - 1), whole.substr(i + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(whole), cut))


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one slip turns one word into the other; equal words are not one slip apart."""
    left, right = F.col(a), F.col(b)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), lambda i: F.concat(
        left.substr(F.lit(1), i - 1), left.substr(i + 1, F.lit(1)), left.substr(i, F.lit(1)),
        left.substr(i + 2, F.char_length(a))) == right)
    return (F.levenshtein(left, right, 1) == 1) | ((left != right) & (F.char_length(a) == F.char_length(b)) & swapped)


def spellings(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """(word, token): every distinct ``word`` with the equal and the one-slip ``token`` values."""
    long = [d.where(F.char_length(c) >= LEAST_LETTERS).select(c, F.explode(without_one_letter(c)).alias("rest"))
            for d, c in ((words, "word"), (tokens, "token"))]
    slips = long[0].join(long[1], "rest").where(one_slip_apart("word", "token")).select("word", "token").distinct()
    return slips.unionByName(words.select("word", F.col("word").alias("token")).join(tokens, "token", "left_semi"))


def forgiving_candidates(names: DataFrame, active: DataFrame, tokens: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Candidate pairs like ``name_candidates``, but words may be one slip apart.

    ``shared_tokens`` counts the listing's words that have a partner. Words in
    too many registry rows take no part, neither as written nor as a slip.
    """
    common = materialize(registry_tokens(active).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") > cfg.max_token_df).select("word"), "common-words")
    own = materialize(names.select("norm_name", F.explode(text.name_tokens(F.col("norm_name"))).alias("word"))
                      .join(common, "word", "left_anti"), "name-words")
    partners = materialize(spellings(own.select("word").distinct(), tokens.select("token").distinct()), "spellings")
    hits = own.join(partners, "word").join(tokens, "token").select("norm_name", "entity_key", "word", "corpName").distinct()
    pairs = hits.groupBy("norm_name", "entity_key").agg(F.count(F.lit(1)).cast("int").alias("shared_tokens"),
                                                        F.any_value("corpName").alias("corpName"))
    return strongest_pairs(pairs, same_name_pairs(names, active, cfg))
