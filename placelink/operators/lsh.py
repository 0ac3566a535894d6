"""Approximate name pairs by character 3-gram Jaccard similarity.

MinHash signatures are computed per name inside each batch (no shuffle),
then split into ``bands`` of ``rows`` hashes. Two names whose
signatures agree on a whole band become a candidate pair through an
equi-join on the band's hash. Most of these pairs are too different, and they
grow much faster than the names. So each row also carries its number of grams
and their parities: grams are dealt over 128 bits, and a bit says whether their
number is odd. Two sets differ in at least as many grams as bits, which drops
most pairs right in the join, and never a similar one. The exact Jaccard
similarity of the others is then computed from the gram sets and pairs below the
threshold are dropped, so no returned pair is false. A pair with similarity J is found with
probability 1 - (1 - J^rows)^bands: with 4 rows and 30 bands that is 0.98 at
J = 0.6 and above 0.9999 at J = 0.8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import minhash
from placelink.plans.storage import materialize

#: About so many names are compared in one task.
NAMES_PER_TASK = 10_000


def trigrams(name: Column) -> Column:
    """Distinct 3-code-point substrings of a name (spaces count); [] under 3."""
    n = F.length(name)
    return F.when(n < 3, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(name, i, 3))))


def parities(grams: Column) -> list[Column]:
    """Two 64-bit maps of an array of distinct grams: which of 128 classes hold an odd number of them."""
    def half(high: int) -> Column:
        def flip(bits: Column, gram: Column) -> Column:
            place = F.xxhash64(gram)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
            return F.when(place.bitwiseAND(64) == 64 * high, bits.bitwiseXOR(bit)).otherwise(bits)
        return F.aggregate(grams, F.lit(0).cast("long"), flip)
    return [half(0), half(1)]


def band_keys(df: DataFrame, name: str, bands: int, rows: int) -> DataFrame:
    """(id, n, odd_0, odd_1, key) rows, one per band of each name with grams; ``id`` is a hash of the name."""
    withg = df.select(F.col(name).alias("name"), trigrams(F.col(name)).alias("grams")).where(F.size("grams") > 0)
    sig = withg.select(F.xxhash64("name").alias("id"), F.size("grams").alias("n"),
                       *[bits.alias(f"odd_{i}") for i, bits in enumerate(parities(F.col("grams")))],
                       minhash.signature(F.col("grams"), bands * rows).alias("_sig"))
    return sig.select("id", "n", "odd_0", "odd_1", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                    lambda b: F.xxhash64(b, F.slice("_sig", b * rows + 1, rows)))).alias("key"))


def similar_pairs(left: DataFrame, right: DataFrame, name: str, threshold: float = 0.6,
                  bands: int = 30, rows: int = 4) -> DataFrame:
    """(left_name, right_name, jaccard) with exact Jaccard at least ``threshold``."""
    left, right = (materialize(side.select(name).distinct(), "names") for side in (left, right))
    tasks = 1 + (left.count() + right.count()) // NAMES_PER_TASK

    def keyed(names: DataFrame, side: str) -> DataFrame:
        keys = band_keys(names.repartition(tasks), name, bands, rows)
        return keys.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "odd_0", "odd_1")]).repartition(tasks, "key")

    differing = sum(F.bit_count(F.col(f"l_odd_{i}").bitwiseXOR(F.col(f"r_odd_{i}"))) for i in (0, 1))
    # similar sets differ in this share of all their grams at most; the small addition is for rounding
    allowed = (F.col("l_n") + F.col("r_n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    # the rows of a band are many more than Spark expects from the names, so they are never broadcast
    close = (keyed(left, "l").hint("merge").join(keyed(right, "r"), "key").where(differing <= allowed)
             .select("l_id", "r_id").distinct())
    named = (materialize(close, "close-names")
             .join(left.select(F.xxhash64(name).alias("l_id"), F.col(name).alias("left_name")), "l_id")
             .join(right.select(F.xxhash64(name).alias("r_id"), F.col(name).alias("right_name")), "r_id")
             .select("left_name", "right_name", trigrams(F.col("left_name")).alias("lg"), trigrams(F.col("right_name")).alias("rg")))
    inter = F.size(F.array_intersect("lg", "rg"))
    jac = inter / (F.size("lg") + F.size("rg") - inter)
    return (named.select("left_name", "right_name", jac.alias("jaccard"))
            .where(F.col("jaccard") >= threshold))
