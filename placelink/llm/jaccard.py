"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least ``percent`` / 100. Sets are put in one order for all documents, rare
n-grams first. Two similar sets must then share an n-gram within a short
prefix, so only prefixes are joined (prefix filter). Candidate pairs pass
through bounds on the set sizes (length filter), on what can still follow the
shared n-gram (positional filter) and on the number of differing n-grams, read
off parity maps as long as the sets (in the manner of a suffix filter), before
their texts are compared, once per pair.

Large groups of copies need no pairs within the group. Equal sets are merged
first. Then every prefix n-gram ties its documents to one leader, the document
with the fewest rarer n-grams, which joins most of a group of near copies. Only
pairs that still lie in different groups are compared after that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.members import probably_among
from placelink.llm.words import ngram_hashes, portions, slabs, word_hashes
from placelink.operators.clusters import component_labels
from placelink.plans.storage import materialize, new_folder

#: Counters that all n-grams fall on by their hash. Their sums put rare n-grams first;
#: n-grams that share a counter only make the order less sharp.
COUNTERS = 1 << 21
#: Counters that are added up together.
BLOCK = 1 << 16


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, in lower case for A-Z."""
    encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    for a, b in slabs(encoded):
        hashes, bounds, _ = word_hashes(encoded[a:b])
        for i in range(b - a):
            yield np.unique(ngram_hashes(hashes[bounds[i]:bounds[i + 1]], words))


def set_digest(grams: np.ndarray) -> int:
    """64-bit digest of a whole set; sets of equal digest and size count as equal."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_map(grams: np.ndarray) -> bytes:
    """Bits that each hold the parity of the n-grams falling on them: 256, doubled up to the size of the set."""
    size = max(256, 1 << max(len(grams) - 1, 0).bit_length())
    odd = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(left: bytes, right: bytes) -> int:
    """Bits in which two maps differ; the longer one is first folded to the length of the other."""
    short, long = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    long = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(short ^ long).sum())


_FEATURES = "id long, n long, cls long, bits binary, block int"


def _features(words: int):
    """Per text: set size, digest of the set and parity maps; per task: its n-grams on each counter."""
    names = [f.split()[0] for f in _FEATURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in portions(batches):
            sizes, classes, maps, slots = [], [], [], []
            for grams in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(grams))
                classes.append(set_digest(grams))
                maps.append(parity_map(grams))
                slots.append(_slots(grams))
            held, times = np.unique(np.concatenate(slots), return_counts=True)
            counts[held] += times
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                                   pa.array(maps, pa.binary()), pa.nulls(len(sizes), pa.int32())], names)
        blocks = np.minimum(counts, 65_535).astype("<u2").reshape(-1, BLOCK)
        empty = pa.nulls(len(blocks), pa.int64())
        yield pa.record_batch([empty, pa.array(np.full(len(blocks), TaskContext.get().partitionId())), empty,
                               pa.array([b.tobytes() for b in blocks], pa.binary()), pa.array(np.arange(len(blocks), dtype=np.int32))], names)
    return run


def _slots(grams: np.ndarray) -> np.ndarray:
    """The counter of each n-gram."""
    return (grams >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def _add_up(table: pa.Table) -> pa.Table:
    """Sums of one block's counters."""
    total = np.zeros(BLOCK, np.uint64)
    for bits in table["bits"].to_pylist():
        total += np.frombuffer(bits, f"<u{len(bits) // BLOCK}")
    return pa.table({"block": table["block"][:1], "bits": pa.array([total.tobytes()], pa.binary())})


def gram_levels(counts: DataFrame) -> np.ndarray:
    """Logarithm of every counter's sum over all tasks, as one byte each, from their blocks (n: task, block, bits)."""
    # in two steps, so that no group grows with the number of tasks
    part = counts.groupBy("block", F.col("n") % 256).applyInArrow(_add_up, "block int, bits binary")
    levels = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for block, bits in part.groupBy("block").applyInArrow(_add_up, "block int, bits binary").collect():
        levels[block] = np.minimum(8 * np.log2(np.frombuffer(bits, np.uint64) + 1.0), 255)
    return levels.ravel()


def prefix_length(size: np.ndarray | int, percent: int):
    """How many n-grams, rarest first, must hold one that any similar set shares."""
    return size - (size * percent + 99) // 100 + 1


def _prefixes(words: int, percent: int, levels):
    """(gram, cls, n, at) for the prefix of every set: its n-grams on the lowest counters, by hash among equals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in portions(batches):
            tokens, places, sizes, classes, lengths = [], [], [], [], []
            for own in shingle_sets(batch.column(0).to_pylist(), words):
                digest = set_digest(own)
                if not len(own) or digest in done:
                    continue
                done.add(digest)
                take = prefix_length(len(own), percent)
                sizes.append(len(own))
                rarest = np.argsort(levels.value[_slots(own)], kind="stable")[:take]
                tokens.append(own[rarest].view(np.int64))
                places.append(np.arange(take, dtype=np.int32))
                classes.append(digest)
                lengths.append(take)
            if lengths:
                yield pa.record_batch([pa.array(np.concatenate(tokens)),
                                       pa.array(np.repeat(np.array(classes, np.int64), lengths)),
                                       pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                                       pa.array(np.concatenate(places))], ["gram", "cls", "n", "at"])
    return run


def _may_link(percent: int) -> Column:
    """Length and positional filters for columns n_a, at_a, n_b, at_b of two sets with a common n-gram."""
    union_bound = F.lit(100 + percent)
    shared = F.least("at_a", "at_b") + 1 + F.least(F.expr("n_a - at_a - 1"), F.expr("n_b - at_b - 1"))
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (shared.cast("long") * union_bound >= (F.col("n_a") + F.col("n_b")).cast("long") * percent))


def _short_map() -> Column:
    """The parity map as 64-bit words, folded once if it is longer than 256 bits."""
    @F.pandas_udf("array<long>")
    def words(maps: pd.Series) -> pd.Series:
        whole = [np.frombuffer(m, np.int64) for m in maps]
        return pd.Series([m if len(m) <= 4 else m[:len(m) // 2] ^ m[len(m) // 2:] for m in whole], dtype=object)

    return words("bits")


def _differ_little(percent: int) -> Column:
    """Parity maps of similar sets differ in at most as many bits as the sets in n-grams; the longer map is folded."""
    def bits(left: Column, right: Column) -> Column:
        return F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)

    def folded(name: str) -> Column:
        half = F.size(name) / 2
        return F.zip_with(F.slice(name, F.lit(1), half.cast("int")), F.slice(name, (half + 1).cast("int"), half.cast("int")),
                          lambda x, y: x.bitwiseXOR(y))

    a, b, size_a, size_b = F.col("map_a"), F.col("map_b"), F.size("map_a"), F.size("map_b")
    found = (F.when(size_a == size_b, bits(a, b)).when(size_a == 2 * size_b, bits(folded("map_a"), b))
             .when(size_b == 2 * size_a, bits(a, folded("map_b"))).otherwise(0))
    return found * (100 + percent) <= (F.col("n_a") + F.col("n_b")).cast("long") * (100 - percent)


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose texts are similar, as edges (src, dst)."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found, last, own = [], None, None
        for a, b in zip(left, right, strict=True):
            if a != last:
                last, own = a, next(shingle_sets([a], words))
            other = next(shingle_sets([b], words))
            both = len(np.intersect1d(own, other, assume_unique=True))
            found.append(100 * both >= percent * (len(own) + len(other) - both))
        return pd.Series(found, dtype=bool)

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        bits = np.array([differing_bits(a, b) for a, b in zip(left, right, strict=True)], np.int64)
        return pd.Series(bits * (100 + percent) <= sizes.to_numpy(np.int64) * (100 - percent))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("cls").alias(name), F.col("n").alias(f"n_{name}"), F.col("first").alias(f"id_{name}"),
                              F.col("bits").alias(f"bits_{name}"))

    near = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                       .join(side("a"), "a").join(side("b"), "b")
                       .where(close("bits_a", "bits_b", F.col("n_a") + F.col("n_b"))).select("a", "b", "id_a", "id_b"),
                       "candidates")
    asked = near.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    held = materialize(probably_among(texts, "id", asked), "texts")
    return materialize(near.join(held.select(F.col("id").alias("id_a"), F.col("text").alias("text_a")), "id_a")
                       .join(held.select(F.col("id").alias("id_b"), F.col("text").alias("text_b")), "id_b")
                       .where(similar("text_a", "text_b")).select(F.col("a").alias("src"), F.col("b").alias("dst")),
                       "links")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row.

    ``component_id`` is the smallest key reachable by links, the row's own
    included. A text with fewer than ``words`` words counts as one n-gram; a
    null text or one without words has none, and links with nothing. Keys are
    whole numbers and name one text each; a repeated row is returned as often
    as it comes, and rows with a null key get no component. Other columns are
    not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    both = materialize(texts.mapInArrow(_features(words), _FEATURES), "features")
    sets = both.where("block is null").drop("block")
    levels = spark.sparkContext.broadcast(gram_levels(both.where("block is not null").select("block", "n", "bits")))
    # documents with equal sets are one class, whose text is that of its smallest key
    classes = materialize(sets.where("n > 0 and id is not null").groupBy("cls", "n")
                          .agg(F.min("id").alias("first"), F.first("bits").alias("bits")), "classes")
    posts = materialize(texts.where("id is not null").select("text").mapInArrow(
        _prefixes(words, percent, levels), "gram long, cls long, n int, at int"), "prefixes")
    # most n-grams of a prefix occur nowhere else: only the others go on
    repeated = materialize(posts.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("gram"), "repeated")
    posts = materialize(probably_among(posts, "gram", repeated), "postings")
    leaders = materialize(posts.groupBy("gram").agg(F.min(F.struct("at", "n", "cls")).alias("lead"),
                                                    F.min("cls").alias("low"), F.max("cls").alias("high"))
                          .where("low < high").select("gram", F.col("lead.cls").alias("a"), F.col("lead.n").alias("n_a"),
                                                      F.col("lead.at").alias("at_a")), "leaders")
    member = posts.select("gram", F.col("cls").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"))
    shared = materialize(member.join(leaders, "gram"), "shared")
    links = _verified(shared.where("a != b").where(_may_link(percent)), classes, texts, words, percent)
    # what the leaders left apart: documents of one n-gram that lie in several groups, none of them the leader's
    groups = component_labels(links, new_folder(spark))
    rest = (shared.join(groups.select(F.col("id").alias("b"), "component"), "b", "left")
            .withColumn("component", F.coalesce("component", "b")))
    rest = rest.where("a != b").select("gram", "b", "n_b", "at_b", "component").distinct()
    # n-grams with the same documents would give the same pairs, and one of them is enough
    mixed = (rest.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("b")).alias("members"))
             .where("low < high").groupBy("rows", "members", "low", "high").agg(F.min("gram").alias("gram")).select("gram"))
    rest = materialize(rest.join(mixed, "gram").join(classes.select(F.col("cls").alias("b"), _short_map().alias("map_b")), "b"), "rest")
    left = rest.select("gram", F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("at_b").alias("at_a"),
                       F.col("component").alias("other"), F.col("map_b").alias("map_a"))
    apart = left.join(rest, (left["gram"] == rest["gram"]) & (F.col("a") < F.col("b")) & (
        F.col("other") != F.col("component")) & _may_link(percent) & _differ_little(percent)).select("a", "b")
    more = _verified(apart, classes, texts, words, percent)
    found = component_labels(links.unionByName(more), new_folder(spark))
    named = classes.join(found.withColumnRenamed("id", "cls"), "cls", "left").withColumn(
        "component", F.coalesce("component", "cls"))
    lowest = materialize(named.groupBy("component").agg(F.min("first").alias("component_id")), "lowest")
    named = materialize(named.join(lowest, "component").select("cls", "n", "component_id"), "named")
    return (sets.join(named, ["cls", "n"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
