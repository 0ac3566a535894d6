"""Language-model scores of whole documents.

Word counts come from all training documents. The most frequent words are
symbols of a gated recurrent network, in classes; every rarer word counts as
one of a few classes by its last two bytes, and within its class by its share
of the counts. So each word, seen or unseen, has a probability, and the network
learns what follows what. Its weights are fitted on all training documents, by
workers whose number grows with the words. Each takes a bounded portion at a
time, and after every portion the weights are averaged.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.gru import GatedModel, Shape, start_weights
from placelink.llm.words import most_frequent, portions, slabs, word_hashes
from placelink.plans.storage import materialize, shared_dir

#: Stands for the end of a document among the word hashes.
END = 0x456E64
#: Most frequent words whose counts go to every worker; the others' counts are joined.
SHARED_COUNTS = 1 << 17
#: Shift that leaves the first 18 bits of a word's hash.
_SLOT = np.uint64(46)


@dataclass(frozen=True)
class Training:
    """How the network's weights are fitted: ``passes`` over all training documents.

    ``workers`` learn from about ``words`` words between two averagings; more words mean more workers and more rounds.
    """

    words: int = 4_000_000
    workers: int = 6
    passes: int = 1
    rate: float = 0.02

    def rounds(self, total: int) -> tuple[int, int]:
        """(workers, rounds of a pass) that take ``total`` words in portions of one size; both grow with the words."""
        parts = max(1, math.ceil(total * self.workers / self.words))
        workers = max(self.workers, math.isqrt(parts))
        return workers, math.ceil(parts / workers)


def _tokens(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Each portion with the word hashes and last bytes of its texts, the end of each text included."""
    for batch in portions(batches):
        texts = [("" if t is None else t).encode("utf-8", "replace").lower() for t in batch.column(column).to_pylist()]
        hashes, tails = [], []
        for a, b in slabs(texts):
            found, bounds, last = word_hashes(texts[a:b])
            for i, j in zip(bounds, bounds[1:], strict=False):
                hashes.append(np.append(found[i:j], np.uint64(END)))
                tails.append(np.append(last[i:j], 0))
        yield batch, hashes, tails


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def fold() -> Iterator[pa.RecordBatch]:
        if held:
            words, first, counts = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
            tails = np.concatenate([t for _, t in held])[first]
            held.clear()
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(tails.astype(np.int32)), pa.array(counts)],
                                  ["word", "tail", "count"])

    for _, hashes, tails in _tokens(batches, 0):
        held.append((np.concatenate(hashes), np.concatenate(tails)))
        if sum(len(h) for h, _ in held) > 3_000_000:
            yield from fold()
    yield from fold()


class Lexicon:
    """Symbols and counts of words, from tables of bounded size."""

    def __init__(self, shape: Shape, known: np.ndarray, counts: np.ndarray, tails: np.ndarray, mass: np.ndarray,
                 kinds: np.ndarray):
        """``known`` words come most frequent first; ``mass`` and ``kinds`` are tokens and words by last bytes."""
        self.shape = shape
        symbol = np.full(len(known), -1, np.int64)
        head = min(shape.frequent, len(known))
        symbol[:head] = np.arange(head)
        self.end = int(np.flatnonzero(known == np.uint64(END))[0]) if head else 0
        # the endings that most rare words have get classes of their own
        np.subtract.at(mass, tails[:head], counts[:head])
        np.subtract.at(kinds, tails[:head], 1)
        self.tail_class = np.full(1 << 16, shape.tails - 1)
        top = np.argsort(-mass, kind="stable")[:shape.tails - 1]
        self.tail_class[top] = np.arange(len(top))
        tokens = np.bincount(self.tail_class, mass, shape.tails)
        words = np.bincount(self.tail_class, kinds, shape.tails)
        self.tail_total = np.log10(tokens + 0.1 * (words + 1))
        self.symbol_counts = np.append(np.pad(counts[:head], (0, shape.frequent - head)), tokens)
        order = np.argsort(known)
        last = np.uint64(2 ** 64 - 1)
        self.words = np.append(known[order], last)
        self.counts, self.symbols = np.append(counts[order], -1), np.append(symbol[order], -1)
        # hashes spread evenly, so the first bits of one tell where it is, but for a few places
        self.starts = np.searchsorted(known[order] >> _SLOT, np.arange(1 << 18, dtype=np.uint64))

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbol of each word, its count or -1 where the shared counts do not have it)."""
        at = self.starts[words >> _SLOT]
        behind = np.flatnonzero(self.words[at] < words)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < words[behind]]
        hit = self.words[at] == words
        symbols = np.where(hit, self.symbols[at], -1)
        return (np.where(symbols < 0, self.shape.frequent + self.tail_class[tails], symbols).astype(np.int32),
                np.where(hit, self.counts[at], -1))


def _pack(texts: pa.Table) -> pa.Table:
    """All texts of a worker's portion as one row."""
    ids = b"".join(texts.column("ids").to_pylist())
    return pa.table({"round": texts.column("round")[:1], "worker": texts.column("worker")[:1], "ids": pa.array([ids], pa.binary())})


def _pass(shape: Shape, end: int, weights, rate: float):
    """Every worker's way through its portion, from the common weights to its own."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows.slice(i, 1) for rows in batches for i in range(rows.num_rows)):
            for ids in batch.column(0):
                symbols = np.frombuffer(ids.as_py(), np.int32)
                texts = np.split(symbols, np.flatnonzero(symbols == end)[:-1] + 1)
                model = GatedModel(shape, {k: v.copy() for k, v in weights.value.items()})
                model.train(texts, end, rate)
                share = {k: v * np.float64(len(symbols)) for k, v in model.weights.items()}
                yield pa.record_batch([batch.column(1), pa.array([pickle.dumps(share)], pa.binary()), pa.array([len(symbols)])],
                                      ["team", "weights", "words"])
    return train


def _add_up(models: pa.Table) -> pa.Table:
    """The sum of a team's weights, each worker's multiplied by its words."""
    total: dict[str, np.ndarray] = {}
    for own in models.column("weights"):
        total = {k: total.get(k, 0) + v for k, v in pickle.loads(own.as_py()).items()}
    return pa.table({"weights": pa.array([pickle.dumps(total)], pa.binary()), "words": pa.array([pc.sum(models.column("words")).as_py()])})


def _fit(learned: DataFrame, total: int, lexicon: Lexicon, training: Training) -> dict[str, np.ndarray]:
    """Weights after ``passes`` over all texts, averaged after each round of portions."""
    spark, shape = learned.sparkSession, lexicon.shape
    tables = spark.sparkContext.broadcast(lexicon)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, tails in _tokens(batches, 1):
            symbols, _ = tables.value.look_up(np.concatenate(hashes), np.concatenate(tails))
            ids = [own.tobytes() for own in np.split(symbols, np.cumsum([len(h) for h in hashes])[:-1])]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["part", "ids"])

    workers, rounds = training.rounds(total)
    part = F.pmod(F.xxhash64("key", "text"), F.lit(workers * rounds))
    texts = learned.select(part.alias("part"), "text").mapInArrow(encode, "part long, ids binary").select(
        F.expr(f"part div {workers}").alias("round"), (F.col("part") % workers).alias("worker"), "ids")
    path = f"{shared_dir(spark)}/placelink-stages/{uuid.uuid4().hex}/portions"
    fields = "round long, worker long, ids binary"
    texts.groupBy("round", "worker").applyInArrow(_pack, fields).write.partitionBy("round").parquet(path)
    dealt = spark.read.schema(fields).parquet(path)
    weights = start_weights(shape, lexicon.symbol_counts)
    teams = math.isqrt(workers)  # added up in Spark first, so the driver gets few models however many workers there are
    for step in range(training.passes * rounds):
        train = _pass(shape, lexicon.end, spark.sparkContext.broadcast(weights), training.rate / (1 + step / rounds) ** 0.5)
        own = dealt.where(F.col("round") == step % rounds).repartitionByRange(workers, "worker").select(
            "ids", (F.col("worker") % teams).alias("team"))
        fitted = (own.mapInArrow(train, "team long, weights binary, words long").groupBy("team")
                  .applyInArrow(_add_up, "weights binary, words long").collect())
        if fitted:
            sums, words = [pickle.loads(r.weights) for r in fitted], sum(r.words for r in fitted)
            weights = {k: (sum(s[k] for s in sums) / words).astype(np.float32) for k in weights}
    return weights


def _score(shape: Shape, tables, weights):
    """Per text: its sums over words with shared counts, the network's part, and the words left to join."""
    def sums(words: np.ndarray, tails: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text that begins at ``firsts``: words with shared counts, their part, that within classes, words without."""
        lexicon = tables.value
        symbols, counts = lexicon.look_up(words, tails)
        seen, rare = counts >= 0, symbols >= shape.frequent
        logs = np.log10(np.maximum(counts, 0) + 0.1) * seen
        within = np.where(rare, logs - lexicon.tail_total[np.where(rare, symbols - shape.frequent, 0)], 0.0)
        known = np.add.reduceat(seen.astype(np.int64), firsts)
        return symbols, known, np.add.reduceat(logs, firsts), np.add.reduceat(within, firsts), words[~seen].view(np.int64)

    def flush(held: list[tuple], first: int) -> pa.RecordBatch:
        keys, flags, sizes, symbols, known, logs, within, left = zip(*held, strict=True)
        sizes, known = np.concatenate(sizes), np.concatenate(known)
        texts = np.split(np.concatenate(symbols), np.cumsum(sizes)[:-1])
        network = GatedModel(shape, weights.value).score(texts, tables.value.end) / np.log(10)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes - known)), pa.int32()), pa.array(np.concatenate(left)))
        return pa.record_batch(
            [pa.concat_arrays(keys), pa.concat_arrays(flags), pa.array(np.arange(first, first + len(sizes))), pa.array(sizes),
             pa.array(known), pa.array(np.concatenate(logs)), pa.array(network + np.concatenate(within)), lists],
            ["key", "held_out", "row", "n_tokens", "n_known", "base", "score", "left"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, row = [], 0, TaskContext.get().partitionId() << 40
        for batch, hashes, tails in _tokens(batches, 2):
            sizes = np.array([len(h) for h in hashes], np.int64)
            held.append((batch.column(0), batch.column(1), sizes, *sums(
                np.concatenate(hashes), np.concatenate(tails), np.cumsum(sizes) - sizes)))
            size += int(sizes.sum())
            if size > 3_000_000:
                yield flush(held, row)
                row += sum(len(h[0]) for h in held)
                held, size = [], 0
        if held:
            yield flush(held, row)
    return run


def score_documents(docs: DataFrame, held_out: Column, shape: Shape = Shape(), training: Training = Training(),
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    Returns key, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed unigram model) and score (this model). Tokens are words in lower
    case for A-Z and one end; a null text counts as empty, so its only token is
    the end. Without any training row all counts are zero. Repeated rows are
    scored alike and all returned; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("string").alias("text"))
    learned = rows.where("not held_out")
    counts = materialize(learned.select("text").mapInArrow(_count, "word long, tail int, count long")
                         .groupBy("word").agg(F.sum("count").alias("count"), F.first("tail").alias("tail")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    top = counts.where(most_frequent(counts, SHARED_COUNTS) | (F.col("word") == END)).toPandas()
    # the end of a document is always one of the network's own symbols
    top = top.assign(other=top["word"] != END).sort_values(["count", "word"], ascending=[False, True])
    top = top.iloc[np.argsort(top["other"].to_numpy() & (np.arange(len(top)) >= shape.frequent - 1), kind="stable")]
    known = top["word"].to_numpy(np.int64).view(np.uint64)
    endings = counts.groupBy("tail").agg(F.sum("count").alias("tokens"), F.count("word").alias("words")).toPandas()
    mass, kinds = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    mass[endings["tail"]], kinds[endings["tail"]] = endings["tokens"], endings["words"]
    lexicon = Lexicon(shape, known, top["count"].to_numpy(np.int64), top["tail"].to_numpy(np.int64), mass, kinds)
    weights = _fit(learned, total, lexicon, training)

    kind = docs.schema[key].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        _score(shape, spark.sparkContext.broadcast(lexicon), spark.sparkContext.broadcast(weights)),
        f"key {kind}, held_out boolean, row long, n_tokens long, n_known long, base double, score double, left array<long>"),
        "scored")
    left = scored.select("row", F.explode("left").alias("word"))
    joined = (left.join(counts.select("word", "count"), "word", "left").groupBy("row")
              .agg(F.count("count").alias("found"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("logs")))
    more = F.coalesce("logs", F.lit(0.0))
    return (scored.drop("left").join(joined, "row", "left")
            .select(F.col("key").alias(key), "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
                    (F.col("score") + more).alias("score")))
