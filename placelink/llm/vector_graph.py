"""Near-duplicate embeddings through one flat, robustly pruned neighbour graph.

Equal vectors are merged first. Several sets of pivots are drawn, and each vector
belongs to the shards of its nearest pivots in every set, so shards overlap and
near vectors almost surely share one. Large shards are cut into blocks. Each block
lists the near neighbours of its members, without those that a nearer neighbour
already leads to, and the lists of all blocks are united into one graph. Then
every member of a shard searches that graph there: greedily from the medoid, and
from what it finds on through everything within range. Links are checked by their
exact cosine, and a pair counts in the first shard it shares only. A brute-force
audit of some vectors measures the recall; while it is too low, the search is
repeated with more sets of pivots and more paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.words import mix, portions
from placelink.operators.clusters import component_labels
from placelink.plans.storage import materialize, shared_dir


@dataclass(frozen=True)
class GraphSettings:
    """``shard_rows``: vectors per pivot of a set, up to ``most_pivots``; ``covers``: sets of pivots; ``nearest``:
    pivots of each set that a vector belongs to; ``block_rows``: members of one block, about; ``candidates``:
    neighbours looked at for a list; ``degree``: most that it keeps; ``stretch``: how much nearer to a kept neighbour
    a pruned one is; ``beam``: paths followed; ``slack``: how far below the threshold the range search still passes
    through; ``audited``: vectors checked by brute force, about; ``recall``: share of their links that must be found;
    ``most_covers``: where widening ends."""

    shard_rows: int = 1000
    most_pivots: int = 65536
    covers: int = 2
    nearest: int = 2
    block_rows: int = 4000
    candidates: int = 24
    degree: int = 10
    stretch: float = 1.2
    beam: int = 8
    slack: float = 0.05
    audited: int = 1000
    recall: float = 0.9
    most_covers: int = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 0))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small parts stay finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _apart(units: np.ndarray, most: float) -> np.ndarray:
    """Of the pivots drawn, those not too close to an earlier one; close ones would split a group of near copies."""
    kept = units[:0]
    for a in range(0, len(units), 500):
        new = units[a:a + 500]
        new = new[(new @ kept.T).max(1, initial=-1) < most]
        close, chosen = new @ new.T >= most, np.zeros(len(new), bool)
        for i in range(len(new)):
            chosen[i] = not (close[i, :i] & chosen[:i]).any()
        kept = np.concatenate([kept, new[chosen]])
    return kept


class Pivots:
    """Which shards a vector belongs to; the shards of all sets are numbered through."""

    def __init__(self, drawn: np.ndarray, least: float, settings: GraphSettings):
        whole = len(drawn) < settings.covers * 2  # too few to share out
        self.sets = [_apart(drawn if whole else drawn[i::settings.covers], least - 0.05) for i in range(settings.covers)]
        self.nearest = settings.nearest
        self.blocks = np.ones(sum(map(len, self.sets)), np.int64)

    def shards(self, units: np.ndarray) -> np.ndarray:
        """The shards of each vector, one row each; -1 where a set has too few pivots."""
        found, first = np.full((len(units), len(self.sets) * self.nearest), -1), 0
        for i, pivots in enumerate(self.sets):
            count = min(self.nearest, len(pivots))
            near = np.argpartition(-(units @ pivots.T), count - 1, axis=1)[:, :count]
            found[:, i * self.nearest:i * self.nearest + count] = near + first
            first += len(pivots)
        return found

    def block(self, ids: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The block within each shard that a vector is in."""
        return (mix(ids.view(np.uint64)) % self.blocks[shards].astype(np.uint64)).astype(np.int64)


def pruned_neighbours(units: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, np.ndarray]:
    """(row, neighbour) of each entry of the pruned neighbour lists."""
    count = min(settings.candidates, len(units) - 1)
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    units, lists = units.astype(np.float32), []  # only links need the exact cosine
    for a in range(0, len(units), 500):
        likeness = units[a:a + 500] @ units.T
        rows = np.arange(len(likeness))
        likeness[rows, rows + a] = -2
        near = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1), 1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(likeness, near, 1)))
        around = units[near]
        between = settings.stretch * np.sqrt(np.maximum(0, 2 - 2 * around @ around.transpose(0, 2, 1)))
        kept = np.zeros(near.shape, bool)
        for j in range(count):
            covered = (kept[:, :j] & (between[:, j, :j] <= far[:, j, None])).any(1)
            kept[:, j] = ~covered & (kept[:, :j].sum(1) < settings.degree)
        row, at = np.nonzero(kept)
        lists.append((row + a, near[row, at]))
    return tuple(np.concatenate(ends) for ends in zip(*lists))


def connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each of ``size`` rows by the links between ``a`` and ``b``."""
    part = np.arange(size)
    while True:
        lower = part.copy()
        np.minimum.at(lower, a, part[b])
        np.minimum.at(lower, b, part[a])
        lower = lower[lower]
        if (lower == part).all():
            return part
        part = lower


class Graph:
    """The part of the neighbour graph that lies in one block."""

    def __init__(self, units: np.ndarray, rows: np.ndarray, others: np.ndarray):
        code = np.unique(np.concatenate([rows * len(units) + others, others * len(units) + rows]))
        own, self.others = np.divmod(code, max(len(units), 1))
        self.units, self.sizes = units, np.bincount(own, minlength=len(units))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # the medoid, and a way into every part that it does not lead to
        self.entries = np.union1d(np.unique(connected(len(units), rows, others)), [np.argmax(units @ units.mean(0))])

    def search(self, queries: np.ndarray, least: float, settings: GraphSettings, own: int | None = None) -> np.ndarray:
        """Whether the cosine of each query with each row is found to be at least ``least``.

        Queries that are rows themselves, from row ``own`` on, also start from there.
        """
        width = len(self.units)
        hits, seen = np.zeros((2, len(queries), width), bool)
        best = np.full((len(queries), settings.beam), -2.0)
        code = (np.arange(len(queries))[:, None] * width + self.entries).ravel()
        if own is not None:
            code = np.union1d(code, np.arange(len(queries)) * (width + 1) + own)
        while len(code):
            seen.reshape(-1)[code] = True
            query, row = np.divmod(code, width)
            cosine = np.concatenate([np.einsum("ij,ij->i", queries[query[a:a + 20_000]], self.units[row[a:a + 20_000]])
                                     for a in range(0, len(code), 20_000)])
            hits.reshape(-1)[code[cosine >= least]] = True
            # follow the best paths so far, and everything near the threshold
            better = np.flatnonzero(cosine > best[query, 0])
            better = better[np.lexsort((-cosine[better], query[better]))]
            rank = np.arange(len(better)) - np.searchsorted(query[better], query[better])
            new = np.full(best.shape, -2.0)
            new[query[better[rank < settings.beam]], rank[rank < settings.beam]] = cosine[better[rank < settings.beam]]
            best = np.sort(np.concatenate([best, new], 1), axis=1)[:, settings.beam:]
            on = cosine >= np.minimum(best[query, 0], least - settings.slack)
            query, row = query[on], row[on]
            sizes = self.sizes[row]
            at = np.repeat(self.starts[row] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            code = np.repeat(query * width, sizes) + self.others[at]
            code = np.unique(code[~seen.reshape(-1)[code]])
        return hits


def _lists(settings: GraphSettings):
    """The neighbour lists of a block's members."""
    def build(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        rows, others = pruned_neighbours(_matrix(block.column("vector")), settings)
        ends = np.searchsorted(rows, np.arange(len(ids) + 1))
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[others]))})
    return build


def _search(least: float, settings: GraphSettings):
    """Links between the members of one block, or those of one block with another's of the same shard."""
    def run(task: pa.Table) -> pa.Table:
        ids, copies, own = (task.column(c).to_numpy() for c in ("id", "copies", "own"))
        order = np.lexsort((ids, ~own))  # the block whose graph is searched comes first, by id
        task, ids, copies, size = task.take(pa.array(order)), ids[order], copies[order], int(own.sum())
        units, shard = _matrix(task.column("vector")), task.column("shard")[0].as_py()
        shards = np.stack(task.column("shards").to_numpy())
        links, pairs = np.zeros(len(ids), np.int64), []
        if size:
            near = task.column("near").combine_chunks().slice(0, size)
            rows = np.repeat(np.arange(size), near.value_lengths().fill_null(0).to_numpy())
            named = near.flatten().to_numpy()
            others = np.minimum(np.searchsorted(ids[:size], named), size - 1)
            here = ids[others] == named  # neighbours in other shards are not searched here
            graph = Graph(units[:size], rows[here], others[here])
            alone = size == len(ids)
            step = max(1, 400_000 // size)
            for a in range(0 if alone else size, len(ids), step):
                query, row = np.nonzero(graph.search(units[a:a + step], least, settings, a if alone else None))
                query += a
                pairs.append(np.unique(np.minimum(query, row) * len(ids) + np.maximum(query, row)))
            a, b = np.divmod(np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64), len(ids))
            a, b = a[a != b], b[a != b]
            for i in range(0, len(a), 100_000):
                one, other = a[i:i + 100_000], b[i:i + 100_000]
                first = np.ones(len(one), bool)
                for k in range(shards.shape[1]):
                    mine = shards[one, k]
                    first &= ~((mine >= 0) & (mine < shard) & (shards[other] == mine[:, None]).any(1))
                np.add.at(links, one[first], copies[other[first]])
                np.add.at(links, other[first], copies[one[first]])
            root = ids[connected(len(ids), a, b)]
        else:
            root = ids
        told = (links > 0) | (root != ids)
        return pa.table({"id": ids[told], "links": links[told], "root": root[told]})
    return run


def _found_links(vectors: DataFrame, least: float, settings: GraphSettings) -> DataFrame:
    """(id, links, root): links of each vector by task, and a vector that they connect it with."""
    wanted = settings.covers * min(settings.most_pivots, vectors.count() // settings.shard_rows + 1)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toArrow().column("vector")
    pivots = Pivots(_matrix(drawn), least, settings)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 250):
            if batch.num_rows:
                shards = pivots.shards(_matrix(batch.column("vector")))
                yield pa.record_batch([*batch.columns, pa.array(list(shards))], [*batch.schema.names, "shards"])

    fields = "vector array<double>, id long, copies long"
    placed = materialize(vectors.select("vector", "id", "copies").mapInArrow(assign, f"{fields}, shards array<long>"), "placed")
    for shard, members in placed.select(F.explode("shards").alias("shard")).where("shard >= 0").groupBy("shard").count().collect():
        pivots.blocks[shard] = -(-members // settings.block_rows)

    def deal(to_pairs: bool):
        """One row for each block that a vector is in, or for each pair of blocks."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, 250):
                if not batch.num_rows:
                    continue
                shards = np.stack(batch.column("shards").to_numpy(zero_copy_only=False))
                rows, at = np.nonzero(shards >= 0)
                shard = shards[rows, at]
                block = pivots.block(batch.column("id").to_numpy()[rows], shard)
                other = block
                if to_pairs:
                    times = pivots.blocks[shard]
                    other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    rows, shard, block = (np.repeat(values, times) for values in (rows, shard, block))
                yield pa.record_batch(
                    [*batch.take(pa.array(rows)).columns, *map(pa.array, (
                        shard, np.minimum(block, other), np.maximum(block, other), block <= other))],
                    [*batch.schema.names, "shard", "low", "high", "own"])
        return run

    dealt = "shards array<long>, shard long, low long, high long, own boolean"
    lists = (placed.mapInArrow(deal(False), f"{fields}, {dealt}").groupBy("shard", "low")
             .applyInArrow(_lists(settings), "id long, near array<long>"))
    # a vector has one short list for each of its shards
    graph = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return materialize(placed.join(graph, "id").select("vector", "id", "copies", "near", "shards")
                       .mapInArrow(deal(True), f"{fields}, near array<long>, {dealt}").groupBy("shard", "low", "high")
                       .applyInArrow(_search(least, settings), "id long, links long, root long"), "hits")


def _audit(vectors: DataFrame, found: DataFrame, least: float, settings: GraphSettings) -> float:
    """Share of the links of some vectors, by brute force over all, that the search has found."""
    count = max(1, vectors.count())
    share = int(1_000_000 * min(1.0, settings.audited / count))
    asked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("id", "vector").toArrow()
    ids, units = asked.column("id").to_numpy(), _matrix(asked.column("vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(ids) and batch.num_rows:
                sums = (units @ _matrix(batch.column(0)).T >= least) @ batch.column(1).to_numpy()
                yield pa.record_batch([pa.array(ids), pa.array(sums)], ["id", "links"])

    exact = vectors.select("vector", "copies").mapInArrow(compare, "id long, links long").groupBy("id").agg(
        F.sum("links").alias("exact"))
    there, all_ = exact.join(found, "id").agg(F.sum("n_links"), F.sum(F.col("exact") - 1)).first()
    return there / all_ if all_ else 1.0


def near_vectors(rows: DataFrame, least: float = 0.95, settings: GraphSettings = GraphSettings(), key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept, audited_recall) for every row.

    Links join vectors whose cosine is at least ``least``. ``component_id`` is
    the smallest key reachable by links, ``kept`` marks the row that has it.
    Vectors that are null, empty, zero or hold null or non-finite parts link
    with nothing; only vectors of one length may be compared. Keys are whole
    numbers; repeated rows count as vectors of their own.
    """
    all_ = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    vectors = materialize(all_.where(usable).groupBy("vector").agg(
        F.min("key").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    while True:
        hits = _found_links(vectors, least, settings)
        counts = materialize(vectors.select("id", "copies").join(hits.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "counts")
        recall = _audit(vectors, counts, least, settings)
        if recall >= settings.recall or settings.covers >= settings.most_covers:
            break
        settings = replace(settings, covers=2 * settings.covers, beam=2 * settings.beam, slack=1.5 * settings.slack)
    groups = component_labels(hits.select(F.col("id").alias("src"), F.col("root").alias("dst")),
                              f"{shared_dir(rows.sparkSession)}/placelink-stages")
    known = vectors.select("vector", "id").join(counts, "id").join(groups, "id", "left")
    return (all_.join(known, "vector", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
            .withColumn("audited_recall", F.lit(recall)))
