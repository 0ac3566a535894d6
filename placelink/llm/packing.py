"""Best-fit packing of token sequences into training sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces, the remainder
first. Pieces are then placed in supersteps, longest first: all pieces of one
length are matched at once to the smallest gaps that hold them, the k-th piece
to the k-th gap, and the gaps shrink for the next superstep. Where no gap is
left, new sequences open.

Pieces of one length are interchangeable, and lengths and gaps are whole numbers
up to the capacity. So the sweeps need only the number of pieces of each length,
however many documents there are. Their outcome is a short list of rank ranges,
in which every piece looks up its own place.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.llm.words import portions, slabs
from placelink.plans.storage import materialize


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces: rank ranges with their first sequence and offset.

    The piece of a length whose rank is ``low + i`` goes to sequence
    ``sequence + i // each``, to ``offset + i % each * length``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: (first sequence, how many)
    opened, places = 0, []
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for size in range(length, capacity + 1):
            while rank < total and (size == capacity or gaps.get(size)):
                each = min(size // length, total - rank)
                if size == capacity:
                    first, many = opened, (total - rank) // each
                    opened += many
                else:
                    first, held = gaps[size].pop()
                    many = min(held, (total - rank) // each)
                    if many < held:
                        gaps[size].append((first + many, held - many))
                places.append((length, rank, first, each, capacity - size))
                rank += many * each
                if rest := size - each * length:
                    gaps.setdefault(rest, []).append((first, many))
            if rank == total:
                break
    return pd.DataFrame(places, columns=["length", "low", "sequence", "each", "offset"], dtype=np.int64)


def _pieces(encode: Callable[[list[str]], list[np.ndarray]], end: int, capacity: int, keep_ids: bool):
    """Cut each text's ids; number the pieces of each length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in portions(batches):
            keys, texts = batch.column(0), ["" if t is None else t for t in batch.column(1).to_pylist()]
            for a, b in slabs(texts):
                rows, which = [], []
                for i, ids in enumerate(encode(texts[a:b]), a):
                    ids = np.append(ids, end).astype("<u4")
                    start, stop = 0, len(ids) % capacity or capacity
                    piece = 0
                    while start < len(ids):
                        data, length = ids[start:stop].tobytes(), stop - start
                        rows.append((piece, start, length, zlib.crc32(data), int(seen[length]), data if keep_ids else None))
                        which.append(i)
                        seen[length] += 1
                        piece, start, stop = piece + 1, stop, stop + capacity
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch(
                    [keys.take(pa.array(which)), *(pa.array(c, pa.int64()) for c in columns[:5]),
                     pa.array(columns[5], pa.binary()), pa.array(np.full(len(rows), task, np.int64))],
                    ["key", "piece", "start", "length", "ids_crc32", "nth", "ids", "task"])
    return run


def pack_documents(docs: DataFrame, encode: Callable[[list[str]], list[np.ndarray]], capacity: int = 2048,
                   end: int = 0, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    ``encode`` turns texts into id arrays; ``end`` closes every document. A
    null text counts as empty and is packed as its end alone. Rows that repeat
    a key, or have none, are packed as documents of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    pieces = materialize(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        _pieces(encode, end, capacity, keep_ids),
        f"key {kind}, piece long, start long, length long, ids_crc32 long, nth long, ids binary, task long"), "pieces")
    runs = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("rows"))
    counts = {r.length: r.rows for r in runs.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    places = best_fit(counts, capacity)
    # searched by length and rank in one number: ranks stay below 2**48
    order = (places["length"].to_numpy() << 48) + places["low"].to_numpy()
    sort = np.argsort(order)
    shared = docs.sparkSession.sparkContext.broadcast((order[sort], places.iloc[sort].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        order, table = shared.value
        size, own = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, low, sequence, each, offset = table[np.searchsorted(order, (size << 48) + own, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (own - low) // each, "offset": offset + (own - low) % each * size})

    before = materialize(runs.select("length", "task", (F.sum("rows").over(
        W.partitionBy("length").orderBy("task")) - F.col("rows")).alias("before")), "runs")
    placed = pieces.join(before, ["length", "task"]).withColumn("_place", place("length", F.col("nth") + F.col("before")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "_place.sequence_id",
                         "_place.offset", *(["ids"] if keep_ids else []))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed ids of every sequence, from rows that keep their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
