"""Byte-level BPE encoding and decoding without a regular expression.

The usual split pattern of byte-level BPE takes contractions ('s 't 're 've 'm
'll 'd), then runs of letters, of digits and of other characters, each with one
space before it, then blanks, of which a run leaves its last one to what
follows. Here every character becomes one of eight symbols by array lookups, and
a small automaton over the symbols says where pieces start. A block of text is
then one function from entry state to exit state. Such functions combine
associatively, so all blocks are scanned side by side: once for their
functions, once for the boundaries. Each distinct piece is merged once and
cached.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placelink.llm.words import portions, slabs

LETTER, DIGIT, OTHER, SPACE_LAST, BLANK_LAST, BLANK_MORE, SHORT_ENDING, LONG_ENDING = range(8)
FRESH, IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
#: Pieces that one Python process remembers.
CACHE_PIECES = 400_000
_BLOCK = 256
_SHORT = 100


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece starts) by 8 * symbol + state; symbols from 8 on open a text."""
    states, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHERS)):
        states[symbol] = run
        starts[symbol, [run, AFTER_SPACE]] = False
    states[LETTER, [TWO_LEFT, ONE_LEFT]] = ONE_LEFT, FRESH
    starts[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    for symbol, left in ((SHORT_ENDING, ONE_LEFT), (LONG_ENDING, TWO_LEFT)):
        states[symbol] = left
        states[symbol, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        starts[symbol, [IN_OTHERS, AFTER_SPACE]] = False
    states[SPACE_LAST], states[BLANK_LAST], states[BLANK_MORE] = AFTER_SPACE, FRESH, IN_BLANKS
    starts[BLANK_MORE, IN_BLANKS] = False
    states[8:] = states[:8, [FRESH]]
    return states.ravel(), starts.ravel()


_NEXT, _STARTS = _automaton()


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """LETTER, DIGIT, OTHER or BLANK_MORE for every code point, by the Unicode tables of the regex package."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", BLANK_MORE)):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def symbols(text: str, firsts: np.ndarray) -> np.ndarray:
    """The symbol of each character; ``firsts`` are the places where texts open."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = character_kinds()[codes]
    blank = found == BLANK_MORE
    opens = np.zeros(len(codes) + 2, bool)
    opens[firsts] = opens[len(codes):] = True
    last = blank & ~np.append(blank[1:], True) & ~opens[1:len(codes) + 1]
    found[last] = np.where(codes[last] == 32, SPACE_LAST, BLANK_LAST)
    after = np.append(codes.astype(np.int64), [0, 0])
    at = np.flatnonzero((codes == ord("'")) & ~opens[1:len(codes) + 1])
    found[at[np.isin(after[at + 1], [ord(c) for c in "stmd"])]] = SHORT_ENDING
    long = np.isin(after[at + 1] << 32 | after[at + 2],
                   [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    found[at[long & ~opens[at + 2]]] = LONG_ENDING
    found[firsts] += 8
    return found


def piece_starts(text: str, firsts: np.ndarray) -> np.ndarray:
    """Where pieces start in texts joined without a separator; each text opens a piece."""
    if not text:
        return np.zeros(0, np.int64)
    found = symbols(text, firsts)
    blocks = np.zeros(-(-len(found) // _BLOCK) * _BLOCK, np.uint8)
    blocks[:len(found)] = found
    columns = np.ascontiguousarray(blocks.reshape(-1, _BLOCK).T) * np.uint8(8)
    through = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        through = _NEXT[column[:, None] + through]
    entry, state = np.empty(len(through), np.uint8), FRESH
    for i, function in enumerate(through.tolist()):
        entry[i] = state
        state = function[state]
    starts = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        at = column + entry
        starts[i], entry = _STARTS[at], _NEXT[at]
    return np.flatnonzero(starts.T.ravel()[:len(found)])


class Vocabulary(dict):
    """Ids of pieces, packed as little-endian unsigned 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.lengths[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        ids = ([self.ranks[data]] if data in self.ranks
               else self.merged_short(data) if len(data) <= _SHORT else self.merged(data))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = packed
        return packed

    def merged_short(self, data: bytes) -> list[int]:
        """As ``merged``, looking through all pairs for each merge: faster for words, slow for long pieces."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def merged(self, data: bytes) -> list[int]:
        """Ids after merging the neighbours of lowest rank, leftmost first, until none has a rank."""
        ends = list(range(1, len(data) + 1))  # of the part that starts here; 0 once it is merged away
        before = list(range(-1, len(data) - 1))
        waiting = [(self.ranks[data[i:i + 2]], i, i + 2) for i in range(len(data) - 1) if data[i:i + 2] in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = ends[start]
            if not middle or middle >= len(data) or ends[middle] != end:
                continue  # one of the two has changed since
            ends[start], ends[middle] = end, 0
            if end < len(data):
                before[end] = start
                if (rank := self.ranks.get(data[start:ends[end]])) is not None:
                    heapq.heappush(waiting, (rank, start, ends[end]))
            if (left := before[start]) >= 0 and (rank := self.ranks.get(data[left:end])) is not None:
                heapq.heappush(waiting, (rank, left, end))
        return [self.ranks[data[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        firsts = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        starts = piece_starts(joined, np.unique(firsts[:-1][np.diff(firsts) > 0]))
        ends = [*starts[1:].tolist(), len(joined)]
        pieces = [self[joined[a:b]] for a, b in zip(starts.tolist(), ends, strict=len(starts) > 0)]
        bounds = np.searchsorted(starts, firsts).tolist()
        return [b"".join(pieces[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token starts in the bytes of its text, and the length of the text."""
        return np.append(0, np.cumsum(self.lengths[ids]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, each put at its offset; also of a part of a text, with its offsets."""
        lengths = np.diff(offsets)
        where = np.repeat(self.places[ids] - offsets[:-1] + offsets[0], lengths)
        return self.bytes[where + np.arange(len(where))].tobytes()


@lru_cache(2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(path: str) -> bytes:
    """A rank file: one base64 token and its id on each line."""
    with open(os.fspath(path), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` and ``offsets``: each token's id and byte offset, packed as 32-bit integers.

    ``offsets`` has one entry more, the length of the text in bytes. A null
    text counts as empty and has no ids. Other columns of these names give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rest = [c for c in docs.columns if c not in (text, "ids", "offsets")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in portions(batches):
            texts = ["" if t is None else t for t in batch.column(0).to_pylist()]
            ids = [i for a, b in slabs(texts, 500_000) for i in vocabulary.encode(texts[a:b])]
            offsets = [vocabulary.offsets(np.frombuffer(i, np.uint32)).astype(np.uint32).tobytes() for i in ids]
            yield pa.record_batch([*batch.columns[1:], pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())],
                                  [*rest, "ids", "offsets"])

    schema = T.StructType([docs.schema[c] for c in rest]).add("ids", "binary").add("offsets", "binary")
    return docs.select(F.col(text).cast("string"), *rest).mapInArrow(run, schema)


def decode_ids(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the bytes of the text that ``ids`` and ``offsets`` stand for; null where ids are null."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def decoded(ids: bytes | None, offsets: bytes) -> bytes | None:
        return None if ids is None else _vocabulary(shared.value).decode(
            np.frombuffer(ids, np.uint32), np.frombuffer(offsets, np.uint32).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            pairs = zip(batch.column("ids").to_pylist(), batch.column("offsets").to_pylist(), strict=True)
            yield batch.append_column("decoded", pa.array([decoded(*p) for p in pairs], pa.binary()))

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("decoded", T.BinaryType())]))
