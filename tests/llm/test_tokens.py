"""Encoding and packing against the public libraries and by round trips."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from placelink.llm.bpe import Vocabulary, decode_ids, encode_texts, read_ranks
from placelink.llm.packing import best_fit, pack_documents, packed_sequences
from placelink.llm.tokens import _encoding, encoder

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))


def odd_texts(count=400, seed=2):
    """Invented strings full of contractions, blanks and rare characters."""
    rng = random.Random(seed)
    parts = ["'s", "'re", "'ll", "'", "'v", " ", "  ", "\n", "\t ", " ", "　", "a", "Don", "é", "日本", "1", "²",
             "Ⅷ", "_", "!?", "́", "\U0001f600", "x" * 30, "\x1c", "​", "'S", "\r\n"]
    return ["", " ", "'s", "a" * 3000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(count)]


def test_ids_equal_the_reference_library(ranks):
    texts, expected = odd_texts(), _encoding(ranks)
    vocabulary = Vocabulary(ranks)
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text), repr(text)


def test_every_character_splits_as_in_the_reference_library(ranks):
    vocabulary, expected = Vocabulary(ranks), _encoding(ranks)
    texts = [f"a{chr(c)}a {chr(c)}1{chr(c)} " for c in range(0x30000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    wrong = [t for t, ids in zip(texts, vocabulary.encode(texts), strict=True)
             if np.frombuffer(ids, "<u4").tolist() != expected.encode_ordinary(t)]
    assert not wrong, [hex(ord(t[1])) for t in wrong][:20]


def test_encode_and_decode_tables(spark, ranks):
    texts = [None, *odd_texts(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in rows) and len(rows) == len(texts)
    vocabulary = Vocabulary(ranks)
    ids = np.frombuffer(vocabulary.encode(["over the hills"])[0], np.uint32)
    offsets = vocabulary.offsets(ids)
    assert vocabulary.decode(ids[1:], offsets[1:]) == b"over the hills"[offsets[1]:]


def test_best_fit_fills_sequences_without_overlap():
    rng = random.Random(4)
    for capacity in (10, 64):
        lengths = [min(capacity, int(rng.expovariate(5 / capacity)) + 1) for _ in range(500)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        cells = {}
        places = best_fit(counts, capacity)
        for length, rows in places.groupby("length"):
            rows = rows.sort_values("low")
            for rank in range(counts[length]):
                row = rows[rows["low"] <= rank].iloc[-1]
                i = rank - row["low"]
                sequence, offset = row["sequence"] + i // row["each"], row["offset"] + i % row["each"] * length
                cells.setdefault(sequence, []).extend(range(offset, offset + length))
        assert all(sorted(c) == list(range(len(c))) and len(c) <= capacity for c in cells.values())
        assert len(cells) <= sum(lengths) / capacity * 1.02 + 1


def test_packing_keeps_every_token(spark):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = [None, "", "long words " * 90, *odd_texts(50), "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    placed = pack_documents(docs.repartition(3), encoder(ranks), capacity=64, keep_ids=True)
    rows = sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1)
    sequences = {r.sequence_id: bytes(r.ids) for r in packed_sequences(placed).collect()}
    assert all(len(s) <= 256 for s in sequences.values())
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)


def test_packing_an_empty_table(spark):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, encoder(ranks)).count() == 0
