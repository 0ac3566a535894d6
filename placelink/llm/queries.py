"""The text-preparation jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.bpe import decode_ids, encode_texts, read_ranks
from placelink.llm.chat import rotate_perspectives
from placelink.llm.jaccard import similar_documents
from placelink.llm.language_id import fit_trigrams, identify_languages, page_parts
from placelink.llm.language_model import score_documents
from placelink.llm.packing import pack_documents
from placelink.llm.quality import score_quality
from placelink.llm.sharding import assign_shards
from placelink.llm.tokens import encoder
from placelink.llm.toxicity import fit_toxicity, toxicity
from placelink.llm.vector_graph import near_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and checksum."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word n-grams."""
    return similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def _ranks(name: str, tokenizers: str | None) -> bytes:
    return read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def document_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of the rank files, by default TOKENIZER_DIR.
    """
    ranks = _ranks("byte_bpe_multi_50k.tiktoken", tokenizers)
    rows = decode_ids(encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    encode = encoder(_ranks("byte_bpe_50k.tiktoken", tokenizers))
    return pack_documents(_table(spark, folder, "documents"), encode).withColumn("piece", F.col("piece").cast("int"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a tenth of them, chosen by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(_table(spark, folder, "documents"), held_out)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, learned from the labelled documents."""
    model = fit_trigrams(_table(spark, folder, "documents"))
    pages = page_parts(_table(spark, folder, "pages"))
    return identify_languages(pages, model, "page_id", *map(F.col, ("text", "declared", "suffix", "host", "domain")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered turn by turn for each of its speakers as the assistant."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them, chosen by a checksum of the id, is held out.

    The class prior is the share of toxic texts among the reviewed ones.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1").select("doc_id"), prior)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
