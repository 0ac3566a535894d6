"""From raw documents to packed training sequences.

Each stage reads what the stage before it wrote, and works on all of it:
quality rules, language identification, removal of near copies, packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.bpe import read_ranks
from placelink.llm.jaccard import similar_documents
from placelink.llm.language_id import fit_trigrams, identify_languages
from placelink.llm.members import without
from placelink.llm.packing import pack_documents
from placelink.llm.quality import score_quality
from placelink.llm.tokens import encoder
from placelink.plans.storage import cut_lineage, materialize, new_folder, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    # judged beside the document, so that no column of its own is replaced
    judged = score_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return judged.where("kept").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear from the text, its label and its source.

    Documents are told apart by what is judged, so repeated or null ids do no harm.
    Where no document has a language label, nothing can be told and all stay.
    """
    judged = ["doc_id", "text", "lang", "source"]
    digest = F.concat_ws(":", F.xxhash64(*judged), F.xxhash64(F.lit(1), *judged))
    none = F.lit(None).cast("string")
    found = identify_languages(docs.select("text", "lang", "source", digest.alias("key")), fit_trigrams(docs), "key",
                               F.col("text"), F.col("lang"), none, F.col("source"), none)
    unclear = materialize(found.where("not kept").select("key").distinct(), "unclear")
    return without(docs.select(F.struct(*docs.columns).alias("doc"), digest.alias("key")), "key", unclear).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Ids may be repeated or null: rows are told apart by a key of their own, written before they are compared.
    """
    keyed = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed")
    result = new_folder(spark)
    with temporary_tables(spark):
        found = similar_documents(keyed.select("row", "doc.text"), key="row").select("row", F.col("component_id").alias("group"))
        # the first row of each group by id, nulls last
        rank = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
        grouped = materialize(keyed.select("row", rank.alias("rank")).join(found, "row"), "grouped")
        first = materialize(grouped.groupBy("group").agg(F.min("rank").alias("first")), "first")
        copies = cut_lineage(spark, grouped.join(first, "group").where("rank != first").select("row"), f"{result}/copies")
    return without(keyed, "row", copies).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 2048 tokens."""
    return pack_documents(docs, encoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))))


STAGES = [("quality rules", keep_good_quality), ("language identification", keep_known_languages),
          ("near copies", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = f"{new_folder(spark)}/{name.replace(' ', '-')}"
        with temporary_tables(spark):
            docs = cut_lineage(spark, stage(spark, docs, sf_dir), path)
    return docs
