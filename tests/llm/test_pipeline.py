"""The document pipeline on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from placelink.llm.quality import score_quality
from placelink.plans.storage import list_dirs, shared_dir


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in score_quality(docs).where("kept").collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == good and kept[0] >= kept[1] >= kept[2] and len(kept[1]) >= 0.98 * len(good)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == kept[2]


def test_copies_with_repeated_or_missing_ids_are_removed(spark):
    # invented texts
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("oak", "elm", "fir"))
    rows = [(7, first), (7, first), (3, first), (None, first), (None, second), (None, second), (5, third), (5, second + " x"),
            (8, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, first), (5, second + " x"), (5, third), (8, None), (9, None)], key=str)


def test_languages_are_judged_per_row_and_empty_tables_pass(spark):
    # invented texts in two invented languages
    rows = [(i, f"{'kala mina tolu ' if i % 2 else 'strung brecht pfiff '}{i} " * 5, "aa" if i % 2 else "bb", "s") for i in range(40)]
    odd = [(1, "12345 67890", "aa", "s"), (None, "12345", "bb", "s"), (None, rows[3][1], "aa", "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*rows, odd[2]], key=str)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows) + len(odd)
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, "")
        assert none.count() == 0


def test_a_run_leaves_only_its_results(spark, data_dir):
    stages = f"{shared_dir(spark)}/placelink-stages"
    before = set(list_dirs(spark, stages))
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.count() > 0 and len(set(list_dirs(spark, stages)) - before) == len(corpus_pipeline.STAGES)
