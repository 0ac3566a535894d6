"""Work that must not grow with copies: what joins carry, and what is computed once per name or reply."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from placelink.config import DEFAULT
from placelink.functions.similarity import letter_marks, may_score, ratio
from placelink.operators import communities, lsh
from placelink.operators import pair_model as pm
from placelink.operators.candidates import REGISTRY_RECORD_COLUMNS
from placelink.operators.entities import ENTITY_FIELDS
from placelink.plans import queries as q
from placelink.plans import storage
from placelink.plans.resolution import Resolution
from placelink.sources import listings as lst


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_rows_carry_numbers_only(spark):
    names = spark.createDataFrame([("luna y mar",), ("sol",)], "name string")
    keys = lsh.band_keys(names, "name", bands=5, rows=2)
    assert keys.count() == 10
    assert {kind for _, kind in keys.dtypes} == {"bigint", "int"}


def test_similar_names_are_never_dropped_by_their_parities(spark):
    rng = random.Random(3)
    words = ["luna", "mar", "sol", "palma", "coqui", "cafe", "bahia", "rincon"]
    names = sorted({" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(150)})

    def grams(name):
        return {name[i:i + 3] for i in range(len(name) - 2)}

    near = {(a, b) for a in names for b in names if len(grams(a) & grams(b)) >= 0.6 * len(grams(a) | grams(b))}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    # one hash a band and 40 bands find every such pair
    found = {(r.left_name, r.right_name) for r in lsh.similar_pairs(table, table, "name", bands=40, rows=1).collect()}
    assert found == near


def test_unlike_names_are_dropped_by_their_letters_and_no_others(spark):
    rng = random.Random(5)
    words = ["luna", "lunas", "mar", "sol", "palma", "coqui", "cafe", "cafeteria", "bahia", "ñandú", "mississippi"]
    names = sorted({" ".join(sorted(rng.choices(words, k=rng.randint(1, 4)))) for _ in range(200)})
    table = spark.createDataFrame([(n,) for n in names], "name string").withColumn("marks", letter_marks("name"))
    a, b = (table.select(*[F.col(c).alias(f"{c}_{side}") for c in table.columns]) for side in "ab")
    letters = F.char_length("name_a") + F.char_length("name_b")
    kept = {tuple(r) for r in a.crossJoin(b).where(may_score("marks_a", "marks_b", letters, 70.0)).select("name_a", "name_b").collect()}
    near = {(x, y) for x in names for y in names if ratio(x, y) >= 70}
    assert near <= kept and len(kept) < 0.5 * len(names) ** 2


def test_holders_of_a_common_value_do_not_all_meet(spark):
    firms = spark.createDataFrame([(f"{i:03}", "Luna Agents") for i in range(300)], "id string, agent string")
    held = communities.weighted_values(firms, "id", ["agent"]).withColumn("group", F.col("id"))
    members = held.groupBy("value", F.col("group").alias("other")).agg(F.count(F.lit(1)).alias("n"))
    scores = communities.group_scores(held, members)
    assert scores.count() <= 3 * 300
    best = scores.where("score > 0").groupBy("id").agg(F.min("other").alias("other")).collect()
    assert {r.id: r.other for r in best} == {f"{i:03}": "001" if i == 0 else "000" for i in range(300)}


def test_names_of_pairs_are_compared_once_for_all_listings(spark):
    listings = spark.createDataFrame([(i, "00901", "Ponce", "Luna Bar") for i in range(4)],
                                     "listing_id bigint, postal_code string, city string, name string")
    kinds = {"businessEntityId": "bigint", "registrationNumber": "bigint", "statusId": "bigint"}
    registry = spark.createDataFrame([(7, "LUNA BAR LLC", "ACTIVE")], "entity_key bigint, corpName string, statusEn string")
    for c in REGISTRY_RECORD_COLUMNS:
        if c not in registry.columns:
            registry = registry.withColumn(c, F.lit(None).cast(kinds.get(c, "string")))
    details = spark.createDataFrame([], "registrationIndex string, is_valid boolean, " + ", ".join(f"{c} string" for c in ENTITY_FIELDS))
    features = pm.pair_features(listings.select("listing_id", F.lit(7).cast("long").alias("entity_key")), listings, registry, details, DEFAULT)
    assert "EvalPython" not in plan(features)
    assert sorted((r.listing_id, r.name_score, r.postal_match) for r in features.collect()) == [(i, 100.0, 0.0) for i in range(4)]


def test_learned_picks_are_computed_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(Resolution, "results_with_picks", lambda self, picks: picks)
    picks = q.learned_rerank_finalists(spark, f"{data_dir}/sf0.001")
    assert "Window" not in plan(picks) and "Join" not in plan(picks)
    assert not picks.isEmpty()


def test_records_get_ids_in_file_order_without_being_sorted(spark, scratch, monkeypatch):
    spark.range(5000).selectExpr("id", "'x' AS Name").repartitionByRange(4, "id").sortWithinPartitions("id").write.options(
        **storage.CSV_OPTIONS).csv(f"{scratch}/in")
    written, materialize = [], storage.materialize
    monkeypatch.setattr(storage, "materialize", lambda df, name: written.append(plan(df)) or materialize(df, name))
    raw = storage.read_csv(spark, f"{scratch}/in", multi_line=False)
    rows = lst.number_records(raw, [F.col("id").cast("int"), F.col("Name")]).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.listing_id)] == list(range(5000))
    assert len({r.listing_id for r in rows}) == 5000 and not any("rangepartitioning" in p for p in written)


def test_a_refresh_reads_listings_and_details_once(spark, data_dir, scratch, monkeypatch):
    staged, stage = [], Resolution.stage
    monkeypatch.setattr(Resolution, "stage", lambda self, name, df: staged.append(name) or stage(self, name, df))
    assert not q.resolution_refresh(spark, f"{data_dir}/sf0.001", scratch).isEmpty()
    assert staged.count("keys") == staged.count("detail_entities") == 1
