"""Named jobs against brute-force restatements, round trips and laws."""

import base64
import json
import math
import os
import shutil
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from placelink.operators import clusters
from placelink.plans import queries as q
from placelink.plans.resolution import Resolution, read_tables
from placelink.sources import listings as lst
from placelink.sources import type_rules as tr


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


# ---- listings --------------------------------------------------------------


def test_long_type_lists_are_joined_with_the_same_result(spark, small, monkeypatch):
    short = sorted(map(tuple, q.filter_business_type(spark, small).collect()))
    monkeypatch.setattr(tr, "MOST_TYPES", 10)
    assert sorted(map(tuple, q.filter_business_type(spark, small).collect())) == short


def test_empty_type_list_fails(spark):
    rules = spark.createDataFrame([("Bar", "exclude"), ("  ", "include")], "business_type string, rule string")
    with pytest.raises(tr.EmptyTypeListError):
        tr.type_lists(rules, False)


def test_csv_round_trip(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/listings_raw.parquet")
    path = f"{scratch}/listings_csv"
    header = {c: lst.CSV_HEADERS.get(c, c) for c in raw.columns}
    (raw.drop("scraped_at").select(*[F.col(c).alias(header[c]) for c in raw.columns if c != "scraped_at"])
     .write.option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    from_csv = lst.scan_listings_csv(spark, path)
    from_parquet = lst.scan_listings(spark, f"{small}/listings_raw.parquet")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "listing_id bigint, name string")
    with pytest.raises(ValueError):
        lst.bind_by_name(df, lst.EXPORT_COLUMNS)


# ---- replies -----------------------------------------------------------------

def _b64(obj):
    return base64.b64encode(json.dumps(obj).encode()).decode()


# ---- outputs -----------------------------------------------------------------


# ---- incremental, restartable and streaming ------------------------------------

def test_upsert_equals_best(spark, small, scratch):
    got = q.match_results_upsert(spark, small, base=scratch)
    exp = q.best_match(spark, small)
    assert sorted(got.collect()) == sorted(exp.collect())


def test_resume_after_interruption(spark, small, scratch):
    tables = read_tables(spark, small)
    from placelink.plans import incremental as inc
    out = f"{scratch}/resume"
    full = sorted(inc.resume_resolution(spark, tables, out, parts=4).collect())
    # simulate a stop: drop two committed parts and leave a half-written staging folder
    shutil.rmtree(f"{out}/results/part=00001")
    shutil.rmtree(f"{out}/results/part=00003")
    os.makedirs(f"{out}/_staging/part=00001-broken")
    again = inc.resume_resolution(spark, tables, out, parts=4)
    exp = q.resolve_entities(spark, small)
    assert sorted(again.collect()) == sorted(exp.collect()) == full


def _split_table(spark, src, name, dst, pieces):
    df = spark.read.parquet(f"{src}/{name}.parquet")
    os.makedirs(f"{dst}/{name}.parquet")
    # reversed landing order: later rows arrive first
    for i in range(pieces):
        part = df.where(F.pmod(F.col(df.columns[0]), F.lit(pieces)) == pieces - 1 - i).toPandas()
        part.to_parquet(f"{dst}/{name}.parquet/part-{i:03d}.parquet", index=False,
                        coerce_timestamps="us", allow_truncated_timestamps=True)


# ---- clusters, sketches, model ---------------------------------------------------

def _union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    size = Counter(comp.values())
    return {i: (c, size[c]) for i, c in comp.items()}


def test_token_frequency_estimate_is_exact_when_small(spark, small):
    exact = {r["token"]: r["rows"] for r in q.token_document_frequency(spark, small).collect()}
    est = {r["token"]: r["rows_estimate"] for r in q.token_document_frequency_approx(spark, small).collect()}
    assert est == exact


def test_approx_name_candidates_precision_and_recall(spark, small):
    got = {(r["listing_name"], r["registry_name"]): r["jaccard"]
           for r in q.approx_name_candidates(spark, small).collect()}
    res = Resolution(read_tables(spark, small))
    left = [r[0] for r in res.names.where(F.col("norm_name") != "").select("norm_name").collect()]
    right = {r[0] for r in res.active.where(F.col("norm_corp") != "").select("norm_corp").collect()}

    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}
    truth = {}
    for a in left:
        ga = grams(a)
        for b in right:
            gb = grams(b)
            if ga and gb:
                j = len(ga & gb) / len(ga | gb)
                if j >= 0.6:
                    truth[(a, b)] = j
    assert set(got) <= set(truth)
    for k, v in got.items():
        assert v == pytest.approx(truth[k])
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_pair_model_separates_held_out_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    probs = {(r["listing_id"], r["entity_key"]): r["probability"]
             for r in q.pair_match_model(spark, folder).collect()}
    labels = pd.read_parquet(f"{folder}/review_labels.parquet")
    verdicts = defaultdict(set)
    for r in labels.itertuples():
        if r.verdict in ("match", "no_match"):
            verdicts[(int(r.listing_id), int(r.entity_key))].add(r.verdict)
    held = [(probs[k], v == {"match"}) for k, v in verdicts.items()
            if len(v) == 1 and k[0] % 5 == 0 and k in probs]
    pos = [p for p, y in held if y]
    neg = [p for p, y in held if not y]
    assert len(pos) >= 5 and len(neg) >= 5
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.75


def test_changed_inputs_give_new_answers_in_one_session(spark, data_dir, scratch):
    def copy(share):
        for name in ("listings_raw", "registry", "registry_details", "type_rules"):
            rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
            rows = rows.where(f"listing_id % {share} = 0") if name == "listings_raw" else rows
            rows.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    copy(1)
    whole = {r.listing_id for r in q.best_match(spark, scratch).select("listing_id").collect()}
    copy(2)
    assert {r.listing_id for r in q.best_match(spark, scratch).select("listing_id").collect()} == {
        i for i in whole if i % 2 == 0}


def test_a_long_chain_is_one_cluster(spark, scratch):
    records = spark.range(1000).withColumnRenamed("id", "record")
    edges = spark.range(999).selectExpr("id src", "id + 1 dst")
    found = clusters.connected_components(records, "record", edges, scratch)
    assert found.select("cluster_id", "cluster_size").distinct().collect() == [(0, 1000)]
