"""Registry updates, reviewers' verdicts and runs from plain files."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from placelink.operators.candidates import REGISTRY_RECORD_COLUMNS as FIELDS
from placelink.plans import pipeline as pl
from placelink.plans import queries as q
from placelink.plans.resolution import Resolution
from placelink.plans.reviews import match_quality_by_threshold
from placelink.sources import listings as lst
from .test_rules import _details, _listing, _registry, _rules, _tables


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_registry_history_follows_every_state(spark, data_dir):
    folder = f"{data_dir}/odd"
    states = defaultdict(dict)
    for r in spark.read.parquet(f"{folder}/registry.parquet").collect():
        states[r.entity_key][None] = tuple(r[c] for c in FIELDS)
    for r in spark.read.parquet(f"{folder}/registry_updates.parquet").orderBy("captured_at", "update_id").collect():
        states[r.entity_key][r.captured_at] = tuple(r[c] for c in FIELDS)
    expected = set()
    for key, by_time in states.items():
        versions = []
        for at, record in by_time.items():
            if not versions or versions[-1][1] != record:
                versions.append((at, record))
        ends = [at for at, _ in versions[1:]] + [None]
        expected |= {(key, n, at, end, end is None, *record)
                     for n, ((at, record), end) in enumerate(zip(versions, ends), 1)}
    got = [tuple(r) for r in q.registry_history(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def _verdicts(folder):
    said = defaultdict(set)
    for r in pd.read_parquet(f"{folder}/review_labels.parquet").itertuples():
        said[r.listing_id, r.entity_key].add(r.verdict)
    settled = {pair: v - {"unsure"} for pair, v in said.items()}
    return ({p for p, v in settled.items() if v == {"match"}}, {p for p, v in settled.items() if v == {"no_match"}})


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_a_run_from_files_keeps_text_and_order(spark, scratch, encoding):
    # made-up listings whose cells are hard to carry through a CSV file
    names = ['Casa "Azul", Inc', "Dos\nPisos", " Orilla ", "NA", "Café\r\nSol", "back\\slash"]
    rows = _listing(spark, [{"listing_id": i, "name": n, "postal_code": "00908"} for i, n in enumerate(names)])
    (rows.coalesce(1).orderBy("listing_id").select(*[F.col(c).alias(lst.CSV_HEADERS[c]) for c in reversed(lst.EXPORT_COLUMNS)])
     .write.options(header=True, escape='"', quoteAll=True, encoding=encoding, ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False).csv(f"{scratch}/in"))
    read = lst.scan_listings_csv(spark, f"{scratch}/in", encoding).orderBy("listing_id").collect()
    assert [r.name for r in read] == names and {r.postal_code for r in read} == {"00908"}

    for rule in ("include", "exclude"):
        _rules(spark).where(F.col("rule") == rule).select("business_type").write.text(f"{scratch}/{rule}")
    registry = _registry(spark, [(1, 1, "1-111", "CASA AZUL INC", "ACTIVE")])
    report = pl.run_from_files(spark, f"{scratch}/in", f"{scratch}/include", f"{scratch}/exclude", registry,
                               _details(spark, []), "run", scratch, encoding=encoding).collect()
    assert sorted(r.location_name for r in report) == sorted(names)
    assert [r.legal_name for r in report if r.location_name == names[0]] == ["CASA AZUL INC"]
    assert {(r.review_rating, r.number_of_reviews, r.website) for r in report} == {(4.5, 10, "")}


def test_nothing_is_written_without_a_filtered_listing(spark, scratch):
    closed = _listing(spark, [{"listing_id": 1, "name": "Uno", "is_closed": "yes"}])
    best = pl.run(spark, _tables(spark, closed, _registry(spark, [])), "none", scratch)
    assert best.columns == Resolution(_tables(spark, closed, _registry(spark, []))).best.columns
    assert best.isEmpty() and not os.path.exists(f"{scratch}/none")
