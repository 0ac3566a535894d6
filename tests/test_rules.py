"""Matching rules on small tables built here (all rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.operators import scoring as sc
from placelink.plans import reports as rp
from placelink.plans.resolution import Resolution, Tables
from placelink.sources import listings as lst


def _listing(spark, rows):
    """rows: dicts with a few export columns; the rest default to valid values."""
    base = {c: "" for c in lst.EXPORT_COLUMNS}
    base.update(is_closed="FALSE", longitude="-66.1", latitude="18.4", reviews_count="10",
                reviews_rating="4.5", photos_count="3", main_type="Restaurant",
                all_types="Restaurant", city="San Juan", postal_code="00908")
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple([d["listing_id"]] + [d[c] for c in lst.EXPORT_COLUMNS]))
    schema = "listing_id bigint, " + ", ".join(f"{c} string" for c in lst.EXPORT_COLUMNS)
    return spark.createDataFrame(data, schema)


REG_SCHEMA = ("entity_key bigint, businessEntityId bigint, registrationNumber bigint, "
              "registrationIndex string, corpName string, classEs string, classEn string, "
              "profitTypeEs string, profitTypeEn string, statusId bigint, statusEs string, "
              "statusEn string")
DETAIL_SCHEMA = (
    "registrationIndex string, corporation struct<corpName:string,corpRegisterNumber:bigint,"
    "corpRegisterIndex:string,statusEn:string>, mainLocation struct<streetAddress:"
    "struct<address1:string,address2:string,city:string,zip:string>>, residentAgent "
    "struct<isIndividual:boolean,individualName:struct<firstName:string,middleName:string,"
    "lastName:string,surName:string>,organizationName:struct<name:string>,streetAddress:"
    "struct<address1:string,address2:string,city:string,zip:string>>")


def _registry(spark, rows):
    data = [(k, eid, 1000 + k, idx, name, None, None, None, None, 1, None, status)
            for k, eid, idx, name, status in rows]
    return spark.createDataFrame(data, REG_SCHEMA)


def _details(spark, rows):
    data = [(idx, (name, 77, idx, status), ((a1, "", city, zip_),), None)
            for idx, name, status, a1, city, zip_ in rows]
    return spark.createDataFrame(data, DETAIL_SCHEMA)


def _rules(spark):
    return spark.createDataFrame([("Restaurant", "include"), ("Bar", "exclude")],
                                 "business_type string, rule string")


def _tables(spark, listings, registry, details=None, replies=None):
    details = details if details is not None else _details(spark, [])
    return Tables(listings_raw=listings, type_rules=_rules(spark), registry=registry,
                  registry_details=details, rerank_replies=replies)


def test_listing_name_is_normalized_twice_for_the_shortlist_and_once_for_scoring(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "Sol L.L.C."}])
    registry = _registry(spark, [(10, 0, "10-111", "Sol", "ACTIVE"), (11, 0, "11-111", "Sol LLC Bar", "ACTIVE")])
    res = Resolution(_tables(spark, listings, registry))
    short = {r["entity_key"]: r["shortlist_score"] for r in res.shortlist.collect()}
    assert short[10] == pytest.approx(100.0)
    best = res.best.first()
    assert best["entity_key"] == 10 and best["name_score"] == pytest.approx(60.0)


def test_reply_repeats_are_kept_and_unknown_names_dropped(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "Mar Sol"}])
    registry = _registry(spark, [(10, 0, "10-111", "Mar", "ACTIVE"), (11, 0, "11-111", "Sol L.L.C.", "ACTIVE")])
    replies = spark.createDataFrame([(1, '{"matches": ["mar", "mar", "sol llc", "nobody"]}')],
                                    "listing_id bigint, content string")
    res = Resolution(_tables(spark, listings, registry, replies=replies))
    picks = [(r["pick_rank"], r["entity_key"]) for r in res.picks.orderBy("pick_rank").collect()]
    assert picks == [(1, 10), (2, 10)]
    rows = res.reranked.orderBy("match_rank").collect()
    assert [r["entity_key"] for r in rows] == [10, 10]


def test_a_found_but_invalid_document_drops_the_candidate(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "Azul Mar"}, {"listing_id": 2, "name": "Roja Sol"}])
    registry = _registry(spark, [(10, 5, "10-111", "Azul Mar Inc", "ACTIVE"),
                                 (20, 6, "20-111", "Roja Sol Corp", "ACTIVE")])
    details = _details(spark, [("10-111", "AZUL MAR INC", None, "1 Calle Sol", "San Juan", "00908")])
    res = Resolution(_tables(spark, listings, registry, details))
    best = {r["listing_id"]: r for r in res.best.collect()}
    assert best[1]["entity_key"] is None and best[1]["match_reason"] == sc.NO_VALID
    assert best[2]["entity_key"] == 20 and best[2]["business_address"] is None


def test_location_bonuses_and_tiers(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "Casa Azul", "postal_code": "908"},
                                {"listing_id": 2, "name": "Casa Azul", "postal_code": "00908"}])
    registry = _registry(spark, [(10, 5, "10-111", "Casa Azul Inc", "ACTIVE")])
    details = _details(spark, [("10-111", "Casa Azul Inc", "ACTIVE", "1 Calle Sol", "SAN JUAN", "00908")])
    best = {r["listing_id"]: r for r in Resolution(_tables(spark, listings, registry, details)).best.collect()}
    assert (best[1]["postal_code_match"], best[1]["city_match"]) == (False, True)
    assert best[1]["confidence_score"] == pytest.approx(130.0)
    assert best[2]["match_reason"] == "Name match: 100.0% (weighted: 100.0%); Postal code bonus: +40; City bonus: +30"
    padded = Resolution(_tables(spark, listings, registry, details), MatchConfig(pad_postal=True))
    assert {r["listing_id"]: r["postal_code_match"] for r in padded.best.collect()} == {1: True, 2: True}


def test_names_made_of_removable_words_get_no_candidates(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "The Company"}])
    registry = _registry(spark, [(10, 0, "10-111", "The Company", "ACTIVE")])
    best = Resolution(_tables(spark, listings, registry)).best.first()
    assert best["match_reason"] == sc.NO_CANDIDATES and best["match_type"] == "none"


def test_type_rules_as_written_and_folded(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "Bar Uno", "main_type": "Bar", "all_types": "Bar"}])
    registry = _registry(spark, [])
    kept = Resolution(_tables(spark, listings, registry)).filtered.count()
    folded = Resolution(_tables(spark, listings, registry), MatchConfig(fold_type_case=True)).filtered.count()
    assert (kept, folded) == (1, 0)


@pytest.mark.parametrize("missing,passed", [(5, True), (6, False)])
def test_error_gate(spark, missing, passed):
    filtered = spark.range(100).select(F.col("id").alias("listing_id"))
    results = (spark.range(missing, 100).select(F.col("id").alias("listing_id"), F.lit(1).alias("match_rank"),
                                                F.lit(None).cast("bigint").alias("entity_key")))
    stats = rp.run_stats(results, filtered, MatchConfig()).first()
    assert stats["error_count"] == missing and stats["passed"] == passed


def test_validation_rejects_empty_numbers_but_not_empty_text(spark):
    listings = _listing(spark, [{"listing_id": 1, "name": "", "photos_count": ""},
                                {"listing_id": 2, "name": "", "reviews_count": "12.0"},
                                {"listing_id": 3, "name": "NA", "is_closed": "maybe", "latitude": "1,5"}])
    got = {r["listing_id"]: r["reject_reasons"] for r in lst.validate(lst.bind_by_name(listings, lst.EXPORT_COLUMNS)).collect()}
    assert got == {1: ["photos_count"], 2: [], 3: ["is_closed", "latitude"]}


def test_load_writes_canonical_rows_quarantine_and_counts(spark, scratch):
    from placelink.plans import pipeline as pl
    listings = _listing(spark, [{"listing_id": 1, "name": "Uno"},
                                {"listing_id": 2, "name": "Dos", "reviews_count": "1,204"}])
    canonical, stats = pl.load_listings(spark, _tables(spark, listings, _registry(spark, [])), scratch)
    assert [r["listing_id"] for r in canonical.collect()] == [1]
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r["listing_id"], r["reject_reasons"], r["reviews_count"]) for r in bad] == [(2, ["reviews_count"], "1,204")]
    assert stats == {"rows_read": 2, "rows_loaded": 1, "rows_rejected": 1}


def test_snapshot_of_no_listings_fails(spark, scratch):
    from placelink.plans import pipeline as pl
    listings = _listing(spark, [{"listing_id": 1, "name": "Uno", "is_closed": "yes"}])
    res = Resolution(_tables(spark, listings, _registry(spark, [])))
    with pytest.raises(pl.EmptyInput):
        pl.write_snapshot(res.filtered, scratch)
