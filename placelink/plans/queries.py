"""Named jobs over a folder of input tables.

Every function takes ``(spark, folder)``, reads the Parquet tables it needs
from ``folder`` and returns a DataFrame. Jobs that write outputs write them
under the shared folder of the session (``spark.checkpoint.dir``) unless
given another ``base``, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.functions import text
from placelink.functions.similarity import token_sort_ratio
from placelink.operators import candidates as cand
from placelink.operators import entities as ent
from placelink.operators import scoring as sc
from placelink.operators import clusters, lsh, misspelled
from placelink.operators import pair_model as pm
from placelink.operators.assignment import stable_assignment
from placelink.operators.communities import shared_value_groups
from placelink.operators.nearby import nearby_duplicates
from placelink.plans import analytics as an
from placelink.plans import history as hist
from placelink.plans import incremental as inc
from placelink.plans import pipeline as pl
from placelink.plans import reports as rp
from placelink.plans import reviews as rev
from placelink.plans import storage
from placelink.plans.requests import open_requests
from placelink.plans.resolution import Resolution, read_tables
from placelink.plans.scrape_time import ResolutionAtScrape
from placelink.plans.weights import match_weights
from placelink.sources import listings as lst
from placelink.sources import responses as resp
from placelink.sources import type_rules as tr
from placelink.streaming import requests, streams


def _res(spark: SparkSession, folder: str, cfg: MatchConfig = DEFAULT) -> Resolution:
    return Resolution(read_tables(spark, folder), cfg)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


# ---- listings -----------------------------------------------------------

def listings_scan(spark, folder):
    """Raw listings as text bound by column name, null cells as ''."""
    return _res(spark, folder).scanned


def listings_validate(spark, folder):
    """Per row: whether typed fields parse, and the failing columns."""
    return lst.validate(_res(spark, folder).scanned)


def listings_canonical(spark, folder):
    """Valid listings narrowed to the matcher's 13 typed fields."""
    return _res(spark, folder).canonical


def listings_load(spark, folder, run_id="listings_load", base=None):
    """Load with quarantine: writes canonical rows, rejects and counts."""
    out = storage.run_dir(spark, run_id, base)
    canonical, _ = pl.load_listings(spark, read_tables(spark, folder), out)
    return canonical


def types_split(spark, folder):
    return lst.types_split(_res(spark, folder).scanned)


def types_collect(spark, folder):
    return lst.types_collect(_res(spark, folder).canonical)


def filter_open(spark, folder):
    return _res(spark, folder).canonical.where(~F.col("is_closed")).select("listing_id")


def filter_business_type(spark, folder):
    res = _res(spark, folder)
    return tr.filter_business_type(res.canonical, res.t.type_rules)


def filter_all(spark, folder, predicates=("business_type_folded", "open")):
    """Listings passing every named predicate; no predicate keeps all."""
    res = _res(spark, folder)
    df = res.canonical
    preds = []
    if "business_type_folded" in predicates:
        df = tr.with_type_flag(df, res.t.type_rules, fold_case=True, name="_kept_folded")
        preds.append(F.col("_kept_folded"))
    if "business_type" in predicates:
        df = tr.with_type_flag(df, res.t.type_rules, fold_case=False, name="_kept")
        preds.append(F.col("_kept"))
    if "open" in predicates:
        preds.append(~F.col("is_closed"))
    return df.where(lst.all_predicate(preds)).select("listing_id")


def type_list_scan(spark, folder):
    return tr.scan_type_rules(_table(spark, folder, "type_rules")).select("rule", "business_type")


def load_stats(spark, folder):
    return lst.load_stats(_res(spark, folder).scanned)


def reject_reasons_summary(spark, folder):
    return lst.reject_reasons_summary(_res(spark, folder).scanned)


def rejected_listing_samples(spark, folder):
    """The quarantined raw rows, once under each column that failed."""
    rejected = lst.with_reject_reasons(_res(spark, folder).scanned).where(F.size("reject_reasons") > 0)
    return storage.materialize(rejected, "quarantine").select(
        F.explode("reject_reasons").alias("reject_reason"), "listing_id", *lst.EXPORT_COLUMNS)


def listings_filter_snapshot(spark, folder, run_id="listings_filter_snapshot", base=None):
    """Filtered listings; writes the snapshot of them."""
    res = _res(spark, folder)
    out = storage.run_dir(spark, run_id, base)
    tr.type_lists(res.t.type_rules, fold_case=False)  # fails on an empty list before writing
    return pl.filter_and_snapshot(res.canonical, res.t.type_rules, out)


def listings_snapshot(spark, folder, run_id="listings_snapshot", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_snapshot(res.filtered, out)


def export_format(spark, folder):
    return rp.export_format(_res(spark, folder).filtered)


def duplicate_listings(spark, folder):
    return lst.duplicate_listings(_res(spark, folder).scanned)


# ---- names, candidates, shortlist ----------------------------------------

def name_normalize(spark, folder):
    res = _res(spark, folder)
    a = res.scanned.select(F.lit("listing").alias("source"), F.col("listing_id").alias("id"),
                           text.normalize_name(F.col("name")).alias("norm_name"))
    b = res.t.registry.select(F.lit("registry").alias("source"), F.col("entity_key").alias("id"),
                              text.normalize_name(F.col("corpName")).alias("norm_name"))
    return a.unionByName(b)


def token_document_frequency(spark, folder):
    return cand.token_document_frequency(_table(spark, folder, "registry"), DEFAULT)


def registry_name_collisions(spark, folder):
    active = cand.active_registry(_table(spark, folder, "registry"))
    eid = F.col("businessEntityId")
    return (active.where(F.col("norm_corp") != "").groupBy(F.col("norm_corp").alias("norm_name"))
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.count_distinct("registrationIndex").alias("indexes"),
                 F.count_distinct(F.when(eid.isNotNull() & (eid != 0), eid)).alias("entity_ids"))
            .where(F.col("entities") >= 2))


def _listing_level(res: Resolution, name_rows: DataFrame) -> DataFrame:
    keys = res.keys.select("listing_id", "norm_name").where(F.col("norm_name") != "")
    return res.fan_out(keys, name_rows)


def candidate_join(spark, folder):
    res = _res(spark, folder)
    return _listing_level(res, res.pairs).select("listing_id", "entity_key", "shared_tokens")


def candidate_cap(spark, folder):
    res = _res(spark, folder)
    return _listing_level(res, res.capped).select(
        "listing_id", "entity_key", "shared_tokens", F.col("hit_rank").cast("int"))


def name_similarity(spark, folder):
    """Token-sort ratio of every capped pair, both names normalized once."""
    res = _res(spark, folder)
    pairs = res.capped.select(
        "norm_name", "entity_key",
        token_sort_ratio(text.sort_tokens(F.col("norm_name")),
                         text.sort_tokens(text.normalize_name(F.col("corpName")))).alias("score"))
    return _listing_level(res, pairs).select("listing_id", "entity_key", "score")


def shortlist_top10(spark, folder):
    res = _res(spark, folder)
    return _listing_level(res, res.shortlist).select(
        "listing_id", "entity_key", F.col("hit_rank").cast("int"), "shortlist_score",
        F.col("fuzzy_rank").cast("int"))


def finalists_top3(spark, folder):
    res = _res(spark, folder)
    picks = res.picks.select("listing_id", F.col("pick_rank").cast("int"), "entity_key",
                             F.lit("reply").alias("source"))
    plain = (_listing_level(res, res.finalists)
             .join(picks.select("listing_id").distinct(), "listing_id", "left_anti")
             .select("listing_id", F.col("pick_rank").cast("int"), "entity_key",
                     F.lit("shortlist").alias("source")))
    return picks.unionByName(plain)


def rerank_requests(spark, folder):
    res = _res(spark, folder)
    rows = res.requests.withColumn("target_name", F.col("norm_name"))
    return _listing_level(res, rows).select(
        "listing_id", F.col("req_name").alias("norm_name"), F.col("position").cast("int"),
        "entity_key", "target_name")


def rerank_replies_parse(spark, folder):
    return _res(spark, folder).parsed_replies


def rerank_resolve(spark, folder):
    return _res(spark, folder).picks.select(
        "listing_id", F.col("pick_rank").cast("int"), F.col("pick_name").alias("norm_name"), "entity_key")


# ---- entities -----------------------------------------------------------

def address_assemble(spark, folder):
    return ent.address_assemble(ent.detail_documents(_table(spark, folder, "registry_details")))


def address_postal(spark, folder):
    a = address_assemble(spark, folder)
    return a.select("registrationIndex", text.postal_from_address(F.col("business_address")).alias("postal_code"))


def address_city(spark, folder):
    a = address_assemble(spark, folder)
    return a.select("registrationIndex", text.city_from_address(F.col("business_address")).alias("city"))


def agent_fields(spark, folder):
    return ent.agent_fields(_table(spark, folder, "registry_details"))


def entity_from_detail(spark, folder):
    return ent.entity_from_detail(_table(spark, folder, "registry_details"))


def entity_from_search(spark, folder):
    return ent.entity_from_search(_table(spark, folder, "registry"))


def document_link(spark, folder, prefix=DEFAULT.link_prefix):
    return _table(spark, folder, "registry").select(
        "entity_key", text.document_link(F.col("registrationIndex"), prefix).alias("link"))


def detail_enrich(spark, folder):
    res = _res(spark, folder)
    rows = res.enriched.select("norm_name", "entity_key", "source", *ent.ENTITY_FIELDS)
    return _listing_level(res, rows).select("listing_id", "entity_key", "source", *ent.ENTITY_FIELDS)


# ---- scoring and resolution ---------------------------------------------

def _scored(res: Resolution) -> DataFrame:
    return res.resolved.where(F.col("entity_key").isNotNull())


def match_score(spark, folder):
    return _scored(_res(spark, folder)).select(
        "listing_id", "entity_key", "name_score", "postal_code_match", "city_match", "confidence_score")


def match_reason(spark, folder):
    return _scored(_res(spark, folder)).select("listing_id", "entity_key", "match_reason")


def match_tier(spark, folder):
    return _scored(_res(spark, folder)).select(
        "listing_id", "entity_key", "confidence_score", "match_type", "is_accepted")


def no_match_rows(spark, folder):
    return _res(spark, folder).resolved.where(F.col("entity_key").isNull()).select(
        "listing_id", "entity_key", "confidence_score", "match_type", "is_accepted", "name_score",
        "postal_code_match", "city_match", "match_reason")


def resolve_entities(spark, folder):
    return _res(spark, folder).resolved


def best_match(spark, folder):
    return _res(spark, folder).best


def resolve_entities_reranked(spark, folder):
    return _res(spark, folder).reranked


def resolve_entities_fixed_rules(spark, folder):
    return _res(spark, folder, MatchConfig(fold_type_case=True, pad_postal=True)).resolved


def resolve_from_responses(spark, folder):
    return _res(spark, folder).from_responses()


# ---- reports ------------------------------------------------------------

def validation_records(spark, folder):
    res = _res(spark, folder).write_filtered()
    return rp.validations(res.best, res.filtered, res.cfg)


def _run_best(res: Resolution) -> DataFrame:
    return res.best_reranked


def validation_export(spark, folder, run_id="validation_export", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_export(rp.validations(_run_best(res), res.filtered, res.cfg), out, "validations", skip_empty=True)


def validated_export(spark, folder, run_id="validated_export", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_export(_validated(res), out, "validated", skip_empty=True)


def matched_export(spark, folder, run_id="matched_export", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_export(rp.matched(_run_best(res), res.filtered), out, "matched")


def unmatched_export(spark, folder, run_id="unmatched_export", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_export(rp.unmatched(_run_best(res), res.filtered), out, "unmatched")


def output_bundle(spark, folder, run_id="output_bundle", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    return pl.write_bundle(storage.materialize(_run_best(res), "best"), res.filtered, out)


def _validated(res: Resolution) -> DataFrame:
    return rp.validated(rp.validations(_run_best(res), res.filtered, res.cfg))


def first_match_per_key(spark, folder):
    res = _res(spark, folder)
    return rp.first_match_per_key(_validated(res)).select("key_type", "key_value", "listing_id")


def report_join(spark, folder):
    res = _res(spark, folder).write_filtered()
    return rp.report_join(res.filtered, _validated(res))


def final_report(spark, folder, run_id="final_report", base=None):
    res = _res(spark, folder).write_filtered()
    out = storage.run_dir(spark, run_id, base)
    report, _ = pl.write_report(res.filtered, _validated(res), out)
    return report


def report_preview(spark, folder):
    """The first three report rows. Only listings that share a Google ID or a name
    with the three can supply their matches, so only those are matched."""
    tables = read_tables(spark, folder)
    filtered = storage.materialize(_res(spark, folder).filtered, "filtered")
    first = storage.materialize(filtered.orderBy("listing_id").limit(3), "first")
    wanted = rp.lookup_key(first)
    ids = wanted.where("key_type = 'google_id'").select(F.col("key_value").alias("google_id"))
    names = wanted.where("key_type = 'name'").select(F.col("key_value").alias("name"))
    suppliers = storage.materialize(filtered.join(ids, "google_id", "left_semi").unionByName(
        filtered.join(names, "name", "left_semi")).distinct(), "suppliers")
    res = Resolution(tables, filtered=suppliers)
    return rp.final_report(first, _validated(res), res.cfg)


def report_stats(spark, folder):
    res = _res(spark, folder).write_filtered()
    return rp.report_stats(rp.final_report(res.filtered, _validated(res), res.cfg))


def run_stats(spark, folder):
    res = _res(spark, folder).write_filtered()
    return rp.run_stats(res.reranked, res.filtered, res.cfg)


def listing_entity_resolution(spark, folder, run_id="listing_entity_resolution", base=None):
    return pl.run(spark, read_tables(spark, folder), run_id, base)


# ---- captured replies ---------------------------------------------------

def response_decode(spark, folder):
    return resp.response_decode(_table(spark, folder, "responses"))


def registry_search_ingest(spark, folder, run_id="registry_search_ingest", base=None):
    """Search hits of the counted replies; writes hits and the quarantine."""
    responses = _table(spark, folder, "responses")
    out = storage.run_dir(spark, run_id, base)
    decoded = storage.materialize(resp.decode(responses.where(F.col("kind") == resp.SEARCH)), "decoded")
    storage.write(resp.quarantine(decoded), f"{out}/quarantine")
    return storage.cut_lineage(spark, resp.decoded_hits(decoded), f"{out}/hits")


def registry_detail_ingest(spark, folder, run_id="registry_detail_ingest", base=None):
    responses = _table(spark, folder, "responses")
    out = storage.run_dir(spark, run_id, base)
    decoded = storage.materialize(resp.decode(responses.where(F.col("kind") == resp.DETAIL)), "decoded")
    storage.write(resp.quarantine(decoded), f"{out}/quarantine")
    return storage.cut_lineage(spark, resp.detail_rows(decoded), f"{out}/details")


def response_error_summary(spark, folder):
    return resp.error_summary(_table(spark, folder, "responses"))


# ---- monitoring summaries -------------------------------------------------

def entity_listing_counts(spark, folder):
    return an.entity_listing_counts(_res(spark, folder))


def entity_listing_overlap(spark, folder):
    return an.entity_listing_overlap(_res(spark, folder))


def match_tier_by_city(spark, folder):
    return an.match_tier_by_city(_res(spark, folder))


def unmatched_reasons(spark, folder):
    return an.unmatched_reasons(_res(spark, folder))


def rerank_agreement(spark, folder):
    return an.rerank_agreement(_res(spark, folder))


def name_group_consistency(spark, folder):
    return an.name_group_consistency(_res(spark, folder))


def location_rescues(spark, folder):
    return an.location_rescues(_res(spark, folder))


def score_quantiles_approx(spark, folder):
    return an.score_quantiles_approx(_res(spark, folder))


def distinct_places_per_city_approx(spark, folder):
    return an.distinct_places_per_city_approx(_res(spark, folder))


def token_document_frequency_approx(spark, folder):
    return an.token_document_frequency_approx(_table(spark, folder, "registry"), DEFAULT.max_token_df)


def approx_name_candidates(spark, folder):
    """Listing and registry names with character 3-gram Jaccard of 0.6 or more."""
    res = _res(spark, folder)
    left = res.names.where(F.col("norm_name") != "").select("norm_name")
    right = (res.active.where(F.col("norm_corp") != "").select(F.col("norm_corp").alias("norm_name"))
             .distinct())
    pairs = lsh.similar_pairs(left, right, "norm_name")
    return pairs.select(F.col("left_name").alias("listing_name"), F.col("right_name").alias("registry_name"),
                        "jaccard")


# ---- duplicate clusters ---------------------------------------------------

def listing_duplicate_clusters(spark, folder, base=None):
    """Listings linked by shared Google ID, or shared normalized name and phone."""
    scanned = _res(spark, folder).scanned
    norm = text.normalize_name(F.col("name"))
    keys = [F.when(F.col("google_id") != "", F.col("google_id")),
            F.when((norm != "") & (F.col("phone") != ""), F.concat_ws("\u0000", norm, F.col("phone")))]
    edges = clusters.star_edges(scanned, "listing_id", keys)
    work = base or f"{storage.shared_dir(spark)}/placelink-work"
    return clusters.connected_components(scanned, "listing_id", edges, work)


def registry_duplicate_clusters(spark, folder, base=None):
    """Registry rows linked by a non-zero entity id or a registration index."""
    return inc.registry_clusters(_table(spark, folder, "registry"), base or f"{storage.shared_dir(spark)}/placelink-work")


# ---- learned pair score ---------------------------------------------------

HOLDOUT_MODULUS = 5


def _pair_model(res: Resolution):
    labels = pm.labelled_pairs(res.t.review_labels)
    canonical = res.canonical
    feats = pm.pair_features(labels, canonical, res.t.registry, res.detail_entities, res.cfg)
    train = feats.join(labels, ["listing_id", "entity_key"]).where(
        F.col("listing_id") % HOLDOUT_MODULUS != 0)
    return pm.fit(storage.materialize(train, "reviewed-pairs")), labels


def pair_match_model(spark, folder):
    """Probability of a match for every shortlist pair and labelled pair."""
    res = _res(spark, folder)
    model, labels = _pair_model(res)
    short = _listing_level(res, res.shortlist).select("listing_id", "entity_key")
    pairs = short.unionByName(labels.select("listing_id", "entity_key")).distinct()
    feats = pm.pair_features(pairs, res.canonical, res.t.registry, res.detail_entities, res.cfg)
    return pm.score(model, feats)


def learned_rerank_finalists(spark, folder):
    """Resolution whose finalists are the three shortlist entries with the
    highest learned match probability (ties by shortlist position)."""
    res = _res(spark, folder)
    model, _ = _pair_model(res)
    short = storage.materialize(_listing_level(res, res.shortlist).select(
        "listing_id", "norm_name", "entity_key", "fuzzy_rank"), "listing-shortlists")
    feats = pm.pair_features(short.select("listing_id", "entity_key"), res.canonical, res.t.registry,
                             res.detail_entities, res.cfg)
    probs = pm.score(model, feats)
    w = Window.partitionBy("listing_id").orderBy(F.desc("probability"), F.asc("fuzzy_rank"))
    picks = (short.join(probs, ["listing_id", "entity_key"])
             .withColumn("pick_rank", F.row_number().over(w))
             .where(F.col("pick_rank") <= res.cfg.finalist_count)
             .select("listing_id", "pick_rank", "entity_key", "norm_name"))
    return res.results_with_picks(storage.materialize(picks, "learned-picks"))  # read several times


# ---- keyed upserts and restartable runs --------------------------------------

def _work(spark, base, name, run_id):
    """The folder of a restartable job: the same for the same ``run_id``, else a new one."""
    return f"{base or storage.shared_dir(spark) + '/placelink-work'}/{name}-{run_id or uuid.uuid4().hex}"


def match_results_upsert(spark, folder, base=None, run_id=None):
    """Two merges of best matches into a standing table keyed by listing_id:
    listings scraped before April 2026 first, then all of them."""
    res = _res(spark, folder)
    table = storage.VersionedTable(spark, _work(spark, base, "match_results", run_id))
    best = res.best
    scraped = res.t.listings_raw.select("listing_id", "scraped_at")
    cutoff = datetime(2026, 4, 1, tzinfo=timezone.utc)
    early = best.join(scraped.where(F.col("scraped_at") < F.lit(cutoff)), "listing_id", "left_semi")
    inc.upsert_best_matches(table, early)
    return inc.upsert_best_matches(table, best)


def registry_upsert(spark, folder, base=None, run_id=None):
    reg = _table(spark, folder, "registry")
    table = storage.VersionedTable(spark, _work(spark, base, "registry", run_id))
    if table.current() is None:
        table.commit(inc.registry_start(reg))
    hits = inc.search_hits_with_time(_table(spark, folder, "responses"))
    return inc.merge_hits(table, hits)


def resolution_resume(spark, folder, base=None, parts=16, run_id=None):
    """All ranked matches; a call with the ``run_id`` of a stopped one goes on where it stopped."""
    return inc.resume_resolution(spark, read_tables(spark, folder), _work(spark, base, "resume", run_id), parts)


def resolution_refresh(spark, folder, base=None, run_id=None):
    """A standing table of best matches, brought up to date with the registry updates."""
    tables = read_tables(spark, folder)
    table = storage.VersionedTable(spark, _work(spark, base, "best_matches", run_id))
    before = Resolution(tables)
    if table.current() is None:
        table.commit(before.best)
    return inc.refresh_best_matches(table, tables, before=before)


def registry_clusters_refresh(spark, folder, base=None, run_id=None):
    """A standing table of registry duplicate clusters, brought up to date with the registry updates."""
    reg, work = _table(spark, folder, "registry"), _work(spark, base, "clusters", run_id)
    table = storage.VersionedTable(spark, f"{work}/table")
    if table.current() is None:
        table.commit(inc.registry_clusters(reg, work))
    return inc.refresh_registry_clusters(table, reg, _table(spark, folder, "registry_updates"), work)


# ---- further ways to match ------------------------------------------------------

def best_match_at_scrape(spark, folder):
    """Best entity of every filtered listing by the registry as it stood when the listing was scraped."""
    return ResolutionAtScrape(read_tables(spark, folder)).best_at_scrape


def unmatched_retry_misspelled(spark, folder):
    """Second attempt for listings without an accepted match: name words may be one slip apart."""
    first = _res(spark, folder).write_filtered()
    failed = storage.materialize(first.best.where("not is_accepted").select(
        "listing_id", F.col("confidence_score").alias("first_confidence_score")), "unmatched")
    again = Resolution(first.t, filtered=first.filtered.join(failed, "listing_id", "left_semi"))
    for name in ("active", "detail_entities", "blocking_tokens"):
        again.pin(name, getattr(first, name))
    named = again.names.where("norm_name != ''").select("norm_name")
    again.pin("pairs", misspelled.forgiving_candidates(named, again.active, again.blocking_tokens, again.cfg))
    return failed.join(again.best, "listing_id").select("listing_id", "first_confidence_score", *sc.BEST_COLUMNS[1:])


def one_listing_per_entity(spark, folder):
    """Listings and entities linked one to one, so that no two of them would both rather have each other."""
    res = _res(spark, folder)
    ranked = storage.materialize(res.resolved, "ranked")
    claims = ranked.where("is_accepted and entity_key is not null").select("listing_id", "entity_key", "legal_name", "confidence_score")
    granted = stable_assignment(claims, "listing_id", "entity_key",
                                [-F.round("confidence_score", 6), F.col("listing_id"), F.col("entity_key")])
    first = ranked.where("match_rank = 1").select(
        "listing_id", F.when(F.col("is_accepted"), F.col("entity_key")).alias("first_entity_key"))
    return first.join(granted, "listing_id", "left").select(
        "listing_id", "entity_key", "legal_name", "confidence_score", "first_entity_key")


def match_weights_unlabelled(spark, folder):
    """How much agreement in name, postal code, city and street says about a match, without reviewers' verdicts."""
    return match_weights(_res(spark, folder))


def nearby_duplicate_listings(spark, folder):
    """Listings with another one of a similar name within 100 metres."""
    return nearby_duplicates(_res(spark, folder).canonical)


def entity_owner_groups(spark, folder):
    """Groups of entities probably run by the same people, by shared resident agents and addresses."""
    return shared_value_groups(ent.entity_from_detail(_table(spark, folder, "registry_details")), "registrationIndex",
                               ["resident_agent_name", "resident_agent_address", "business_address"])


def capture_requests(spark, folder):
    """The registry searches and detail documents that a run needs and no usable reply answers yet."""
    return open_requests(_res(spark, folder))


def business_type_vocabulary(spark, folder):
    """Every business type of listings and type lists, with its listings and the lists that have it."""
    res = _res(spark, folder)
    return tr.type_vocabulary(res.canonical, res.t.type_rules)


# ---- registry history and reviews --------------------------------------------

def registry_history(spark, folder):
    return hist.registry_history(_table(spark, folder, "registry"), _table(spark, folder, "registry_updates"))


def resolution_drift(spark, folder):
    return hist.resolution_drift(read_tables(spark, folder))


def match_quality_by_threshold(spark, folder):
    return rev.match_quality_by_threshold(_res(spark, folder))


def resolution_reviewed(spark, folder):
    return rev.resolution_reviewed(_res(spark, folder))


# ---- streams --------------------------------------------------------------

def responses_stream_ingest(spark, folder, base=None, run_id=None):
    out = _work(spark, base, "search_stream", run_id)
    streams.search_ingest_stream(spark, folder, out)
    return streams.hits_result(spark, out)


def response_errors_hourly_stream(spark, folder, base=None, run_id=None):
    out = _work(spark, base, "hourly_stream", run_id)
    streams.reply_errors_hourly_stream(spark, folder, out)
    return streams.hourly_result(spark, out)


def listing_landing_dedup_stream(spark, folder, base=None, run_id=None):
    out = _work(spark, base, "landing_stream", run_id)
    streams.landing_dedup_stream(spark, folder, out)
    return streams.landing_dedup_result(spark, out)


def requests_overdue_stream(spark, folder, base=None, run_id=None):
    """Registry requests that got no readable reply within a day."""
    out = _work(spark, base, "overdue_stream", run_id)
    requests.request_replies_stream(spark, folder, out)
    return requests.overdue_requests(spark, out)


def search_details_stream(spark, folder, base=None, run_id=None):
    """Every captured search hit with the detail reply that followed it."""
    out = _work(spark, base, "details_stream", run_id)
    requests.hits_and_details_stream(spark, folder, out)
    return requests.followed_hits(spark, out)


def listings_stream_resolution(spark, folder, base=None, run_id=None):
    out = _work(spark, base, "resolution_stream", run_id)
    tables = read_tables(spark, folder)
    streams.resolution_stream(spark, folder, tables, out)
    return streams.resolution_result(spark, out, _res(spark, folder).best)
