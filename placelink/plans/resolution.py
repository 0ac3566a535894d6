"""Entity resolution: from raw listings and registry tables to ranked matches.

The plan has two levels. Everything up to the finalists and their enriched
entities depends only on a listing's normalized name, so it is computed once
per distinct name (``Resolution.name_results``). Listings then join back to
those rows by name through a salted fan-out join, and only the location
bonuses and the final ranking run per listing. Reranker picks are per
listing by nature and take their own, smaller path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.functions import text
from placelink.operators import candidates as cand
from placelink.operators import entities as ent
from placelink.operators import rerank as rr
from placelink.operators import scoring as sc
from placelink.operators.skew import SALT, hot_keys, salted_fanout_join
from placelink.plans import storage
from placelink.sources import listings as lst
from placelink.sources import responses as resp
from placelink.sources import type_rules as tr

TABLES = ["listings_raw", "type_rules", "registry", "registry_details", "rerank_replies",
          "responses", "review_labels", "registry_updates"]


@dataclass
class Tables:
    """Input tables of a run; optional ones may be None."""

    listings_raw: DataFrame
    type_rules: DataFrame
    registry: DataFrame | None = None
    registry_details: DataFrame | None = None
    rerank_replies: DataFrame | None = None
    responses: DataFrame | None = None
    review_labels: DataFrame | None = None
    registry_updates: DataFrame | None = None


class FolderTables(Tables):
    """Tables of one folder, each read on first use (``{folder}/{name}.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        return self._read[name]


for _name in TABLES:
    setattr(FolderTables, _name, property(lambda self, n=_name: self.table(n)))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """The Parquet tables ``{folder}/{name}.parquet``, each read when first used."""
    return FolderTables(spark, folder)


def scan(tables: Tables) -> DataFrame:
    return lst.bind_by_name(tables.listings_raw, lst.EXPORT_COLUMNS)


def filter_listings(canonical: DataFrame, rules: DataFrame, fold_case: bool) -> DataFrame:
    """Open listings the type rules keep (canonical columns unchanged)."""
    flagged = tr.with_type_flag(canonical, rules, fold_case=fold_case, name="_kept")
    return flagged.where(F.col("_kept") & ~F.col("is_closed")).drop("_kept")


class Resolution:
    """Lazily built frames of one resolution run over one set of tables."""

    #: Column that holds the normalized name where ``norm_name`` stands for more than the name.
    name_column = "norm_name"

    def __init__(self, tables: Tables, cfg: MatchConfig = DEFAULT, filtered: DataFrame | None = None,
                 stage_dir: str | None = None):
        """``filtered`` may pass already-filtered (for example written) listings.

        Frames that later steps read several times are staged: written once to
        ``stage_dir``, by default a fresh folder of the shared one, and read
        back. So every run sees its inputs as they are now, and lineage is cut.
        """
        self.t = tables
        self.cfg = cfg
        self._filtered = filtered
        self.stage_dir = stage_dir

    def pin(self, name: str, df: DataFrame) -> None:
        """Use an already computed frame (for example one read back from a
        restartable job) in place of one of the lazily built frames."""
        self.__dict__[name] = df

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a frame once and read it back."""
        if self.stage_dir is None:
            self.stage_dir = f"{storage.shared_dir(df.sparkSession)}/placelink-stages/{uuid.uuid4().hex}"
        return storage.cut_lineage(df.sparkSession, df, f"{self.stage_dir}/{name}")

    # ---- listings -------------------------------------------------------
    @cached_property
    def scanned(self) -> DataFrame:
        return scan(self.t)

    @cached_property
    def canonical(self) -> DataFrame:
        return lst.canonical_listings(self.scanned)

    @cached_property
    def filtered(self) -> DataFrame:
        if self._filtered is not None:
            return self._filtered
        return filter_listings(self.canonical, self.t.type_rules, self.cfg.fold_type_case)

    def write_filtered(self) -> Resolution:
        """Compute the filtered listings now, once for all steps that read them."""
        self._filtered = self.stage("filtered", self.filtered)
        self.pin("filtered", self._filtered)
        return self

    @cached_property
    def keys(self) -> DataFrame:
        """listing_id, norm_name, postal_code, city of every filtered listing."""
        return self.stage("keys", self.filtered.select(
            "listing_id", text.normalize_name(F.col("name")).alias("norm_name"), "postal_code", "city"))

    @cached_property
    def names(self) -> DataFrame:
        """Distinct normalized names of filtered listings with their listing count."""
        return self.keys.groupBy("norm_name").agg(F.count(F.lit(1)).alias("listings"))

    @cached_property
    def hot_names(self) -> DataFrame:
        return hot_keys(self.names, "norm_name", "listings", self.cfg.hot_name_rows)

    def fan_out(self, listing_rows: DataFrame, name_rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-listing rows to per-name rows on norm_name, salting hot names."""
        return salted_fanout_join(listing_rows, name_rows, "norm_name", self.hot_names,
                                  "listing_id", how)

    # ---- name level -----------------------------------------------------
    @cached_property
    def detail_entities(self) -> DataFrame:
        return self.stage("detail_entities", ent.entity_from_detail(self.t.registry_details))

    @cached_property
    def active(self) -> DataFrame:
        return self.stage("active", cand.active_registry(self.t.registry))

    @cached_property
    def blocking_tokens(self) -> DataFrame:
        # written, so that Spark can split a frequent word's rows in the join with names
        return self.stage("blocking_tokens", cand.blocking_tokens(self.active, self.cfg))

    @cached_property
    def pairs(self) -> DataFrame:
        named = self.names.where(F.col("norm_name") != "").select("norm_name")
        return cand.name_candidates(named, self.active, self.blocking_tokens, self.cfg)

    @cached_property
    def capped(self) -> DataFrame:
        return cand.cap_candidates(self.pairs, self.cfg)

    @cached_property
    def shortlist(self) -> DataFrame:
        return self.stage("shortlist", cand.shortlist(self.capped, ["norm_name"], self.name_column, self.cfg))

    @cached_property
    def names_with_candidates(self) -> DataFrame:
        # every candidate has a name, so each name with candidates has a shortlist
        return self.shortlist.select("norm_name").distinct()

    @cached_property
    def finalists(self) -> DataFrame:
        """Shortlist rows that are finalists without a reranker, with their
        full registry search record."""
        top = (self.shortlist.where(F.col("fuzzy_rank") <= self.cfg.finalist_count)
               .withColumn("pick_rank", F.col("fuzzy_rank")).drop("corpName"))
        return cand.with_registry_record(top, self.t.registry)

    @cached_property
    def enriched(self) -> DataFrame:
        """Finalists with their entity and source, dropped ones included."""
        return ent.enrich(self.finalists, self.detail_entities, keep_dropped=True)

    def _scored_entities(self, rows: DataFrame) -> DataFrame:
        return sc.with_entity_location(sc.with_name_score(rows.where(F.col("source") != "dropped"), self.name_column))

    @cached_property
    def name_results_uncached(self) -> DataFrame:
        """Per name: its surviving finalists, or one placeholder row."""
        survivors = self._scored_entities(self.enriched)
        surv = survivors.select("norm_name", "pick_rank", "entity_key", *ent.ENTITY_FIELDS,
                                "name_score", "score_text", "ent_postal", "ent_city",
                                F.lit(None).cast("string").alias("placeholder"))
        has_cand = self.names_with_candidates.withColumn("_cand", F.lit(True))
        surviving_names = self.enriched.where(F.col("source") != "dropped").select("norm_name").distinct()
        empty = (self.names.select("norm_name")
                 .join(surviving_names, "norm_name", "left_anti")
                 .join(has_cand, "norm_name", "left"))
        reason = F.when(F.col("_cand"), F.lit(sc.NO_VALID)).otherwise(F.lit(sc.NO_CANDIDATES))
        null_s = F.lit(None).cast("string")
        ph = empty.select("norm_name", F.lit(1).alias("pick_rank"),
                          F.lit(None).cast("bigint").alias("entity_key"),
                          *[null_s.alias(c) for c in ent.ENTITY_FIELDS],
                          F.lit(None).cast("double").alias("name_score"), null_s.alias("score_text"),
                          null_s.alias("ent_postal"), null_s.alias("ent_city"),
                          reason.alias("placeholder"))
        return surv.unionByName(ph)

    @cached_property
    def name_results(self) -> DataFrame:
        return self.stage("name_results", self.name_results_uncached)

    # ---- listing level --------------------------------------------------
    def _finish(self, rows: DataFrame, partition: list[str]) -> DataFrame:
        """Score and rank joined rows; placeholder rows pass through at rank 1."""
        real = rows.where(F.col("placeholder").isNull())
        scored = sc.rank(sc.score(real, self.cfg), partition).select(*sc.RESULT_COLUMNS)
        ph = rows.where(F.col("placeholder").isNotNull()).select(
            "listing_id", F.lit(1).alias("match_rank"), *sc.placeholder_columns(F.col("placeholder")))
        return scored.unionByName(ph.select(*sc.RESULT_COLUMNS))

    def plain_results(self, listing_keys: DataFrame | None = None) -> DataFrame:
        """Ranked results without a reranker (1 to 3 rows per listing)."""
        keys = self.keys if listing_keys is None else listing_keys
        joined = self.fan_out(keys, self.name_results)
        return self._finish(joined, ["norm_name", SALT, "listing_id"])

    @cached_property
    def resolved(self) -> DataFrame:
        return self.plain_results()

    @cached_property
    def best(self) -> DataFrame:
        return self.resolved.where(F.col("match_rank") == 1).select(*sc.BEST_COLUMNS)

    # ---- reranker -------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return self.stage("requests", cand.rerank_requests(self.shortlist, ["norm_name"]))

    @cached_property
    def parsed_replies(self) -> DataFrame:
        return rr.parse_replies(self.t.rerank_replies)

    @cached_property
    def picks(self) -> DataFrame:
        """Reply picks of filtered listings: listing_id, pick_rank, entity_key."""
        return self.stage("picks", rr.resolve(self.parsed_replies, self.keys.select("listing_id", "norm_name"),
                                              self.requests))

    def pick_rows(self, picks: DataFrame) -> DataFrame:
        """Picked pairs (listing_id, pick_rank, entity_key, norm_name) with their
        registry entity, ready to be scored; pairs without a valid one are left out."""
        pairs = picks.select("norm_name", "entity_key").distinct()
        pair_rows = self._scored_entities(ent.enrich(
            pairs.join(self.t.registry.select("entity_key", *cand.REGISTRY_RECORD_COLUMNS), "entity_key"),
            self.detail_entities))
        pair_rows = storage.materialize(pair_rows.select(
            "norm_name", "entity_key", *ent.ENTITY_FIELDS, "name_score", "score_text", "ent_postal", "ent_city"), "pairs")
        return (picks.select("listing_id", "pick_rank", "norm_name", "entity_key")
                .join(pair_rows, ["norm_name", "entity_key"])
                .join(self.keys.select("listing_id", "postal_code", "city"), "listing_id")
                .withColumn("placeholder", F.lit(None).cast("string")))

    def best_picks(self, picks: DataFrame) -> DataFrame:
        """The best valid pick of every listing that has one."""
        return self._finish(self.pick_rows(picks), ["listing_id"]).where("match_rank = 1").select(*sc.BEST_COLUMNS)

    def results_with_picks(self, picks: DataFrame) -> DataFrame:
        """Ranked results where ``picks`` (listing_id, pick_rank, entity_key,
        norm_name) choose the finalists of the listings they cover; every
        other listing keeps the plain top finalists."""
        pick_ids = picks.select("listing_id").distinct()
        rows = self.pick_rows(picks)
        survived = rows.select("listing_id").distinct()
        ph = (pick_ids.join(survived, "listing_id", "left_anti")
              .select("listing_id", F.lit(1).alias("pick_rank"), F.lit(sc.NO_VALID).alias("placeholder")))
        picked = self._finish(rows.unionByName(ph, allowMissingColumns=True), ["listing_id"])
        rest = self.plain_results(self.keys.join(pick_ids, "listing_id", "left_anti"))
        return picked.unionByName(rest)

    @cached_property
    def reranked(self) -> DataFrame:
        """Ranked results where replies choose the finalists when they can."""
        return self.results_with_picks(self.picks)

    @cached_property
    def best_reranked(self) -> DataFrame:
        return self.reranked.where(F.col("match_rank") == 1).select(*sc.BEST_COLUMNS)

    # ---- captured search hits as candidates --------------------------------
    def from_responses(self) -> DataFrame:
        """Ranked results with captured search hits as each listing's candidates."""
        from pyspark.sql import Window

        hits = resp.search_hits(self.t.responses)
        w = Window.partitionBy("listing_id").orderBy("hit_rank", "response_id")
        cands = (hits.join(self.keys.select("listing_id", "norm_name"), "listing_id")
                 .withColumn("_n", F.row_number().over(w))
                 .where(F.col("_n") <= self.cfg.search_limit).drop("_n"))
        short = cand.shortlist(cands, ["listing_id"], "norm_name", self.cfg)
        finals = (short.where(F.col("fuzzy_rank") <= self.cfg.finalist_count)
                  .withColumn("pick_rank", F.col("fuzzy_rank")))
        surv = self._scored_entities(ent.enrich(finals, self.detail_entities))
        rows = (surv.select("listing_id", "pick_rank", "hit_rank", *ent.ENTITY_FIELDS, "name_score",
                            "score_text", "ent_postal", "ent_city")
                .join(self.keys.select("listing_id", "postal_code", "city"), "listing_id")
                .withColumn("entity_key", F.lit(None).cast("bigint"))
                .withColumn("placeholder", F.lit(None).cast("string")))
        real = rows
        scored = sc.rank(sc.score(real, self.cfg), ["listing_id"])
        has_hits = cands.select("listing_id").distinct().withColumn("_cand", F.lit(True))
        empty = (self.keys.select("listing_id").join(rows.select("listing_id").distinct(), "listing_id", "left_anti")
                 .join(has_hits, "listing_id", "left"))
        reason = F.when(F.col("_cand"), F.lit(sc.NO_VALID)).otherwise(F.lit(sc.NO_CANDIDATES))
        ph = empty.select("listing_id", F.lit(1).alias("match_rank"), F.lit(None).cast("int").alias("hit_rank"),
                          *sc.placeholder_columns(reason))
        cols = ["listing_id", "match_rank", "hit_rank"] + sc.RESULT_COLUMNS[3:]
        return scored.select(*cols).unionByName(ph.select(*cols))
