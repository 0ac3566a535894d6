"""Incremental and restartable jobs: keyed upserts and resumable resolution."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.operators import candidates as cand
from placelink.operators import clusters
from placelink.operators import scoring as sc
from placelink.functions import text
from placelink.plans import history as hist
from placelink.plans import storage
from placelink.plans.resolution import Resolution, Tables
from placelink.sources import responses as resp

RECORD_COLUMNS = [c for c in cand.REGISTRY_RECORD_COLUMNS if c != "registrationIndex"]


def upsert_best_matches(table: storage.VersionedTable, best: DataFrame) -> DataFrame:
    """Merge best-match rows into a standing table keyed by listing_id."""
    return table.merge(best.select(*sc.BEST_COLUMNS), ["listing_id"])


def affected_names(names: DataFrame, before: DataFrame, after: DataFrame, moved: DataFrame,
                   cfg: MatchConfig) -> DataFrame:
    """The names whose candidates can differ between two states of the registry.

    ``before`` and ``after`` hold the active rows of each state, ``moved`` the
    entities that differ. A name is affected if it shares a token with one of
    these, unless the token is too common for blocking in both states, or if it
    is made of the same words.
    """
    rows = storage.materialize(before.join(moved, "entity_key", "left_semi").unionByName(
        after.join(moved, "entity_key", "left_semi")).select("entity_key", "corpName", "norm_corp"), "moved-rows")

    def usable(state: DataFrame) -> DataFrame:
        return (cand.registry_tokens(state).join(tokens, "token", "left_semi").groupBy("token")
                .agg(F.count(F.lit(1)).alias("df")).where(F.col("df") <= cfg.max_token_df).select("token"))

    tokens = storage.materialize(cand.registry_tokens(rows).select("token").distinct(), "moved-tokens")
    by_token = (names.select("norm_name", F.explode(text.name_tokens(F.col("norm_name"))).alias("token"))
                .join(usable(before).unionByName(usable(after)), "token", "left_semi").select("norm_name"))
    words = rows.select(text.sort_tokens(F.col("norm_corp")).alias("words"))
    by_words = (names.select("norm_name", text.sort_tokens(F.col("norm_name")).alias("words"))
                .join(words, "words", "left_semi").select("norm_name"))
    return storage.materialize(by_token.unionByName(by_words).distinct(), "affected-names")


def refresh_best_matches(table: storage.VersionedTable, tables: Tables, cfg: MatchConfig = DEFAULT,
                         before: Resolution | None = None) -> DataFrame:
    """Bring a table of best matches over ``registry`` up to date with ``registry_updates``.

    Only listings whose name an update can affect are matched again. Their rows
    are replaced in one new version of the table. ``before`` may pass the
    resolution that made the table, whose listings, active rows and details serve again.
    """
    latest = hist.latest_updates(tables.registry_updates)
    fields = cand.REGISTRY_RECORD_COLUMNS
    old = tables.registry.select("entity_key", F.struct(*fields).alias("old"))
    moved = storage.materialize(latest.join(old, "entity_key", "left").where(~F.struct(*fields).eqNullSafe(F.col("old")))
                                .select("entity_key"), "moved")
    before = before or Resolution(tables, cfg)
    after = Resolution(hist.with_registry(tables, hist.updated_registry(tables.registry, tables.registry_updates)), cfg)
    names = affected_names(before.names.select("norm_name"), before.active, after.active, moved, cfg)
    after.pin("keys", storage.materialize(before.keys.join(names, "norm_name", "left_semi"), "affected-listings"))
    after.pin("detail_entities", before.detail_entities)  # updates change no details
    return upsert_best_matches(table, after.best)


def record_links() -> list[Column]:
    """What links registry rows of one entity: a non-zero entity id, or a registration index."""
    eid = F.col("businessEntityId")
    return [F.when(eid != 0, eid.cast("string")), F.col("registrationIndex")]


def registry_clusters(registry: DataFrame, work_dir: str) -> DataFrame:
    """(entity_key, cluster_id, cluster_size) of registry rows that are one entity captured more than once."""
    return clusters.connected_components(registry, "entity_key", clusters.star_edges(registry, "entity_key", record_links()), work_dir)


def refresh_registry_clusters(table: storage.VersionedTable, registry: DataFrame, updates: DataFrame, work_dir: str) -> DataFrame:
    """Bring a table of clusters over ``registry`` up to date with ``updates``.

    An update matters if it brings a new entity or changes what links one. It
    can affect the stored cluster of its entity and those that its new links
    reach; only these are computed again, as a whole, and replaced in one new
    version of the table.
    """
    stored = table.current()
    after = hist.updated_registry(registry, updates)
    links = F.struct(*[link.alias(f"link{i}") for i, link in enumerate(record_links())])
    moved = storage.materialize(
        hist.latest_updates(updates).select("entity_key", links.alias("new"))
        .join(registry.select("entity_key", links.alias("old")), "entity_key", "left")
        .where(~F.col("new").eqNullSafe(F.col("old"))).select("entity_key", "new.*"), "moved")
    reached = moved.select("entity_key")
    for i, link in enumerate(record_links()):
        reached = reached.unionByName(after.select("entity_key", link.alias(f"link{i}"))
                                      .join(moved.select(f"link{i}").distinct(), f"link{i}", "left_semi").select("entity_key"))
    reached = storage.materialize(reached.distinct(), "reached")
    affected = storage.materialize(stored.join(reached, "entity_key", "left_semi").select("cluster_id").distinct(), "affected")
    members = stored.join(affected, "cluster_id", "left_semi").select("entity_key").unionByName(reached)
    rows = storage.materialize(after.join(members, "entity_key", "left_semi"), "affected-rows")
    return table.merge(registry_clusters(rows, work_dir), ["entity_key"])


def registry_start(registry: DataFrame) -> DataFrame:
    """Registry rows by registrationIndex: the row with the largest entity_key."""
    rows = registry.where(F.col("registrationIndex").isNotNull())
    latest = rows.groupBy("registrationIndex").agg(
        F.max_by(F.struct(*RECORD_COLUMNS), "entity_key").alias("_r"))
    return latest.select("registrationIndex", *[F.col("_r." + c).alias(c) for c in RECORD_COLUMNS],
                         F.lit(None).cast("bigint").alias("source_response_id"))


def merge_hits(table: storage.VersionedTable, hits: DataFrame) -> DataFrame:
    """Merge captured hits over the registry table, last capture winning.

    Hits apply in order of (fetched_at, response_id, hit_rank), so per index
    only the last one survives; it replaces every record field.
    """
    order = F.struct("fetched_at", "response_id", "hit_rank")
    last = (hits.where(F.col("registrationIndex").isNotNull())
            .groupBy("registrationIndex")
            .agg(F.max_by(F.struct(*RECORD_COLUMNS, F.col("response_id").alias("source_response_id")),
                          order).alias("_r")))
    updates = last.select("registrationIndex", *[F.col("_r." + c).alias(c) for c in RECORD_COLUMNS],
                          F.col("_r.source_response_id"))
    return table.merge(updates, ["registrationIndex"])


def search_hits_with_time(responses: DataFrame) -> DataFrame:
    """Search hits plus the fetch time of the reply they came from."""
    hits = resp.search_hits(responses)
    return hits.join(responses.select("response_id", "fetched_at"), "response_id")


def resume_resolution(spark: SparkSession, tables: Tables, out: str, parts: int = 16,
                      cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Resolution that can stop at any point and restart where it stopped.

    Filtered listings are split into ``parts`` by a hash of listing_id. The
    name-level results are written once; then each part's rows are written to
    a staging folder and renamed into ``{out}/results/part=NNNNN``, an atomic
    step, so a part is either complete or absent. A restart skips parts that
    exist and computes only the missing ones.
    """
    res = Resolution(tables, cfg)
    keys_path = f"{out}/keys"
    if not storage.exists(spark, f"{keys_path}/{storage.SUCCESS}"):
        storage.write(res.keys.withColumn("part", F.pmod(F.xxhash64("listing_id"), F.lit(parts))), keys_path)
    keys = spark.read.parquet(keys_path)
    res.pin("keys", keys.drop("part"))
    stage = f"{out}/name_results"
    if not storage.exists(spark, f"{stage}/{storage.SUCCESS}"):
        storage.write(res.name_results_uncached, stage)
    res.pin("name_results", spark.read.parquet(stage))
    done = set(storage.list_dirs(spark, f"{out}/results"))
    for p in range(parts):
        name = f"part={p:05d}"
        if name in done:
            continue
        rows = res.plain_results(keys.where(F.col("part") == p).drop("part"))
        tmp = f"{out}/_staging/{name}-{uuid.uuid4().hex}"
        storage.write(rows, tmp)
        if not storage.rename(spark, tmp, f"{out}/results/{name}"):
            raise RuntimeError(f"could not commit {name}")
    return spark.read.parquet(f"{out}/results").drop("part").select(*sc.RESULT_COLUMNS)
