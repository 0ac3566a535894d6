"""Candidate generation and the shortlist, computed once per listing name.

Everything up to the finalists depends only on a listing's normalized name,
so these operators work on the distinct normalized names, not on listings.
A chain name carried by a tenth of all listings is then one row here, and
the fan-out back to listings happens once, at the end (``plans.resolution``).

Blocking is an equi-join on name tokens. A token carried by more than
``max_token_df`` active registry rows is discarded on both sides, so every
kept token joins at most that many registry rows: the pairs per name are
bounded and no token is a hot join key on the registry side. Names made only
of common tokens still pair through exact sorted-token name equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import text
from placelink.functions.similarity import token_sort_ratio
from placelink.plans.storage import materialize

REGISTRY_RECORD_COLUMNS = [
    "businessEntityId", "registrationNumber", "registrationIndex", "corpName",
    "classEs", "classEn", "profitTypeEs", "profitTypeEn", "statusId", "statusEs", "statusEn",
]


def is_active(status: str = "statusEn"):
    """Default activity predicate of a registry row: upper(statusEn) = 'ACTIVE'."""
    return F.upper(F.col(status)) == "ACTIVE"


def active_registry(registry: DataFrame) -> DataFrame:
    """Active registry rows: entity_key, corpName and its normalized form."""
    return registry.where(is_active()).select(
        "entity_key", "corpName", "registrationIndex", "businessEntityId",
        text.normalize_name(F.col("corpName")).alias("norm_corp"))


def registry_tokens(active: DataFrame) -> DataFrame:
    """(entity_key, corpName, token) for each distinct token of each active row."""
    return active.select("entity_key", "corpName",
                         F.explode(text.name_tokens(F.col("norm_corp"))).alias("token"))


def token_document_frequency(registry: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Active rows carrying each token, and whether blocking discards it."""
    df = registry_tokens(active_registry(registry)).groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"))
    return df.withColumn("discarded", F.col("rows") > cfg.max_token_df)


def blocking_tokens(active: DataFrame, cfg: MatchConfig) -> DataFrame:
    """The rows of ``registry_tokens`` whose token is rare enough to block on."""
    reg_tokens = registry_tokens(active)
    # The counts aggregate partially before their shuffle. They are written, since
    # Spark splits the rows of a hot token only in a join that reads both sides
    # from a shuffle of its own, not from an aggregate.
    kept = materialize(reg_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
                       .where(F.col("df") <= cfg.max_token_df).select("token"), "blocking-tokens")
    return reg_tokens.join(kept, "token", "left_semi")


def name_candidates(names: DataFrame, active: DataFrame, tokens: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Candidate pairs (norm_name, entity_key, shared_tokens, corpName), uncapped.

    ``names`` holds distinct non-empty ``norm_name`` values, ``active`` the rows
    of ``active_registry`` and ``tokens`` their ``blocking_tokens``. The registry
    name rides along with each pair so that the shortlist needs no join back to
    the registry.
    """
    name_tok = names.select("norm_name", F.explode(text.name_tokens(F.col("norm_name"))).alias("token"))
    token_pairs = (name_tok.join(tokens, "token")
                   .groupBy("norm_name", "entity_key")
                   .agg(F.count(F.lit(1)).cast("int").alias("shared_tokens"),
                        F.any_value("corpName").alias("corpName")))
    return strongest_pairs(token_pairs, same_name_pairs(names, active, cfg))


def strongest_pairs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Both kinds of pairs; one found both ways keeps the larger count of shared words."""
    return (one.unionByName(other).groupBy("norm_name", "entity_key")
            .agg(F.max("shared_tokens").alias("shared_tokens"), F.any_value("corpName").alias("corpName")))


def same_name_pairs(names: DataFrame, active: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Pairs whose sorted words are equal; at most ``same_name_limit`` registry
    rows per name, smallest entity_key first (a partial group limit runs before the shuffle)."""
    reg_sorted = (active.select("entity_key", "corpName",
                                text.sort_tokens(F.col("norm_corp")).alias("sorted_name"))
                  .where(F.col("sorted_name") != ""))
    w = Window.partitionBy("sorted_name").orderBy("entity_key")
    reg_capped = (reg_sorted.withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") <= cfg.same_name_limit).drop("_rn"))
    name_sorted = names.select("norm_name", text.sort_tokens(F.col("norm_name")).alias("sorted_name"),
                               F.size(text.name_tokens(F.col("norm_name"))).cast("int").alias("n_tokens"))
    return (name_sorted.join(reg_capped, "sorted_name")
            .select("norm_name", "entity_key", F.col("n_tokens").alias("shared_tokens"), "corpName"))


def cap_candidates(pairs: DataFrame, cfg: MatchConfig, group: str = "norm_name") -> DataFrame:
    """Keep the best ``search_limit`` candidates per group, adding ``hit_rank``."""
    w = Window.partitionBy(group).orderBy(F.desc("shared_tokens"), F.asc("entity_key"))
    return (pairs.withColumn("hit_rank", F.row_number().over(w))
            .where(F.col("hit_rank") <= cfg.search_limit))


def with_registry_record(pairs: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the search-record columns of each candidate's registry row."""
    return pairs.join(registry.select("entity_key", *REGISTRY_RECORD_COLUMNS), "entity_key")


def shortlist(cands: DataFrame, group: list[str], listing_norm: str, cfg: MatchConfig) -> DataFrame:
    """Ten best candidates per group by name similarity, ties by hit_rank.

    ``cands`` carries ``corpName`` and ``hit_rank``; ``listing_norm`` names the
    column holding the listing name normalized once. The listing side is
    normalized a second time here, the registry name once.
    """
    named = cands.where(F.col("corpName").isNotNull() & (F.col("corpName") != ""))
    scored = named.withColumn(
        "shortlist_score",
        token_sort_ratio(text.sort_tokens(text.normalize_name(F.col(listing_norm))),
                         text.sort_tokens(text.normalize_name(F.col("corpName")))))
    w = Window.partitionBy(*group).orderBy(F.desc("shortlist_score"), F.asc("hit_rank"))
    return (scored.withColumn("fuzzy_rank", F.row_number().over(w))
            .where(F.col("fuzzy_rank") <= cfg.shortlist_size))


def rerank_requests(short: DataFrame, group: list[str]) -> DataFrame:
    """Distinct normalized shortlist names per group, in first-seen order.

    Each name is tied to the record at its last (worst) shortlist position.
    """
    named = short.withColumn("req_name", text.normalize_name(F.col("corpName")))
    agg = named.groupBy(*group, "req_name").agg(
        F.min("fuzzy_rank").alias("_first"),
        F.max_by("entity_key", "fuzzy_rank").alias("entity_key"))
    w = Window.partitionBy(*group).orderBy("_first")
    return agg.withColumn("position", F.row_number().over(w)).drop("_first")
