"""Summaries over resolution results for monitoring match quality.

All of these are aggregations over the best matches (one row per filtered
listing) and need no row on the driver. The approximate ones use mergeable
sketches that aggregate partially before the shuffle: theta sketches (exact
below their nominal size, about 1/sqrt(k) relative error above) for distinct
counts and Greenwald-Khanna summaries (``percentile_approx``) for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.operators import candidates as cand
from placelink.plans.resolution import Resolution
from placelink.plans.storage import materialize

THETA_LG_K = 14          # exact up to ~16k distinct values, ~0.8% error above
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def with_city(res: Resolution, best: DataFrame) -> DataFrame:
    return best.join(res.filtered.select("listing_id", "city"), "listing_id")


def entity_listing_counts(res: Resolution) -> DataFrame:
    accepted = with_city(res, res.best.where(F.col("entity_key").isNotNull() & F.col("is_accepted")))
    return accepted.groupBy("entity_key").agg(
        F.any_value("legal_name").alias("legal_name"),
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("match_type") == "high").alias("high_listings"),
        F.count_distinct("city").alias("cities"))


def entity_listing_overlap(res: Resolution) -> DataFrame:
    """Listings whose best entity also has listings in another city, weak matches included."""
    best = res.best.where(F.col("entity_key").isNotNull()).select(
        "listing_id", "entity_key", "legal_name", "confidence_score", "is_accepted")
    rows = materialize(res.filtered.select("listing_id", "name", "city").join(best, "listing_id"), "best-rows")
    shared = materialize(rows.groupBy("entity_key").agg(
        F.count(F.lit(1)).alias("entity_listings"),
        F.count_distinct(F.when(F.col("city") != "", F.lower("city"))).alias("entity_cities")).where("entity_cities > 1"), "shared")
    return rows.join(shared, "entity_key").select(
        "listing_id", "name", "city", "entity_key", "legal_name", "confidence_score", "is_accepted",
        "entity_listings", "entity_cities")


def match_tier_by_city(res: Resolution) -> DataFrame:
    return (with_city(res, res.best).groupBy("city", "match_type")
            .agg(F.count(F.lit(1)).alias("listings")))


def unmatched_reasons(res: Resolution) -> DataFrame:
    outcome = (F.when(F.col("is_accepted"), F.lit("accepted"))
               .when(F.col("entity_key").isNotNull(), F.lit("weak"))
               .otherwise(F.col("match_reason")))
    counts = res.best.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy())
    return counts.withColumn("share", F.col("listings") / total)


def rerank_agreement(res: Resolution) -> DataFrame:
    replied = res.filtered.select("listing_id").join(
        res.t.rerank_replies.select("listing_id"), "listing_id", "left_semi")
    plain = res.best.select("listing_id", F.col("entity_key").alias("plain_entity_key"))
    rer = res.best_reranked.select("listing_id", F.col("entity_key").alias("reranked_entity_key"))
    used = res.picks.select("listing_id").distinct().withColumn("used_reply", F.lit(True))
    return (replied.join(plain, "listing_id", "left").join(rer, "listing_id", "left")
            .join(used, "listing_id", "left")
            .select("listing_id", "plain_entity_key", "reranked_entity_key",
                    F.coalesce("used_reply", F.lit(False)).alias("used_reply"),
                    F.col("plain_entity_key").eqNullSafe(F.col("reranked_entity_key")).alias("agree")))


def name_group_consistency(res: Resolution) -> DataFrame:
    rows = res.best.select("listing_id", "entity_key").join(
        res.filtered.select("listing_id", "name"), "listing_id")
    per_entity = (rows.where(F.col("entity_key").isNotNull())
                  .groupBy("name", "entity_key").agg(F.count(F.lit(1)).alias("n")))
    top = per_entity.groupBy("name").agg(
        F.count(F.lit(1)).alias("entities"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("entity_key"))).alias("_top"))
    base = rows.groupBy("name").agg(F.count(F.lit(1)).alias("listings"),
                                    F.count("entity_key").alias("matched"))
    return (base.where(F.col("listings") >= 2).join(top, "name", "left")
            .select("name", "listings", "matched", F.coalesce("entities", F.lit(0)).alias("entities"),
                    F.col("_top.entity_key").alias("top_entity_key")))


def location_rescues(res: Resolution) -> DataFrame:
    best = res.best.where(F.col("entity_key").isNotNull()).select("listing_id", "entity_key", "confidence_score")
    keys = res.keys.select("listing_id", "norm_name")
    short = res.shortlist.select("norm_name", "entity_key", "fuzzy_rank")
    top = res.shortlist.where(F.col("fuzzy_rank") == 1).select("norm_name", F.col("entity_key").alias("top_entity_key"))
    return (best.join(keys, "listing_id").join(short, ["norm_name", "entity_key"])
            .where(F.col("fuzzy_rank") > 1).join(top, "norm_name")
            .select("listing_id", "entity_key", F.col("fuzzy_rank").cast("int"), "confidence_score",
                    "top_entity_key"))


def score_quantiles_approx(res: Resolution) -> DataFrame:
    rows = with_city(res, res.best.where(F.col("entity_key").isNotNull()))
    q = F.percentile_approx("confidence_score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("city", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def distinct_places_per_city_approx(res: Resolution) -> DataFrame:
    gid = F.when(F.col("google_id") != "", F.col("google_id"))
    return res.filtered.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(gid, THETA_LG_K)), F.lit(0))
        .cast("bigint").alias("places_estimate"))


def token_document_frequency_approx(registry: DataFrame, max_token_df: int) -> DataFrame:
    """Active rows carrying each token. A count per token costs less than a sketch
    per token, so the estimate is the exact number."""
    tokens = cand.registry_tokens(cand.active_registry(registry))
    return (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows_estimate"))
            .withColumn("discarded", F.col("rows_estimate") > max_token_df))
