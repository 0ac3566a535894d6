"""Reviewers' verdicts: how good the matches are, and matches that respect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.operators import candidates as cand
from placelink.operators.pair_model import labelled_pairs
from placelink.operators.scoring import BEST_COLUMNS, NO_VALID, placeholder_columns
from placelink.plans.resolution import Resolution
from placelink.plans.storage import materialize

HIGHEST_SCORE = 170


def match_quality_by_threshold(res: Resolution) -> DataFrame:
    """Precision and recall of the best matches at every whole acceptance threshold.

    A match counts at every threshold up to its score, so matches are counted
    once per whole score, and the few counts are added up from the top.
    """
    pairs = materialize(labelled_pairs(res.t.review_labels), "verdicts")
    matchable = (res.keys.join(pairs.where("label = 1"), "listing_id", "left_semi")
                 .agg(F.count(F.lit(1)).alias("matchable")))
    reached = (res.best.join(pairs, ["listing_id", "entity_key"])
               .groupBy(F.floor("confidence_score").cast("int").alias("threshold"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_right")))
    thresholds = res.best.sparkSession.range(HIGHEST_SCORE + 1).select(F.col("id").cast("int").alias("threshold"))
    above = Window.orderBy(F.desc("threshold"))
    counts = thresholds.join(reached, "threshold", "left").select(
        "threshold", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("reviewed"),
        F.coalesce(F.sum("n_right").over(above), F.lit(0)).alias("correct"))
    return counts.join(F.broadcast(matchable)).select(
        "threshold", "reviewed", "correct", F.try_divide("correct", "reviewed").alias("precision"),
        "matchable", F.try_divide("correct", "matchable").alias("recall"))


def resolution_reviewed(res: Resolution) -> DataFrame:
    """Best match per listing where confirmed pairs win and rejected pairs are out.

    Only listings with a verdict are matched one by one; all others keep the
    result of their name.
    """
    pairs = materialize(labelled_pairs(res.t.review_labels).join(res.keys.select("listing_id", "norm_name"), "listing_id"),
                        "verdicts")
    by_key = Window.partitionBy("listing_id").orderBy("entity_key")
    confirmed = materialize(res.best_picks(
        pairs.where("label = 1").withColumn("pick_rank", F.row_number().over(by_key))), "confirmed")

    rejected = materialize(pairs.where("label = 0").join(confirmed, "listing_id", "left_anti"), "rejected")
    open_keys = rejected.select("listing_id", "norm_name").distinct()
    names = open_keys.where("norm_name != ''").select("norm_name").distinct()
    left = (res.fan_out(open_keys, cand.name_candidates(names, res.active, res.blocking_tokens, res.cfg))
            .join(rejected, ["listing_id", "entity_key"], "left_anti"))
    short = cand.shortlist(cand.cap_candidates(left, res.cfg, "listing_id"), ["listing_id"], "norm_name", res.cfg)
    next_best = materialize(res.best_picks(
        short.where(F.col("fuzzy_rank") <= res.cfg.finalist_count).withColumnRenamed("fuzzy_rank", "pick_rank")), "next-best")
    none_left = open_keys.join(next_best, "listing_id", "left_anti").select(
        "listing_id", *placeholder_columns(F.lit(NO_VALID))).select(*BEST_COLUMNS)

    usual = res.best.join(confirmed, "listing_id", "left_anti").join(open_keys, "listing_id", "left_anti")
    others = usual.unionByName(next_best).unionByName(none_left).withColumn("is_confirmed", F.lit(False))
    return (confirmed.withColumn("is_accepted", F.lit(True)).withColumn("is_confirmed", F.lit(True)).unionByName(others)
            .select("listing_id", "entity_key", "legal_name", "confidence_score", "match_type", "is_accepted", "is_confirmed"))
