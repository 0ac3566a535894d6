"""Final score, tier, reason and ranking of each listing's finalists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import text
from placelink.functions.similarity import token_sort_ratio_with_text

NO_CANDIDATES = "No candidates found"
NO_VALID = "No valid matches found"

RESULT_COLUMNS = [
    "listing_id", "match_rank", "entity_key", "legal_name", "registration_number",
    "registration_index", "status", "business_address", "resident_agent_name",
    "resident_agent_address", "name_score", "postal_code_match", "city_match",
    "confidence_score", "match_type", "is_accepted", "match_reason",
]
BEST_COLUMNS = [c for c in RESULT_COLUMNS if c != "match_rank"]


def with_name_score(df: DataFrame, listing_norm: str = "norm_name") -> DataFrame:
    """Add ``name_score`` and its one-decimal ``score_text``: the token-sort
    ratio of the listing name (normalized once) and the entity's legal name."""
    scored = token_sort_ratio_with_text(text.sort_tokens(F.col(listing_norm)),
                                        text.sort_tokens(text.normalize_name(F.col("legal_name"))))
    return (df.select("*", scored.alias("_s"))
            .select(*[F.col(c) for c in df.columns], F.col("_s.score").alias("name_score"),
                    F.col("_s.score_text").alias("score_text")))


def with_entity_location(df: DataFrame) -> DataFrame:
    """Postal code and lowercased city parsed from the entity's address."""
    addr = F.col("business_address")
    return df.select("*", F.when(addr.isNotNull(), text.postal_from_address(addr)).alias("ent_postal"),
                     F.when(addr.isNotNull(), F.lower(text.city_from_address(addr))).alias("ent_city"))


def _bonus_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def listing_postal(c: Column, pad: bool) -> Column:
    """The listing's postal code, left-padded to five digits when ``pad``."""
    if not pad:
        return c
    return F.when(c.rlike(r"^[0-9]{1,4}$"), F.lpad(c, 5, "0")).otherwise(c)


def score(df: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Bonuses, confidence, tier and reason of scored finalist rows.

    Needs the listing's ``postal_code`` and ``city``, and ``name_score``,
    ``score_text``, ``ent_postal`` and ``ent_city`` from the entity side.
    """
    postal = listing_postal(F.col("postal_code"), cfg.pad_postal)
    postal_ok = F.coalesce((postal != "") & (F.col("ent_postal") != "")
                           & (postal == F.col("ent_postal")), F.lit(False))
    city_l = F.lower(F.col("city"))
    city_ok = F.coalesce((F.col("city") != "") & (F.col("ent_city") != "")
                         & (city_l == F.col("ent_city")), F.lit(False))
    bonus = (F.when(postal_ok, F.lit(cfg.postal_bonus)).otherwise(F.lit(0.0))
             + F.when(city_ok, F.lit(cfg.city_bonus)).otherwise(F.lit(0.0)))
    conf = F.col("name_score") + bonus
    reason = F.concat_ws(
        "; ",
        F.concat(F.lit("Name match: "), F.col("score_text"), F.lit("% (weighted: "),
                 F.col("score_text"), F.lit("%)")),
        F.when(postal_ok, F.lit(f"Postal code bonus: +{_bonus_text(cfg.postal_bonus)}")),
        F.when(city_ok, F.lit(f"City bonus: +{_bonus_text(cfg.city_bonus)}")))
    conf_c = F.col("confidence_score")
    return (df.select("*", postal_ok.alias("postal_code_match"), city_ok.alias("city_match"),
                      conf.alias("confidence_score"), reason.alias("match_reason"))
            .select("*", tier(conf_c, cfg).alias("match_type"),
                    (conf_c >= cfg.accept_threshold).alias("is_accepted")))


def tier(conf: Column, cfg: MatchConfig) -> Column:
    return (F.when(conf >= cfg.high_threshold, F.lit("high"))
            .when(conf >= cfg.medium_threshold, F.lit("medium")).otherwise(F.lit("low")))


def placeholder_columns(reason: Column) -> list[Column]:
    """Result columns of a listing without a scored finalist."""
    null_s = F.lit(None).cast("string")
    return [
        F.lit(None).cast("bigint").alias("entity_key"),
        *[null_s.alias(c) for c in ["legal_name", "registration_number", "registration_index",
                                     "status", "business_address", "resident_agent_name",
                                     "resident_agent_address"]],
        F.lit(0.0).alias("name_score"), F.lit(False).alias("postal_code_match"),
        F.lit(False).alias("city_match"), F.lit(0.0).alias("confidence_score"),
        F.lit("none").alias("match_type"), F.lit(False).alias("is_accepted"),
        reason.alias("match_reason"),
    ]


def rank(df: DataFrame, partition: list[str]) -> DataFrame:
    """``match_rank`` by confidence descending, ties by ``pick_rank``.

    ``partition`` must start with columns the rows are already clustered by
    and end with ``listing_id``; a placeholder row has ``pick_rank`` 1.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc("confidence_score"), F.asc("pick_rank"))
    return df.withColumn("match_rank", F.row_number().over(w))
