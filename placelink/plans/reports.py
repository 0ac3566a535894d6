"""Export tables built from best matches and filtered listings.

Each function returns a DataFrame in its export's column order; ``plans.pipeline``
writes the files. Best matches and listings are both keyed by ``listing_id``, so
their join is a one-to-one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import text
from placelink.plans.storage import materialize

RESTAURANT_COLUMNS = [
    "restaurant_name", "restaurant_address", "restaurant_city", "restaurant_postal_code",
    "restaurant_coordinates", "restaurant_rating", "restaurant_reviews_count", "restaurant_phone",
    "restaurant_website", "restaurant_main_type", "restaurant_google_id",
]
# Columns of the snapshot and the report, and their headers in the written files.
# The other files use the column names.
SNAPSHOT_COLUMNS = [
    ("name", "Name"), ("full_address", "Full address"), ("city", "City"), ("state", "State"),
    ("website", "Website"), ("phone", "Phone"), ("reviews_rating", "Reviews rating"),
    ("reviews_count", "Reviews count"), ("main_type", "Main type"), ("google_id", "Google ID"),
    ("latitude", "Latitude"), ("longitude", "Longitude"), ("all_types", "All types"),
    ("is_closed", "Is closed"),
]
REPORT_COLUMNS = [
    ("location_name", "Location Name"), ("address", "Address"), ("city", "City"),
    ("state", "State"), ("website", "Website"), ("phone", "Phone"),
    ("review_rating", "Review Rating"), ("number_of_reviews", "Number of Reviews"),
    ("primary_business_type", "Primary Business Type"), ("legal_name", "Legal Name"),
    ("incorporation_document_link", "Incorporation Document Link"),
]


def coordinates_text(coords: Column) -> Column:
    """'longitude, latitude' with each double as its shortest decimal text."""
    return F.concat(text.double_text(coords.getField("longitude")), F.lit(", "),
                    text.double_text(coords.getField("latitude")))


def export_format(filtered: DataFrame) -> DataFrame:
    return filtered.select(
        "listing_id", coordinates_text(F.col("coordinates")).alias("coordinates_text"),
        F.array_join("all_types", "|").alias("types_text"),
        F.col("coordinates.longitude").alias("longitude"),
        F.col("coordinates.latitude").alias("latitude"))


def snapshot(filtered: DataFrame, cfg: MatchConfig) -> DataFrame:
    """listing_id plus the 14 snapshot export columns."""
    return filtered.select(
        "listing_id", "name", F.col("address").alias("full_address"), "city",
        F.lit(cfg.state_name).alias("state"), F.coalesce("website", F.lit("")).alias("website"),
        "phone", F.col("rating").alias("reviews_rating"), "reviews_count",
        F.coalesce("main_type", F.lit("")).alias("main_type"), "google_id",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        F.array_join("all_types", "|").alias("all_types"), "is_closed")


def with_listing(best: DataFrame, filtered: DataFrame | None) -> DataFrame:
    """Best matches with the columns of their listings; without ``filtered`` they have them already."""
    if filtered is None:
        return best
    return best.join(filtered.select(
        "listing_id", F.col("name").alias("restaurant_name"),
        F.col("address").alias("restaurant_address"), F.col("city").alias("restaurant_city"),
        F.col("postal_code").alias("restaurant_postal_code"),
        coordinates_text(F.col("coordinates")).alias("restaurant_coordinates"),
        F.col("rating").alias("restaurant_rating"),
        F.col("reviews_count").alias("restaurant_reviews_count"),
        F.col("phone").alias("restaurant_phone"), F.col("website").alias("restaurant_website"),
        F.col("main_type").alias("restaurant_main_type"),
        F.col("google_id").alias("restaurant_google_id")), "listing_id")


def matched(best: DataFrame, filtered: DataFrame | None) -> DataFrame:
    rows = with_listing(best.where(F.col("is_accepted") & F.col("entity_key").isNotNull()), filtered)
    return rows.select(
        "listing_id", *RESTAURANT_COLUMNS,
        F.col("legal_name").alias("business_legal_name"),
        F.col("registration_number").alias("business_registration_number"),
        F.col("registration_index").alias("business_registration_index"),
        "business_address", F.col("status").alias("business_status"),
        F.col("resident_agent_name").alias("business_resident_agent_name"),
        F.col("resident_agent_address").alias("business_resident_agent_address"),
        F.col("confidence_score").alias("match_confidence_score"), "match_type", "name_score",
        "postal_code_match", "city_match", "match_reason")


def unmatched(best: DataFrame, filtered: DataFrame | None) -> DataFrame:
    rows = with_listing(best.where(~(F.col("is_accepted") & F.col("entity_key").isNotNull())), filtered)

    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return rows.select(
        "listing_id", *RESTAURANT_COLUMNS,
        F.col("confidence_score").alias("match_confidence_score"), "match_type", "match_reason",
        blank("legal_name").alias("best_candidate_legal_name"),
        blank("registration_number").alias("best_candidate_registration_number"),
        blank("registration_index").alias("best_candidate_registration_index"),
        blank("business_address").alias("best_candidate_address"),
        blank("status").alias("best_candidate_status"),
        blank("resident_agent_name").alias("best_candidate_resident_agent_name"),
        blank("resident_agent_address").alias("best_candidate_resident_agent_address"),
        F.coalesce("name_score", F.lit(0.0)).alias("name_score"),
        F.coalesce("postal_code_match", F.lit(False)).alias("postal_code_match"),
        F.coalesce("city_match", F.lit(False)).alias("city_match"))


def validations(best: DataFrame, filtered: DataFrame | None, cfg: MatchConfig) -> DataFrame:
    """One audit row per best match that has an entity."""
    rows = with_listing(best.where(F.col("entity_key").isNotNull()), filtered)
    conf = F.col("confidence_score")
    confidence = (F.when(conf >= cfg.high_threshold, "high")
                  .when(conf >= cfg.medium_threshold, "medium").otherwise("low"))
    verdict = F.when(F.col("is_accepted"), F.lit("accept")).otherwise(F.lit("manual_review"))
    return rows.select(
        "listing_id", "restaurant_name", F.col("legal_name").alias("business_legal_name"),
        conf.alias("rapidfuzz_confidence_score"), conf.alias("openai_match_score"),
        confidence.alias("openai_confidence"), verdict.alias("openai_recommendation"),
        F.coalesce("match_reason", F.lit("")).alias("openai_reasoning"),
        F.lit(None).cast("string").alias("openai_raw_response"), verdict.alias("final_status"),
        F.lit(None).cast("int").alias("selected_match_index"),
        F.lit(None).cast("int").alias("total_candidates_evaluated"),
        "restaurant_google_id", "restaurant_address", "restaurant_city", "restaurant_postal_code",
        "restaurant_website", "restaurant_phone", "restaurant_rating", "restaurant_reviews_count",
        "restaurant_main_type", F.col("registration_index").alias("business_registration_index"))


def validated(valid_rows: DataFrame) -> DataFrame:
    return valid_rows.where(F.col("openai_confidence").isin("medium", "high"))


def first_match_per_key(validated_rows: DataFrame) -> DataFrame:
    """First validated row per Google ID and per exact name."""
    by_id = (validated_rows.where(F.col("restaurant_google_id") != "")
             .select(F.lit("google_id").alias("key_type"),
                     F.col("restaurant_google_id").alias("key_value"), "listing_id",
                     "business_legal_name", "business_registration_index"))
    by_name = validated_rows.select(F.lit("name").alias("key_type"),
                                    F.col("restaurant_name").alias("key_value"), "listing_id",
                                    "business_legal_name", "business_registration_index")
    row = F.struct("listing_id", "business_legal_name", "business_registration_index")
    return (by_id.unionByName(by_name).groupBy("key_type", "key_value")
            .agg(F.min(row).alias("_r"))
            .select("key_type", "key_value", "_r.listing_id", "_r.business_legal_name",
                    "_r.business_registration_index"))


def _written_firsts(validated_rows: DataFrame) -> DataFrame:
    """The first rows per key, written: Spark splits the listings of a chain's name
    in a join with a written table, but not in one with an aggregate."""
    return materialize(first_match_per_key(validated_rows), "first-matches")


def lookup_key(filtered: DataFrame) -> DataFrame:
    has_id = F.col("google_id") != ""
    return (filtered.withColumn("key_type", F.when(has_id, F.lit("google_id")).otherwise(F.lit("name")))
            .withColumn("key_value", F.when(has_id, F.col("google_id")).otherwise(F.col("name"))))


def report_join(filtered: DataFrame, validated_rows: DataFrame) -> DataFrame:
    """Each filtered listing's validated match: by Google ID if it has one, else name."""
    firsts = _written_firsts(validated_rows).withColumnRenamed("listing_id", "matched_listing_id")
    return (lookup_key(filtered).join(firsts, ["key_type", "key_value"], "left")
            .select("listing_id", F.col("key_type").alias("join_key"), "matched_listing_id"))


def final_report(filtered: DataFrame, validated_rows: DataFrame, cfg: MatchConfig) -> DataFrame:
    firsts = _written_firsts(validated_rows).drop("listing_id")
    joined = lookup_key(filtered).join(firsts, ["key_type", "key_value"], "left")
    return joined.select(
        "listing_id", F.coalesce("name", F.lit("")).alias("location_name"),
        F.coalesce("address", F.lit("")).alias("address"), F.coalesce("city", F.lit("")).alias("city"),
        F.lit(cfg.state_name).alias("state"), F.coalesce("website", F.lit("")).alias("website"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        F.coalesce("rating", F.lit(0.0)).alias("review_rating"),
        F.coalesce("reviews_count", F.lit(0).cast("bigint")).alias("number_of_reviews"),
        F.coalesce("main_type", F.lit("")).alias("primary_business_type"),
        F.coalesce("business_legal_name", F.lit("")).alias("legal_name"),
        text.document_link(F.col("business_registration_index"), cfg.link_prefix)
        .alias("incorporation_document_link"))


def report_stats(report: DataFrame) -> DataFrame:
    return report.agg(F.count(F.lit(1)).alias("record_count"),
                      F.count_if(F.col("legal_name") != "").alias("matched_count"))


def run_stats(results: DataFrame, filtered: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Counts of a run and whether its error rate is within budget."""
    best = results.where(F.col("match_rank") == 1).select(
        "listing_id", F.col("entity_key").isNotNull().alias("_has_entity"))
    joined = filtered.select("listing_id").join(best, "listing_id", "left")
    stats = joined.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_has_entity").isNotNull()).alias("matches"),
        F.count_if(F.coalesce(F.col("_has_entity"), F.lit(False))).alias("validations"),
        F.count_if(F.col("_has_entity").isNull()).alias("error_count"))
    rate = F.when(F.col("listings") == 0, F.lit(0.0)).otherwise(F.col("error_count") / F.col("listings"))
    return (stats.withColumn("error_rate", rate)
            .withColumn("passed", F.col("error_rate") <= cfg.error_budget))
