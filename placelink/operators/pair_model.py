"""A learned score that a listing and a registry entity are the same business.

Features of a (listing, entity) pair are computed with the same column
expressions as the rule-based matcher: name similarities, token overlap,
postal and city agreement and where the entity record came from. A logistic
regression (Spark ML) is fitted on reviewers' verdicts and scores any pair
table; fitting and scoring both run distributed.

Only the postal and city agreement depend on the listing itself. All else is
computed once for each listing name and entity, however many listings have the name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.functions import text
from placelink.functions.similarity import token_sort_ratio
from placelink.operators import candidates as cand
from placelink.operators import entities as ent
from placelink.operators import scoring as sc
from placelink.plans.storage import materialize

FEATURES = ["name_score", "shortlist_score", "token_jaccard", "postal_match", "city_match",
            "from_detail", "length_gap", "is_active"]


def labelled_pairs(labels: DataFrame) -> DataFrame:
    """Distinct (listing_id, entity_key, label): 'match' 1, 'no_match' 0.

    'unsure' verdicts and pairs reviewed both ways are left out.
    """
    decided = labels.where(F.col("verdict").isin("match", "no_match"))
    return (decided.groupBy("listing_id", "entity_key")
            .agg(F.min((F.col("verdict") == "match").cast("int")).alias("lo"),
                 F.max((F.col("verdict") == "match").cast("int")).alias("hi"))
            .where(F.col("lo") == F.col("hi"))
            .select("listing_id", "entity_key", F.col("lo").cast("double").alias("label")))


def pair_features(pairs: DataFrame, listings: DataFrame, registry: DataFrame,
                  detail_entities: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Feature columns for (listing_id, entity_key) pairs.

    ``listings`` holds canonical listings (name, postal_code, city).
    """
    lst = listings.select("listing_id", "postal_code", "city",
                          text.normalize_name(F.col("name")).alias("norm_name"))
    asked = materialize(pairs.select("listing_id", "entity_key").join(lst, "listing_id"), "asked-pairs")
    recs = registry.select("entity_key", *cand.REGISTRY_RECORD_COLUMNS)
    rows = ent.enrich(asked.select("norm_name", "entity_key").distinct().join(recs, "entity_key"), detail_entities,
                      keep_dropped=True)
    rows = sc.with_entity_location(rows)
    norm_legal = text.normalize_name(F.coalesce(F.col("legal_name"), F.col("corpName")))
    norm_corp = text.normalize_name(F.col("corpName"))
    a_tok = text.name_tokens(F.col("norm_name"))
    b_tok = text.name_tokens(norm_corp)
    union = F.size(F.array_union(a_tok, b_tok))
    # written, so that Spark can split the listings of a frequent name in the join
    named = materialize(rows.select(
        "norm_name", "entity_key", "ent_postal", "ent_city",
        token_sort_ratio(text.sort_tokens(F.col("norm_name")), text.sort_tokens(norm_legal)).alias("name_score"),
        token_sort_ratio(text.sort_tokens(text.normalize_name(F.col("norm_name"))),
                         text.sort_tokens(norm_corp)).alias("shortlist_score"),
        F.when(union > 0, F.size(F.array_intersect(a_tok, b_tok)) / union).otherwise(0.0).alias("token_jaccard"),
        (F.col("source") == "detail").cast("double").alias("from_detail"),
        F.abs(F.length("norm_name") - F.length(norm_corp)).cast("double").alias("length_gap"),
        F.coalesce(cand.is_active(), F.lit(False)).cast("double").alias("is_active")), "named-pairs")
    postal_ok = ((F.col("postal_code") != "") & (F.col("ent_postal") == F.col("postal_code")))
    city_ok = ((F.col("city") != "") & (F.col("ent_city") == F.lower(F.col("city"))))
    return (asked.join(named, ["norm_name", "entity_key"])
            .withColumn("postal_match", F.coalesce(postal_ok, F.lit(False)).cast("double"))
            .withColumn("city_match", F.coalesce(city_ok, F.lit(False)).cast("double"))
            .select("listing_id", "entity_key", *FEATURES))


def fit(train: DataFrame) -> PipelineModel:
    """Fit the pair model on rows with FEATURES and ``label``."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
              StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """(listing_id, entity_key, probability of a match)."""
    out = model.transform(feats)
    return out.select("listing_id", "entity_key",
                      vector_to_array(F.col("probability"))[1].alias("probability"))
