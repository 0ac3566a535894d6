"""Captured registry replies: decode, pick the counted reply, explode hits.

A request may have been retried, so per request only the latest decodable
reply counts (latest ``fetched_at``, ties by the larger ``response_id``).
The choice is an aggregate (``max_by``) that is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions import payloads

SEARCH = "search"
DETAIL = "detail"

HIT_COLUMNS = [
    "response_id", "listing_id", "request_key", "hit_rank", "businessEntityId",
    "registrationNumber", "registrationIndex", "corpName", "classEs", "classEn",
    "profitTypeEs", "profitTypeEn", "statusId", "statusEs", "statusEn",
]


def decode(responses: DataFrame) -> DataFrame:
    """Every reply with ``json`` (decoded text) or ``error``."""
    dec = payloads.decode_body_udf(F.col("body"))
    return (responses.withColumn("_dec", dec)
            .withColumn("json", F.col("_dec.json")).withColumn("error", F.col("_dec.error"))
            .drop("_dec"))


def response_decode(responses: DataFrame) -> DataFrame:
    return decode(responses).select("response_id", "kind", "request_key", "json", "error")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Replies whose body failed to decode, with the failing step."""
    return decoded.where(F.col("error").isNotNull()).drop("json")


def counted_replies(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Per request key, the latest decodable reply (null keys group together)."""
    ok = decoded.where(F.col("error").isNull()).drop("body", "error")
    order = F.struct("fetched_at", "response_id")
    payload = F.struct(*[c for c in ok.columns if c not in keys])
    return (ok.groupBy(*keys).agg(F.max_by(payload, order).alias("_r"))
            .select(*keys, *[F.col("_r." + c).alias(c) for c in ok.columns if c not in keys]))


def hits_of(replies: DataFrame, *more: str) -> DataFrame:
    """Search hits of decoded replies, one row per record in service order; ``more`` columns of the reply are kept."""
    recs = F.from_json(payloads.search_records_udf(F.col("json")), payloads.SEARCH_RECORDS_SCHEMA)
    return (replies.select("response_id", "listing_id", "request_key", *more, recs.alias("_recs"))
            .where(F.col("_recs").isNotNull())
            .select("response_id", "listing_id", "request_key", *more,
                    F.posexplode("_recs").alias("_pos", "_rec"))
            .select("response_id", "listing_id", "request_key", *more,
                    (F.col("_pos") + 1).cast("int").alias("hit_rank"), "_rec.*"))


def decoded_hits(decoded: DataFrame) -> DataFrame:
    """Hits of the counted reply of every (listing_id, request_key) among decoded search replies."""
    return hits_of(counted_replies(decoded, ["listing_id", "request_key"])).select(*HIT_COLUMNS)


def search_hits(responses: DataFrame) -> DataFrame:
    """Hits of the counted search reply of every (listing_id, request_key)."""
    return decoded_hits(decode(responses.where(F.col("kind") == SEARCH)))


DETAIL_COLUMNS = [
    ("corp_name", "corporation.corpName"), ("corp_register_number", "corporation.corpRegisterNumber"),
    ("corp_register_index", "corporation.corpRegisterIndex"), ("corp_status_en", "corporation.statusEn"),
    ("main_address1", "mainLocation.streetAddress.address1"),
    ("main_address2", "mainLocation.streetAddress.address2"),
    ("main_city", "mainLocation.streetAddress.city"), ("main_zip", "mainLocation.streetAddress.zip"),
    ("agent_is_individual", "residentAgent.isIndividual"),
    ("agent_first_name", "residentAgent.individualName.firstName"),
    ("agent_middle_name", "residentAgent.individualName.middleName"),
    ("agent_last_name", "residentAgent.individualName.lastName"),
    ("agent_sur_name", "residentAgent.individualName.surName"),
    ("agent_organization_name", "residentAgent.organizationName.name"),
    ("agent_address1", "residentAgent.streetAddress.address1"),
    ("agent_address2", "residentAgent.streetAddress.address2"),
    ("agent_city", "residentAgent.streetAddress.city"), ("agent_zip", "residentAgent.streetAddress.zip"),
]


def detail_docs(decoded: DataFrame) -> DataFrame:
    """Counted ones of decoded detail replies that carry a corporation, as nested
    documents shaped like the ``registry_details`` table (plus response_id)."""
    counted = counted_replies(decoded, ["request_key"])
    doc = F.from_json(payloads.detail_response_udf(F.col("json")), payloads.DETAIL_RESPONSE_SCHEMA)
    return (counted.select(F.col("request_key").alias("registrationIndex"), "response_id", doc.alias("_d"))
            .where(F.col("_d").isNotNull())
            .select("registrationIndex", "response_id", "_d.*"))


def detail_rows(decoded: DataFrame) -> DataFrame:
    """One flat row per registration index with a counted detail document."""
    docs = detail_docs(decoded)
    return docs.select("registrationIndex", "response_id",
                       *[F.col(path).alias(name) for name, path in DETAIL_COLUMNS])


def error_summary(responses: DataFrame) -> DataFrame:
    """Replies per kind and outcome, retries included."""
    decoded = decode(responses)
    has_hits = payloads.search_records_udf(F.col("json")).isNotNull()
    has_doc = payloads.detail_response_udf(F.col("json")).isNotNull()
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(F.col("kind") == SEARCH, F.when(has_hits, "hits").otherwise("no_hits"))
               .when(F.col("kind") == DETAIL, F.when(has_doc, "document").otherwise("no_document")))
    return (decoded.select("kind", outcome.alias("outcome"))
            .groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("replies")))
