"""Which registry requests a run still needs, to send them in the next capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.payloads import has_response_udf
from placelink.operators.entities import detail_lookup_key
from placelink.plans.resolution import Resolution
from placelink.plans.storage import materialize
from placelink.sources import responses as resp


def needed_requests(res: Resolution) -> DataFrame:
    """(kind, request_key, listings): the name searches and detail documents that filtered listings need.

    Documents that ``registry_details`` has are not needed again.
    """
    names = materialize(res.names.where("norm_name != ''"), "names")
    searches = names.select(F.lit(resp.SEARCH).alias("kind"), F.col("norm_name").alias("request_key"), "listings")
    looked_up = (res.finalists.select("norm_name", detail_lookup_key().alias("request_key")).where("request_key != ''").distinct()
                 .join(res.t.registry_details.select(F.col("registrationIndex").alias("request_key")), "request_key", "left_anti"))
    details = (looked_up.join(names, "norm_name").groupBy("request_key").agg(F.sum("listings").alias("listings"))
               .select(F.lit(resp.DETAIL).alias("kind"), "request_key", "listings"))
    return searches.unionByName(details)


def open_requests(res: Resolution) -> DataFrame:
    """Needed requests without a usable reply, with the replies they had so far."""
    usable = F.coalesce(has_response_udf(F.col("json")), F.lit(False))
    sent = (resp.decode(res.t.responses).select("kind", "request_key", usable.alias("usable"))
            .groupBy("kind", "request_key").agg(F.count(F.lit(1)).alias("attempts"), F.max("usable").alias("answered")))
    return (needed_requests(res).join(sent, ["kind", "request_key"], "left").where("not coalesce(answered, false)")
            .select("kind", "request_key", "listings", F.coalesce("attempts", F.lit(0)).alias("attempts")))
