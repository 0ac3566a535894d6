"""Reranker replies: parse the chosen names and map them to shortlist rows.

A reply per listing names shortlist entries, best first. Names are
normalized and looked up among the listing's request names (the distinct
normalized shortlist names); unknown names are dropped, repeats are kept.
The lookup is an equi-join on (listing's normalized name, reply name), so it
touches only the request rows of names that occur in replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.functions import text
from placelink.functions.payloads import parse_reply_udf


def parse_replies(replies: DataFrame) -> DataFrame:
    """listing_id, parsed, names for every reply row."""
    p = parse_reply_udf(F.col("content"))
    return replies.select("listing_id", p.alias("_p")).select("listing_id", "_p.parsed", "_p.names")


def resolve(parsed: DataFrame, listing_names: DataFrame, requests: DataFrame) -> DataFrame:
    """Reply picks: listing_id, pick_rank, norm_name (of the pick), entity_key.

    ``listing_names`` maps listing_id to the listing's ``norm_name``;
    ``requests`` holds (norm_name, req_name, entity_key) per listing name.
    """
    names = (parsed.select("listing_id", F.posexplode("names").alias("reply_pos", "reply_name"))
             .withColumn("req_name", text.normalize_name(F.col("reply_name"))))
    found = (names.join(listing_names, "listing_id")
             .join(requests.select("norm_name", "req_name", "entity_key"), ["norm_name", "req_name"]))
    w = Window.partitionBy("listing_id").orderBy("reply_pos")
    return (found.withColumn("pick_rank", F.row_number().over(w))
            .select("listing_id", "pick_rank", F.col("req_name").alias("pick_name"), "entity_key",
                    "norm_name"))
