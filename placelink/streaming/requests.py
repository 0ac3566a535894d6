"""Streams that follow captured replies by request.

Replies may land days late and in any order, and a late one can move a
request's deadline or answer it after all. So nothing is decided, and no state
is dropped, while replies land: each micro-batch writes what it saw in compact
rows under its own batch id, and the results are settled over all batches when
they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions import payloads
from placelink.operators.asof import as_of
from placelink.plans import storage
from placelink.sources import responses as resp
from placelink.streaming.streams import read_stream, run_stream, write_batch

HOUR = 3_600_000_000


def _later(moment: Column, hours: int) -> Column:
    """``hours`` later, whatever the session's time zone does meanwhile."""
    return F.timestamp_micros(F.unix_micros(moment) + hours * HOUR)


# ---- requests without a readable reply in time -----------------------------------

def request_replies_stream(spark: SparkSession, folder: str, out: str, available_now: bool = True,
                           files_per_trigger: int | None = None):
    """Note for every request when replies were fetched and whether they can be read."""
    decoded = resp.decode(read_stream(spark, folder, "responses", files_per_trigger))

    def note(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("kind", "request_key", "fetched_at", F.col("error").isNull().alias("readable"))
                    .agg(F.count(F.lit(1)).alias("replies")), f"{out}/replies", batch_id)

    return run_stream(decoded.writeStream.foreachBatch(note), f"{out}/_checkpoints/replies", available_now)


def overdue_requests(spark: SparkSession, out: str, hours: int = 24) -> DataFrame:
    """Requests without a readable reply within ``hours`` of their first one, as far as replies have landed.

    A deadline has passed once any request has a reply fetched after it.
    ``answered_at`` is the first readable reply after the deadline.
    """
    if not storage.list_dirs(spark, f"{out}/replies"):
        return spark.createDataFrame([], "kind string, request_key string, first_fetched_at timestamp, attempts bigint, "
                                         "answered_at timestamp")
    replies = spark.read.parquet(f"{out}/replies").drop("batch")
    now = replies.agg(F.max("fetched_at").alias("now"))
    # written, so that Spark can split the replies of a request repeated very often
    due = storage.materialize(
        replies.groupBy("kind", "request_key").agg(F.min("fetched_at").alias("first_fetched_at"))
        .withColumn("deadline", _later(F.col("first_fetched_at"), hours)).join(F.broadcast(now), F.col("deadline") < F.col("now")), "due")
    in_time = F.col("fetched_at") <= F.col("deadline")
    return (replies.join(due, ["kind", "request_key"]).groupBy("kind", "request_key", "first_fetched_at")
            .agg(F.sum(F.when(in_time, F.col("replies")).otherwise(0)).alias("attempts"),
                 F.min(F.when(F.col("readable"), F.col("fetched_at"))).alias("answered_at"),
                 F.count_if(in_time & F.col("readable")).alias("answers"))
            .where("answers = 0").drop("answers")
            .select("kind", "request_key", "first_fetched_at", "attempts", "answered_at"))


# ---- search hits with the detail reply that followed ------------------------------

def hits_and_details_stream(spark: SparkSession, folder: str, out: str, available_now: bool = True,
                            files_per_trigger: int | None = None):
    """Note the hits of every search reply and every detail reply that carries a document, as both kinds land."""
    def hits(batch: DataFrame, batch_id: int) -> None:
        found = resp.hits_of(batch, "fetched_at").where(F.col("registrationIndex").isNotNull())
        write_batch(found.select("response_id", "hit_rank", "registrationIndex", F.col("fetched_at").alias("searched_at")),
                    f"{out}/hits", batch_id)

    def details(batch: DataFrame, batch_id: int) -> None:
        found = batch.where(payloads.detail_response_udf(F.col("json")).isNotNull())
        write_batch(found.select(F.col("request_key").alias("registrationIndex"), "fetched_at", "response_id"),
                    f"{out}/details", batch_id)

    def start(kind: str, note):
        replies = read_stream(spark, folder, "responses", files_per_trigger).where(F.col("kind") == kind)
        return run_stream(resp.decode(replies).writeStream.foreachBatch(note), f"{out}/_checkpoints/{kind}", available_now)

    return start(resp.SEARCH, hits), start(resp.DETAIL, details)


def followed_hits(spark: SparkSession, out: str, days: int = 90) -> DataFrame:
    """Every hit with the first detail reply fetched from 0 to ``days`` days after its search, if any."""
    def noted(name: str, schema: str) -> DataFrame:
        there = storage.list_dirs(spark, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}").drop("batch") if there else spark.createDataFrame([], schema)

    def mirrored(moment: str) -> Column:
        """Time run backwards, so that the next reply becomes the last one before."""
        return F.timestamp_micros(-F.unix_micros(moment))

    hits = noted("hits", "response_id bigint, hit_rank int, registrationIndex string, searched_at timestamp")
    replies = (noted("details", "registrationIndex string, fetched_at timestamp, response_id bigint")
               .groupBy("registrationIndex", "fetched_at").agg(F.min("response_id").alias("detail_response_id"))
               .withColumn("since", mirrored("fetched_at")))
    found = as_of(hits.withColumn("at", mirrored("searched_at")), replies, "registrationIndex", "at",
                  ["detail_response_id", "fetched_at"])
    near = F.col("state.fetched_at") <= _later(F.col("searched_at"), 24 * days)
    return found.select("response_id", "hit_rank", "registrationIndex", "searched_at",
                        F.when(near, F.col("state.detail_response_id")).alias("detail_response_id"),
                        F.when(near, F.col("state.fetched_at")).alias("detail_fetched_at"))
