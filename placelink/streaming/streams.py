"""Structured Streaming jobs over landing tables.

Each job reads a table as a file stream, keeps its own progress in a
checkpoint folder and writes results whose final state equals the batch job
over everything received, whatever the arrival order or batch split:

* stateful results use Spark's streaming aggregation (state in the
  checkpoint, exactly once) in update mode;
* every micro-batch writes only its own rows, under ``batch=<id>``, so a
  batch replayed after a failure overwrites its own earlier output and a
  trigger costs the size of the batch, not of the table;
* readers resolve the latest row per key across batch folders (the keyed
  result is merged on read).

Every job can run continuously or, with ``available_now=True``, process what
has landed and stop; restarting from the same checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.operators import scoring as sc
from placelink.plans import storage
from placelink.plans.resolution import Resolution, Tables
from placelink.sources import listings as lst
from placelink.sources import responses as resp


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a stream: a folder of Parquet files, or one file
    ``{folder}/{name}.parquet`` picked out of ``folder`` by name."""
    path = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if storage.exists(spark, path) and _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = storage._fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def run_stream(writer, checkpoint: str, available_now: bool):
    """Start a stream; with ``available_now`` also wait until it has processed what has landed."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


def _null_safe_keys(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    return cond


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``{path}/batch=<id>`` (replaces a replay)."""
    storage.write(df, f"{path}/batch={batch_id:012d}")


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Rows of the newest batch folder holding each key (null keys match)."""
    if not storage.list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    cond = _null_safe_keys(keys) & (F.col("a.batch") == F.col("b.batch"))
    picked = rows.alias("a").join(last.alias("b"), cond, "left_semi")
    return picked.select(*[F.col(c) for c in rows.columns if c != "batch"])


# ---- captured search replies ------------------------------------------------

def search_ingest_stream(spark: SparkSession, folder: str, out: str, available_now: bool = True,
                         files_per_trigger: int | None = None):
    """Keep the hits of all search replies seen, without any state.

    Each micro-batch writes the latest decodable reply of every request in it
    (``{out}/counted``) with that reply's hits (``{out}/hits``), and undecodable
    bodies of every kind to ``{out}/quarantine``. ``hits_result`` picks the latest
    reply of a request among all batches, so late replies change nothing.
    """
    decoded = resp.decode(read_stream(spark, folder, "responses", files_per_trigger))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(resp.quarantine(batch), f"{out}/quarantine", batch_id)
        replies = resp.counted_replies(batch.where(F.col("kind") == resp.SEARCH), REQUEST)
        # hits first, so that a reader never sees a counted reply without them
        write_batch(resp.hits_of(replies).select(*resp.HIT_COLUMNS), f"{out}/hits", batch_id)
        write_batch(replies.select(*REQUEST, "fetched_at", "response_id"), f"{out}/counted", batch_id)
        batch.unpersist()

    return run_stream(decoded.writeStream.foreachBatch(ingest), f"{out}/_checkpoints/replies", available_now)


REQUEST = ["listing_id", "request_key"]
HITS_SCHEMA = (
    "response_id bigint, listing_id bigint, request_key string, hit_rank int, businessEntityId bigint, "
    "registrationNumber bigint, registrationIndex string, corpName string, classEs string, "
    "classEn string, profitTypeEs string, profitTypeEn string, statusId bigint, statusEs string, "
    "statusEn string")


def hits_result(spark: SparkSession, out: str) -> DataFrame:
    """Hits of each request's latest decodable reply."""
    if not storage.list_dirs(spark, f"{out}/counted"):
        return spark.createDataFrame([], HITS_SCHEMA)
    counted = (spark.read.parquet(f"{out}/counted").groupBy(*REQUEST)
               .agg(F.max(F.struct("fetched_at", "response_id")).alias("_last"))
               .select(*REQUEST, "_last.response_id"))
    hits = spark.read.parquet(f"{out}/hits").drop("batch").dropDuplicates(["response_id", "hit_rank"])
    cond = ((F.col("h.response_id") == F.col("c.response_id"))
            & F.col("h.listing_id").eqNullSafe(F.col("c.listing_id"))
            & (F.col("h.request_key") == F.col("c.request_key")))
    return hits.alias("h").join(counted.alias("c"), cond, "left_semi").select(*resp.HIT_COLUMNS)


# ---- hourly reply counts ------------------------------------------------------

def reply_errors_hourly_stream(spark: SparkSession, folder: str, out: str, available_now: bool = True,
                               files_per_trigger: int | None = None):
    """Replies and decode failures per UTC hour of fetch time and kind.

    No watermark: a reply is counted in its fetch hour however late it lands.
    The state is one row per (hour, kind).
    """
    stream = resp.decode(read_stream(spark, folder, "responses", files_per_trigger))
    counts = (stream.groupBy(F.window("fetched_at", "1 hour").alias("w"), "kind")
              .agg(F.count(F.lit(1)).alias("replies"), F.count_if(F.col("error").isNotNull()).alias("errors"))
              .select(F.col("w.start").alias("window_start"), "kind", "replies", "errors"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/hourly", batch_id)

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoints/hourly",
                available_now)


def hourly_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/hourly", ["window_start", "kind"],
                          "window_start timestamp, kind string, replies bigint, errors bigint")


# ---- landed listings ------------------------------------------------------------

def landing_dedup_stream(spark: SparkSession, folder: str, out: str, available_now: bool = True,
                         files_per_trigger: int | None = None):
    """One row per Google ID (smallest listing_id, copies), plus every listing
    without an ID, as listings land."""
    raw = lst.bind_by_name(read_stream(spark, folder, "listings_raw", files_per_trigger),
                            ["google_id"])
    with_id = (raw.where(F.col("google_id") != "").groupBy("google_id")
               .agg(F.min("listing_id").alias("listing_id"), F.count(F.lit(1)).alias("copies")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/by_google_id", batch_id)

    q1 = run_stream(with_id.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoints/ids",
              available_now)
    no_id = raw.where(F.col("google_id") == "").select("listing_id", "google_id",
                                                       F.lit(1).cast("bigint").alias("copies"))
    q2 = run_stream(no_id.writeStream.format("parquet").option("path", f"{out}/no_google_id"),
              f"{out}/_checkpoints/no_id", available_now)
    return q1, q2


def landing_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    ids = latest_per_key(spark, f"{out}/by_google_id", ["google_id"],
                         "google_id string, listing_id bigint, copies bigint")
    no_id = (spark.read.schema("listing_id bigint, google_id string, copies bigint")
             .parquet(f"{out}/no_google_id"))
    return ids.select("listing_id", "google_id", "copies").unionByName(no_id)


# ---- matching landed listings -----------------------------------------------------

def resolution_stream(spark: SparkSession, folder: str, tables: Tables, out: str,
                      cfg: MatchConfig = DEFAULT, available_now: bool = True,
                      files_per_trigger: int | None = None):
    """Validate, filter and match listings as they land.

    Rejected rows go to ``{out}/quarantine/batch=<id>``; the best match of
    each filtered listing is written per batch to ``{out}/best`` and read back
    latest-per-listing, so a replayed batch rewrites the same rows. Listings are matched
    independently, so batch boundaries do not change any result. The registry is
    prepared once, when the stream starts; a restart picks up its changes.
    """
    start = Resolution(tables, cfg)
    prepared = {"active": start.active, "detail_entities": start.detail_entities,
                "blocking_tokens": start.blocking_tokens}
    stream = read_stream(spark, folder, "listings_raw", files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        scanned = lst.bind_by_name(batch, lst.EXPORT_COLUMNS)
        checked = lst.with_reject_reasons(scanned)
        storage.write(checked.where(F.size("reject_reasons") > 0), f"{out}/quarantine/batch={batch_id}")
        batch_tables = Tables(listings_raw=batch, type_rules=tables.type_rules, registry=tables.registry,
                              registry_details=tables.registry_details)
        res = Resolution(batch_tables, cfg)
        for name, df in prepared.items():
            res.pin(name, df)
        write_batch(res.best.select(*sc.BEST_COLUMNS), f"{out}/best", batch_id)

    return run_stream(stream.writeStream.foreachBatch(process), f"{out}/_checkpoints/best", available_now)


def resolution_result(spark: SparkSession, out: str, empty_like: DataFrame) -> DataFrame:
    if not storage.list_dirs(spark, f"{out}/best"):
        return empty_like.limit(0)
    return latest_per_key(spark, f"{out}/best", ["listing_id"], "").select(*sc.BEST_COLUMNS)
