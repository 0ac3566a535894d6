"""A whole run repeated offline, from a listings file and captured replies.

The first hits of the latest readable reply to a name's search are the candidates
of every listing of that name, whichever listing the search was sent for. Hits
take the place of registry rows, and captured detail documents that of the
details table, so all later steps are those of any other run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.operators import candidates as cand
from placelink.operators import scoring as sc
from placelink.plans import storage
from placelink.plans.pipeline import run
from placelink.plans.resolution import Resolution, Tables
from placelink.sources import listings as lst
from placelink.sources import responses as resp


def candidate_hits(decoded: DataFrame, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Registry rows made of search hits, each with the name searched for (``norm_name``), its ``hit_rank`` and an
    ``entity_key`` of its own. Searches for no name have no hits."""
    searches = decoded.where((F.col("kind") == resp.SEARCH) & (F.col("request_key") != ""))
    hits = resp.hits_of(resp.counted_replies(searches, ["request_key"])).where(F.col("hit_rank") <= cfg.search_limit)
    # written once, which gives a hit the same key wherever it is used
    return storage.materialize(hits.select(
        F.monotonically_increasing_id().alias("entity_key"), F.col("request_key").alias("norm_name"), "hit_rank",
        *cand.REGISTRY_RECORD_COLUMNS), "captured-hits")


class CapturedResolution(Resolution):
    """Resolution whose ``registry`` table holds candidate hits."""

    @cached_property
    def capped(self) -> DataFrame:
        return self.t.registry.join(self.names.select("norm_name"), "norm_name", "left_semi")

    @cached_property
    def shortlist(self) -> DataFrame:
        short = cand.shortlist(self.capped, ["norm_name"], self.name_column, self.cfg)
        return self.stage("shortlist", short.select("norm_name", "entity_key", "corpName", "fuzzy_rank"))

    @cached_property
    def names_with_candidates(self) -> DataFrame:
        return self.capped.select("norm_name").distinct()  # a hit without a name is a candidate, too


def run_from_captures(spark: SparkSession, listings_csv: str, type_rules: DataFrame, responses: DataFrame,
                      rerank_replies: DataFrame | None, run_id: str, base: str | None = None, cfg: MatchConfig = DEFAULT,
                      encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Best match of every filtered listing, with the ``hit_rank`` of its search hit in place of a registry key.

    Writes what every run writes, and the replies that cannot be decoded as
    ``reply_quarantine``. ``rerank_replies`` belong to the ``listing_id`` of the file.
    """
    decoded = storage.materialize(resp.decode(responses), "decoded")
    storage.write(resp.quarantine(decoded), f"{storage.run_dir(spark, run_id, base)}/reply_quarantine")
    hits = candidate_hits(decoded, cfg)
    tables = Tables(lst.scan_listings_csv(spark, listings_csv, encoding, multi_line), type_rules, hits,
                    resp.detail_docs(decoded.where(F.col("kind") == resp.DETAIL)), rerank_replies)
    best = run(spark, tables, run_id, base, cfg, CapturedResolution)
    columns = ["hit_rank" if c == "entity_key" else c for c in sc.BEST_COLUMNS]
    return best.join(hits.select("entity_key", "hit_rank"), "entity_key", "left").select(*columns)
