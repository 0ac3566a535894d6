"""Matching against the registry as it stood when each listing was scraped.

A registry record is active under some name for a period, and a listing meets the
records whose period holds its own moment. What a listing's name can match only
changes when a record that shares a word with it begins or ends. Those moments
cut time into epochs, different ones for each name, and all listings of a name
that fall into one epoch have the same candidates. So names are matched once per
epoch, and most names have a single one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.functions import text
from placelink.operators import candidates as cand
from placelink.operators.asof import as_of, running_counts
from placelink.operators.scoring import BEST_COLUMNS
from placelink.plans.history import registry_history
from placelink.plans.resolution import Resolution

#: Stands for the beginning of time: states of the registry table have no date.
ALWAYS = "0001-01-01"


def _always() -> Column:
    return F.lit(ALWAYS).cast("timestamp")


class ResolutionAtScrape(Resolution):
    """A resolution whose ``norm_name`` is a name in one epoch; the name itself is ``name``."""

    name_column = "name"

    @cached_property
    def versions(self) -> DataFrame:
        """Active states of registry records with their periods; ``until`` is null while a state lasts."""
        states = registry_history(self.t.registry, self.t.registry_updates).where(cand.is_active())
        return self.stage("versions", states.select(
            "entity_key", "version", F.coalesce("valid_from", _always()).alias("since"), F.col("valid_to").alias("until"),
            *cand.REGISTRY_RECORD_COLUMNS, text.normalize_name(F.col("corpName")).alias("norm_corp")))

    @cached_property
    def words(self) -> DataFrame:
        """Versions by word, without the words that are too common at all times."""
        words = self.versions.select("entity_key", "version", "since", "until", "corpName",
                                     F.explode(text.name_tokens(F.col("norm_corp"))).alias("token"))
        lasting = F.count_if((F.col("since") == _always()) & F.col("until").isNull())
        rare = self.stage("rare-words", words.groupBy("token").agg(lasting.alias("n"))
                          .where(F.col("n") <= self.cfg.max_token_df).select("token"))
        return self.stage("version-words", words.join(rare, "token"))

    @cached_property
    def same_names(self) -> DataFrame:
        """Versions by sorted name that can be among the first ``same_name_limit`` of their name at some time."""
        named = self.versions.select("entity_key", "version", "since", "until", "corpName",
                                     text.sort_tokens(F.col("norm_corp")).alias("token")).where("token != ''")
        lasting = named.where((F.col("since") == _always()) & F.col("until").isNull())
        place = F.row_number().over(W.partitionBy("token").orderBy("entity_key"))
        # behind so many lasting ones a record never comes up
        last = self.stage("last-of-name", lasting.select("token", F.col("entity_key").alias("last"), place.alias("place"))
                          .where(F.col("place") == self.cfg.same_name_limit).drop("place"))
        return self.stage("same-names", named.join(last, "token", "left").where(
            F.col("last").isNull() | (F.col("entity_key") <= F.col("last"))).drop("last"))

    @cached_property
    def word_counts(self) -> DataFrame:
        """(token, since, n): in how many active records a word is from each moment on."""
        begun = self.words.select("token", "since", F.lit(1).alias("delta"))
        ended = self.words.where("until is not null").select("token", F.col("until").alias("since"), F.lit(-1).alias("delta"))
        return self.stage("word-counts", running_counts(begun.unionByName(ended), "token"))

    @cached_property
    def scraped(self) -> DataFrame:
        """Keys of filtered listings with the moment at which they were scraped."""
        times = self.t.listings_raw.select("listing_id", "scraped_at")
        return self.stage("scraped", self.filtered.select(
            "listing_id", text.normalize_name(F.col("name")).alias("name"), "postal_code", "city").join(times, "listing_id"))

    @cached_property
    def keys(self) -> DataFrame:
        names = self.stage("distinct-names", self.scraped.select("name").where("name != ''").distinct())
        changes = self.word_counts.where(F.col("since") > _always()).select("token", "since")
        renamed = self.same_names.select("token", F.explode(F.array("since", "until")).alias("since")).where(
            F.col("since") > _always()).distinct()
        epochs = (names.select("name", F.explode(text.name_tokens(F.col("name"))).alias("token")).join(changes, "token")
                  .unionByName(names.select("name", text.sort_tokens(F.col("name")).alias("token")).join(renamed, "token"))
                  .select("name", "since").distinct())
        placed = as_of(self.scraped, self.stage("epochs", epochs), "name", "scraped_at", [])
        epoch = F.coalesce("state.since", _always())
        return self.stage("keys", placed.select(
            "listing_id", F.concat_ws("\u0000", "name", F.unix_micros(epoch).cast("string")).alias("norm_name"),
            "name", epoch.alias("epoch"), "postal_code", "city", "scraped_at"))

    @cached_property
    def pairs(self) -> DataFrame:
        """Candidates of every name in each of its epochs, among the records active then."""
        names = self.stage("names-by-epoch", self.keys.where("name != ''").select("norm_name", "name", "epoch").distinct())
        alive = (F.col("since") <= F.col("epoch")) & (F.col("until").isNull() | (F.col("epoch") < F.col("until")))
        asked = names.select("*", F.explode(text.name_tokens(F.col("name"))).alias("token"))
        kept = as_of(asked, self.word_counts, "token", "epoch", ["n"]).where(F.col("state.n") <= self.cfg.max_token_df)
        by_word = (self.stage("asked-words", kept.drop("state")).join(self.words, "token").where(alive)
                   .groupBy("norm_name", "name", "entity_key", "version")
                   .agg(F.count(F.lit(1)).cast("int").alias("shared_tokens"), F.any_value("corpName").alias("corpName")))
        first = W.partitionBy("norm_name").orderBy("entity_key")
        by_name = (names.withColumn("token", text.sort_tokens(F.col("name"))).join(self.same_names, "token").where(alive)
                   .withColumn("place", F.row_number().over(first)).where(F.col("place") <= self.cfg.same_name_limit)
                   .select("norm_name", "name", "entity_key", "version",
                           F.size(text.name_tokens(F.col("name"))).alias("shared_tokens"), "corpName"))
        return (by_word.unionByName(by_name).groupBy("norm_name", "name", "entity_key", "version")
                .agg(F.max("shared_tokens").alias("shared_tokens"), F.any_value("corpName").alias("corpName")))

    @cached_property
    def finalists(self) -> DataFrame:
        top = (self.shortlist.where(F.col("fuzzy_rank") <= self.cfg.finalist_count)
               .withColumn("pick_rank", F.col("fuzzy_rank")).drop("corpName"))
        records = self.versions.select("entity_key", "version", *cand.REGISTRY_RECORD_COLUMNS)
        return top.join(records, ["entity_key", "version"])

    @cached_property
    def best_at_scrape(self) -> DataFrame:
        """The best match of every filtered listing, with the moment it holds for."""
        return self.scraped.select("listing_id", "scraped_at").join(self.best, "listing_id").select(
            "listing_id", "scraped_at", *BEST_COLUMNS[1:])
