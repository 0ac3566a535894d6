"""How the registry changed over time, and what that changed in the matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.operators import candidates as cand
from placelink.plans import storage
from placelink.plans.resolution import Resolution, Tables


def _record() -> Column:
    return F.struct(*cand.REGISTRY_RECORD_COLUMNS)


def _since() -> Column:
    """When a state began; registry rows come before all captures."""
    return F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The last capture of every updated entity, as a registry row."""
    last = updates.groupBy("entity_key").agg(F.max_by(_record(), F.struct("captured_at", "update_id")).alias("record"))
    return last.select("entity_key", "record.*")


def updated_registry(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """The registry after all updates: captured rows replace older ones whole."""
    latest = storage.materialize(latest_updates(updates), "latest-updates")
    kept = registry.select("entity_key", *cand.REGISTRY_RECORD_COLUMNS).join(latest, "entity_key", "left_anti")
    return storage.materialize(kept.unionByName(latest), "updated-registry")


def with_registry(tables: Tables, registry: DataFrame) -> Tables:
    """The tables of a plain matching run over another state of the registry."""
    return Tables(tables.listings_raw, tables.type_rules, registry, tables.registry_details)


def registry_history(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of each entity with its period of validity.

    States are compared within each day, and days are then linked by one row
    each. So an entity captured very many times spreads over as many groups as
    it has days.
    """
    states = (registry.select("entity_key", F.lit(None).cast("timestamp").alias("valid_from"), _record().alias("record"))
              .unionByName(updates.groupBy("entity_key", F.col("captured_at").alias("valid_from"))
                           .agg(F.max_by(_record(), "update_id").alias("record")))
              .withColumn("day", F.to_date(_since())))
    in_day = Window.partitionBy("entity_key", "day").orderBy("valid_from")
    days = Window.partitionBy("entity_key").orderBy("day")

    ends = (states.groupBy("entity_key", "day")
            .agg(F.max_by("record", _since()).alias("last"))
            .select("entity_key", "day", F.lag("last").over(days).alias("day_before")))
    opened = storage.materialize(
        states.withColumn("before", F.lag("record").over(in_day)).join(ends, ["entity_key", "day"])
        .where(~F.col("record").eqNullSafe(F.coalesce("before", "day_before")))
        .select("entity_key", "day", "valid_from", "record"), "versions")

    counts = (opened.groupBy("entity_key", "day").agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"))
              .select("entity_key", "day", F.lead("first").over(days).alias("next_day"),
                      (F.sum("n").over(days) - F.col("n")).alias("earlier")))
    return (opened.withColumn("nth", F.row_number().over(in_day)).withColumn("next", F.lead("valid_from").over(in_day))
            .join(counts, ["entity_key", "day"])
            .withColumn("valid_to", F.coalesce("next", "next_day"))
            .select("entity_key", (F.col("earlier") + F.col("nth")).cast("int").alias("version"), "valid_from",
                    "valid_to", F.col("valid_to").isNull().alias("is_current"), "record.*"))


def resolution_drift(tables: Tables, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Each listing's best entity before and after the registry updates."""
    before = Resolution(tables, cfg)
    after = Resolution(with_registry(tables, updated_registry(tables.registry, tables.registry_updates)), cfg)
    after.pin("keys", before.keys)
    after.pin("detail_entities", before.detail_entities)

    def side(res: Resolution, prefix: str) -> DataFrame:
        return res.best.select("listing_id", *[F.col(c).alias(f"{prefix}_{c}") for c in (
            "entity_key", "legal_name", "confidence_score", "match_type")])

    return (side(before, "before").join(side(after, "after"), "listing_id")
            .withColumn("changed", ~F.col("before_entity_key").eqNullSafe(F.col("after_entity_key"))))
