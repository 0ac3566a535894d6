"""Business-type include/exclude lists and the type filter.

The lists are read afresh for every job. Lists of up to ``MOST_TYPES`` entries
become part of the filter's expression, so listings are judged where they are
read; longer ones are joined with each listing's types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions import text

INCLUDE = "include"
EXCLUDE = "exclude"
#: Entries up to which the lists are gathered and compared inside each listing.
MOST_TYPES = 20_000


def scan_type_rules(rules: DataFrame) -> DataFrame:
    """Distinct (rule, business_type) with types stripped and blanks dropped.

    Case is kept, so 'Bar' and 'bar' are different entries.
    """
    cleaned = rules.select(F.col("rule"), text.strip_ws(F.col("business_type")).alias("business_type"))
    return cleaned.where(F.col("business_type") != "").distinct()


def type_rules_from_files(spark: SparkSession, include_path: str, exclude_path: str) -> DataFrame:
    """Build the rule table from two text files with one type per line."""
    inc = spark.read.text(include_path).select(F.lit(INCLUDE).alias("rule"),
                                                F.col("value").alias("business_type"))
    exc = spark.read.text(exclude_path).select(F.lit(EXCLUDE).alias("rule"),
                                                F.col("value").alias("business_type"))
    return scan_type_rules(inc.unionByName(exc))


class EmptyTypeListError(ValueError):
    """Raised when the include or exclude list has no entry after cleaning."""


def type_lists(rules: DataFrame, fold_case: bool) -> DataFrame:
    """The cleaned lists, in lower case if asked; raises when one of them is empty."""
    clean = scan_type_rules(rules)
    if fold_case:
        clean = clean.select("rule", F.lower("business_type").alias("business_type")).distinct()
    counts = {r["rule"]: r["count"] for r in clean.groupBy("rule").count().collect()}
    if not counts.get(INCLUDE) or not counts.get(EXCLUDE):
        raise EmptyTypeListError(f"type lists must both be non-empty, got {counts}")
    return clean


def with_type_flag(canonical: DataFrame, rules: DataFrame, fold_case: bool, name: str = "kept") -> DataFrame:
    """The canonical rows plus a boolean column ``name``: false where a listing's
    types meet the exclude list and miss the include list."""
    types, lists = text.collect_types(F.col("main_type"), F.col("all_types")), type_lists(rules, fold_case)
    held = lists.limit(MOST_TYPES + 1).collect()
    if len(held) <= MOST_TYPES:
        def meets(rule: str) -> Column:
            entries = [r["business_type"] for r in held if r["rule"] == rule]
            return F.exists(types, lambda t: t.isin(entries))

        return canonical.withColumn(name, meets(INCLUDE) | ~meets(EXCLUDE))
    met = (canonical.select("listing_id", F.explode(types).alias("business_type"))
           .join(lists, "business_type").groupBy("listing_id")
           .agg(F.max(F.col("rule") == INCLUDE).alias("_included"), F.max(F.col("rule") == EXCLUDE).alias("_excluded")))
    return (canonical.join(met, "listing_id", "left")
            .withColumn(name, F.coalesce(F.col("_included") | ~F.col("_excluded"), F.lit(True)))
            .drop("_included", "_excluded"))


def filter_business_type(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """Per listing: kept with the lists as written and with them lowercased."""
    flagged = with_type_flag(canonical, rules, fold_case=False, name="kept")
    flagged = with_type_flag(flagged, rules, fold_case=True, name="kept_folded")
    return flagged.select("listing_id", "kept", "kept_folded")


def type_vocabulary(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """Every type of a listing or a list, in lower case, with its number of listings
    and of those whose main type it is, and the lists that have it."""
    held = canonical.select(F.lower("main_type").alias("main"), F.explode(
        text.collect_types(F.col("main_type"), F.col("all_types"))).alias("business_type"))
    counts = held.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("main") == F.col("business_type")).alias("main_listings"))
    listed = scan_type_rules(rules).groupBy(F.lower("business_type").alias("business_type")).agg(
        F.max(F.col("rule") == INCLUDE).alias("in_include"), F.max(F.col("rule") == EXCLUDE).alias("in_exclude"))
    zero, no = F.lit(0).cast("long"), F.lit(False)
    return counts.join(listed, "business_type", "full").select(
        "business_type", F.coalesce("listings", zero).alias("listings"), F.coalesce("main_listings", zero).alias("main_listings"),
        F.coalesce("in_include", no).alias("in_include"), F.coalesce("in_exclude", no).alias("in_exclude"))


# Equivalent SQL (DuckDB dialect) for the cleaned type lists over ``type_rules``.
TYPE_LIST_SQL = r"""
SELECT DISTINCT rule, t AS business_type
FROM (SELECT rule, regexp_replace(business_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS t
      FROM type_rules)
WHERE t <> ''
"""
