"""Whole runs: load, filter, match, gate and write every output of a run.

A run writes its exports as headed CSV files under ``<base>/<run_id>/``, without
the landing id. The rows of each export are first written once to the shared
folder, so the file, the later outputs and the returned DataFrame hold the same
rows; re-running with the same inputs and run id replaces each file with the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.config import DEFAULT, MatchConfig
from placelink.operators import scoring as sc
from placelink.plans import reports as rp
from placelink.plans import storage
from placelink.plans.resolution import Resolution, Tables, filter_listings, scan
from placelink.sources import listings as lst
from placelink.sources import type_rules as tr


class RunFailed(RuntimeError):
    """The run stopped before writing match outputs."""


class EmptyInput(ValueError):
    """An export that needs rows got none."""


def write_export(df: DataFrame, out: str, name: str, headers: list[tuple[str, str]] | None = None,
                 skip_empty: bool = False, store: bool = True) -> DataFrame:
    """Write the CSV file ``{out}/{name}`` and return its rows, ``listing_id`` included.

    ``headers`` pairs columns with their headers in the file, by default the
    column names. ``skip_empty`` writes no file when there are no rows. Turn
    ``store`` off for rows that are only picked from a written table.
    """
    rows = storage.materialize(df, name) if store else df
    if not (skip_empty and rows.isEmpty()):
        headers = headers or [(c, c) for c in rows.columns if c != "listing_id"]
        storage.write(rows.select(*[F.col(c).alias(header) for c, header in headers]), f"{out}/{name}", "csv")
    return rows


def write_load(canonical: DataFrame, rejected: DataFrame, out: str) -> dict:
    """Write the quarantine and the counts of a load; return the counts."""
    spark = canonical.sparkSession
    bad = storage.cut_lineage(spark, rejected, f"{out}/quarantine").count()
    good = canonical.count()
    stats = {"rows_read": good + bad, "rows_loaded": good, "rows_rejected": bad}
    storage.write(spark.createDataFrame([stats]), f"{out}/load_stats")
    return stats


def load_listings(spark: SparkSession, tables: Tables, out: str) -> tuple[DataFrame, dict]:
    """Validate raw listings; write canonical rows, the quarantine and the counts.

    Returns the written canonical listings and the read/loaded/rejected counts.
    """
    valid, rejected = lst.split_valid(scan(tables))
    canonical = storage.cut_lineage(spark, valid, f"{out}/listings")
    return canonical, write_load(canonical, rejected, out)


def write_snapshot(filtered: DataFrame, out: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    if filtered.isEmpty():
        raise EmptyInput("no filtered listings to write in the snapshot")
    return write_export(rp.snapshot(filtered, cfg), out, "snapshot", rp.SNAPSHOT_COLUMNS)


def filter_and_snapshot(canonical: DataFrame, rules: DataFrame, out: str, cfg: MatchConfig = DEFAULT) -> DataFrame:
    """Filtered listings, written once; the snapshot is written when non-empty."""
    filtered = storage.materialize(filter_listings(canonical, rules, cfg.fold_type_case), "filtered")
    if not filtered.isEmpty():
        write_snapshot(filtered, out, cfg)
    return filtered


def write_bundle(best: DataFrame, filtered: DataFrame | None, out: str) -> DataFrame:
    """Write matched and unmatched outputs from one computed set of best rows.

    Without ``filtered``, ``best`` is a written table of ``rp.with_listing``.
    """
    matched = write_export(rp.matched(best, filtered), out, "matched", store=filtered is not None)
    unmatched = write_export(rp.unmatched(best, filtered), out, "unmatched", store=filtered is not None)
    return (matched.select("listing_id", F.lit("matched").alias("bundle"))
            .unionByName(unmatched.select("listing_id", F.lit("unmatched").alias("bundle"))))


def write_validations(best: DataFrame, filtered: DataFrame | None, out: str,
                      cfg: MatchConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Write all validations and the validated ones among them, which feed the
    report; a file without rows is skipped. Returns both. ``filtered`` as in ``write_bundle``."""
    rows = write_export(rp.validations(best, filtered, cfg), out, "validations", skip_empty=True, store=filtered is not None)
    return rows, write_export(rp.validated(rows), out, "validated", skip_empty=True, store=False)


def write_report(filtered: DataFrame, validated: DataFrame, out: str, cfg: MatchConfig = DEFAULT) -> tuple[DataFrame, dict]:
    if filtered.isEmpty():
        raise EmptyInput("the final report needs at least one filtered listing")
    report = write_export(rp.final_report(filtered, validated, cfg), out, "report", rp.REPORT_COLUMNS)
    return report, rp.report_stats(report).first().asDict()


def run(spark: SparkSession, tables: Tables, run_id: str, base: str | None = None,
        cfg: MatchConfig = DEFAULT, resolution: type[Resolution] = Resolution) -> DataFrame:
    """The whole run. Returns the best match of every filtered listing; with no
    filtered listing it writes no output and returns no rows. ``resolution``
    says where candidates come from."""
    out = storage.run_dir(spark, run_id, base)
    valid, rejected = lst.split_valid(scan(tables))
    canonical = storage.materialize(valid, "canonical")
    filtered = storage.materialize(filter_listings(canonical, tables.type_rules, cfg.fold_type_case), "filtered")
    if filtered.isEmpty():
        return spark.createDataFrame([], BEST_SCHEMA)
    write_load(canonical, rejected, out)
    write_snapshot(filtered, out, cfg)
    res = resolution(tables, cfg, filtered=filtered)
    results = storage.materialize(res.reranked if tables.rerank_replies is not None else res.resolved, "results")
    stats = rp.run_stats(results, filtered, cfg).first()
    if not stats["passed"]:
        raise RunFailed(f"{stats['error_count']} of {stats['listings']} listings have no result")
    best = results.where(F.col("match_rank") == 1).select(*sc.BEST_COLUMNS)
    described = storage.materialize(rp.with_listing(best, filtered), "best-with-listings")
    write_bundle(described, None, out)
    _, validated = write_validations(described, None, out, cfg)
    write_report(filtered, validated, out, cfg)
    return best


BEST_SCHEMA = (
    "listing_id bigint, entity_key bigint, legal_name string, registration_number string, "
    "registration_index string, status string, business_address string, resident_agent_name string, "
    "resident_agent_address string, name_score double, postal_code_match boolean, city_match boolean, "
    "confidence_score double, match_type string, is_accepted boolean, match_reason string")
REPORT_TYPES = {"review_rating": "double", "number_of_reviews": "bigint"}


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The final report of a run as its CSV file holds it, with its columns' names and types."""
    cells = storage.read_csv(spark, f"{out}/report")
    return cells.select(*[F.coalesce(F.col(header), F.lit("")).cast(REPORT_TYPES.get(c, "string")).alias(c)
                          for c, header in rp.REPORT_COLUMNS])


def run_from_files(spark: SparkSession, listings_csv: str, include_list: str, exclude_list: str,
                   registry: DataFrame, registry_details: DataFrame, run_id: str, base: str | None = None,
                   cfg: MatchConfig = DEFAULT, encoding: str = "UTF-8", multi_line: bool = True,
                   rerank_replies: DataFrame | None = None) -> DataFrame:
    """The whole run from a listings CSV and two text files of business types.

    ``encoding`` and ``multi_line`` say how to read the CSV (see ``scan_listings_csv``).
    ``rerank_replies`` belong to the ``listing_id`` that the CSV must then have.
    Returns the final report as its CSV file holds it, or no rows when no
    listing passes the filters.
    """
    tables = Tables(lst.scan_listings_csv(spark, listings_csv, encoding, multi_line),
                    tr.type_rules_from_files(spark, include_list, exclude_list), registry, registry_details,
                    rerank_replies)
    if run(spark, tables, run_id, base, cfg).isEmpty():
        return spark.createDataFrame([], ", ".join(f"{c} {REPORT_TYPES.get(c, 'string')}" for c, _ in rp.REPORT_COLUMNS))
    return read_report(spark, storage.run_dir(spark, run_id, base))
