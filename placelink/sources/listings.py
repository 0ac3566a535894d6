"""Listing scan, validation and canonical form.

Raw listings arrive as 29 text export columns plus a landing ``listing_id``.
Validation decides per row whether the six typed columns parse; valid rows
are narrowed to the 13 typed fields the matcher uses, rejected rows keep all
their text plus the failing column names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions import text
from placelink.plans import storage

EXPORT_COLUMNS = [
    "google_id", "name", "full_address", "is_closed", "description_1", "main_type",
    "all_types", "website", "website_root", "phone", "phone_international", "borough",
    "street", "city", "postal_code", "state", "country", "country_code", "longitude",
    "latitude", "link", "first_seen_on", "reviews_count", "reviews_rating",
    "reviews_per_score", "photos_count", "photo_1", "photo_2", "all_photos",
]

REQUIRED_COLUMNS = [
    "google_id", "name", "full_address", "is_closed", "phone", "city", "postal_code",
    "longitude", "latitude", "reviews_count", "reviews_rating",
]

# Header of each export column in a headed CSV export.
CSV_HEADERS = {
    "google_id": "Google ID", "name": "Name", "full_address": "Full address",
    "is_closed": "Is closed", "description_1": "Description 1", "main_type": "Main type",
    "all_types": "All types", "website": "Website", "website_root": "Website (root url)",
    "phone": "Phone", "phone_international": "Phone international", "borough": "Borough",
    "street": "Street", "city": "City", "postal_code": "Postal code", "state": "State",
    "country": "Country", "country_code": "Country code", "longitude": "Longitude",
    "latitude": "Latitude", "link": "Link", "first_seen_on": "First seen on",
    "reviews_count": "Reviews count", "reviews_rating": "Reviews rating",
    "reviews_per_score": "Reviews per score", "photos_count": "Photos count",
    "photo_1": "Photo 1", "photo_2": "Photo 2", "all_photos": "All photos",
}

# Typed columns, in table order, and the parser family each one needs.
TYPED_COLUMNS = [
    ("is_closed", "bool"), ("longitude", "decimal"), ("latitude", "decimal"),
    ("reviews_count", "int"), ("reviews_rating", "decimal"), ("photos_count", "int"),
]

# Boolean spellings accepted, ignoring case.
TRUE_WORDS = ["1", "on", "t", "true", "y", "yes"]
FALSE_WORDS = ["0", "off", "f", "false", "n", "no"]

DECIMAL_RE = r"^[+-]?(([0-9]+(\.[0-9]*)?)|(\.[0-9]+))([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_RE = r"(?i)^[+-]?(inf|infinity|nan)$"
INTEGER_RE = r"^[+-]?[0-9]+(\.0*)?$"


def bind_by_name(df: DataFrame, names: list[str]) -> DataFrame:
    """Select listing_id and the export columns by name, as text, '' for null."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in REQUIRED_COLUMNS if c not in by_lower]
    if "listing_id" not in by_lower:
        missing.insert(0, "listing_id")
    if missing:
        raise ValueError(f"listings are missing required columns: {missing}")
    cols = [F.col(by_lower["listing_id"]).cast("bigint").alias("listing_id")]
    for c in names:
        if c in by_lower:
            cols.append(F.coalesce(F.col(by_lower[c]).cast("string"), F.lit("")).alias(c))
        else:
            cols.append(F.lit("").alias(c))
    return df.select(*cols)


def scan_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet listing table; every export column as text, null as ''."""
    return bind_by_name(spark.read.parquet(path), EXPORT_COLUMNS)


def scan_listings_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                      multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export of listings, all cells as text.

    Headers may be the column names or the export headers ('Google ID', ...).
    ``multi_line`` allows quoted cells with line breaks but makes each file a
    single split; turn it off for large files without such cells. Records
    without a ``listing_id`` get one that increases in file order.
    """
    raw = storage.read_csv(spark, path, encoding, multi_line)
    header_to_name = {v.lower(): k for k, v in CSV_HEADERS.items()}
    names = [F.col(f"`{c}`").alias(header_to_name.get(c.lower(), c)) for c in raw.columns]
    if "listing_id" in [c.lower() for c in raw.columns]:
        return bind_by_name(raw.select(*names), EXPORT_COLUMNS)
    return bind_by_name(number_records(raw, names), EXPORT_COLUMNS)


def number_records(raw: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of a scanned file plus a ``listing_id`` that increases in file order.

    A split is read in order by one task, so the place of the split among all, and
    the count within the task, order all records. The records are written once, as
    they are read, which gives each the same id wherever it is used; only the list
    of splits is sorted.
    """
    placed = storage.materialize(raw.select(*columns, F.col("_metadata.file_path").alias("_file"),
                                            F.col("_metadata.file_block_start").alias("_start"),
                                            F.monotonically_increasing_id().alias("_count")), "placed-listings")
    splits = placed.agg(F.array_sort(F.collect_set(F.struct("_file", "_start"))).alias("splits")).select(
        F.posexplode("splits").alias("_split", "_at")).select("_at.*", F.col("_split").cast("long"))
    splits = storage.materialize(splits, "splits")
    # the lower 33 bits of the count are the record's place within its task
    listing_id = F.shiftleft("_split", 33).bitwiseOR(F.col("_count").bitwiseAND((1 << 33) - 1))
    return placed.join(F.broadcast(splits), ["_file", "_start"]).withColumn("listing_id", listing_id).drop("_file", "_start", "_count", "_split")


def _bool_ok(c: Column) -> Column:
    return F.lower(c).isin(TRUE_WORDS + FALSE_WORDS)


def _decimal_ok(c: Column) -> Column:
    return c.rlike(DECIMAL_RE) | c.rlike(SPECIAL_FLOAT_RE)


def _int_ok(c: Column) -> Column:
    return c.rlike(INTEGER_RE)


def parse_bool(c: Column) -> Column:
    return F.when(F.lower(c).isin(TRUE_WORDS), F.lit(True)).when(
        F.lower(c).isin(FALSE_WORDS), F.lit(False))


def parse_double(c: Column) -> Column:
    special = F.lower(F.regexp_replace(c, r"^[+-]", ""))
    negative = c.startswith("-")
    inf = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(special.isin("inf", "infinity"), inf)
            .when(special == "nan", F.lit(float("nan")))
            .otherwise(c.try_cast("double")))


def parse_long(c: Column) -> Column:
    return F.regexp_replace(c, r"\.0*$", "").try_cast("bigint")


_CHECKS = {"bool": _bool_ok, "decimal": _decimal_ok, "int": _int_ok}


def with_reject_reasons(scanned: DataFrame) -> DataFrame:
    """Add ``reject_reasons``: the typed columns that fail to parse, in order."""
    reasons = F.array(*[F.when(~_CHECKS[kind](F.col(c)), F.lit(c)) for c, kind in TYPED_COLUMNS])
    return scanned.withColumn("reject_reasons", F.array_compact(reasons))


def validate(scanned: DataFrame) -> DataFrame:
    """listing_id, is_valid, reject_reasons for every scanned row."""
    return (with_reject_reasons(scanned)
            .select("listing_id", (F.size("reject_reasons") == 0).alias("is_valid"),
                    "reject_reasons"))


CANONICAL_COLUMNS = [
    "listing_id", "name", "address", "phone", "city", "postal_code", "coordinates",
    "google_id", "is_closed", "rating", "reviews_count", "website", "main_type", "all_types",
]


def to_canonical(valid: DataFrame) -> DataFrame:
    """Narrow validated rows to the 13 typed matcher fields plus listing_id."""
    return valid.select(
        "listing_id", "name", F.col("full_address").alias("address"), "phone", "city",
        "postal_code",
        F.struct(parse_double(F.col("longitude")).alias("longitude"),
                 parse_double(F.col("latitude")).alias("latitude")).alias("coordinates"),
        "google_id",
        parse_bool(F.col("is_closed")).alias("is_closed"),
        parse_double(F.col("reviews_rating")).alias("rating"),
        parse_long(F.col("reviews_count")).alias("reviews_count"),
        text.blank_to_null(F.col("website")).alias("website"),
        text.blank_to_null(F.col("main_type")).alias("main_type"),
        text.split_types(F.col("all_types")).alias("all_types"),
    )


def split_valid(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(canonical valid listings, rejected rows as text with reasons)."""
    checked = with_reject_reasons(scanned)
    valid = checked.where(F.size("reject_reasons") == 0)
    rejected = checked.where(F.size("reject_reasons") > 0)
    return to_canonical(valid), rejected


def canonical_listings(scanned: DataFrame) -> DataFrame:
    """Canonical rows of every valid scanned listing."""
    return split_valid(scanned)[0]


def load_stats(scanned: DataFrame) -> DataFrame:
    """One row: rows read, loaded (valid) and rejected."""
    checked = with_reject_reasons(scanned)
    ok = F.size("reject_reasons") == 0
    return checked.agg(F.count(F.lit(1)).alias("rows_read"),
                       F.count_if(ok).alias("rows_loaded"),
                       F.count_if(~ok).alias("rows_rejected"))


def reject_reasons_summary(scanned: DataFrame) -> DataFrame:
    """Rejected rows per failing column, and rows where it is the only reason."""
    checked = with_reject_reasons(scanned).where(F.size("reject_reasons") > 0)
    return (checked.select(F.explode("reject_reasons").alias("column_name"),
                           (F.size("reject_reasons") == 1).alias("only"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rejected_rows"), F.count_if("only").alias("only_reason")))


def types_split(scanned: DataFrame) -> DataFrame:
    return scanned.select("listing_id", text.split_types(F.col("all_types")).alias("all_types"))


def types_collect(canonical: DataFrame) -> DataFrame:
    return canonical.select("listing_id",
                            text.collect_types(F.col("main_type"), F.col("all_types")).alias("types"))


def duplicate_listings(scanned: DataFrame) -> DataFrame:
    """Listings equal in all 29 export columns to another listing.

    Rows are compared by the SHA-256 digest of all columns, so only ids and
    digests are shuffled. The groups are written before the join back, which lets
    Spark split the rows of one listing exported very often.
    """
    digests = scanned.select("listing_id", F.sha2(F.to_json(F.array(*EXPORT_COLUMNS)), 256).alias("digest"))
    groups = digests.groupBy("digest").agg(
        F.min("listing_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    repeated = storage.materialize(groups.where(F.col("copies") > 1), "repeated-listings")
    return digests.join(repeated, "digest").select("listing_id", "first_id", "copies")


def all_predicate(predicates: list[Column]) -> Column:
    """Conjunction of boolean columns; an empty list keeps every row."""
    return reduce(lambda a, b: a & b, predicates, F.lit(True))


# Equivalent SQL (DuckDB dialect) stating the validation, load counts, rejected
# columns, type splitting, closed filter and duplicate groups over the raw
# table ``listings_raw``; the tests compare the jobs above with it.
_WS_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_CHECKED_SQL = f"""
WITH s AS (
  SELECT listing_id, coalesce(is_closed, '') AS is_closed, coalesce(longitude, '') AS longitude,
         coalesce(latitude, '') AS latitude, coalesce(reviews_count, '') AS reviews_count,
         coalesce(reviews_rating, '') AS reviews_rating, coalesce(photos_count, '') AS photos_count
  FROM listings_raw)
SELECT listing_id, is_closed, list_filter([
    CASE WHEN lower(is_closed) NOT IN ('1','on','t','true','y','yes','0','off','f','false','n','no')
         THEN 'is_closed' END,
    CASE WHEN NOT (regexp_matches(longitude, '{DECIMAL_RE}') OR regexp_matches(longitude, '{SPECIAL_FLOAT_RE}'))
         THEN 'longitude' END,
    CASE WHEN NOT (regexp_matches(latitude, '{DECIMAL_RE}') OR regexp_matches(latitude, '{SPECIAL_FLOAT_RE}'))
         THEN 'latitude' END,
    CASE WHEN NOT regexp_matches(reviews_count, '{INTEGER_RE}') THEN 'reviews_count' END,
    CASE WHEN NOT (regexp_matches(reviews_rating, '{DECIMAL_RE}') OR regexp_matches(reviews_rating, '{SPECIAL_FLOAT_RE}'))
         THEN 'reviews_rating' END,
    CASE WHEN NOT regexp_matches(photos_count, '{INTEGER_RE}') THEN 'photos_count' END
  ], lambda x: x IS NOT NULL) AS reject_reasons
FROM s
"""

VALIDATION_SQL = f"""
SELECT listing_id, len(reject_reasons) = 0 AS is_valid, reject_reasons FROM ({_CHECKED_SQL})
"""

LOAD_STATS_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE len(reject_reasons) = 0) AS rows_loaded,
       count(*) FILTER (WHERE len(reject_reasons) > 0) AS rows_rejected
FROM ({_CHECKED_SQL})
"""

REJECT_REASONS_SQL = f"""
SELECT column_name, count(*) AS rejected_rows, count(*) FILTER (WHERE n = 1) AS only_reason
FROM (SELECT unnest(reject_reasons) AS column_name, len(reject_reasons) AS n
      FROM ({_CHECKED_SQL}) WHERE len(reject_reasons) > 0)
GROUP BY column_name
"""

OPEN_LISTINGS_SQL = f"""
SELECT listing_id FROM ({_CHECKED_SQL})
WHERE len(reject_reasons) = 0 AND lower(is_closed) IN ('0','off','f','false','n','no')
"""

TYPES_SPLIT_SQL = f"""
SELECT listing_id,
  list_filter(list_transform(string_split(coalesce(all_types, ''), ','),
                             lambda x: regexp_replace(x, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')),
              lambda x: x <> '') AS all_types
FROM listings_raw
"""

DUPLICATES_SQL = "WITH s AS (SELECT listing_id, " + ", ".join(
    f"coalesce({c}, '') AS {c}" for c in EXPORT_COLUMNS) + """ FROM listings_raw),
g AS (SELECT listing_id,
        min(listing_id) OVER (PARTITION BY """ + ", ".join(EXPORT_COLUMNS) + """) AS first_id,
        count(*) OVER (PARTITION BY """ + ", ".join(EXPORT_COLUMNS) + """) AS copies
      FROM s)
SELECT listing_id, first_id, copies FROM g WHERE copies > 1
"""
