"""Jobs against equivalent SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from placelink.operators import entities as ent
from placelink.plans import queries as q
from placelink.sources import listings as lst
from placelink.sources import type_rules as tr

CASES = [
    ("listings_validate", lst.VALIDATION_SQL),
    ("load_stats", lst.LOAD_STATS_SQL),
    ("reject_reasons_summary", lst.REJECT_REASONS_SQL),
    ("filter_open", lst.OPEN_LISTINGS_SQL),
    ("types_split", lst.TYPES_SPLIT_SQL),
    ("duplicate_listings", lst.DUPLICATES_SQL),
    ("type_list_scan", tr.TYPE_LIST_SQL),
    ("entity_from_search", ent.ENTITY_FROM_SEARCH_SQL),
    ("document_link", ent.DOCUMENT_LINK_SQL),
    ("entity_from_detail", ent.ENTITY_FROM_DETAIL_SQL),
    ("agent_fields", ent.AGENT_FIELDS_SQL),
    ("address_assemble", ent.ADDRESS_ASSEMBLE_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_equivalent_sql(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in ("listings_raw", "type_rules", "registry", "registry_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    exp = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = getattr(q, name)(spark, path)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == exp
