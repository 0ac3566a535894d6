"""Spark resolution against the row-by-row restatement in ``brute``."""

import math

import pytest

from placelink.config import MatchConfig
from placelink.plans.resolution import Resolution, read_tables


def _spark_rows(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["listing_id"], []).append(r.asDict())
    for rows in out.values():
        rows.sort(key=lambda r: r["match_rank"])
    return out


def _compare(spark_out, brute_out):
    assert set(spark_out) == set(brute_out)
    for lid, rows in brute_out.items():
        got = spark_out[lid]
        assert len(got) == len(rows), lid
        for g, b in zip(got, rows):
            assert g["entity_key"] == b["entity_key"], (lid, g, b)
            assert g["match_type"] == b["match_type"], (lid, g, b)
            assert g["match_reason"] == b["match_reason"], (lid, g, b)
            assert math.isclose(g["confidence_score"], b["confidence_score"], abs_tol=1e-9)
            if b["entity_key"] is not None:
                for f in ("legal_name", "registration_number", "registration_index", "status",
                          "business_address", "resident_agent_name", "resident_agent_address"):
                    assert g[f] == b[f], (lid, f, g[f], b[f])


def test_hot_names_are_salted_without_changing_results(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    plain = Resolution(read_tables(spark, path))
    salted = Resolution(read_tables(spark, path), MatchConfig(hot_name_rows=1))
    a = sorted(map(tuple, plain.resolved.collect()))
    b = sorted(map(tuple, salted.resolved.collect()))
    assert a == b
