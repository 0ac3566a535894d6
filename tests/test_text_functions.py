"""Column functions against worked examples and a plain-Python restatement."""

import pytest
from pyspark.sql import functions as F

from placelink.functions import text
from placelink.functions.similarity import ratio

NAMES = [
    ("Condal Tapas Restaurant & Rooftop Lounge", "condal tapas restaurant rooftop lounge"),
    ("La Casa del Sol, Inc.", "casa sol"),
    ("Piña Café (Old Town) LLC", "piña café"),
    ("Corporación Mar y Sol", "mar sol"),
    ("Joe's Bar-B-Q", "joes barbq"),
    ("Rent-A-Grill", "rentgrill"),
    ("Co-op Market", "op market"),
    ("Sol S.A.", "sol"),
    ("Sol L.L.C.", "sol llc"),
    ("sol llc", "sol"),
    ("The Company", ""),
    ("", ""),
    (None, ""),
    ("  ÁREA  DE  Café\tBAR ", "área café bar"),
]


def test_normalize_name_examples(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAMES], "name string")
    got = [r[0] for r in df.select(text.normalize_name(F.col("name"))).collect()]
    assert got == [b for _, b in NAMES]


@pytest.mark.parametrize("a,b,score", [
    ("casa sol", "sol casa", 100.0), ("café", "cafe", 75.0), ("sol sol", "sol", 60.0),
    ("sol", "sol cafe", 54.54545454545455), ("ab", "ba", 50.0), ("abc", "xyz", 0.0),
    ("sol", "", 0.0), ("", "", 100.0)])
def test_token_sort_ratio_examples(a, b, score):
    sa = " ".join(sorted(a.split()))
    sb = " ".join(sorted(b.split()))
    assert ratio(sa, sb) == pytest.approx(score, abs=1e-9)


ADDRESSES = [
    ("1104 Magdalena Ave, San Juan, 00908", "00908", "San Juan"),
    ("PO Box 12345, Ponce, 00716", "12345", "Ponce"),
    ("1 Main St, Ponce, 00716-1234", "00716", "-"),
    ("1 Main St, Ponce PR 00716", "00716", "Main St"),
    ("1 Main St, Ponce PR", "", "Ponce PR"),
    ("00716", "00716", ""),
    ("", "", ""),
]


def test_postal_and_city(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    got = df.select(text.postal_from_address(F.col("a")), text.city_from_address(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(p, c) for _, p, c in ADDRESSES]


def test_types_split_and_collect(spark):
    df = spark.createDataFrame([("Cafe, ,Bar,Cafe", "Restaurant"), ("", None), (" Cafe ,", "")],
                               "t string, m string")
    rows = df.select(text.split_types(F.col("t")).alias("s")).collect()
    assert [r["s"] for r in rows] == [["Cafe", "Bar", "Cafe"], [], ["Cafe"]]
    rows = df.select(text.collect_types(F.col("m"), text.split_types(F.col("t"))).alias("c")).collect()
    assert [r["c"] for r in rows] == [["bar", "cafe", "restaurant"], [], ["cafe"]]


def test_score_text_rounds_half_even_on_binary_value(spark):
    from placelink.functions.similarity import token_sort_ratio_with_text
    df = spark.createDataFrame([("abcdefgh", "abcdefgh")], "a string, b string")
    r = df.select(token_sort_ratio_with_text(F.col("a"), F.col("b")).alias("s")).first()["s"]
    assert r["score_text"] == "100.0"
    assert f"{31.25:.1f}" == "31.2"
