"""Further ways to match against plain restatements, mostly on rows made up for the tests."""

import datetime
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placelink.config import MatchConfig
from placelink.operators import candidates as cand
from placelink.operators.asof import as_of, running_counts
from placelink.operators.assignment import stable_assignment
from placelink.operators.misspelled import forgiving_candidates
from placelink.plans import queries as q
from placelink.plans.history import updated_registry, with_registry
from placelink.plans.resolution import Resolution, Tables, read_tables
from placelink.plans.scrape_time import ResolutionAtScrape
from placelink.plans.weights import START, estimate_weights


# ---- the registry at the time of the scrape ------------------------------------

def test_best_match_at_scrape_equals_runs_over_snapshots(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/sf0.001")
    captured = sorted(r[0] for r in tables.registry_updates.select("captured_at").collect())
    moments = [captured[0] - datetime.timedelta(seconds=1), captured[len(captured) // 2], captured[-1]]
    moment = F.element_at(F.array(*map(F.lit, moments)), (F.col("listing_id") % 3 + 1).cast("int"))
    listings = tables.listings_raw.withColumn("scraped_at", moment)
    own = Tables(listings, tables.type_rules, tables.registry, tables.registry_details, registry_updates=tables.registry_updates)
    found = {r.listing_id: tuple(r)[2:] for r in ResolutionAtScrape(own).best_at_scrape.collect()}
    expected = {}
    for i, at in enumerate(moments):
        state = updated_registry(tables.registry, tables.registry_updates.where(F.col("captured_at") <= F.lit(at)))
        part = Tables(listings.where(F.col("listing_id") % 3 == i), tables.type_rules, None, tables.registry_details)
        expected |= {r.listing_id: tuple(r)[1:] for r in Resolution(with_registry(part, state)).best.collect()}
    assert found == expected and expected


def test_as_of_takes_the_last_state_of_any_earlier_day(spark):
    rng, start = random.Random(2), datetime.datetime(2026, 1, 1)
    times = [start + datetime.timedelta(hours=6 * rng.randrange(60)) for _ in range(80)]
    states = {(rng.choice("ab"), t): i for i, t in enumerate(times[:25])}
    asks = [(i, rng.choice("abc"), t) for i, t in enumerate(times)]
    found = as_of(spark.createDataFrame(asks, "id int, key string, at timestamp"),
                  spark.createDataFrame([(k, t, n) for (k, t), n in states.items()], "key string, since timestamp, n int"),
                  "key", "at", ["n"]).collect()
    last = {i: max(((t, n) for (k, t), n in states.items() if k == key and t <= at), default=None) for i, key, at in asks}
    assert {r.id: r.state and tuple(r.state) for r in found} == last


def test_running_counts_follow_every_change(spark):
    rng, start = random.Random(3), datetime.datetime(2026, 1, 1)
    changes = [(rng.choice("ab"), start + datetime.timedelta(hours=rng.randrange(100)), rng.choice([1, 1, -1])) for _ in range(90)]
    found = running_counts(spark.createDataFrame(changes, "key string, since timestamp, delta int"), "key").collect()
    assert {(r.key, r.since): r.n for r in found} == {
        (k, t): sum(d for key, at, d in changes if key == k and at <= t) for k, t, _ in changes}


# ---- places close by -------------------------------------------------------------

def _metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


# ---- misspelled and rare words ---------------------------------------------------

def _one_slip(a, b):
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _invented_names(rng, count, words):
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def _registry(spark, names):
    rows = [(i, n, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "entity_key long, corpName string, norm_corp string")


def test_candidates_forgive_one_slip_per_word(spark):
    rng = random.Random(6)
    words = ["panaderia", "panadria", "pandaeria", "cafe", "cafes", "caef", "luna", "lune", "sol", "so", "árbol", "arbol", "mar", "mars"]
    names, corp = sorted(set(_invented_names(rng, 30, words))), _invented_names(rng, 40, words)
    cfg = MatchConfig(max_token_df=9, same_name_limit=2)
    active = _registry(spark, corp)
    found = forgiving_candidates(spark.createDataFrame([(n,) for n in names], "norm_name string"), active,
                                 cand.blocking_tokens(active, cfg), cfg).collect()
    common = {w for w in words if sum(w in c.split() for c in corp) > cfg.max_token_df}
    expected = {}
    for n, (key, c) in itertools.product(names, enumerate(corp)):
        kept = set(c.split()) - common
        shared = sum(any(w == v or (min(len(w), len(v)) >= 4 and _one_slip(w, v)) for v in kept) for w in set(n.split()) - common)
        same = [k for k, other in enumerate(corp) if sorted(other.split()) == sorted(n.split())][:cfg.same_name_limit]
        shared = max(shared, len(set(n.split())) if key in same else 0)
        if shared:
            expected[n, key] = shared
    assert common and {(r.norm_name, r.entity_key): r.shared_tokens for r in found} == expected


# ---- one to one, weights, vocabulary ------------------------------------------------

def test_assignment_is_the_stable_one(spark):
    rng = random.Random(9)
    claims = {(rng.randrange(40), rng.randrange(15)): rng.choice([50.0, 60.0, 70.0]) for _ in range(200)}
    table = spark.createDataFrame([(a, b, s) for (a, b), s in claims.items()], "a long, b long, score double")
    found = stable_assignment(table, "a", "b", [-F.col("score"), F.col("a"), F.col("b")]).collect()
    taken, expected = (set(), set()), set()
    for a, b in sorted(claims, key=lambda c: (-claims[c], c)):
        if a not in taken[0] and b not in taken[1]:
            taken[0].add(a)
            taken[1].add(b)
            expected.add((a, b, claims[a, b]))
    assert {tuple(r) for r in found} == expected
    assert stable_assignment(table.limit(0), "a", "b", [F.col("a"), F.col("b")]).count() == 0


def test_weights_tell_matches_from_other_pairs():
    rng, pairs = random.Random(10), []
    for _ in range(3000):
        match = rng.random() < 0.3
        pairs.append({c: rng.choices(list(own), [own[a][0 if match else 1] for a in own])[0] for c, own in START.items()})
    patterns = [(dict(zip(START, p, strict=True)), n) for p, n in
                {tuple(x.values()): sum(y == x for y in pairs) for x in pairs}.items()]
    found = {(c, level): (n, m, u, w) for c, level, n, m, u, w in estimate_weights(patterns)}
    assert len(found) == 9 and estimate_weights([]) == []
    for (c, level), (n, m, u, w) in found.items():
        assert n == sum(p[c] == level for p in pairs) and w == pytest.approx(math.log2(m / u))
        assert (m, u) == pytest.approx(START[c][level], abs=0.08)


def test_weights_cover_all_shortlisted_pairs(spark, data_dir):
    rows = q.match_weights_unlabelled(spark, f"{data_dir}/sf0.001").collect()
    totals = defaultdict(int)
    for r in rows:
        totals[r.comparison] += r.pairs
    assert len(rows) == 9 and len(set(totals.values())) == 1 and min(totals.values()) > 0
