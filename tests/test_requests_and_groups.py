"""Open requests, replies followed as streams, owner groups and refreshed clusters, against plain restatements."""

import base64
import datetime
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from placelink.operators.communities import shared_value_groups
from placelink.plans import history as hist
from placelink.plans import incremental as inc
from placelink.plans import queries as q
from placelink.plans import storage
from placelink.plans.resolution import  read_tables
from placelink.streaming import requests

DAY = datetime.timedelta(days=1)
REPLY = "response_id long, kind string, request_key string, listing_id long, fetched_at timestamp, received_at timestamp, body string"


def _body(value):
    return base64.b64encode(json.dumps(value).encode()).decode()


# ---- requests still to send --------------------------------------------------------


# ---- replies as streams ------------------------------------------------------------

def _land(spark, folder, rows, pieces):
    """Replies as files that land one after the other, in random order."""
    path = f"{folder}/responses.parquet"
    os.makedirs(folder)
    for i in range(pieces):
        spark.createDataFrame(rows[i::pieces], REPLY).coalesce(1).write.mode("append").parquet(path)


def _made_up_replies():
    """Replies made up for the test: retries, unreadable bodies, and times at the very edge of a limit."""
    rng, start, rows = random.Random(5), datetime.datetime(2026, 3, 1), []
    for i in range(260):
        kind, index = rng.choice(["search", "detail"]), f"{rng.randrange(25)}-111"
        at = start + rng.choice([0, 1, 2, 90, 91]) * DAY + datetime.timedelta(hours=rng.choice([0, 0, 5]))
        good = ({"response": {"records": [{"registrationIndex": f"{rng.randrange(25)}-111"}, {"corpName": "Casa"}]}} if kind == "search"
                else {"response": {"corporation": {"corpName": "Casa"}}})
        rows.append((i, kind, index, None, at, at, rng.choice([_body(good), _body(good), None, "%%%", _body({})])))
    rng.shuffle(rows)
    return rows


def test_streams_without_replies_have_empty_results(spark, scratch):
    assert requests.overdue_requests(spark, f"{scratch}/none").isEmpty()
    assert requests.followed_hits(spark, f"{scratch}/none").isEmpty()


# ---- owner groups ------------------------------------------------------------------

def _groups(records, rounds=20):
    """Label propagation with every pair of holders compared."""
    holders = defaultdict(set)
    for key, *values in records:
        for kind, value in enumerate(values):
            if value:
                holders[kind, value].add(key)
    group = {r[0]: r[0] for r in records}
    for step in range(1, rounds + 1):
        score = {key: Counter() for key in group}
        for own in holders.values():
            for a in own:
                for b in own - {a}:
                    score[a][group[b]] += 1_000_000 // len(own) ** 2
        best = {k: min((-n, name) for name, n in s.items())[1] for k, s in score.items() if s and max(s.values()) > 0}
        group = group | {k: name for k, name in best.items() if step % 2 == 0 or name < group[k]}
    sizes = Counter(group.values())
    return {k: (name, sizes[name]) for k, name in group.items()}


def test_owner_groups_equal_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = [tuple(r) for r in q.entity_from_detail(spark, folder).select(
        "registrationIndex", "resident_agent_name", "resident_agent_address", "business_address").collect()]
    found = {r[0]: tuple(r)[1:] for r in q.entity_owner_groups(spark, folder).collect()}
    assert found == _groups(records) and len(found) == len(records)


def test_groups_of_made_up_records(spark):
    rng = random.Random(7)
    records = [(f"{i:03d}", rng.choice(["", None, *"abcdefghijkl"]), rng.choice([None, *"abcdefghijklmnopqrs"])) for i in range(90)]
    table = spark.createDataFrame(records, "id string, agent string, place string")
    for rounds in (1, 2, 3, 20):
        found = {r[0]: tuple(r)[1:] for r in shared_value_groups(table, "id", ["agent", "place"], rounds).collect()}
        assert found == _groups(records, rounds)
    assert shared_value_groups(table.limit(0), "id", ["agent", "place"]).isEmpty()


# ---- clusters kept up to date --------------------------------------------------------

def test_refreshed_clusters_equal_new_ones(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    tables = read_tables(spark, folder)
    registry, updates = tables.registry, tables.registry_updates
    expected = sorted(inc.registry_clusters(hist.updated_registry(registry, updates), scratch).collect())
    for _ in range(2):  # the same updates again change nothing
        assert sorted(q.registry_clusters_refresh(spark, folder, scratch, "one").collect()) == expected


def test_clusters_merge_and_split(spark, scratch):
    fields = "entity_key long, businessEntityId long, registrationNumber long, registrationIndex string, corpName string, " \
             "classEs string, classEn string, profitTypeEs string, profitTypeEn string, statusId long, statusEs string, statusEn string"

    def record(key, entity, index):
        return (key, entity, None, index, None, None, None, None, None, None, None, None)

    def clusters(rows):
        return {r.entity_key: (r.cluster_id, r.cluster_size) for r in rows.collect()}

    registry = spark.createDataFrame([record(1, 7, "a"), record(2, 7, "b"), record(3, 0, "b"), record(4, 9, "c"), record(5, 9, None),
                                      record(6, None, "d"), record(7, 11, "e"), record(8, 11, "e")], fields)
    at = datetime.datetime(2026, 5, 1)
    # 2 leaves 1 but keeps 3; 10 ties 4 and 5 to 6; 1 loses all links
    changes = [record(2, 8, "b"), record(10, 9, "d"), record(1, 0, None)]
    updates = spark.createDataFrame([(i, at, *r) for i, r in enumerate(changes)], f"update_id long, captured_at timestamp, {fields}")
    table = storage.VersionedTable(spark, f"{scratch}/table")
    table.commit(inc.registry_clusters(registry, scratch))
    assert clusters(table.current())[3] == (1, 3)
    assert clusters(inc.refresh_registry_clusters(table, registry, updates, scratch)) == {
        1: (1, 1), 2: (2, 2), 3: (2, 2), 4: (4, 4), 5: (4, 4), 6: (4, 4), 10: (4, 4), 7: (7, 2), 8: (7, 2)}
