"""How much each kind of agreement says about a match, learned without verdicts.

Pairs agree or disagree in name, postal code, city and street. Only the number of
pairs with each pattern of answers matters, so Spark counts the few patterns, and
expectation maximisation runs over them (Fellegi and Sunter's model with
independent comparisons).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.operators import candidates as cand
from placelink.operators import entities as ent
from placelink.operators import scoring as sc
from placelink.plans.resolution import Resolution

#: Levels of each comparison with their starting shares among matches and among others.
START = {
    "name": {"high": (0.8, 0.1), "medium": (0.1, 0.1), "low": (0.1, 0.8)},
    "postal_code": {"yes": (0.9, 0.1), "no": (0.1, 0.9)},
    "city": {"yes": (0.9, 0.1), "no": (0.1, 0.9)},
    "street": {"yes": (0.9, 0.1), "no": (0.1, 0.9)},
}
ROUNDS = 200


def compared_pairs(res: Resolution) -> DataFrame:
    """The answer of every comparison for every shortlisted pair whose entity is valid."""
    short = cand.with_registry_record(res.shortlist.drop("corpName"), res.t.registry)
    entities = res._scored_entities(ent.enrich(short, res.detail_entities)).select(
        "norm_name", "entity_key", "business_address", "name_score", "score_text", "ent_postal", "ent_city")
    keys = res.keys.join(res.scanned.select("listing_id", "street"), "listing_id")
    scored = sc.score(res.fan_out(keys, res.stage("shortlisted", entities)), res.cfg)

    def answer(says: Column) -> Column:
        return F.when(says, "yes").otherwise("no")

    street = (F.col("street") != "") & F.lower("business_address").startswith(F.lower("street"))
    return scored.select(
        F.when(F.col("name_score") >= res.cfg.high_threshold, "high").when(
            F.col("name_score") >= res.cfg.medium_threshold, "medium").otherwise("low").alias("name"),
        answer(F.col("postal_code_match")).alias("postal_code"), answer(F.col("city_match")).alias("city"),
        answer(street).alias("street"))


def estimate_weights(patterns: list[tuple[dict[str, str], int]], rounds: int = ROUNDS) -> list[tuple]:
    """(comparison, level, pairs, m, u, weight) from the number of pairs with each pattern of answers.

    m and u are a level's shares among matches and among other pairs. Each estimate adds one pair to every level.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return []
    share, levels = 0.5, {c: dict(own) for c, own in START.items()}
    for _ in range(rounds):
        held = []
        for answers, _ in patterns:
            match, other = (p * math.prod(levels[c][a][k] for c, a in answers.items()) for k, p in enumerate((share, 1 - share)))
            held.append(match / (match + other))
        matches = sum(h * n for h, (_, n) in zip(held, patterns, strict=True))
        share = matches / total
        for c, own in levels.items():
            for level in own:
                found = [(h * n, (1 - h) * n) for h, (a, n) in zip(held, patterns, strict=True) if a[c] == level]
                own[level] = tuple((sum(f[k] for f in found) + 1) / (whole + len(own)) for k, whole in enumerate((matches, total - matches)))
    return [(c, level, sum(n for a, n in patterns if a[c] == level), m, u, math.log2(m / u))
            for c, own in levels.items() for level, (m, u) in own.items()]


def match_weights(res: Resolution) -> DataFrame:
    """Estimated shares and weights of every level of agreement."""
    counts = compared_pairs(res).groupBy(*START).agg(F.count(F.lit(1)).alias("pairs")).collect()
    rows = estimate_weights([({c: r[c] for c in START}, r["pairs"]) for r in counts])
    return res.keys.sparkSession.createDataFrame(
        rows, "comparison string, level string, pairs bigint, m double, u double, weight double")
