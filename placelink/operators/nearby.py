"""Places close to each other with similar names: a spatial join without a map projection.

Points are taken as they lie in space, in cubes somewhat wider than twice the
reach. A point's partners then lie in its own cube or in the next one on the side
where the point is, in each of three directions. So eight cubes are looked up, at
the poles and across the 180th meridian as anywhere else.

Listings of one name at one point count as one place from the start, so a chain's
head office that stands for all its branches is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import text
from placelink.functions.similarity import letter_marks, may_score, token_sort_ratio
from placelink.plans.storage import materialize

EARTH_RADIUS = 6_371_000.0


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    half = F.pow(F.sin(F.radians(F.col(lat_a) - F.col(lat_b)) / 2), 2) + (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(F.col(lon_a) - F.col(lon_b)) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _in_space() -> list[Column]:
    """The point (lat, lon) in three dimensions, in metres."""
    flat = EARTH_RADIUS * F.cos(F.radians("lat"))
    return [flat * F.cos(F.radians("lon")), flat * F.sin(F.radians("lon")), EARTH_RADIUS * F.sin(F.radians("lat"))]


def near_places(places: DataFrame, reach: float, least_score: float) -> DataFrame:
    """(a, b, metres) for every two places (place, lat, lon, name) within ``reach`` metres with similar names."""
    width = 2.0001 * reach
    cubes = [F.floor(x / width) for x in _in_space()]
    next_cubes = [c + F.when(x / width - c < 0.5, -1).otherwise(1) for x, c in zip(_in_space(), cubes, strict=True)]
    places = materialize(places.withColumn("marks", letter_marks("name")), "marked-places")
    looks = places
    for name, own, other in zip("xyz", cubes, next_cubes, strict=True):
        looks = looks.withColumn(name, F.explode(F.array(own, other)))
    left = looks.select("x", "y", "z", *[F.col(c).alias(f"{c}_a") for c in ("place", "lat", "lon", "name", "marks")])
    right = places.select(*[c.alias(n) for n, c in zip("xyz", cubes, strict=True)],
                          *[F.col(c).alias(f"{c}_b") for c in ("place", "lat", "lon", "name", "marks")])
    long, short = (f(F.char_length("name_a"), F.char_length("name_b")) for f in (F.greatest, F.least))
    return (left.join(right, ["x", "y", "z"]).where(F.col("place_a") < F.col("place_b"))
            .where(may_score("marks_a", "marks_b", long + short, least_score))
            .withColumn("metres", distance("lat_a", "lon_a", "lat_b", "lon_b")).where(F.col("metres") <= reach)
            # no more letters can agree than the shorter name has
            .where(200 * short >= least_score * (long + short))
            .where(token_sort_ratio(F.col("name_a"), F.col("name_b")) >= least_score)
            .select(F.col("place_a").alias("a"), F.col("place_b").alias("b"), "metres"))


def nearby_duplicates(canonical: DataFrame, reach: float = 100.0, least_score: float = 70.0) -> DataFrame:
    """Listings with twins: others within ``reach`` metres whose names score ``least_score`` or more.

    Returns the number of twins and the nearest one with its distance in whole
    metres, ties by the smaller id. Listings without a name or a valid point have none.
    """
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    rows = materialize(canonical.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "listing_id", lat.alias("lat"), lon.alias("lon"), text.sort_tokens(text.normalize_name(F.col("name"))).alias("name"))
        .where("name != ''"), "points")
    # a place is named by its smallest listing_id
    places = materialize(rows.groupBy("lat", "lon", "name").agg(F.min("listing_id").alias("place"), F.count(F.lit(1)).alias("held")),
                         "places")
    members = materialize(rows.join(places, ["lat", "lon", "name"]).select("listing_id", "place", "held"), "members")
    second = members.where("listing_id != place").groupBy("place").agg(F.min("listing_id").alias("second"))
    pairs = materialize(near_places(places, reach, least_score), "near-places")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "metres"))
    others = (both.join(places.select(F.col("place").alias("b"), F.col("held").alias("more")), "b").groupBy(F.col("a").alias("place"))
              .agg(F.sum("more").alias("more"), F.min(F.struct(F.round("metres").cast("long").alias("m"), F.col("b").alias("id"))).alias("near")))
    found = materialize(places.select("place").join(second, "place", "left").join(others, "place", "left"), "twins")
    same = F.when(F.col("listing_id") == F.col("place"), F.col("second")).otherwise(F.col("place"))
    best = F.least("near", F.when(same.isNotNull(), F.struct(F.lit(0).cast("long").alias("m"), same.alias("id"))))
    return (members.join(found, "place").withColumn("best", best).where("best is not null")
            .select("listing_id", (F.col("held") - 1 + F.coalesce("more", F.lit(0))).alias("twins"),
                    F.col("best.id").alias("nearest_id"), F.col("best.m").alias("distance_m")))
