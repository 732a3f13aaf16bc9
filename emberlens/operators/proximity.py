"""Groups of places on a sphere that lie close to each other.

Points are put into cubes so small that all points of a cube are within reach
of each other; a cube is therefore one member of the groups, however many points
it holds.  What is left is to tell which cubes touch, that is, have two points
within reach.  One point of each usually shows it.  Where it doesn't, crowded
cubes are cut into smaller ones that are tested in the same way, and only small
rests are compared point by point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.operators.components import connected_components
from emberlens.operators.lineage import materialize

EARTH_MILES = 3958.8
# Point pairs that are compared one by one; larger sets are cut first.
COMPARED_AT_ONCE = 1024
# Cubes are cut into this many parts on each side.
CUTS = 4


def arc_miles(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, radius: float = EARTH_MILES) -> Column:
    """Distance along the sphere between two points in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(half_lon) ** 2
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _apart(a: str, b: str, side: float) -> Column:
    """Smallest possible straight distance between points of two cubes."""
    gaps = [F.greatest(F.abs(F.col(f"{a}.i{c}") - F.col(f"{b}.i{c}")) - 1, F.lit(0)) for c in "xyz"]
    return F.sqrt(sum(g * g for g in gaps).cast("double")) * side


def near_groups(points: DataFrame, within: float, part: str = "part", radius: float = EARTH_MILES) -> DataFrame:
    """``key, group`` for every point that has another within ``within`` miles in the same ``part``.

    ``points`` has ``key, lat, lon`` (degrees) and the column ``part``.  Points
    linked through others are in one group, named by its smallest key.  Keys are
    unique; nulls are not allowed.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    space = {"x": F.cos(lat) * F.cos(lon) * radius, "y": F.cos(lat) * F.sin(lon) * radius, "z": F.sin(lat) * radius}
    side = within * 0.57  # the diagonal, 0.987 of the reach, stays below it
    cube = F.struct(*[F.floor(space[c] / side).alias(f"i{c}") for c in "xyz"])
    placed = materialize(points.select("key", F.col(part).alias("part"), "lat", "lon"), "placed")
    # Points at the same place are one point; their smallest key stands for them.
    spots = placed.groupBy("part", "lat", "lon").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("points"))
    spots = materialize(spots.withColumns({**space, "cube": cube}), "spots")
    cubes = spots.groupBy("part", "cube").agg(F.min(F.struct("key", "lat", "lon")).alias("one"), F.count(F.lit(1)).alias("n"))

    # Cubes meet in blocks; one near a block's border also visits the neighbour, so each pair meets in some block.
    block = 8 * within
    visits = cubes
    for c in "xyz":
        centre = (F.col(f"cube.i{c}") + 0.5) * side
        ends = F.array(*[F.floor((centre + reach) / block) for reach in (-1.1 * within, 1.1 * within)])
        visits = visits.withColumn(f"b{c}", F.explode(F.array_distinct(ends)))
    visits = materialize(visits, "visits")
    member = F.struct("cube.*", "one", "n")
    side_of = lambda name: visits.select("part", "bx", "by", "bz", member.alias(name))
    pairs = side_of("a").join(side_of("b"), ["part", "bx", "by", "bz"]).where("a.one.key < b.one.key").select(
        "part", "a", "b", F.col("a.one.key").alias("first"), F.col("b.one.key").alias("second"))
    pairs = pairs.where(_apart("a", "b", side) <= within).dropDuplicates(["first", "second"])

    links, points_of = None, spots.select("part", *"xyz", "key", "lat", "lon")
    while True:
        one = lambda s: (F.col(f"{s}.one.lat"), F.col(f"{s}.one.lon"))
        pairs = materialize(pairs.withColumn("near", arc_miles(*one("a"), *one("b"), radius) <= within), "pairs")
        linked = pairs.where("near").select("first", "second").distinct()
        links = linked if links is None else links.unionByName(linked)
        open_pairs = pairs.where("a.n > 1 or b.n > 1").join(linked, ["first", "second"], "left_anti")
        few = F.col("a.n") * F.col("b.n") <= COMPARED_AT_ONCE
        compared = _members(_members(open_pairs.where(few), "a", points_of, side), "b", points_of, side)
        links = links.unionByName(compared.where(arc_miles(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"), radius) <= within)
                                  .select("first", "second").distinct())
        crowded = materialize(open_pairs.where(~few), "crowded")
        if crowded.isEmpty():
            break
        finer = side / CUTS
        pairs = crowded
        for s in "ab":
            pairs = _members(pairs, s, points_of, side, finer)
        pairs = pairs.where(_apart("a", "b", finer) <= within)
        side = finer
    named = connected_components(links, "first", "second")
    heads = cubes.select("part", "cube", F.col("one.key").alias("head"))
    joined = heads.join(named, heads["head"] == named["node"], "left").select("part", "cube", F.coalesce("component", "head").alias("group"), F.col("node").isNotNull().alias("linked"))
    crowds = spots.groupBy("part", "cube").agg(F.sum("points").alias("points"))
    kept = joined.join(crowds, ["part", "cube"]).where("linked or points > 1").select("part", "cube", "group")
    return placed.select("key", "part", cube.alias("cube")).join(kept, ["part", "cube"]).select("key", "group")


def _members(pairs: DataFrame, s: str, points: DataFrame, side: float, finer: float | None = None) -> DataFrame:
    """``pairs`` with cube ``s`` replaced by its points, or by the cubes of side ``finer`` in it."""
    at = [F.floor(F.col(c) / side).alias(f"p{c}") for c in "xyz"]
    if finer is None:
        inside = points.select(F.col("part").alias("p_part"), *at, F.struct("lat", "lon").alias("inner"))
    else:
        small = [F.floor(F.col(c) / finer).alias(f"i{c}") for c in "xyz"]
        inside = points.groupBy(F.col("part").alias("p_part"), *at, *small).agg(F.min(F.struct("key", "lat", "lon")).alias("one"), F.count(F.lit(1)).alias("n"))
        inside = inside.select("p_part", "px", "py", "pz", F.struct("ix", "iy", "iz", "one", "n").alias("inner"))
    same = F.col("part") == F.col("p_part")
    for c in "xyz":
        same = same & (F.col(f"{s}.i{c}") == F.col(f"p{c}"))
    return pairs.join(inside, same).withColumn(s, F.col("inner")).drop("inner", "p_part", "px", "py", "pz")
