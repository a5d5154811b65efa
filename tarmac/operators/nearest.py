"""Joins by distance on the globe: the nearest target of every point, and close pairs with similar names.

Points are unit vectors in cells of a cube grid, so the poles and the 180-degree meridian are places
like any other. All joins are equi-joins on cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Targets that a cell may hold, and the finest grid, with cells of about 800 m.
CELL_TARGETS, FINEST = 4, 14
_AXES = "xyz"


def on_globe(latitude: Column, longitude: Column) -> Column:
    """Whether both are degrees of a place."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def _placed(points: DataFrame) -> DataFrame:
    """Points of (latitude, longitude) with their unit vector (x, y, z)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """The cell of a vector in a grid of 2**level cells a side."""
    last = F.lit(2**level - 1).cast("long")  # a coordinate of exactly 1 belongs to the last cell
    return F.named_struct(*[part for a in _AXES for part in (F.lit(a), F.least(F.floor((F.col(a) + 1) * 2.0 ** (level - 1)), last))])


def _above(cell: str, levels: int) -> Column:
    return F.struct(*[F.shiftright(F.col(f"{cell}.{a}"), levels).alias(a) for a in _AXES])


def distance_km(latitude: Column, longitude: Column, latitude2: Column, longitude2: Column) -> Column:
    """Great-circle distance of two places."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    share = half(latitude, latitude2) + F.cos(F.radians(latitude)) * F.cos(F.radians(latitude2)) * half(longitude, longitude2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _leaf_level(targets: DataFrame) -> int:
    """The coarsest grid in which no cell holds more than `CELL_TARGETS` places."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST - 2))).alias("up")
    cells = targets.select(_cell(FINEST).alias("cell"), levels).select("up", *[F.expr(f"shiftright(cell.{a}, up)").alias(a) for a in _AXES])
    most = cells.groupBy("up", *_AXES).count().groupBy("up").agg(F.max("count").alias("most")).collect()
    return FINEST - max((row.up for row in most if row.most <= CELL_TARGETS), default=0)


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each point (id, latitude, longitude) the nearest target: (id, nearest_id, distance_km).

    There is no limit on the distance; of equally near targets the smallest id wins. Without any
    target both results are null. Places must be on the globe.

    Which cells can hold a point's nearest target is settled for whole cells of points, from a
    coarse grid to a fine one: a cell of targets stays while it may hold one nearer than the
    target known to be near. Only then do single points meet the targets of the cells left.
    """
    places = _placed(targets.groupBy("latitude", "longitude").agg(F.min("id").alias("nearest_id")))
    points = _placed(points)
    leaf = _leaf_level(places)
    steps = [*range(leaf % 2 or 2, leaf, 2), leaf]

    met, before = None, 0
    for level in steps:
        asking = points.select(_cell(level).alias("q")).distinct()
        held = places.groupBy(_cell(level).alias("t")).agg(F.min(F.struct(*_AXES)).alias("one"))
        asking, held = asking.withColumn("q_up", _above("q", level - before)), held.withColumn("t_up", _above("t", level - before))
        if met is None:  # everything lies in the one cell above
            pairs = asking.join(held, asking["q_up"] == held["t_up"])
        else:
            pairs = met.join(asking, "q_up").join(held, "t_up")
        side = 2.0 ** (1 - level)
        gap = sum(F.pow(F.greatest(F.abs(F.col(f"q.{a}") - F.col(f"t.{a}")) - 1, F.lit(0)) * side, F.lit(2)) for a in _AXES)
        center = sum(F.pow((F.col(f"q.{a}") + 0.5) * side - 1 - F.col(f"one.{a}"), F.lit(2)) for a in _AXES)
        pairs = pairs.select("q", "t", F.sqrt(gap).alias("least"), (F.sqrt(center) + side * math.sqrt(3) / 2).alias("most"))
        pairs = pairs.withColumn("bound", F.min("most").over(Window.partitionBy("q")))
        met = pairs.where(F.col("least") <= F.col("bound") + 1e-9).select(F.col("q").alias("q_up"), F.col("t").alias("t_up"))
        before = level

    near = points.withColumn("q_up", _cell(leaf)).join(met, "q_up").join(places.select(_cell(leaf).alias("t_up"), "nearest_id", F.col("latitude").alias("latitude2"), F.col("longitude").alias("longitude2")), "t_up")
    far = distance_km(F.col("latitude"), F.col("longitude"), F.col("latitude2"), F.col("longitude2"))
    best = near.groupBy("id").agg(F.min(F.struct(far.alias("distance_km"), "nearest_id")).alias("best"))
    return points.select("id").join(best, "id", "left").select("id", "best.nearest_id", "best.distance_km")


def same_place_and_name(entries: DataFrame, km: float = 2.0, edits: int = 2) -> DataFrame:
    """Pairs of entries (label, name, latitude, longitude) at most `km` apart whose names differ by few edits.

    Returns (entry_a, entry_b, edits), entry_a being the smaller label. Names are compared in lower
    case; entries without a name or not on the globe are left out, labels must be distinct.

    Pairs meet by place and by text. Of a name cut into `edits + 1` segments, one survives that many
    edits and stands in the other name, moved by at most `edits` places. So entries of a crowded
    place, such as 0 degrees north and east, are only compared if their names share a segment there.
    """
    own = entries.where((F.col("name") != "") & on_globe(F.col("latitude"), F.col("longitude"))).select("label", F.lower("name").alias("name"), "latitude", "longitude")
    placed = _placed(own).withColumn("size", F.length("name"))
    level = max(1, int(math.log2(2 / (4 * km / EARTH_KM))))
    reach = km / EARTH_KM * 1.001
    corners = [F.array_distinct(F.array(*[F.floor((F.col(a) + 1 + d) * 2.0 ** (level - 1)) for d in (-reach, reach)])) for a in _AXES]
    parts = range(edits + 1)
    at = lambda size, part: F.floor(size * part / (edits + 1)).cast("int")
    cut = lambda size, part, shift: F.xxhash64(size, F.lit(part), F.substring("name", at(size, part) + 1 + shift, at(size, part + 1) - at(size, part)))
    # Entries meet at a hash of cell and segment; whatever meets by chance fails the tests below.
    met_at = lambda segment: F.xxhash64(*_AXES, segment).alias("key")

    # The shorter name (or either, if equally long) is cut; it is known in all cells within reach.
    known = placed.select("label", "name", "latitude", "longitude", F.array(*[cut(F.col("size"), part, 0) for part in parts]).alias("segments"), *[c.alias(a) for a, c in zip(_AXES, corners)])
    for a in _AXES:
        known = known.withColumn(a, F.explode(a))
    known = known.withColumn("segment", F.explode("segments")).select("label", "name", "latitude", "longitude", met_at(F.col("segment")))

    # A segment that survives has moved by no more than the edits before it, and what follows it by no
    # more than those after it. Of several that survive, one fits both when edits are shared out like this.
    moves = [(longer, part, shift) for longer in range(edits + 1) for part in parts for shift in range(max(-part, longer - edits + part), min(part, longer + edits - part) + 1)]
    keys = F.array(*[F.when((F.col("size") > longer) & (at(F.col("size") - longer, part) + shift >= 0), cut(F.col("size") - longer, part, shift)) for longer, part, shift in moves])
    asking = placed.select("label", "name", "latitude", "longitude", _cell(level).alias("cell"), F.explode(F.array_distinct(F.array_compact(keys))).alias("segment"))
    asking = asking.select("label", "name", "latitude", "longitude", *[F.col(f"cell.{a}").alias(a) for a in _AXES], "segment").select("label", "name", "latitude", "longitude", met_at(F.col("segment")))

    # Both sides hold many rows an entry, which the planner's estimate leaves out: never broadcast one.
    a, b = known.alias("a"), asking.alias("b")
    far = distance_km(*[F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")])
    pairs = a.join(b.hint("merge"), F.col("a.key") == F.col("b.key")).where((F.col("a.label") != F.col("b.label")) & (far <= km))
    differ = F.levenshtein("a.name", "b.name", edits)
    pairs = pairs.select(F.least("a.label", "b.label").alias("entry_a"), F.greatest("a.label", "b.label").alias("entry_b"), differ.alias("edits"))
    return pairs.where("edits >= 0").distinct()
