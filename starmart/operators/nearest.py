"""Nearest neighbours on the sphere by an index of cells in space.

Places become points on a unit ball, and space is cut into cubes whose side halves from level to level.
Cubes know neither poles nor a date line, so nothing needs special care there.  For each place the
smallest cube that holds both it and a target bounds how far its nearest target can be, and the cubes
around it at a level wide enough for that bound hold every target that could be nearer.  Each place
thus looks exactly as far as it must, and the two sides meet in equality joins on cubes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cubes of the finest level have a side of 2**-12 of the radius, about 1.6 km.
LEVELS = 12


def _point(lon: Column, lat: Column) -> Column:
    flat = F.cos(F.radians(lat))
    return F.struct((flat * F.cos(F.radians(lon))).alias("x"), (flat * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z"))


def _cube(point: str, level: Column, shift: Column | None = None) -> Column:
    """The level, and the cube's place along each axis; ``shift`` (0 to 26) picks it or one around it."""
    size = F.pow(F.lit(2.0), level)
    along = []
    for i, axis in enumerate("xyz"):
        step = F.lit(0) if shift is None else F.floor(shift / 3**i) % 3 - 1
        along.append((F.floor(F.col(f"{point}.{axis}") * size) + step).cast("int").alias(axis))
    return F.struct(level.cast("int").alias("level"), *along)


def sphere_distance_km(a: str, b: str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points of the unit ball, exact for near and opposite ones alike."""
    apart = F.sqrt(sum((F.col(f"{a}.{i}") - F.col(f"{b}.{i}")) ** 2 for i in "xyz"))
    along = F.sqrt(sum((F.col(f"{a}.{i}") + F.col(f"{b}.{i}")) ** 2 for i in "xyz"))
    return 2 * radius_km * F.atan2(apart, along)


def nearest_on_sphere(places: DataFrame, targets: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every distinct ``lon, lat`` of ``places``, the nearest of ``targets`` (``lon, lat, target``).

    Returns ``lon, lat, target, distance_km``.  Of targets at one distance, to a millionth of a
    millimetre, the lowest wins.  Coordinates are doubles in degrees and must not be NULL.  Without
    targets there are no rows.  Places and targets that share their coordinates are searched once.
    """
    levels = F.explode(F.sequence(F.lit(-1), F.lit(LEVELS)))
    known = targets.groupBy((F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat")).agg(F.min("target").alias("target"))
    known = known.select("target", _point(F.col("lon"), F.col("lat")).alias("there"), levels.alias("_level"))
    known = known.select("target", "there", _cube("there", F.col("_level")).alias("cube"))
    asked = places.select("lon", "lat").distinct().withColumn("here", _point(F.col("lon"), F.col("lat")))
    # At level -1 the ball lies in the eight cubes that meet at its centre, which surround each other.
    own = asked.select("lon", "lat", "here", levels.alias("_level")).withColumn("cube", _cube("here", F.col("_level")))
    finest = own.join(known.select("cube").distinct(), "cube", "left_semi").groupBy("lon", "lat", "here").agg(F.max("_level").alias("_shared"))
    alone = asked.join(finest.select("lon", "lat"), ["lon", "lat"], "left_anti").withColumn("_shared", F.lit(0))
    # Within a cube of side s, two points are less than 2 s apart, so the cubes of the level above suffice.
    search = F.greatest(F.col("_shared") - 1, F.lit(-1))
    around = finest.unionByName(alone).select("lon", "lat", "here", search.alias("_level"), F.explode(F.sequence(F.lit(0), F.lit(26))).alias("_shift"))
    met = around.withColumn("cube", _cube("here", F.col("_level"), F.col("_shift"))).join(known, "cube")
    distance = sphere_distance_km("here", "there", radius_km)
    best = F.min(F.struct(F.round(distance, 12).alias("rounded"), F.col("target"), distance.alias("distance_km"))).alias("_best")
    return met.groupBy("lon", "lat").agg(best).select("lon", "lat", "_best.target", "_best.distance_km")
