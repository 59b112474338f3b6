"""Nearest neighbours on the globe.

Places are points on the unit sphere, so poles and the date line are no
borders.  The cube around the sphere is halved again and again; a place is
compared only with those in the small cubes around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371
LEVELS = 12  # the smallest cubes are about 3 km wide
PLACES = 500  # whose candidates one task holds on average


def _axes() -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cube(level: Column) -> list[Column]:
    """Position of the level's cube that holds the point; level 0 is one cube."""
    count = F.pow(F.lit(2.0), level)
    return [F.greatest(F.lit(0), F.least(count - 1, F.floor((axis + 1) / 2 * count))).cast("int").alias(f"_{i}")
            for i, axis in enumerate(_axes())]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between points given in degrees."""
    north, east = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def nearest_places(places: DataFrame, others: DataFrame, n: int, within: list[str] | tuple = ()) -> DataFrame:
    """For each of ``places`` the ``n`` nearest of ``others``, fewer if fewer exist.

    Both have ``name`` (unique), ``lat`` and ``lon``.  Returns ``name``,
    ``rank`` from 1, ``other`` and ``distance_km``, rounded to metres; equal
    distances are ordered by the other's name.  With the columns ``within``,
    such as a date, only rows that agree in them are compared; names are
    unique for each of their values, and the result has them too.

    The smallest cube around a place with ``n`` others in it bounds the
    distance of the n-th nearest by its diagonal.  Cubes of twice the width are
    wider than that, so the one that holds the place and its 26 neighbours
    hold all others that can count.  As each place meets many others there, the
    number of tasks follows from the number of places, not from their bytes.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("_level")
    cube = ["_level", "_0", "_1", "_2"]
    dealt = others.select(*within, "name", "lat", "lon", levels).select(
        *within, "_level", *_cube(F.col("_level")), F.col("name").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    filled = dealt.groupBy(*within, *cube).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).drop("_n")
    asked = places.select(*within, "name", "lat", "lon", levels).select(*within, "name", "_level", *_cube(F.col("_level")))
    fitting = asked.join(filled, [*within, *cube], "left_semi").groupBy(*within, "name").agg(F.max("_level").alias("_fit"))
    searched = places.join(fitting, [*within, "name"], "left").withColumn(
        "_level", F.greatest(F.lit(0), F.coalesce("_fit", F.lit(0)) - 1))
    around = searched.select(*within, "name", "lat", "lon", "_level", *_cube(F.col("_level")))
    for axis in cube[1:]:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    around = around.repartition(1 + places.count() // PLACES, *within, *cube)
    km = F.round(distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")), 3)
    met = around.join(dealt, [*within, *cube]).select(*within, "name", "other", km.alias("distance_km"))
    rank = F.row_number().over(Window.partitionBy(*within, "name").orderBy("distance_km", "other"))
    return met.withColumn("rank", rank).where(F.col("rank") <= n).select(*within, "name", "rank", "other", "distance_km")


def nearest_distances(places: DataFrame, n: int) -> DataFrame:
    """For each of ``places`` all others at its ``n`` smallest different distances above 0.

    Returns ``name`` and ``other``.  Places are gathered into points first, as any
    number may share one; a point's nearest others then bound the distance.
    Points closer than a metre to each other count as one distance of 0.
    """
    points = places.groupBy("lat", "lon").agg(F.min("name").alias("name"))
    # The point itself, one at each distance, and one farther away, which shows that none is missing.
    wanted, found = n + 2, None
    total = points.count()
    while found is None:
        near = nearest_places(points, points, wanted)
        different = Window.partitionBy("name").orderBy("distance_km")
        ranked = near.where("distance_km > 0").withColumn("_step", F.dense_rank().over(different))
        if wanted >= total or ranked.where(F.col("_step") > n).select("name").distinct().count() == total:
            found = ranked.where(F.col("_step") <= n).select("name", "other")
        wanted *= 4
    at = points.select(F.col("name").alias("_point"), "lat", "lon")
    members = places.join(at, ["lat", "lon"]).select("_point", F.col("name").alias("_member"))
    return found.join(members, F.col("name") == F.col("_point")).select(F.col("_member").alias("name"), "other").join(
        members.withColumnsRenamed({"_point": "_other", "_member": "_near"}), F.col("other") == F.col("_other")).select(
        "name", F.col("_near").alias("other"))
