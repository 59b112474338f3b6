"""Dashboard lookups over the reading stores, answered for every city at once.

City text is compared exactly: case, white space and Unicode form matter.
Air readings are stored under a station name; a city maps to its station in
one step through the alias table, and an unmapped city is its own station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.operators.ordering import first_per_key, latest_per_key, number_rows, top_rows


def cities(weather: DataFrame) -> DataFrame:
    """Distinct non-NULL cities of the weather store."""
    return weather.select("city").where(F.col("city").isNotNull()).distinct()


def resolve_alias(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(city, station)``: the alias table's station, else the city itself (one step only).

    The alias table grows with the number of cities, not with readings;
    Spark broadcasts it when its measured size is small.
    """
    a = aliases.select(F.col("city").alias("_alias_city"), F.col("station").alias("_alias_station"))
    joined = names.join(a, names["city"] == a["_alias_city"], "left")
    return joined.select("city", F.coalesce("_alias_station", "city").alias("station"))


def for_city(readings: DataFrame, city: str | None) -> DataFrame:
    """Rows of one city, matched exactly; a NULL city matches nothing.

    The equality reaches the Parquet scan as a pushed filter.
    """
    if city is None:
        return readings.where(F.lit(False))
    return readings.where(F.col("city") == F.lit(city))


def _requested(weather: DataFrame, city: str | None) -> DataFrame:
    """The cities asked for: every weather city, or just ``city``."""
    return cities(weather) if city is None else for_city(cities(weather), city)


def with_station(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``rows`` with the air ``station`` of their city: its alias, or the city itself without one."""
    return rows.join(aliases, "city", "left").withColumn("station", F.coalesce("station", "city"))


def air_for_cities(weather: DataFrame, air: DataFrame, aliases: DataFrame, city: str | None = None) -> DataFrame:
    """All air readings of each weather city's station (or of ``city``'s), with ``requested_city``."""
    stations = resolve_alias(_requested(weather, city), aliases).withColumnRenamed("city", "requested_city")
    joined = air.join(stations, air["city"] == stations["station"], "inner")
    return joined.select("requested_city", *[air[c] for c in air.columns])


def latest(readings: DataFrame, city: str | None = None) -> DataFrame:
    """Each city's newest reading: greatest timestamp, NULL last, ties to the smaller id.

    With ``city`` only that city's, as one filtered top-1 query.
    """
    if city is not None:
        order = [F.col("timestamp").desc_nulls_last(), F.col("id").asc()]
        return for_city(readings, city).orderBy(*order).limit(1)
    return latest_per_key(readings, ["city"])


def history(readings: DataFrame, city: str | None = None) -> DataFrame:
    """Every reading with ``pos``: its place within its city, newest first.

    NULL timestamps come last and ties go to the smaller id.  Cities of any
    size are numbered in parallel (see :func:`number_rows`).  With ``city``
    only that city's readings.
    """
    named = readings.where(F.col("city").isNotNull()) if city is None else for_city(readings, city)
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").asc()]
    numbered = number_rows(named, order, within=["city"], name="pos")
    return numbered.select(F.col("pos").cast("int").alias("pos"), *readings.columns)


def recent(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest daily rows (rows, not days), with ``rank``.

    Latest date first, NULL date last; ties by city ascending (code point
    order), NULL city first.  The cut may fall inside a date.
    """
    order = [F.col("date").desc_nulls_last(), F.col("city").asc_nulls_first()]
    ranked = top_rows(daily, order, n, name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *daily.columns)


def first_stored(air: DataFrame) -> DataFrame:
    """Each station's first stored reading (smallest id), not its newest."""
    return first_per_key(air, ["city"], ["id"], keep_null_keys=False)


def first_air_for_cities(weather: DataFrame, air: DataFrame, aliases: DataFrame,
                         city: str | None = None) -> DataFrame:
    """For each weather city (or just ``city``), the first stored air reading of its station."""
    stations = resolve_alias(_requested(weather, city), aliases).withColumnRenamed("city", "requested_city")
    firsts = first_stored(air)
    joined = firsts.join(stations, firsts["city"] == stations["station"], "inner")
    return joined.select("requested_city", *[firsts[c] for c in air.columns])
