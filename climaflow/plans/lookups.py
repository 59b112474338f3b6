"""Dashboard lookups: latest reading, history, air readings by station, city cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.operators import lookups as L
from climaflow.operators.reports import NO_AIR, NO_WEATHER
from climaflow.functions.text import label
from climaflow.plans.common import table

DEFAULT_CITY = "Valdoria"


def filter_by_city(spark: SparkSession, source_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """All stored weather readings of one city, matched exactly."""
    return L.for_city(table(spark, source_dir, "weather_readings"), city)


def resolve_city_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weather city with the air station it maps to (one alias step)."""
    weather = table(spark, source_dir, "weather_readings")
    return L.resolve_alias(L.cities(weather), table(spark, source_dir, "city_aliases"))


def air_quality_for_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every weather city, all stored air readings of its station."""
    return L.air_for_cities(table(spark, source_dir, "weather_readings"), table(spark, source_dir, "air_readings"),
                            table(spark, source_dir, "city_aliases"))


def latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's newest stored weather reading."""
    return L.latest(table(spark, source_dir, "weather_readings"))


def latest_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's newest stored air reading."""
    return L.latest(table(spark, source_dir, "air_readings"))


def weather_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every city's full weather history, newest first, with its position."""
    return L.history(table(spark, source_dir, "weather_readings"))


def first_air_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each weather city, the first stored air reading of its station."""
    return L.first_air_for_cities(table(spark, source_dir, "weather_readings"),
                                  table(spark, source_dir, "air_readings"), table(spark, source_dir, "city_aliases"))


def dashboard_city_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """One card per city: latest weather labels and its station's first air reading.

    Built from two per-key aggregations (latest weather per city, first
    reading per station) and joins of results that have one row per city
    or station.
    """
    weather = table(spark, source_dir, "weather_readings")
    air = table(spark, source_dir, "air_readings")
    aliases = table(spark, source_dir, "city_aliases")
    newest = L.latest(weather).select("city", "temperature", "humidity")
    firsts = L.first_stored(air).select(F.col("city").alias("_station"), "aqi", "pm25", "pm10")
    cards = L.with_station(newest, aliases).join(firsts, F.col("station") == F.col("_station"), "left")
    return cards.select(
        "city",
        label(F.col("temperature"), " °C", NO_WEATHER).alias("temperature_label"),
        label(F.col("humidity"), "%", NO_WEATHER).alias("humidity_label"),
        "station",
        *[label(F.col(c), "", NO_AIR).alias(f"{c}_label") for c in ("aqi", "pm25", "pm10")],
    )


def one_city_lookups(spark: SparkSession, source_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Newest weather, weather history and air readings of one city, as the three routes of an API need them.

    ``lookup`` names the route: ``weather``, ``history`` (``pos`` counts from the
    newest reading) and ``air_quality``, the readings of the city's station.
    An unknown or NULL city gives no rows.
    """
    history = L.history(L.for_city(table(spark, source_dir, "weather_readings"), city))
    asked = spark.createDataFrame([(city,)], "city string").where(F.col("city").isNotNull())
    station = L.with_station(asked, table(spark, source_dir, "city_aliases")).select("station").first()
    air = L.for_city(table(spark, source_dir, "air_readings"), station["station"] if station else None)
    weather = [F.col(c) for c in ("temperature", "humidity")] + [F.lit(None).cast("double").alias(c) for c in ("aqi", "pm25", "pm10")]
    routes = [
        (history.where("pos = 1"), "weather", F.col("pos").cast("int"), weather),
        (history, "history", F.col("pos").cast("int"), weather),
        (air, "air_quality", F.lit(None).cast("int"),
         [F.lit(None).cast("double").alias(c) for c in ("temperature", "humidity")] + [F.col(c) for c in ("aqi", "pm25", "pm10")]),
    ]
    found = [rows.select(F.lit(name).alias("lookup"), pos.alias("pos"), "id", "city", *values, "timestamp")
             for rows, name, pos, values in routes]
    return found[0].unionByName(found[1]).unionByName(found[2])
