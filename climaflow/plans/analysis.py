"""Jobs that relate the feeds: air at the time of a weather reading, episodes, forecasts, corrections, neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.functions import json_fields as J
from climaflow.functions.dates import offset_seconds, utc_date
from climaflow.operators import messages as M
from climaflow.operators import responses as R
from climaflow.operators.filtering import keep_rows
from climaflow.operators.forecasts import nearby_estimates, next_day_forecasts
from climaflow.operators.lookups import with_station
from climaflow.operators.nearest import nearest_places
from climaflow.operators.rollups import daily_average
from climaflow.operators.timeline import episodes_above, with_latest_before
from climaflow.plans.common import table
from climaflow.schemas import AIR_TOPIC, WEATHER_TOPIC
from climaflow.session import materialize
from climaflow.sources.log import ARRIVAL_ORDER, collapse_copies, topic_messages

_MESSAGE = [*ARRIVAL_ORDER, "value"]


def _first_arrived(rows: DataFrame, measures: list[str]) -> DataFrame:
    """The measures of the first message to arrive for each city and time; landing copies change nothing."""
    dated = rows.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    first = F.min_by(F.struct(*measures), F.struct(*ARRIVAL_ORDER)).alias("_first")
    return dated.groupBy("city", "timestamp").agg(first).select("city", "timestamp", "_first.*")


def weather_with_latest_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every weather reading with its station's latest air reading at that moment, in UTC.

    Air messages carry the station's wall-clock time; their zone offset turns
    it into UTC, and messages without a readable one are left out.
    """
    log = table(spark, source_dir, "topic_log")
    weather = _first_arrived(M.validate_weather(topic_messages(log, WEATHER_TOPIC, _MESSAGE)), ["temperature", "humidity"])
    checked = M.accepted(M.check_air(topic_messages(log, AIR_TOPIC, _MESSAGE), extra={"tz": "$.time.tz"}))
    utc = checked.withColumn("timestamp", F.col("timestamp") - offset_seconds(F.col("tz").try_cast("string")))
    air = _first_arrived(utc, ["aqi", "pm25", "pm10"])
    # Both are read several times below; stored, their messages are parsed once.
    events = materialize(air.select(F.col("city").alias("station"), "timestamp", F.col("timestamp").alias("air_timestamp"),
                                    "aqi", "pm25", "pm10"))
    placed = materialize(with_station(weather, table(spark, source_dir, "city_aliases")))
    return with_latest_before(placed, events, "station", "timestamp", ["air_timestamp", "aqi", "pm25", "pm10"]).select(
        "city", "timestamp", "temperature", "humidity", "station", "air_timestamp", "aqi", "pm25", "pm10")


def unhealthy_air_episodes(spark: SparkSession, source_dir: str, limit: float = 100, max_gap: int = 86_400) -> DataFrame:
    """Each station's unbroken stretches of readings with an AQI above ``limit``.

    Two neighbours of a stretch lie at most ``max_gap`` seconds apart.  Of
    readings for the same station and time the first stored one counts.
    """
    air = table(spark, source_dir, "air_readings").where("city IS NOT NULL AND aqi IS NOT NULL AND timestamp IS NOT NULL")
    once = air.groupBy("city", "timestamp").agg(F.min_by("aqi", "id").alias("aqi"))
    return episodes_above(once, "aqi", limit, max_gap).withColumnRenamed("peak", "peak_aqi")


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the provider's daily pollutant forecasts against stored readings, by days ahead.

    Repeated polls carry the same forecasts, so equal ones are counted before
    they meet the day's measured mean.
    """
    msgs = topic_messages(table(spark, source_dir, "topic_log"), AIR_TOPIC, ["partition", "offset", "value"])
    checked = M.accepted(M.check_air(msgs, extra={"daily": "$.forecast.daily"}))
    dated = keep_rows(checked, F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("daily").isNotNull(),
                      ["partition", "offset", "city", "timestamp", "daily"])
    items = F.explode(F.try_variant_get("daily", "$", "array<variant>")).alias("_item")
    entries = collapse_copies(dated, ["partition", "offset"]).select("city", utc_date(F.col("timestamp")).alias("_made"), items)

    def part(name: str) -> tuple[Column, Column]:
        value = J.field(F.col("_item"), f"$.{name}")
        return value, J.kind(value)

    day = J.string_value(*part("day"))
    read = entries.select("city", "_made", J.string_value(*part("pol")).alias("pollutant"), J.number_value(*part("avg")).alias("_avg"),
                          F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date")).alias("_day"))
    ahead = F.date_diff("_day", "_made")
    forecasts = keep_rows(read.withColumn("lead_days", ahead), F.col("pollutant").isin("pm25", "pm10") & F.col("_avg").isNotNull()
                          & (F.col("lead_days") >= 0)).groupBy("city", "_day", "pollutant", "lead_days", "_avg").agg(
        F.count(F.lit(1)).alias("_n"))

    air = table(spark, source_dir, "air_readings").select("city", utc_date(F.col("timestamp")).alias("_day"), "pm25", "pm10")
    means = air.groupBy("city", "_day").agg(F.avg("pm25").alias("pm25"), F.avg("pm10").alias("pm10"))
    error = F.col("_avg") - F.when(F.col("pollutant") == "pm25", F.col("pm25")).otherwise(F.col("pm10"))
    compared = forecasts.join(means, ["city", "_day"]).withColumn("_error", error).where(F.col("_error").isNotNull())
    total = F.sum("_n")
    return compared.groupBy("pollutant", "lead_days").agg(
        total.alias("forecasts"), (F.sum(F.abs("_error") * F.col("_n")) / total).alias("mean_abs_error"),
        (F.sum(F.col("_error") * F.col("_n")) / total).alias("bias"))


def missed_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures that a later message corrected or filled in after the first had been stored.

    Storage keeps the first message for a city and time; ``last_value`` is the
    last value that the provider sent for them.
    """
    log, order, parts = table(spark, source_dir, "topic_log"), F.struct(*ARRIVAL_ORDER), []
    for feed, topic, check, measures in (("weather", WEATHER_TOPIC, M.validate_weather, ["temperature", "humidity"]),
                                         ("air", AIR_TOPIC, M.validate_air, ["aqi", "pm25", "pm10"])):
        rows = check(topic_messages(log, topic, _MESSAGE)).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        ends = [x for m in measures for x in (F.min_by(m, order).alias(f"_first_{m}"),
                                              F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(f"_last_{m}"))]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_first_{m}").alias("kept_value"),
                                   F.col(f"_last_{m}").alias("last_value")) for m in measures])
        parts.append(rows.groupBy("city", "timestamp").agg(*ends).select(F.lit(feed).alias("feed"), "city", "timestamp", F.inline(pairs)))
    return parts[0].unionByName(parts[1]).where(F.col("last_value").isNotNull() & ~F.col("kept_value").eqNullSafe(F.col("last_value")))


def _located(accepted: DataFrame, name: Column) -> DataFrame:
    """Each name's latest valid coordinates in degrees."""
    lat, lon = (J.number_value(F.col(c), J.kind(F.col(c))).alias(c) for c in ("lat", "lon"))
    read = accepted.select("seq", name.alias("name"), lat, lon)
    valid = F.col("name").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return keep_rows(read, valid).groupBy("name").agg(F.max_by(F.struct("lat", "lon"), "seq").alias("_at")).select("name", "_at.*")


def _cities_and_stations(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Weather cities and air stations with the coordinates that their providers sent."""
    weather = R.check_weather_responses(table(spark, source_dir, "weather_responses"), {"lat": "$.coord.lat", "lon": "$.coord.lon"})
    air = R.check_air_responses(table(spark, source_dir, "air_responses"), {
        "name": "$.data.city.name", "lat": "$.data.city.geo[0]", "lon": "$.data.city.geo[1]"})
    met = F.col("cause").isNull()
    cities = _located(keep_rows(weather, met, ["seq", "city", "lat", "lon"]), F.col("city"))
    stations = _located(keep_rows(air, met, ["seq", "name", "lat", "lon"]), J.string_value(F.col("name"), J.kind(F.col("name"))))
    return cities, stations


def nearest_air_stations(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Every weather city's ``n`` nearest air stations, and whether the alias table maps the city to them."""
    cities, stations = _cities_and_stations(spark, source_dir)
    near = nearest_places(cities, stations, n).withColumnsRenamed({"name": "city", "other": "station"})
    aliases = table(spark, source_dir, "city_aliases").withColumn("mapped", F.lit(True))
    return near.join(aliases, ["city", "station"], "left").select(
        "city", "rank", "station", "distance_km", F.coalesce("mapped", F.lit(False)).alias("mapped"))


def city_air_estimates(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Every weather city's AQI on each date, estimated from the ``n`` nearest stations that measured on it."""
    cities, stations = map(materialize, _cities_and_stations(spark, source_dir))
    daily = daily_average(table(spark, source_dir, "air_readings"), "aqi", name="value")
    return nearby_estimates(cities, stations, daily, n).select(
        "date", F.col("name").alias("city"), F.col("estimate").alias("estimated_aqi"), "nearest_km")


def next_day_aqi(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Every station's mean AQI of the day to come, and what would have been forecast for the last ``days`` days."""
    daily = daily_average(table(spark, source_dir, "air_readings"), "aqi", name="value").where(
        "date IS NOT NULL AND city IS NOT NULL AND value IS NOT NULL")
    return next_day_forecasts(daily, days).select(
        "date", "city", F.col("predicted").alias("predicted_aqi"), F.col("actual").alias("actual_aqi"))
