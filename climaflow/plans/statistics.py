"""Jobs that describe readings: percentiles, fair means, outliers, influences, names that may belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.functions import json_fields as J
from climaflow.functions.dates import offset_seconds, utc_date
from climaflow.operators import messages as M
from climaflow.operators import statistics as S
from climaflow.operators.filtering import keep_rows
from climaflow.operators.nearest import nearest_distances
from climaflow.operators.similar_names import plain_form, similar_names
from climaflow.plans.analysis import weather_with_latest_air
from climaflow.plans.common import table
from climaflow.schemas import AIR_TOPIC
from climaflow.session import materialize, run_folder
from climaflow.sources.log import ARRIVAL_ORDER, collapse_copies, topic_messages

MEASURES = {"weather": ["temperature", "humidity"], "air": ["aqi", "pm25", "pm10"]}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def measure_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of every measure per place and month, merged from stored daily summaries."""
    parts = [S.long_form(table(spark, source_dir, f"{feed}_readings"), measures, ["city", "timestamp"])
             for feed, measures in MEASURES.items()]
    stored = f"{run_folder(spark, 'daily-summaries')}/summaries"
    S.daily_summaries(parts[0].unionByName(parts[1])).write.parquet(stored)
    return S.period_percentiles(spark.read.parquet(stored), F.trunc("date", "month"), "month", PERCENTILES)


def _once(spark: SparkSession, source_dir: str, feed: str, measure: str) -> DataFrame:
    """The first stored value for each city and time."""
    rows = table(spark, source_dir, f"{feed}_readings").where(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col(measure).isNotNull())
    return rows.groupBy("city", "timestamp").agg(F.min_by(measure, "id").alias("value"))


def time_weighted_daily_means(spark: SparkSession, source_dir: str, max_hold: int = S.DAY) -> DataFrame:
    """Daily mean temperature and AQI in which each reading counts for as long as it held."""
    parts = [S.time_weighted_means(_once(spark, source_dir, feed, measure), "value", max_hold).withColumn("feed", F.lit(feed))
             for feed, measure in (("weather", "temperature"), ("air", "aqi"))]
    return parts[0].unionByName(parts[1]).select("feed", "date", "city", "mean_value", "covered_seconds")


def unusual_readings(spark: SparkSession, source_dir: str, limit: float = 5) -> DataFrame:
    """Temperatures and AQI values far from what is usual for their place, month and hour of day."""
    columns = ["id", "city", "timestamp"]
    values = S.long_form(table(spark, source_dir, "weather_readings"), ["temperature"], columns).unionByName(
        S.long_form(table(spark, source_dir, "air_readings"), ["aqi"], columns))
    placed = values.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()).withColumns({
        "_month": F.trunc(utc_date(F.col("timestamp")), "month"), "_hour": F.floor(F.pmod(F.col("timestamp"), F.lit(S.DAY)) / 3600)})
    return S.outliers(placed, ["measure", "city", "_month", "_hour"], limit).select(
        "measure", "id", "city", "timestamp", "value", "usual", "spread", "readings")


def weather_air_regression(spark: SparkSession, source_dir: str, least: int = 30) -> DataFrame:
    """How each station's AQI changes with temperature and humidity, and how much of it they explain."""
    rows = weather_with_latest_air(spark, source_dir).where("temperature IS NOT NULL AND humidity IS NOT NULL AND aqi IS NOT NULL")
    return S.regression(rows, "station", "aqi", "temperature", "humidity", least).withColumnsRenamed(
        {"per_first": "per_degree", "per_second": "per_percent"})


def suggested_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose name nearly equals that of a city without air data, or one of their comma-separated parts does."""
    def names(feed: str) -> DataFrame:
        return table(spark, source_dir, f"{feed}_readings").where(F.col("city").isNotNull()).select("city").distinct()

    stations = materialize(names("air"))
    cities = names("weather").join(table(spark, source_dir, "city_aliases"), "city", "left_anti").join(stations, "city", "left_anti")
    asked = cities.select(F.col("city").alias("id"), plain_form(F.col("city")).alias("text"))
    whole = stations.select(F.col("city").alias("id"), F.explode(F.concat(F.array("city"), F.split("city", ","))).alias("text"))
    offered = whole.select("id", plain_form(F.col("text")).alias("text"))
    return similar_names(asked, offered).withColumnsRenamed({"name": "city", "other": "station"})


def stations_moving_together(spark: SparkSession, source_dir: str, hours: int = 6, neighbours: int = 3) -> DataFrame:
    """Correlation of each station's hourly AQI with its neighbours' up to ``hours`` earlier and later."""
    msgs = topic_messages(table(spark, source_dir, "topic_log"), AIR_TOPIC, [*ARRIVAL_ORDER, "value"])
    checked = M.accepted(M.check_air(msgs, extra={"tz": "$.time.tz", "_lat": "$.city.geo[0]", "_lon": "$.city.geo[1]"}))
    lat, lon = (J.number_value(F.col(c), J.kind(F.col(c))).alias(c[1:]) for c in ("_lat", "_lon"))
    read = checked.select(*ARRIVAL_ORDER, F.col("city").alias("name"), "aqi", lat, lon,
                          (F.col("timestamp") - offset_seconds(F.col("tz").try_cast("string"))).alias("time"))
    valid = (F.col("name").isNotNull() & F.col("aqi").isNotNull() & F.col("time").isNotNull()
             & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    rows = materialize(collapse_copies(keep_rows(read, valid), ["partition", "offset"]))
    places = materialize(rows.groupBy("name").agg(F.max_by(F.struct("lat", "lon"), F.struct(*ARRIVAL_ORDER)).alias("_at")).select(
        "name", "_at.*"))
    pairs = materialize(nearest_distances(places, neighbours).withColumnsRenamed({"name": "station", "other": "neighbour"}))
    hourly = materialize(rows.groupBy(F.col("name").alias("station"), F.floor(F.col("time") / 3600).alias("hour")).agg(F.avg("aqi").alias("value")))
    return S.lagged_correlations(hourly, pairs, range(-hours, hours + 1))
