"""Daily averages: the batch refresh of both daily tables and the reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climaflow.functions.dates import utc_date
from climaflow.operators import lookups as L
from climaflow.operators.reports import daily_json, daily_report
from climaflow.operators.rollups import daily_average
from climaflow.plans.common import table
from climaflow.session import run_folder
from climaflow.sources.tables import preview, read_daily, replace_table

DAILY_WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("city", T.StringType()),
    T.StructField("avg_temperature", T.DoubleType()),
])
DAILY_AIR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("city", T.StringType()),
    T.StructField("avg_aqi", T.DoubleType()),
])

DEFAULT_ZONE = "America/Santiago"


def daily_avg_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean temperature per UTC date and city over the stored weather readings."""
    return daily_average(table(spark, source_dir, "weather_readings"), "temperature")


def daily_avg_temperature_zoned(spark: SparkSession, source_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean temperature per local date (in ``zone``) and city."""
    return daily_average(table(spark, source_dir, "weather_readings"), "temperature", zone=zone)


def daily_avg_aqi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean AQI per UTC date and station over the stored air readings."""
    return daily_average(table(spark, source_dir, "air_readings"), "aqi")


def recent_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten newest daily mean temperature rows (rows, not days)."""
    return L.recent(daily_avg_temperature(spark, source_dir), 10)


def recent_daily_air_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten newest daily mean AQI rows (rows, not days)."""
    return L.recent(daily_avg_aqi(spark, source_dir), 10)


def refresh_daily_tables(spark: SparkSession, weather: DataFrame, air: DataFrame, weather_target: str,
                         air_target: str, show: bool = True) -> tuple[DataFrame, DataFrame]:
    """Recomputes both daily tables, replaces them and previews what was written.

    Each result is computed once and written; the preview reads the written
    table instead of recomputing the aggregation.
    """
    replace_table(daily_average(weather, "temperature"), weather_target)
    replace_table(daily_average(air, "aqi"), air_target)
    w = read_daily(spark, weather_target, DAILY_WEATHER_SCHEMA)
    a = read_daily(spark, air_target, DAILY_AIR_SCHEMA)
    preview(w, 20, show)
    preview(a, 20, show)
    return w, a


def daily_averages_refresh(spark: SparkSession, source_dir: str, show: bool = True) -> DataFrame:
    """Batch job: replace both daily tables and return them as ``(feed, date, city, avg_value)``."""
    run = run_folder(spark, "daily-refresh")
    w, a = refresh_daily_tables(spark, table(spark, source_dir, "weather_readings"),
                                table(spark, source_dir, "air_readings"),
                                f"{run}/daily_avg_weather", f"{run}/daily_avg_air_quality", show)
    weather = w.select(F.lit("weather").alias("feed"), "date", "city", F.col("avg_temperature").alias("avg_value"))
    air = a.select(F.lit("air").alias("feed"), "date", "city", F.col("avg_aqi").alias("avg_value"))
    return weather.unionByName(air)


def daily_table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the daily weather table and returns it read back."""
    run = run_folder(spark, "daily-overwrite")
    target = f"{run}/daily_avg_weather"
    replace_table(daily_avg_temperature(spark, source_dir), target)
    return read_daily(spark, target, DAILY_WEATHER_SCHEMA)


def result_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 20 rows of the daily mean temperature result, for inspection."""
    return preview(daily_avg_temperature(spark, source_dir), 20, show=False)


def daily_weather_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean temperatures as report text: ISO date, city and two-decimal mean."""
    return daily_report(daily_avg_temperature(spark, source_dir), "avg_temperature")


def export_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both daily tables as positional JSON lists ``[date, city, mean]``."""
    w = daily_json(daily_avg_temperature(spark, source_dir), "avg_temperature", "weather")
    a = daily_json(daily_avg_aqi(spark, source_dir), "avg_aqi", "air")
    return w.unionByName(a)


def daily_weather_with_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and UTC date: mean temperature beside the mean AQI of the city's station.

    Both sides are aggregated first (one row per date and city or station),
    so the join moves daily rows, never readings.
    """
    weather = table(spark, source_dir, "weather_readings").where(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    air = table(spark, source_dir, "air_readings")
    daily_w = daily_average(weather, "temperature")
    daily_a = (air.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
               .select(utc_date(F.col("timestamp")).alias("_date"), F.col("city").alias("_station"), "aqi")
               .groupBy("_date", "_station").agg(F.avg("aqi").alias("avg_aqi")))
    with_station = L.with_station(daily_w, table(spark, source_dir, "city_aliases"))
    joined = with_station.join(
        daily_a, (F.col("date") == F.col("_date")) & (F.col("station") == F.col("_station")), "left")
    return joined.select("date", "city", "station", "avg_temperature", "avg_aqi")


def refresh_daily_dates(spark: SparkSession, store, batches: list[str], target: str) -> DataFrame:
    """Recomputes only the dates that store ``batches`` touched and replaces those days in ``target``.

    For a large store, re-aggregating all history on every refresh costs a
    full scan.  Here the new batches give the touched UTC dates (a small
    set) and their time range; the store scan is limited to that range, the
    affected (date, city) groups are recomputed over all their stored rows,
    and only those date partitions of the daily table (written partitioned
    by ``date``) are replaced.  Because stores are append-only, every other
    day is unchanged.  Returns the refreshed days.
    """
    feed = store.feed
    fresh = store.appended(spark, batches)
    touched = fresh.select(utc_date(F.col("timestamp")).alias("date")).distinct()
    stats = fresh.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
                      F.count(F.lit(1)).alias("n"), F.count("timestamp").alias("timed")).first()
    if stats is None or stats["n"] == 0:
        return spark.read.parquet(target).where(F.lit(False))
    ts = F.col("timestamp")
    scope = F.lit(False)
    if stats["lo"] is not None:
        first_day = stats["lo"] // 86400 * 86400
        last_day = stats["hi"] // 86400 * 86400 + 86399
        scope = ts.between(F.lit(first_day), F.lit(last_day))
    if stats["timed"] < stats["n"]:
        scope = scope | ts.isNull()  # new rows without a time change the NULL-date group
    window = store.read(spark).where(scope)
    daily = daily_average(window, feed.measure)
    affected = daily.join(touched, daily["date"].eqNullSafe(touched["date"]), "left_semi")
    (affected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(target))
    refreshed = spark.read.parquet(target)
    return refreshed.join(touched, refreshed["date"].eqNullSafe(touched["date"]), "left_semi")
