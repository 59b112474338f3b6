"""Jobs over one stored reading table: dates, labels, exports, de-duplication, scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.functions.dates import local_date
from climaflow.operators import reports as R
from climaflow.operators.ordering import first_per_key
from climaflow.plans.common import table, table_path
from climaflow.schemas import WEATHER_READING_SCHEMA
from climaflow.sources.tables import read_table


def reading_date(spark: SparkSession, source_dir: str, zone: str = "UTC") -> DataFrame:
    """Calendar date of each stored weather reading in ``zone``."""
    readings = table(spark, source_dir, "weather_readings")
    return readings.select("id", local_date(F.col("timestamp"), zone).alias("date"))


def weather_labels(spark: SparkSession, source_dir: str, zero_is_missing: bool = False) -> DataFrame:
    """Temperature and humidity labels of every stored weather reading."""
    return R.weather_labels(table(spark, source_dir, "weather_readings"), zero_is_missing)


def air_quality_labels(spark: SparkSession, source_dir: str, zero_is_missing: bool = False) -> DataFrame:
    """AQI, PM2.5 and PM10 labels of every stored air reading."""
    return R.air_labels(table(spark, source_dir, "air_readings"), zero_is_missing)


def export_json_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored weather readings as one JSON object per row."""
    return R.json_rows(table(spark, source_dir, "weather_readings"))


def dedupe_first_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first stored weather reading per (city, timestamp), in id order."""
    return first_per_key(table(spark, source_dir, "weather_readings"), ["city", "timestamp"], ["id"], row_id=["id"])


def dedupe_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first stored weather reading per timestamp alone, across cities.

    A unique constraint on the timestamp alone behaves like this: of two
    cities reporting in the same second, only the first stored survives.
    """
    return first_per_key(table(spark, source_dir, "weather_readings"), ["timestamp"], ["id"], row_id=["id"])


def reading_table_scan(spark: SparkSession, source_dir: str, id_ranges: int = 4) -> DataFrame:
    """The whole weather store read as ``id_ranges`` parallel ranges of its id."""
    return read_table(spark, table_path(source_dir, "weather_readings"), id_ranges=id_ranges,
                      schema=WEATHER_READING_SCHEMA)
