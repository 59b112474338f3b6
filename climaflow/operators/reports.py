"""Report columns and exports: widget labels, two-decimal daily means, JSON rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.functions.text import json_list, json_object, label, two_decimals

# Text the dashboard widgets show for a missing value: weather, then air quality.
NO_WEATHER = "N/A"
NO_AIR = "No data available"


def weather_labels(readings: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """``temperature_label`` (``21.5 °C``) and ``humidity_label`` (``55%``); NULL gives ``N/A``.

    ``zero_is_missing=True`` also shows zero as missing, as a truthiness
    test in a widget would.
    """
    return readings.select(
        "id",
        label(F.col("temperature"), " °C", NO_WEATHER, zero_is_missing).alias("temperature_label"),
        label(F.col("humidity"), "%", NO_WEATHER, zero_is_missing).alias("humidity_label"),
    )


def air_labels(readings: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """AQI, PM2.5 and PM10 as text; NULL gives ``No data available``."""
    return readings.select(
        "id",
        *[label(F.col(c), "", NO_AIR, zero_is_missing).alias(f"{c}_label") for c in ("aqi", "pm25", "pm10")],
    )


def daily_report(daily: DataFrame, mean: str = "avg_temperature", date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """``date_text``, ``city`` and ``avg_text`` (two decimals) of a daily mean table."""
    return daily.select(
        F.date_format("date", date_pattern).alias("date_text"),
        "city",
        two_decimals(F.col(mean)).alias("avg_text"),
    )


def json_rows(readings: DataFrame, key: str = "id") -> DataFrame:
    """``(key, json)``: each row as a JSON object named by column; NULLs written as null."""
    return readings.select(key, json_object(*readings.columns).alias("json"))


def daily_json(daily: DataFrame, mean: str, feed: str) -> DataFrame:
    """Daily rows as positional lists ``[date, city, mean]``, as the aggregate routes return them."""
    return daily.select(
        F.lit(feed).alias("feed"),
        "date",
        "city",
        json_list(F.date_format("date", "yyyy-MM-dd"), F.col("city"), F.col(mean)).alias("json"),
    )
