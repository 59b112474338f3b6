"""Jobs over landed provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaflow.operators import responses as P
from climaflow.plans.common import table


def normalize_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted weather responses mapped to city, temperature, humidity and timestamp."""
    return P.normalize_weather(table(spark, source_dir, "weather_responses"))


def unwrap_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted air responses with their station object as JSON text."""
    return P.unwrap_air(table(spark, source_dir, "air_responses"))


def response_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed response the pollers skip, with its feed and cause."""
    return P.response_failures(table(spark, source_dir, "weather_responses"),
                               table(spark, source_dir, "air_responses"))
