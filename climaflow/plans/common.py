"""Reading the landed tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaflow.schemas import (AIR_READING_SCHEMA, ALIAS_SCHEMA, RESPONSE_SCHEMA,
                               WEATHER_READING_SCHEMA)
from climaflow.sources.log import read_log

_SCHEMAS = {
    "weather_readings": WEATHER_READING_SCHEMA,
    "air_readings": AIR_READING_SCHEMA,
    "city_aliases": ALIAS_SCHEMA,
    "weather_responses": RESPONSE_SCHEMA,
    "air_responses": RESPONSE_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table with its declared schema (columns in declared order)."""
    if name == "topic_log":
        return read_log(spark, table_path(source_dir, name))
    schema = _SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))
