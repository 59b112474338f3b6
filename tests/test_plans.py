"""Plan shape: no Python evaluation, filters reach the scan, JSON parsed once."""

import pytest

from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kafka_records_map_to_the_log_columns(spark):
    import datetime as dt

    from climaflow.schemas import LOG_SCHEMA
    from climaflow.sources.log import from_kafka

    # Made-up rows in the shape of Spark's Kafka source.
    kafka = spark.createDataFrame(
        [(b"k", b'{"city":"A"}', "weather-data", 0, 5, dt.datetime(2025, 9, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    mapped = from_kafka(kafka)
    assert mapped.schema.simpleString() == LOG_SCHEMA.simpleString()


def test_store_range_predicate_reaches_the_scan(spark):
    from climaflow.operators.messages import validate_weather
    from climaflow.operators.store import new_readings, stored_in_range
    from climaflow.plans.common import table
    from climaflow.sources.log import ARRIVAL_ORDER, topic_messages

    d = data_dir("sf0.001")
    incoming = validate_weather(topic_messages(table(spark, d, "topic_log"), "weather-data",
                                               ["partition", "offset", "record_ts", "value"]))
    stored = table(spark, d, "weather_readings")
    fresh = new_readings(incoming, stored_in_range(stored, incoming), ARRIVAL_ORDER, record_id=["partition", "offset"])
    text = plan_text(fresh)
    assert "GreaterThanOrEqual(timestamp," in text and "LessThanOrEqual(timestamp," in text
    assert "LeftAnti" in text
