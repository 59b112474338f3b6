"""Table schemas, topic names and feed descriptions shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Topic names of the two feeds in the message log.
WEATHER_TOPIC = "weather-data"
AIR_TOPIC = "air-quality-data"
FEED_TOPICS = {"weather": WEATHER_TOPIC, "air": AIR_TOPIC}

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("requested_city", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

AIR_READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

ALIAS_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("station", T.StringType())]
)

# The typed record an air message decodes to.  Unknown JSON fields are ignored.
AIR_MESSAGE_TYPE = T.StructType(
    [
        T.StructField("city", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("aqi", T.DoubleType()),
        T.StructField(
            "iaqi",
            T.StructType(
                [
                    T.StructField("pm25", T.StructType([T.StructField("v", T.DoubleType())])),
                    T.StructField("pm10", T.StructType([T.StructField("v", T.DoubleType())])),
                ]
            ),
        ),
        T.StructField(
            "time",
            T.StructType([T.StructField("iso", T.StringType()), T.StructField("v", T.LongType())]),
        ),
    ]
)


@dataclass(frozen=True)
class Feed:
    """What distinguishes the two feeds: topic, store schema and averaged measure."""

    name: str
    topic: str
    store_schema: T.StructType
    measure: str

    @property
    def measures(self) -> list[str]:
        return [f.name for f in self.store_schema.fields if f.name not in ("id", "city", "timestamp")]

    @property
    def avg_column(self) -> str:
        return f"avg_{self.measure}"


WEATHER = Feed("weather", WEATHER_TOPIC, WEATHER_READING_SCHEMA, "temperature")
AIR = Feed("air", AIR_TOPIC, AIR_READING_SCHEMA, "aqi")
FEEDS = {"weather": WEATHER, "air": AIR}
