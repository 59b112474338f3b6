"""The message log: a landed copy of the broker topics.

Each record is identified by ``(topic, partition, offset)``.  A landing
batch may have been written twice, so whole rows can repeat; the copies are
identical.  Functions here read the log, collapse those copies and replay
both feeds in arrival order.  In production the same columns come from
Spark's Kafka source (``format("kafka")``); files stand in for it offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.operators.ordering import number_rows
from climaflow.schemas import AIR_TOPIC, LOG_SCHEMA, WEATHER_TOPIC

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["record_ts", "partition", "offset"]


def from_kafka(records: DataFrame) -> DataFrame:
    """Spark's Kafka source columns as the log's columns (its ``timestamp`` is the broker time)."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"), "key", "value"
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The log with its fixed columns.

    ``fmt="kafka"`` reads a broker instead (``options`` then carry
    ``kafka.bootstrap.servers`` and ``subscribe``); that branch needs the
    Kafka connector on the classpath.
    """
    if fmt == "kafka":
        return from_kafka(spark.read.format("kafka").options(**(options or {})).load())
    return spark.read.schema(LOG_SCHEMA).options(**(options or {})).format(fmt).load(path)


def topic_messages(log: DataFrame, topic: str, columns: list[str] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Records of one topic (exact name), projected early so the scan prunes columns.

    Parsing JSON is the costly step that follows.  A log that lies in one large
    file can be dealt over ``partitions`` tasks first.
    """
    cols = columns or [f.name for f in LOG_SCHEMA.fields]
    records = log.where(F.col("topic") == F.lit(topic)).select(*cols)
    return records.repartition(partitions) if partitions else records


def collapse_copies(df: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """One row per record id.

    Call it after projecting to the columns a job needs: copies are
    identical, so projecting first is safe and shuffles fewer bytes.
    """
    return df.dropDuplicates(record_id or [c for c in RECORD_ID if c in df.columns])


def distinct_records(log: DataFrame) -> DataFrame:
    """Every record once, with all six columns."""
    return collapse_copies(log, RECORD_ID)


def replay_feeds(log: DataFrame) -> DataFrame:
    """Both feed topics as one batch, tagged by topic, with ``seq`` in arrival order.

    Arrival order is ``record_ts``, then topic, partition and offset; Kafka
    has no order across partitions, so the broker time decides.
    """
    feeds = log.where(F.col("topic").isin(WEATHER_TOPIC, AIR_TOPIC)).select(
        "topic", "partition", "offset", "record_ts", "value"
    )
    once = collapse_copies(feeds, RECORD_ID)
    order = [F.col(c).asc() for c in ("record_ts", "topic", "partition", "offset")]
    return number_rows(once, order, name="seq")


def publish(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
            options: dict | None = None) -> None:
    """Appends unkeyed messages (``value`` bytes) to a topic or its folder.

    With ``fmt="kafka"`` the rows go to the broker through Spark's Kafka
    sink; otherwise they are appended as files under ``target``.
    """
    out = messages.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
    else:
        out.write.mode("append").format(fmt).save(target)
