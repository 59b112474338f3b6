"""Ingestion jobs: validate, de-duplicate and append readings to the stores.

The consumer of the message log and the pollers' publish step, as batch
jobs.  The same :func:`ingest_messages` runs inside the streaming consumer's
``foreachBatch``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.operators import messages as M
from climaflow.operators.filtering import keep_rows
from climaflow.operators.lookups import recent
from climaflow.operators.responses import (check_air_responses, check_weather_responses,
                                           normalize_weather, unwrap_air)
from climaflow.operators.rollups import daily_average
from climaflow.operators.store import new_readings, stored_in_range, with_ids
from climaflow.plans.common import table, table_path
from climaflow.schemas import AIR, WEATHER, WEATHER_TOPIC, AIR_TOPIC, Feed
from climaflow.session import run_folder
from climaflow.sources.log import ARRIVAL_ORDER, publish, topic_messages
from climaflow.sources.tables import ReadingStore

RECORD = ["partition", "offset"]


def _check(feed: Feed, messages: DataFrame) -> DataFrame:
    return M.check_weather(messages) if feed.name == "weather" else M.check_air(messages)


def ingest_messages(spark: SparkSession, messages: DataFrame, feed: Feed, store: ReadingStore,
                    quarantine: str | None, batch: str, key: tuple[str, ...] = ("city", "timestamp"),
                    after: int | None = None) -> DataFrame:
    """Validates one feed's messages, appends the new readings and quarantines rejects.

    ``messages`` holds ``partition, offset, record_ts, value`` of the feed's
    topic, possibly with landing copies.  A message is new when strict
    validation accepts it and neither the store nor an earlier message
    (arrival order ``record_ts, partition, offset``) has its (city,
    timestamp).  New rows get ids after the store's largest id, in arrival
    order.  Writing batch ``batch`` again replaces its earlier output, so a
    retried batch stores nothing twice.  ``key=("timestamp",)`` keeps one
    reading per second across all cities, like a unique constraint on the
    time alone.  ``after`` is the largest id stored before this batch when
    the caller already knows it (a running consumer); otherwise it is read
    from the store's id marks.  Returns the appended rows.
    """
    checked = _check(feed, messages.select("partition", "offset", "record_ts", "value"))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine is not None:
            bad = M.rejected(checked).select(F.lit(feed.topic).alias("topic"), "partition", "offset", "reason")
            bad.dropDuplicates(RECORD).write.mode("overwrite").parquet(f"{quarantine}/feed={feed.name}/batch={batch}")
        accepted = M.accepted(checked)
        stored = store.read(spark, exclude_batch=batch)
        fresh = new_readings(accepted, stored_in_range(stored, accepted), ARRIVAL_ORDER, key=list(key),
                             record_id=RECORD)
        start = after if after is not None else store.last_id(spark, exclude_batch=batch)
        rows = with_ids(fresh, ARRIVAL_ORDER, start)
        target = store.append(rows, batch)
    finally:
        checked.unpersist()
    return spark.read.schema(feed.store_schema).parquet(target)


def _ingest_log(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    run = run_folder(spark, f"ingest-{feed.name}")
    store = ReadingStore(feed, appends=f"{run}/store", base=[table_path(source_dir, f"{feed.name}_readings")])
    store.ensure(spark)
    log = table(spark, source_dir, "topic_log")
    messages = topic_messages(log, feed.topic, ["partition", "offset", "record_ts", "value"])
    return ingest_messages(spark, messages, feed, store, f"{run}/quarantine", "log")


def ingest_weather_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch consumer for the weather feed: the readings it appends to the weather store."""
    return _ingest_log(spark, source_dir, WEATHER)


def ingest_air_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch consumer for the air feed: the readings it appends to the air store."""
    return _ingest_log(spark, source_dir, AIR)


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather messages whose (city, timestamp) is not stored yet; the first arrival wins."""
    log = table(spark, source_dir, "topic_log")
    messages = topic_messages(log, WEATHER_TOPIC, ["partition", "offset", "record_ts", "value"])
    accepted = M.validate_weather(messages)
    fresh = new_readings(accepted, table(spark, source_dir, "weather_readings"), ARRIVAL_ORDER, record_id=RECORD)
    return fresh.select("partition", "offset", "city", "temperature", "humidity", "timestamp")


def recent_daily_from_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """From raw weather messages to the ten most recent daily mean temperatures.

    Validate, keep the first arrival per (city, timestamp), average per UTC
    date and city, and keep the ten newest rows.
    """
    log = table(spark, source_dir, "topic_log")
    messages = topic_messages(log, WEATHER_TOPIC, ["partition", "offset", "record_ts", "value"])
    firsts = new_readings(M.validate_weather(messages), None, ARRIVAL_ORDER, record_id=RECORD)
    return recent(daily_average(firsts, "temperature"), 10)


def _poll_to_store(spark: SparkSession, accepted: DataFrame, feed: Feed, source_dir: str, job: str) -> DataFrame:
    """First-wins in ``seq`` order against the store, ids after its largest, appended as one batch.

    The new rows are written once with their ``seq`` (the job's report) and
    appended to the store from that table.
    """
    run = run_folder(spark, job)
    store = ReadingStore(feed, appends=f"{run}/store", base=[table_path(source_dir, f"{feed.name}_readings")])
    store.ensure(spark)
    accepted.write.parquet(f"{run}/accepted")  # parsed once; the time range and the rows both read it
    accepted = spark.read.parquet(f"{run}/accepted")
    stored = store.read(spark, exclude_batch="poll")
    fresh = new_readings(accepted, stored_in_range(stored, accepted), ["seq"], record_id=["seq"])
    rows = with_ids(fresh, ["seq"], store.last_id(spark, exclude_batch="poll"))
    rows.write.mode("overwrite").parquet(f"{run}/appended")
    written = spark.read.parquet(f"{run}/appended")
    store.append(written.drop("seq"), "poll")
    return written.select("id", "seq", *[c for c in feed.store_schema.names if c != "id"])


def weather_poll_to_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather responses normalized and stored first-wins: the readings the store gains."""
    accepted = normalize_weather(table(spark, source_dir, "weather_responses"))
    return _poll_to_store(spark, accepted, WEATHER, source_dir, "weather-poll")


def air_poll_to_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air responses unwrapped, validated and stored first-wins: the readings the store gains."""
    run = run_folder(spark, "air-poll-topic")
    # The poller publishes the unwrapped station objects; the consumer reads
    # them back from the topic, as the two processes do in production.
    unwrap_air(table(spark, source_dir, "air_responses")).write.mode("overwrite").parquet(run)
    published = spark.read.parquet(run).select("seq", F.col("data").alias("value"))
    return _poll_to_store(spark, M.validate_air(published), AIR, source_dir, "air-poll")


def publish_weather_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather poller: publish normalized responses to the weather topic; report skipped ones.

    Writes one unkeyed JSON message per accepted response to the topic's
    folder and the skipped responses with their cause; returns the accepted
    rows.
    """
    run = run_folder(spark, "publish-weather")
    checked = check_weather_responses(table(spark, source_dir, "weather_responses")).persist()
    try:
        accepted = keep_rows(checked, F.col("cause").isNull(), ["seq", "city", "temperature", "humidity", "timestamp"])
        message = M.encode_json(F.struct("city", "temperature", "humidity", "timestamp"))
        publish(accepted.select(message.alias("value")), f"{run}/topics/{WEATHER_TOPIC}", WEATHER_TOPIC)
        skipped = keep_rows(checked, F.col("cause").isNotNull(), ["seq", "requested_city", "cause"])
        skipped.write.mode("overwrite").parquet(f"{run}/skipped")
        accepted.write.mode("overwrite").parquet(f"{run}/accepted")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{run}/accepted")


def publish_air_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Air poller: publish each unwrapped station object to the air topic; report skipped ones."""
    run = run_folder(spark, "publish-air")
    checked = check_air_responses(table(spark, source_dir, "air_responses")).persist()
    try:
        accepted = keep_rows(checked, F.col("cause").isNull(), ["seq", "data"])
        publish(accepted.select(F.col("data").cast("binary").alias("value")), f"{run}/topics/{AIR_TOPIC}", AIR_TOPIC)
        skipped = keep_rows(checked, F.col("cause").isNotNull(), ["seq", "requested_city", "cause"])
        skipped.write.mode("overwrite").parquet(f"{run}/skipped")
        accepted.write.mode("overwrite").parquet(f"{run}/accepted")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{run}/accepted")


def topic_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored weather readings published back to the weather topic as unkeyed JSON messages."""
    run = run_folder(spark, "topic-publish")
    readings = table(spark, source_dir, "weather_readings")
    out = M.encode_weather(readings).withColumn("topic", F.lit(WEATHER_TOPIC))
    out.write.mode("overwrite").parquet(f"{run}/published")
    written = spark.read.parquet(f"{run}/published")
    publish(written.select("value"), f"{run}/topics/{WEATHER_TOPIC}", WEATHER_TOPIC)
    return written.select("id", "topic", "value")


def ensure_reading_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates both typed stores when absent and returns the weather store's rows.

    The exported readings are the existing store; the call adds an empty,
    typed append folder for each feed and never rewrites a row.
    """
    run = run_folder(spark, "ensure-stores")
    stores = {
        f.name: ReadingStore(f, appends=f"{run}/{f.name}", base=[table_path(source_dir, f"{f.name}_readings")])
        for f in (WEATHER, AIR)
    }
    for s in stores.values():
        s.ensure(spark)
        s.ensure(spark)
    return stores["weather"].read(spark)
