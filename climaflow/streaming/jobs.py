"""Streaming queries: parsed rows, running averages and the streaming consumer.

Each ``start_*`` function starts one query and returns it.  Queries are
independent: each has its own checkpoint under ``checkpoint_root`` and reads
the source on its own, so one can be restarted without the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climaflow.functions.dates import utc_hour
from climaflow.functions.json_fields import DIGITS_TEXT
from climaflow.operators import messages as M
from climaflow.operators.filtering import keep_rows
from climaflow.operators.rollups import running_average
from climaflow.plans.ingest import ingest_messages
from climaflow.schemas import FEEDS, Feed
from climaflow.sources.tables import ReadingStore, replace_table
from climaflow.streaming.offsets import first_copies


ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class Trigger:
    """How often a query runs: drain what is there and stop, run on a timer, or run back to back."""

    available_now: bool = True
    interval: str | None = None

    @property
    def continuous(self) -> bool:
        """True when queries keep running instead of stopping once drained."""
        return bool(self.interval) or not self.available_now

    def apply(self, writer):
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer  # Spark's default: the next micro-batch as soon as the last one ends


DRAIN = Trigger()


def feed_records(stream: DataFrame) -> DataFrame:
    """The records of the feeds' topics without their keys."""
    topics = [feed.topic for feed in FEEDS.values()]
    return stream.where(F.col("topic").isin(topics)).select("topic", "partition", "offset", "record_ts", "value")


def parsed_rows(stream: DataFrame, feed: Feed, copies: bool = True) -> DataFrame:
    """A feed's messages decoded leniently, with partition and offset.

    Landing copies are dropped after decoding, when the rows are small.  Pass
    ``copies=False`` for a source that never repeats a record.
    """
    msgs = stream.where(F.col("topic") == F.lit(feed.topic)).select("partition", "offset", "value")
    rows = M.flatten_weather(msgs) if feed.name == "weather" else M.flatten_air(msgs)
    return first_copies(rows) if copies else rows


def running_means(stream: DataFrame, feed: Feed, copies: bool = True) -> DataFrame:
    """All-time mean of the feed's measure per city; repeated polls count again, landing copies don't."""
    return running_average(parsed_rows(stream, feed, copies), feed.measure)


def hourly_means(stream: DataFrame, feed: Feed) -> DataFrame:
    """Mean of the feed's measure per UTC hour of reading time and city.

    Weather times are epoch seconds, air times ISO text with an offset;
    messages without such a time are left out.  No hour is ever closed, so a
    late message counts at any age.
    """
    # Spark allows no state of our own before an aggregation that emits changes, so ids are remembered one by one here.
    rows = parsed_rows(stream, feed, copies=False).dropDuplicates(["partition", "offset"])
    time = F.col("timestamp")
    if feed.name == "weather":
        seconds = F.when(time.rlike(DIGITS_TEXT), time.try_cast("bigint"))
    else:
        seconds = F.unix_seconds(F.when(time.rlike(ISO_TIME), time.try_cast("timestamp")))
    timed = rows.select(
        F.lit(feed.name).alias("feed"), utc_hour(seconds).alias("hour_start"), "city", F.col(feed.measure).alias("value"))
    return keep_rows(timed, F.col("hour_start").isNotNull())


def start_updates(aggregate: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Appends the aggregate's changed rows on every trigger, with the trigger's number ``epoch``.

    A retried trigger appends the same rows again, which changes nothing for
    :func:`latest_updates`.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(path)

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return trigger.apply(writer.foreachBatch(write)).start()


def latest_updates(spark: SparkSession, path: str, key: list[str], value: str) -> DataFrame:
    """The current ``value`` for each ``key`` from the changes that :func:`start_updates` wrote."""
    return spark.read.parquet(path).groupBy(*key).agg(F.max_by(value, "epoch").alias(value))


def start_append(rows: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN,
                 fmt: str = "parquet") -> StreamingQuery:
    """Emits each row once to an append-only output (files, or ``console``).

    The file sink commits each micro-batch in its metadata log, so a
    restarted query never emits a row twice.
    """
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format(fmt)
    if fmt != "console":
        writer = writer.option("path", path)
    return trigger.apply(writer).start()


def replace_files(path: str, fmt: str = "parquet"):
    """A snapshot writer that replaces the files at ``path``."""
    def write(batch: DataFrame, _epoch: int) -> None:
        replace_table(batch, path, fmt)
    return write


def replace_jdbc_table(url: str, table: str, options: dict | None = None):
    """A snapshot writer that replaces a database table through Spark's JDBC writer.

    Spark has no streaming JDBC sink; each trigger's full aggregate is
    written as a batch instead.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        replace_table(batch, f"{url}#{table}", "jdbc", options)
    return write


def start_snapshot(aggregate: DataFrame, path: str | None, checkpoint: str, trigger: Trigger = DRAIN,
                   console: bool = False, writer_fn=None) -> StreamingQuery:
    """Emits the whole aggregate on every trigger (complete output).

    To the console when ``console`` is set; otherwise each trigger replaces
    the table at ``path`` (or what ``writer_fn`` writes, e.g.
    :func:`replace_jdbc_table`) with the full aggregate, so it never holds
    stale or repeated rows.  A retried trigger writes the same snapshot again.
    """
    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if console:
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.foreachBatch(writer_fn or replace_files(path))
    return trigger.apply(writer).start()


def await_all(queries: list[StreamingQuery], stop_on_first_end: bool = False,
              poll_seconds: int = 1) -> None:
    """Waits for the queries; on any failure stops the rest and re-raises.

    With ``stop_on_first_end`` the job ends as soon as any of its queries
    stops, the behaviour of a long-running job whose queries run on timers.
    Only these queries are watched, not every query of the session.
    """
    try:
        if stop_on_first_end:
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(poll_seconds)
        else:
            for q in queries:
                q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        for q in queries:
            err = q.exception()
            if err is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def start_ingest(spark: SparkSession, stream: DataFrame, stores: dict[str, ReadingStore],
                 quarantine: str | None, checkpoint: str, trigger: Trigger = DRAIN,
                 key: tuple[str, ...] = ("city", "timestamp"), copies: bool = True) -> StreamingQuery:
    """Continuously validates both feeds and appends new readings to their stores.

    Records of other topics are left out before landing copies are dropped
    (``copies=False`` for a source without them).

    Each micro-batch runs the batch consumer for each feed, the feeds
    concurrently, with the batch name ``epoch-<id>``.  Stores are append-only and a batch's output
    replaces any earlier attempt of the same batch, so a replay after a
    restart stores nothing twice; keys already stored are skipped, so late
    readings of any age are accepted exactly once.
    """
    # Largest id per store after the last micro-batch of this run.  The first
    # micro-batch after a (re)start reads the store's marks; later ones carry
    # the id forward instead of reading a mark per earlier micro-batch.
    known: dict[str, int] = {}

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()

        def one_feed(name: str) -> None:
            feed, store, label = FEEDS[name], stores[name], f"epoch-{epoch}"
            msgs = batch.where(F.col("topic") == F.lit(feed.topic))
            ingest_messages(spark, msgs, feed, store, quarantine, label, key, after=known.get(name))
            mark = store.batch_last_id(spark, label)
            if mark is not None:
                known[name] = mark
            elif name not in known:
                known[name] = store.last_id(spark)

        try:
            # The feeds write different stores, so their Spark jobs can run side by side.
            with ThreadPoolExecutor(max_workers=len(stores)) as pool:
                for done in [pool.submit(one_feed, name) for name in stores]:
                    done.result()
        finally:
            batch.unpersist()

    records = feed_records(stream)
    records = first_copies(records) if copies else records
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return trigger.apply(writer).start()

