"""Streaming jobs over a folder holding the landed log (``topic_log.parquet``).

Each job reads the log as a stream to its end (``availableNow``), writes its
outputs and checkpoints into a fresh run folder, and returns the final
output read back.  With a timer trigger the same queries run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.plans.common import table, table_path
from climaflow.schemas import AIR, RESPONSE_SCHEMA, WEATHER, WEATHER_TOPIC, Feed
from climaflow.session import run_folder
from climaflow.sources.tables import ReadingStore, is_folder
from climaflow.streaming import audits
from climaflow.streaming import jobs as S
from climaflow.streaming.offsets import first_copies, landed_blocks, offset_ranges
from climaflow.streaming.reports import reported, start_reports
from climaflow.streaming.source import read_log_stream

LOG_FILE = "topic_log.parquet"
RESUME_FILES = 1000  # files in one micro-batch of the resumed stream


def response_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The landed responses ``name`` in ``source_dir`` as a stream."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    return reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def log_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None,
               topic: str | None = None) -> DataFrame:
    """The landed log in ``source_dir``, or one topic of it, as a stream.

    ``topic_log.parquet`` may be one file or a folder of part files (as
    Spark writes a table); both are streamed.
    """
    path = table_path(source_dir, "topic_log")
    if is_folder(spark, path):
        return read_log_stream(spark, path, files_per_trigger=files_per_trigger, topic=topic)
    return read_log_stream(spark, source_dir, glob=LOG_FILE, files_per_trigger=files_per_trigger, topic=topic)


def topic_stream_scan(spark: SparkSession, source_dir: str, topic: str = WEATHER_TOPIC) -> DataFrame:
    """One topic streamed from its earliest record with the log's fixed columns."""
    run = run_folder(spark, "topic-scan")
    rows = first_copies(log_stream(spark, source_dir, topic=topic).select("partition", "offset", "record_ts", "key", "value"))
    S.await_all([S.start_append(rows, f"{run}/rows", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/rows")


def _running(spark: SparkSession, source_dir: str, feed: Feed, job: str) -> DataFrame:
    run = run_folder(spark, job)
    means = S.running_means(log_stream(spark, source_dir, topic=feed.topic), feed)
    S.await_all([S.start_snapshot(means, f"{run}/snapshot", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/snapshot")


def running_avg_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time mean temperature per city over the weather stream."""
    return _running(spark, source_dir, WEATHER, "running-temperature")


def running_avg_aqi(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time mean AQI per station over the air stream."""
    return _running(spark, source_dir, AIR, "running-aqi")


def stream_complete_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last full snapshot of the running mean AQI per station."""
    return _running(spark, source_dir, AIR, "complete-sink")


def stream_snapshot_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A table kept equal to the running mean temperature per city."""
    return _running(spark, source_dir, WEATHER, "snapshot-table")


def stream_checkpoint_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running mean temperature per city from a stream that is stopped midway and restarted.

    The log lands in two deliveries that overlap in time.  The query stops after
    the first and resumes from its checkpoint once the second is there.
    """
    run = run_folder(spark, "resume")
    log = table(spark, source_dir, "topic_log")
    early = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3)) == 0
    for delivery, rows in enumerate([log.where(early), log.where(~early)]):
        rows.write.parquet(f"{run}/landing/{delivery}")
        stream = read_log_stream(spark, f"{run}/landing/*", files_per_trigger=RESUME_FILES, topic=WEATHER_TOPIC)
        S.await_all([S.start_snapshot(S.running_means(stream, WEATHER), f"{run}/snapshot", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/snapshot")


def run_offset_ranges(stream: DataFrame, run: str, trigger: S.Trigger = S.DRAIN) -> None:
    """Keeps the landed offsets of ``stream`` in ``run``; run again, it goes on from its checkpoint."""
    S.await_all([S.start_updates(landed_blocks(stream), f"{run}/changes", f"{run}/checkpoint", trigger)])


def landed_offset_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken ranges of landed offsets in each partition, and how many copies landed; gaps between them are missing."""
    run = run_folder(spark, "offset-ranges")
    run_offset_ranges(log_stream(spark, source_dir), run)
    return offset_ranges(spark, f"{run}/changes")


SILENCE = ["city", "silent_since"]
RESPONSE = ["feed", "seq"]


def run_station_alerts(stream: DataFrame, run: str, max_gap: int = audits.DAY, trigger: S.Trigger = S.DRAIN) -> None:
    """Reports silent air stations in ``run``; run again, it goes on from its checkpoint."""
    S.await_all([start_reports(audits.station_contacts(stream, max_gap), ["city", "span"],
                               lambda contacts: audits.silences(contacts, max_gap), SILENCE, run, trigger)])


def silent_station_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stretch in which an air station sent nothing for over a day."""
    run = run_folder(spark, "silent-stations")
    run_station_alerts(log_stream(spark, source_dir), run)
    return reported(spark, run, SILENCE).select("city", "silent_since", "resumed_at")


def run_publish_audit(weather: DataFrame, air: DataFrame, log: DataFrame, run: str, trigger: S.Trigger = S.DRAIN) -> None:
    """Reports responses that never reached their topic in ``run``; run again, it goes on from its checkpoint."""
    S.await_all([start_reports(audits.response_confirmations(weather, air, log), ["feed", "city", "timestamp"],
                               audits.unconfirmed, RESPONSE, run, trigger)])


def unconfirmed_publishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted provider responses whose reading didn't reach its topic within an hour of the poll."""
    run = run_folder(spark, "publish-audit")
    weather, air = (response_stream(spark, source_dir, f"{feed}_responses") for feed in ("weather", "air"))
    run_publish_audit(weather, air, log_stream(spark, source_dir), run)
    return reported(spark, run, RESPONSE).select("feed", "seq", "polled_at", "city", "timestamp")


def run_hourly_averages(stream_of: Callable[[str], DataFrame], run: str, trigger: S.Trigger = S.DRAIN) -> None:
    """Keeps hourly means of both feeds in ``run``; run again, it goes on from its checkpoint.

    ``stream_of(topic)`` returns a fresh stream of one topic.
    """
    hours = S.hourly_means(stream_of(WEATHER_TOPIC), WEATHER).unionByName(S.hourly_means(stream_of(AIR.topic), AIR))
    means = hours.groupBy("feed", "hour_start", "city").agg(F.avg("value").alias("avg_value"))
    S.await_all([S.start_updates(means, f"{run}/changes", f"{run}/checkpoint", trigger)])


def hourly_averages(spark: SparkSession, run: str) -> DataFrame:
    """The current hourly means that :func:`run_hourly_averages` keeps in ``run``."""
    return S.latest_updates(spark, f"{run}/changes", ["feed", "hour_start", "city"], "avg_value")


def stream_hourly_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean temperature per city and mean AQI per station for each hour of reading time."""
    run = run_folder(spark, "hourly-averages")
    run_hourly_averages(lambda topic: log_stream(spark, source_dir, topic=topic), run)
    return hourly_averages(spark, run)


def stream_append_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed weather message emitted once to an append-only output."""
    run = run_folder(spark, "append-sink")
    rows = S.parsed_rows(log_stream(spark, source_dir, topic=WEATHER_TOPIC), WEATHER)
    S.await_all([S.start_append(rows, f"{run}/rows", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/rows")


def fan_out(spark: SparkSession, stream_of: Callable[[], DataFrame], run: str, trigger: S.Trigger = S.DRAIN,
            console: bool = False) -> list:
    """Starts, per feed, the parsed-row output, the snapshot output and the aggregate table.

    ``stream_of()`` returns a fresh stream of the log without landing copies;
    each query reads it separately and has its own checkpoint.
    """
    queries = []
    for feed in (WEATHER, AIR):
        base = f"{run}/{feed.name}"
        rows = S.parsed_rows(stream_of(), feed, copies=False)
        queries.append(S.start_append(rows, f"{base}/rows", f"{base}/checkpoints/rows", trigger))
        means = S.running_means(stream_of(), feed, copies=False)
        queries.append(S.start_snapshot(means, f"{base}/snapshot", f"{base}/checkpoints/snapshot", trigger,
                                        console=console))
        means = S.running_means(stream_of(), feed, copies=False)
        queries.append(S.start_snapshot(means, f"{base}/table", f"{base}/checkpoints/table", trigger))
    return queries


def start_clean_log(spark: SparkSession, source_dir: str | None, run: str, trigger: S.Trigger = S.DRAIN,
                    source: Callable[[], DataFrame] | None = None):
    """Starts the query that writes both feeds' records without landing copies; returns it and its folder.

    Copies are collapsed once here, so the queries reading the clean log
    keep no de-duplication state of their own.  The file sink commits each
    micro-batch to its metadata log, and readers of the folder see only
    committed files.  A given ``source`` is taken to hold no copies.
    """
    path = f"{run}/clean_log"
    raw = S.feed_records(source() if source is not None else log_stream(spark, source_dir))
    query = S.start_append(first_copies(raw) if source is None else raw, path, f"{run}/checkpoints/clean_log", trigger)
    return query, path


def run_fan_out(spark: SparkSession, source_dir: str | None, run: str, trigger: S.Trigger = S.DRAIN,
                console: bool = False, source: Callable[[], DataFrame] | None = None) -> None:
    """Runs the clean-log query and the six fan-out queries.

    The log comes from ``source_dir`` or, when given, from ``source()`` (for
    example Spark's Kafka source).  Draining, the clean log is written first
    and the fan-out then drains it; continuously, all seven run together
    until any one stops.
    """
    clean, path = start_clean_log(spark, source_dir, run, trigger, source)
    continuous = trigger.continuous
    if not continuous:
        S.await_all([clean])
    elif not _wait_for_first_commit(clean):
        S.await_all([clean])
        return

    def stream_of() -> DataFrame:
        return read_log_stream(spark, path)

    queries = fan_out(spark, stream_of, run, trigger, console)
    S.await_all(([clean] if continuous else []) + queries, stop_on_first_end=continuous)


def _wait_for_first_commit(query, poll_seconds: int = 1) -> bool:
    """Waits until a timer query has committed a batch (its sink folder exists); False if it stopped."""
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) >= 0:
            return True
        query.awaitTermination(poll_seconds)
    return False


def stream_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both feeds parsed and averaged by six queries; the aggregate tables at the end."""
    run = run_folder(spark, "fan-out")
    run_fan_out(spark, source_dir, run)
    parts = []
    for feed in (WEATHER, AIR):
        t = spark.read.parquet(f"{run}/{feed.name}/table")
        parts.append(t.select(F.lit(feed.name).alias("feed"), "city", F.col(feed.avg_column).alias("avg_value")))
    return parts[0].unionByName(parts[1])


def ingest_stream(spark: SparkSession, stream: DataFrame, stores: dict[str, ReadingStore], run: str,
                  trigger: S.Trigger = S.DRAIN, copies: bool = True) -> None:
    """Runs the streaming consumer until the trigger lets it stop; ``copies=False`` for a source without landing copies."""
    for s in stores.values():
        s.ensure(spark)
    q = S.start_ingest(spark, stream, stores, f"{run}/quarantine", f"{run}/checkpoint", trigger, copies=copies)
    S.await_all([q])


def appended_readings(spark: SparkSession, stores: dict[str, ReadingStore]) -> DataFrame:
    """Rows the streaming consumer appended to both stores, tagged by feed."""
    cols = ["feed", "id", "city", "temperature", "humidity", "aqi", "pm25", "pm10", "timestamp"]
    parts = []
    for name, store in stores.items():
        rows = store.appended(spark).withColumn("feed", F.lit(name))
        for c in cols:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast("double"))
        parts.append(rows.select(*cols))
    return parts[0].unionByName(parts[1])


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streaming consumer over the log: every reading it appends to either store."""
    run = run_folder(spark, "stream-ingest")
    stores = {
        f.name: ReadingStore(f, appends=f"{run}/{f.name}", base=[table_path(source_dir, f"{f.name}_readings")])
        for f in (WEATHER, AIR)
    }
    ingest_stream(spark, log_stream(spark, source_dir), stores, run)
    return appended_readings(spark, stores)

