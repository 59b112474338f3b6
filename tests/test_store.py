"""Ingestion: first-wins against the store, ids in arrival order, and replays."""

import tempfile

import pyarrow.parquet as pq
import pytest

from climaflow.plans.common import table, table_path
from climaflow.plans.ingest import ingest_messages
from climaflow.schemas import WEATHER
from climaflow.sources.log import topic_messages
from climaflow.sources.tables import ReadingStore
from tests import bruteforce as B
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def expected_weather_ingest(scale):
    log = pq.read_table(f"{data_dir(scale)}/topic_log.parquet").to_pylist()
    once = {}
    for r in log:
        if r["topic"] == "weather-data":
            once[(r["partition"], r["offset"])] = r
    stored = pq.read_table(f"{data_dir(scale)}/weather_readings.parquet").to_pylist()
    seen = {(s["city"], s["timestamp"]) for s in stored if s["city"] is not None and s["timestamp"] is not None}
    next_id = max(s["id"] for s in stored)
    out = []
    for r in sorted(once.values(), key=lambda r: (r["record_ts"], r["partition"], r["offset"])):
        v = B.validate_weather(r["value"])
        if v is None:
            continue
        city, temp, hum, ts = v
        if city is not None and ts is not None:
            if (city, ts) in seen:
                continue
            seen.add((city, ts))
        next_id += 1
        out.append((next_id, city, temp, hum, ts))
    return out


def test_replay_adds_only_rows_without_a_full_key(spark):
    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="store-")
    store = ReadingStore(WEATHER, appends=f"{folder}/appends", base=[table_path(d, "weather_readings")])
    store.ensure(spark)
    log = topic_messages(table(spark, d, "topic_log"), WEATHER.topic, ["partition", "offset", "record_ts", "value"])
    first = ingest_messages(spark, log, WEATHER, store, None, "one").collect()
    again = ingest_messages(spark, log, WEATHER, store, None, "two").collect()
    assert all(r["city"] is None or r["timestamp"] is None for r in again)
    assert len(again) == sum(1 for r in first if r["city"] is None or r["timestamp"] is None)
    assert min(r["id"] for r in again) > max(r["id"] for r in first)
    # Retrying batch "two" replaces its own rows instead of adding them twice.
    retry = ingest_messages(spark, log, WEATHER, store, None, "two").collect()
    assert sorted(r["id"] for r in retry) == sorted(r["id"] for r in again)
    assert store.read(spark).count() == len(pq.read_table(table_path(d, "weather_readings"))) + len(first) + len(again)


def test_incremental_daily_refresh_equals_a_full_recompute(spark):
    from pyspark.sql import functions as F

    from climaflow.operators.rollups import daily_average
    from climaflow.plans.daily import refresh_daily_dates

    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="daily-")
    store = ReadingStore(WEATHER, appends=f"{folder}/appends", base=[table_path(d, "weather_readings")])
    store.ensure(spark)
    target = f"{folder}/daily"
    # Start from a full daily table of the base store, partitioned by date.
    daily_average(store.read(spark), "temperature").write.partitionBy("date").parquet(target)
    log = topic_messages(table(spark, d, "topic_log"), WEATHER.topic, ["partition", "offset", "record_ts", "value"])
    ingest_messages(spark, log, WEATHER, store, None, "new")
    # Made-up rows for a second batch: one without a time changes the NULL-date group.
    top = store.last_id(spark)
    extra = spark.createDataFrame([(top + 1, "Valdoria", 3.5, 50.0, None), (top + 2, "Nowhere", -1.25, 40.0, 1764000000)],
                                  WEATHER.store_schema)
    store.append(extra, "extra")
    refresh_daily_dates(spark, store, ["new", "extra"], target)
    got = spark.read.parquet(target).select("date", "city", "avg_temperature").collect()
    want = daily_average(store.read(spark), "temperature").collect()
    assert_same_rows(got, want, "incremental daily refresh")


def test_timestamp_only_key_keeps_one_reading_per_second(spark):
    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="store-")
    store = ReadingStore(WEATHER, appends=f"{folder}/appends", base=[table_path(d, "weather_readings")])
    store.ensure(spark)
    log = topic_messages(table(spark, d, "topic_log"), WEATHER.topic, ["partition", "offset", "record_ts", "value"])
    added = ingest_messages(spark, log, WEATHER, store, None, "t", key=("timestamp",)).collect()
    stored_ts = {r["timestamp"] for r in pq.read_table(table_path(d, "weather_readings")).to_pylist()}
    keyed = [r["timestamp"] for r in added if r["timestamp"] is not None]
    assert len(keyed) == len(set(keyed)) and not (set(keyed) & stored_ts)
