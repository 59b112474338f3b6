"""Silent stations, lost messages and merged stores, against plain versions."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from climaflow.plans import streams
from climaflow.schemas import WEATHER
from climaflow.session import run_folder
from climaflow.sources.tables import ReadingStore
from climaflow.streaming.reports import reported
from climaflow.streaming.source import read_log_stream
from tests import bruteforce as B
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_analysis import rows_of


def plain_silences(log, gap=dt.timedelta(days=1)):
    heard = collections.defaultdict(set)
    for r in log:
        row = B.validate_air(r["value"]) if r["topic"] == "air-quality-data" else None
        if row is not None and row[0] is not None:
            heard[row[0]].add(r["record_ts"])
    now = max(r["record_ts"] for r in log)
    for city, times in heard.items():
        times = sorted(times)
        for at, following in zip(times, [*times[1:], None]):
            if (following or now) - at > gap:
                yield city, at, following


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    log, rows = rows_of("odd", "topic_log"), spark.read.parquet(f"{data_dir('odd')}/topic_log.parquet")
    for third in (2, 0, 1):
        rows.where(f"pmod(xxhash64(offset), 3) = {third}").coalesce(1).write.mode("append").parquet(landing)
        streams.run_station_alerts(read_log_stream(spark, landing), run)
    assert_same_rows(reported(spark, run, streams.SILENCE).collect(), plain_silences(log))
    told = spark.read.parquet(f"{run}/reports").orderBy("epoch").collect()
    status = collections.defaultdict(list)
    for r in told:
        status[r["city"], r["silent_since"]].append(r["status"])
    assert any("withdrawn" in s for s in status.values())
    for history in status.values():
        for before, after in zip([None, *history], history):
            assert (after == "raised") == (before in (None, "withdrawn"))


def test_merged_store(spark):
    """Readers see every row once before, during and after merges, one of which fails midway."""
    store = ReadingStore(WEATHER, appends=f"{run_folder(spark, 'merge-test')}/weather")
    store.ensure(spark)
    rows = spark.read.parquet(f"{data_dir('odd')}/weather_readings.parquet").cache()

    def append(numbers):
        for i in numbers:
            store.append(rows.where(F.pmod("id", F.lit(12)) == i), f"part-{i}")

    def check(upto):
        assert_same_rows(store.read(spark).collect(), rows.where(F.pmod("id", F.lit(12)) < upto).collect(), str(upto))

    append(range(5))
    begun = store.read(spark)
    store.prepare_merge(spark)  # never switched to, as if the job had died here
    check(5)
    merge = store.prepare_merge(spark)
    append([5])
    store.switch(spark, merge)
    check(6)
    assert begun.count() == rows.where(F.pmod("id", F.lit(12)) < 5).count()
    append([3])  # a retry of a merged batch
    check(6)
    assert store.read(spark, exclude_batch="part-3").where(F.pmod("id", F.lit(12)) == 3).isEmpty()
    with pytest.raises(RuntimeError):
        store.switch(spark, merge)
    for i in range(6, 12):
        append([i])
        store.merge(spark)
        check(i + 1)
    store.merge(spark)
    assert len(store.read(spark).inputFiles()) <= 4
    assert store.appended(spark, ["part-7"]).count() == rows.where(F.pmod("id", F.lit(12)) == 7).count()
