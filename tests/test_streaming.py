"""Streams end where the batch statement of the same job ends."""

from pyspark.sql import functions as F
from tests.conftest import data_dir


def test_continuous_fan_out_stops_when_one_query_stops(spark):
    import threading
    import time

    from climaflow.plans.streams import run_fan_out
    from climaflow.session import run_folder
    from climaflow.streaming.jobs import Trigger

    d = data_dir("sf0.001")
    run = run_folder(spark, "fan-out-timer")
    done = threading.Event()
    errors = []

    def job():
        try:
            run_fan_out(spark, d, run, Trigger(available_now=False, interval="1 second"))
        except Exception as e:  # surfaced to the test below
            errors.append(e)
        done.set()

    threading.Thread(target=job, daemon=True).start()
    deadline = time.time() + 60
    # The clean-log query plus six fan-out queries.
    while len(spark.streams.active) < 7 and time.time() < deadline:
        time.sleep(0.5)
    assert len(spark.streams.active) == 7
    spark.streams.active[-1].stop()
    assert done.wait(60)
    assert not spark.streams.active
    assert not errors


def land_backwards(spark, d, folder):
    """The log as deliveries months apart, the newest first, with copies of records in other files."""
    log = spark.read.parquet(f"{d}/topic_log.parquet")
    days = F.datediff(F.col("record_ts"), F.lit("2025-09-01"))
    for delivery, low in enumerate([60, 30, -100]):
        high = 1000 if delivery == 0 else [60, 30, -100][delivery - 1]
        part = log.where((days >= low) & (days < high))
        copies = log.where((days >= high) & (F.col("offset") % 7 == 0))
        part.unionByName(copies).coalesce(1).write.parquet(f"{folder}/{delivery}")
    return log
