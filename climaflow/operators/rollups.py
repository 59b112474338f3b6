"""Averages per city: daily (batch, over stored readings) and running (all time).

Both are hash aggregations with map-side partial sums, so a hot city is
combined inside each task before the shuffle and never lands whole in one
task.  The same running-average expression serves batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.functions.dates import local_date


def daily_average(readings: DataFrame, measure: str, zone: str = "UTC", name: str | None = None) -> DataFrame:
    """Mean of ``measure`` per (date, city); NULL measures are skipped.

    ``date`` is the calendar date of the epoch-second ``timestamp`` in
    ``zone``.  A NULL timestamp or NULL city forms its own group.  All stored
    rows count, repeated (city, timestamp) rows included.
    """
    dated = readings.select(local_date(F.col("timestamp"), zone).alias("date"), "city", measure)
    return dated.groupBy("date", "city").agg(F.avg(measure).alias(name or f"avg_{measure}"))


def running_average(rows: DataFrame, measure: str, name: str | None = None) -> DataFrame:
    """All-time mean of ``measure`` per city; rows without a city form one NULL group."""
    return rows.groupBy("city").agg(F.avg(measure).alias(name or f"avg_{measure}"))
