"""Feed-quality jobs: what the consumer rejects, and which cities lack air data."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.functions.dates import offset_seconds, utc_date
from climaflow.operators import lookups as L
from climaflow.operators import messages as M
from climaflow.plans.common import table
from climaflow.schemas import AIR_TOPIC, WEATHER_TOPIC
from climaflow.sources.log import collapse_copies, topic_messages


def rejects_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected feed messages per feed, reason and UTC day of the broker time.

    One count per broker record (landing copies once), so a spike in
    ``malformed_json`` or ``missing_field`` on a day points at a provider or
    poller change.  The counts are a partial-then-final aggregation.
    """
    log = table(spark, source_dir, "topic_log")
    feeds = log.where(F.col("topic").isin(WEATHER_TOPIC, AIR_TOPIC)).select(
        "topic", "partition", "offset", "record_ts", "value")
    bad = collapse_copies(M.rejects(feeds), ["topic", "partition", "offset"])
    feed = F.when(F.col("topic") == WEATHER_TOPIC, "weather").otherwise("air")
    dated = bad.select(feed.alias("feed"), "reason",
                       utc_date(F.unix_seconds("record_ts")).alias("date"))
    return dated.groupBy("feed", "reason", "date").agg(F.count(F.lit(1)).alias("messages"))


def station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weather city with its station, whether an alias maps it, and that station's air readings.

    ``air_readings`` is 0 for a city whose station has no stored air
    readings, the cities whose dashboard card shows no air data.  Air
    readings are counted per station first, so the join moves one row per
    station.
    """
    weather = table(spark, source_dir, "weather_readings")
    aliases = table(spark, source_dir, "city_aliases")
    stations = L.resolve_alias(L.cities(weather), aliases)
    mapped = aliases.select(F.col("city").alias("_aliased"))
    per_station = (table(spark, source_dir, "air_readings").where(F.col("city").isNotNull())
                   .groupBy(F.col("city").alias("_station"))
                   .agg(F.count(F.lit(1)).alias("air_readings"),
                        F.min("timestamp").alias("first_air_timestamp"),
                        F.max("timestamp").alias("last_air_timestamp")))
    joined = (stations.join(mapped, stations["city"] == mapped["_aliased"], "left")
              .join(per_station, F.col("station") == F.col("_station"), "left"))
    return joined.select(
        "city", "station", F.col("_aliased").isNotNull().alias("aliased"),
        F.coalesce("air_readings", F.lit(0)).alias("air_readings"),
        "first_air_timestamp", "last_air_timestamp",
    )


LATE_AFTER_SECONDS = 3600


def weather_arrival_lag(spark: SparkSession, source_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How late weather readings reach the log, per UTC day of the broker time.

    For each accepted weather message (one per record) with a reading time:
    ``lag`` is broker append time minus reading time, in seconds.  Per day:
    the number of readings, how many arrived more than ``late_after``
    seconds late, the largest lag, and approximate median and 99th
    percentile lags.  The quantiles come from a mergeable sketch
    (``percentile_approx``), so a busy day is combined map-side like any
    other aggregate.
    """
    log = table(spark, source_dir, "topic_log")
    msgs = topic_messages(log, WEATHER_TOPIC, ["partition", "offset", "record_ts", "value"])
    readings = collapse_copies(M.validate_weather(msgs), ["partition", "offset"])
    lagged = readings.where(F.col("timestamp").isNotNull()).select(
        utc_date(F.unix_seconds("record_ts")).alias("date"),
        (F.unix_seconds("record_ts") - F.col("timestamp")).alias("lag"),
    )
    return lagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(F.col("lag") > late_after, 1).otherwise(0)).alias("late"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx("lag", 0.5, 10000).alias("median_lag"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag"),
    )


STALE_AFTER_SECONDS = 86400


def stale_cities(spark: SparkSession, source_dir: str, stale_after: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Per feed, cities whose newest stored reading lags the feed's newest reading by more than ``stale_after``.

    ``age`` is the feed's newest reading time minus the city's, in seconds:
    how far a city's data trails the rest of its feed, which is what a
    dashboard card showing old data looks like.  Air reading times are
    station wall-clock seconds, so air ages are off by the stations' UTC
    offsets.  The newest time per city is a partial-then-final ``max``; the
    per-feed maximum is taken over those per-city rows.
    """
    parts = []
    for feed in ("weather", "air"):
        newest = (table(spark, source_dir, f"{feed}_readings")
                  .where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
                  .groupBy("city").agg(F.max("timestamp").alias("last_timestamp")))
        end = newest.agg(F.max("last_timestamp").alias("end")).first()["end"]
        if end is None:
            continue
        lagging = newest.select(F.lit(feed).alias("feed"), "city", "last_timestamp",
                                (F.lit(end) - F.col("last_timestamp")).alias("age"))
        parts.append(lagging.where(F.col("age") > F.lit(stale_after)))
    if not parts:
        return spark.createDataFrame([], "feed string, city string, last_timestamp bigint, age bigint")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def air_arrival_lag(spark: SparkSession, source_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How late air readings reach the log, per UTC day of the broker time.

    Air reading times (``time.v``) are station wall-clock seconds; the
    message's ``time.tz`` offset turns them into UTC before the lag is
    taken.  ``no_offset`` counts the day's accepted readings without a
    readable offset; the other columns leave them out.  Otherwise as
    :func:`weather_arrival_lag`.
    """
    log = table(spark, source_dir, "topic_log")
    msgs = topic_messages(log, AIR_TOPIC, ["partition", "offset", "record_ts", "value"])
    checked = M.check_air(msgs, extra={"tz": "$.time.tz"})
    readings = collapse_copies(M.accepted(checked), ["partition", "offset"]).where(F.col("timestamp").isNotNull())
    utc_reading = F.col("timestamp") - offset_seconds(F.col("tz").try_cast("string"))
    lagged = readings.select(
        utc_date(F.unix_seconds("record_ts")).alias("date"),
        (F.unix_seconds("record_ts") - utc_reading).alias("lag"),
    )
    return lagged.groupBy("date").agg(
        F.count("lag").alias("readings"),
        F.sum(F.when(F.col("lag") > late_after, 1).otherwise(0)).alias("late"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx("lag", 0.5, 10000).alias("median_lag"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag"),
        F.count_if(F.col("lag").isNull()).alias("no_offset"),
    )


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names in the stores that differ only by case, surrounding space or Unicode form.

    Readings are first counted per exact spelling (a partial-then-final
    aggregate), so the normalization, which needs Python's Unicode tables,
    runs once per distinct spelling rather than once per reading.  One row
    per spelling of every normalized name that has more than one spelling:
    ``feed``, the normalized ``name``, the ``spelling`` as stored and its
    number of ``readings``.  The alias table and exact-match lookups treat
    these as different places.
    """
    # Defined here so that Spark ships the function itself to its Python
    # workers; they need not be able to import this package.
    def spelling_key(names: pd.Series) -> pd.Series:
        """Case-folded, trimmed, NFC-composed form of each name (NULL stays NULL)."""
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())

    key = F.pandas_udf(spelling_key, "string")
    parts = []
    for feed in ("weather", "air"):
        counts = (table(spark, source_dir, f"{feed}_readings").where(F.col("city").isNotNull())
                  .groupBy(F.col("city").alias("spelling")).agg(F.count(F.lit(1)).alias("readings")))
        parts.append(counts.select(F.lit(feed).alias("feed"), key("spelling").alias("name"),
                                   "spelling", "readings"))
    spellings = parts[0].unionByName(parts[1])
    several = spellings.groupBy("feed", "name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return spellings.join(several.drop("_n"), ["feed", "name"], "left_semi")


def station_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean AQI per station and local hour of day: each station's daily pollution cycle.

    Stored air times are station wall-clock times, so no zone applies.
    Readings without a time form an hour of their own, NULL.
    """
    hour = (F.pmod(F.col("timestamp"), F.lit(86_400)) / 3600).cast("int")
    air = table(spark, source_dir, "air_readings")
    return air.groupBy("city", hour.alias("hour")).agg(F.avg("aqi").alias("avg_aqi"))
