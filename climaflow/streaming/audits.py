"""What is missing in the streams: silent stations and responses that never became messages.

Both keep aggregates that don't depend on the order of rows and count a copy
like its original, so late and repeated records need no care of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.operators import messages as M
from climaflow.operators import responses as R
from climaflow.operators.filtering import keep_rows
from climaflow.schemas import AIR_TOPIC, WEATHER_TOPIC

DAY, HOUR = 86_400, 3_600


def station_contacts(records: DataFrame, max_gap: int = DAY) -> DataFrame:
    """First and last message of each station within every span of ``max_gap`` seconds.

    Messages in one span are never too far apart, so these two times are all
    that silences depend on.  Records of other topics and rejected ones count
    under a NULL ``city``: they tell how far the log has come.
    """
    air = F.when(F.col("topic") == AIR_TOPIC, F.col("value"))
    heard = M.check_air(records.select("record_ts", air.alias("value"))).select(
        "city", F.floor(F.unix_seconds("record_ts") / F.lit(max_gap)).alias("span"), "record_ts")
    return heard.groupBy("city", "span").agg(F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))


def silences(contacts: DataFrame, max_gap: int = DAY) -> DataFrame:
    """``city``, ``silent_since`` and ``resumed_at`` (NULL while it lasts) of silences of over ``max_gap`` seconds."""
    now = contacts.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("city").orderBy("span"))
    pairs = contacts.where(F.col("city").isNotNull()).select("city", F.col("last").alias("silent_since"), following.alias("resumed_at"))
    apart = F.unix_micros(F.coalesce("resumed_at", F.lit(now))) - F.unix_micros("silent_since")
    return pairs.where(apart > max_gap * 1_000_000)


def _named(rows: DataFrame, feed: str, response: Column, record_ts: Column) -> DataFrame:
    """Rows under their feed, city and time; those without city or time under NULL."""
    full = F.col("city").isNotNull() & F.col("timestamp").isNotNull()
    return rows.select(
        F.when(full, F.lit(feed)).alias("feed"), F.when(full, F.col("city")).alias("city"),
        F.when(full, F.col("timestamp")).alias("timestamp"),
        F.when(full, response).cast("struct<seq:bigint,polled_at:timestamp>").alias("response"), record_ts.cast("timestamp").alias("record_ts"))


def response_confirmations(weather: DataFrame, air: DataFrame, records: DataFrame) -> DataFrame:
    """For each feed, city and time the accepted responses and when messages with it reached the topic.

    ``weather`` and ``air`` are landed responses, ``records`` the message log.
    """
    polled, none = F.struct("seq", "polled_at"), F.lit(None)
    columns = ["seq", "polled_at", "city", "timestamp"]
    asked = keep_rows(R.check_weather_responses(weather), F.col("cause").isNull(), columns)
    unwrapped = keep_rows(R.check_air_responses(air), F.col("cause").isNull(), ["seq", "polled_at", "data"])
    stations = M.validate_air(unwrapped.select("seq", "polled_at", F.col("data").cast("binary").alias("value")))
    parts = [_named(asked, "weather", polled, none), _named(stations, "air", polled, none)]
    for feed, topic, check in (("weather", WEATHER_TOPIC, M.check_weather), ("air", AIR_TOPIC, M.check_air)):
        sent = check(records.where(F.col("topic") == topic).select("record_ts", "value"))
        parts.append(_named(sent, feed, none, F.col("record_ts")))
    rest = records.where(~F.col("topic").isin(WEATHER_TOPIC, AIR_TOPIC))
    clock = rest.select("record_ts", none.cast("string").alias("city"), none.cast("long").alias("timestamp"))
    parts.append(_named(clock, "", none, F.col("record_ts")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("feed", "city", "timestamp").agg(
        F.collect_set("response").alias("responses"),
        F.collect_set(F.when(F.col("feed").isNotNull(), F.col("record_ts"))).alias("arrivals"), F.max("record_ts").alias("last"))


def unconfirmed(confirmations: DataFrame, within: int = HOUR) -> DataFrame:
    """Responses without a message in the ``within`` seconds after the poll, once that time has passed."""
    now = confirmations.agg(F.max("last")).first()[0]
    polled, limit = F.col("response.polled_at"), F.make_dt_interval(secs=F.lit(within))
    asked = confirmations.where(F.col("feed").isNotNull()).select(
        "feed", "city", "timestamp", "arrivals", F.explode("responses").alias("response"))
    met = F.exists("arrivals", lambda at: at.between(polled, polled + limit))
    return asked.where(~met & (polled + limit <= F.lit(now).cast("timestamp"))).select(
        "feed", "response.seq", "response.polled_at", "city", "timestamp")
