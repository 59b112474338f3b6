"""Daily values that were not measured: those of the next day, and those of places without a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.operators.nearest import nearest_places
from climaflow.session import materialize


def next_day_forecasts(daily: DataFrame, days: int = 14) -> DataFrame:
    """Forecasts of each city's value for its last ``days`` days and for the day after the latest.

    ``daily`` has ``date``, ``city`` and ``value``, none of them NULL, and one
    row for each city and date.  Returns ``date``, ``city``, ``predicted`` and
    ``actual``, which is NULL for the day to come.  Days before a city's second
    value have no forecast.

    A forecast is the city's mean so far plus a share of the latest value's
    distance from it.  The share is what was left of that distance a value
    later, by least squares over all cities, so it is near 1 where values drift
    and near 0 where they scatter.  Means and shares use earlier dates only: a
    forecast for the past is the one that could have been made then.  NaN and
    infinite values teach nothing; without any other value the forecast is 0.
    """
    daily = materialize(daily.select("date", "city", "value"))
    last = daily.agg(F.max("date")).first()[0]
    ahead = daily.select(F.date_add(F.lit(last).cast("date"), 1).alias("date"), "city", F.lit(None).cast("double").alias("value")).distinct()
    earlier = Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))  # NaN is greater than infinity
    told = daily.unionByName(ahead).withColumn("_value", finite).select(
        "date", "city", "value", "_value", F.count("value").over(earlier).alias("_known"),
        F.avg("_value").over(earlier).alias("_usual"), F.last("_value", ignorenulls=True).over(earlier).alias("_latest"))

    off = F.col("_latest") - F.col("_usual")
    by_date = told.groupBy("date").agg(F.sum((F.col("_value") - F.col("_usual")) * off).alias("_kept"),
                                       F.sum(F.when(F.col("_value").isNotNull(), off * off)).alias("_all"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)  # one row for each date
    share = F.try_divide(F.sum("_kept").over(before), F.sum("_all").over(before))
    shares = by_date.select("date", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))).alias("_share"))

    wanted = told.where((F.col("_known") > 0) & (F.col("date") > F.date_sub(F.lit(last).cast("date"), days)))
    predicted = F.coalesce(F.col("_usual") + F.col("_share") * off, F.lit(0.0))
    return wanted.join(shares, "date").select("date", "city", predicted.alias("predicted"), F.col("value").alias("actual"))


def _weighted_mean(value: Column, km: Column) -> Column:
    """Mean weighted by the inverse square of the distance; values at distance 0 count alone."""
    weight = F.when(km > 0, 1 / (km * km))
    mean = F.coalesce(F.avg(F.when(km == 0, value)), F.sum(value * weight) / F.sum(weight))
    return F.greatest(F.min(value), F.least(F.max(value), mean))  # rounding must not leave the range


def _dates(rows: DataFrame) -> list:
    return [row["date"] for row in rows.select("date").distinct().collect()]


def nearby_estimates(places: DataFrame, stations: DataFrame, daily: DataFrame, n: int = 3, near: int = 30) -> DataFrame:
    """An estimate for every place and date from the ``n`` nearest stations that measured on that date.

    ``places`` and ``stations`` have ``name`` (unique), ``lat`` and ``lon``;
    ``daily`` has ``date``, ``city`` (a station's name) and ``value``, one row for
    each pair.  Rows with a NULL don't count.  Returns ``date``, ``name``,
    ``estimate`` and ``nearest_km``, for all dates on which any station measured.

    Most places find ``n`` measuring stations among their ``near`` nearest ones,
    which are looked up once for all dates.  Only for the other places and dates
    are the stations of that date searched.
    """
    measured = materialize(daily.where("date IS NOT NULL AND value IS NOT NULL").join(
        stations, F.col("city") == F.col("name")).select("date", "name", "lat", "lon", "value"))
    summary = [_weighted_mean(F.col("value"), F.col("distance_km")).alias("estimate"), F.min("distance_km").alias("nearest_km")]

    def valued(found: DataFrame, rows: DataFrame, on: list[str]) -> DataFrame:
        return found.join(rows.select("date", F.col("name").alias("other"), "value"), on).select("name", "date", "rank", "distance_km", "value")

    close = valued(nearest_places(places, stations, near), measured, ["other"])
    # Each place and date has a row without a station, too, which remains if there are fewer than ``n``.
    every = places.select("name", F.explode(F.array(*map(F.lit, _dates(measured))).cast("array<date>")).alias("date"))
    # Dealt out by place alone, rows of a station stay together and compress well.
    dealt = close.unionByName(every, allowMissingColumns=True).repartition("name")
    order = Window.partitionBy("name", "date").orderBy(F.col("rank").asc_nulls_last())
    taken = dealt.withColumn("_step", F.row_number().over(order)).where(F.col("_step") <= n)
    estimates = materialize(taken.groupBy("date", "name").agg(F.count("rank").alias("_taken"), *summary))

    rest = places.join(estimates.where(F.col("_taken") < n).select("name", "date"), "name")
    open_dates = measured.where(F.col("date").isin(_dates(rest)))
    farther = valued(nearest_places(rest, open_dates, n, within=["date"]), open_dates, ["date", "other"])
    return estimates.where(F.col("_taken") >= n).drop("_taken").unionByName(farther.groupBy("date", "name").agg(*summary))
