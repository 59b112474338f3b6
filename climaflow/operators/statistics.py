"""Statistics of readings per place: percentiles, time-weighted means, outliers, regression and correlation.

Everything is built from partial sums, sketches or counts that Spark combines in
the tasks that read the rows, so a place with many readings fills no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.functions.dates import utc_date

DAY = 86_400
SKETCH_SIZE = 800  # ranks are within 0.4 percent with 99 percent confidence
SERIES_ROWS = 20_000  # pairs and hourly values for each task that correlates them
SINGULAR = 1e-12  # share of the product of two variances below which they count as one


def long_form(readings: DataFrame, measures: list[str], columns: list[str]) -> DataFrame:
    """One row with ``measure`` and ``value`` for each measure that isn't NULL."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return readings.select(*columns, F.inline(pairs)).where(F.col("value").isNotNull())


def daily_summaries(values: DataFrame) -> DataFrame:
    """``readings`` and a ``sketch`` of their distribution per ``measure``, ``city`` and UTC ``date``."""
    return values.select("measure", "city", utc_date(F.col("timestamp")).alias("date"), "value").groupBy(
        "measure", "city", "date").agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def period_percentiles(summaries: DataFrame, period: Column, name: str, ranks: dict[str, float]) -> DataFrame:
    """Percentiles per measure, city and ``period`` of the date, from daily summaries alone."""
    merged = summaries.groupBy("measure", "city", period.alias(name)).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    return merged.select("measure", "city", name, "readings", *[
        F.kll_sketch_get_quantile_double("_sketch", F.lit(rank)).alias(column) for column, rank in ranks.items()])


def time_weighted_means(readings: DataFrame, measure: str, max_hold: int = DAY) -> DataFrame:
    """Mean per UTC ``date`` and ``city`` in which a value counts for as long as it held.

    ``readings`` has one row for each ``city`` and ``timestamp``, without NULLs.  A
    value holds until the city's next reading, ``max_hold`` seconds at most; the
    last one holds for no time.  Time is cut into spans of ``max_hold``: the next
    reading lies in the same span or, if it is near enough to matter, first in the
    span after it, so no city needs to be sorted as a whole.
    """
    time = F.col("timestamp")
    spans = readings.select("city", "timestamp", measure, F.floor(time / F.lit(max_hold)).alias("_span"))
    first = spans.groupBy("city", "_span").agg(F.min("timestamp").alias("_after")).withColumn("_span", F.col("_span") - 1)
    last = spans.groupBy("city").agg(F.max("timestamp").alias("_last"))
    within = F.lead("timestamp").over(Window.partitionBy("city", "_span").orderBy("timestamp"))
    following = spans.withColumn("_next", within).join(first, ["city", "_span"], "left").join(last, "city").where(time < F.col("_last"))
    until = F.least(F.coalesce("_next", "_after", time + max_hold), time + max_hold)
    held = following.select("city", measure, time.alias("_from"), until.alias("_until"))
    days = F.sequence(F.floor(F.col("_from") / F.lit(DAY)), F.floor((F.col("_until") - 1) / F.lit(DAY)))
    cut = held.withColumn("_day", F.explode(days)).withColumn(
        "_seconds", F.least("_until", (F.col("_day") + 1) * DAY) - F.greatest("_from", F.col("_day") * DAY))
    seconds = F.sum("_seconds")
    return cut.groupBy(utc_date(F.col("_day") * DAY).alias("date"), "city").agg(
        (F.sum(F.col(measure) * F.col("_seconds")) / seconds).alias("mean_value"), seconds.alias("covered_seconds"))


def outliers(values: DataFrame, group: list[str], limit: float = 5) -> DataFrame:
    """Rows whose ``value`` is more than ``limit`` spreads away from what is usual in its group.

    ``usual`` is the median, ``spread`` the median distance from it; ``readings`` is
    the size of the group.  Group columns must not be NULL.
    """
    usual = values.groupBy(*group).agg(F.median("value").alias("usual"), F.count(F.lit(1)).alias("readings"))
    placed = values.join(usual, group).withColumn("_apart", F.abs(F.col("value") - F.col("usual")))
    spread = placed.groupBy(*group).agg(F.median("_apart").alias("spread"))
    return placed.join(spread, group).where(F.col("_apart") > limit * F.col("spread")).drop("_apart")


def regression(rows: DataFrame, group: str, target: str, first: str, second: str, least: int) -> DataFrame:
    """Least squares of ``target`` on two variables for each group of ``least`` rows or more.

    Returns the group, ``readings``, ``intercept``, the slopes ``per_first`` and
    ``per_second``, and ``r2``.  The three coefficients are NULL if a variable is
    constant or follows from the other; ``r2`` is NULL if the target is constant.
    """
    names = {"x": F.col(first).cast("double"), "z": F.col(second).cast("double"), "y": F.col(target).cast("double")}
    moments = [F.avg(c).alias(f"m{n}") for n, c in names.items()]
    # Merged partial variances of a constant may miss 0 by a rounding error.
    moments += [F.when(F.min(c) < F.max(c), F.var_pop(c)).otherwise(0.0).alias(f"{n}{n}") for n, c in names.items()]
    moments += [F.covar_pop(names[a], names[b]).alias(a + b) for a, b in ("xz", "xy", "zy")]
    sums = rows.groupBy(group).agg(F.count(F.lit(1)).alias("readings"), *moments).where(F.col("readings") >= least)
    xx, zz, yy, xz, xy, zy = (F.col(c) for c in ("xx", "zz", "yy", "xz", "xy", "zy"))
    area = xx * zz - xz * xz
    free = area > SINGULAR * xx * zz
    a, b = F.when(free, (xy * zz - zy * xz) / area), F.when(free, (zy * xx - xy * xz) / area)
    # With one variable left, it explains all that both do.
    explained = F.when(free, a * xy + b * zy).when(xx > 0, xy * xy / xx).when(zz > 0, zy * zy / zz).otherwise(0.0)
    return sums.select(group, "readings", (F.col("my") - a * F.col("mx") - b * F.col("mz")).alias("intercept"),
                       a.alias("per_first"), b.alias("per_second"), F.when(yy > 0, explained / yy).alias("r2"))


def lagged_correlations(hourly: DataFrame, pairs: DataFrame, lags: range) -> DataFrame:
    """Correlation of each pair's hourly values at each lag.

    ``hourly`` has ``station``, ``hour`` (a number) and ``value``; ``pairs`` has
    ``station`` and ``neighbour``.  A value of the station at an hour meets the
    neighbour's ``lag_hours`` later.  Every pair has a row for each lag; fewer than
    three meetings or a constant side give a NULL correlation.  Values that meet are
    dealt out by neighbour before they are summed, so a task holds its own pairs only.
    """
    tasks = 1 + (pairs.count() + hourly.count()) // SERIES_ROWS
    shifts = F.explode(F.array(*map(F.lit, lags))).alias("lag_hours")
    ours = pairs.join(hourly, "station").select("station", "neighbour", F.col("value").alias("x"), "hour")
    shifted = hourly.repartition(tasks, "station").select(F.col("station").alias("neighbour"), "hour", F.col("value").alias("y"), shifts)
    theirs = shifted.groupBy("neighbour", (F.col("hour") - F.col("lag_hours")).alias("hour")).agg(
        F.collect_list(F.struct("lag_hours", "y")).alias("_around"))
    together = ours.join(theirs.hint("merge"), ["neighbour", "hour"]).repartition(tasks, "neighbour").select("station", "neighbour", "x", F.inline("_around"))
    n = F.count(F.lit(1))
    both = (n >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    met = together.groupBy("station", "neighbour", "lag_hours").agg(
        n.alias("hours"), F.when(both, F.covar_pop("x", "y") / F.sqrt(F.var_pop("x") * F.var_pop("y"))).alias("correlation"))
    return pairs.select("station", "neighbour", shifts).join(met, ["station", "neighbour", "lag_hours"], "left").withColumn(
        "hours", F.coalesce("hours", F.lit(0)))
