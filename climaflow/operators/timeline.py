"""Operators over the readings of each place in time order.

A place may hold a large share of all rows.  Its time is therefore cut into
blocks that are worked on side by side; what crosses a block's edge is settled
on a table with a few rows for each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 7 * 86_400


def with_latest_before(rows: DataFrame, events: DataFrame, place: str, time: str, values: list[str],
                       block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``rows`` with the ``values`` of their place's latest event at or before their time.

    Both tables have the columns ``place`` and ``time`` (whole seconds, never
    NULL); ``events`` holds at most one row for each pair of them.  Rows
    without an earlier event get NULLs.
    """
    block = F.floor(F.col(time) / F.lit(block_seconds)).alias("_block")
    told = events.select(place, time, block, F.struct(*values).alias("_event"))
    asked = rows.select(place, time, block, F.struct(*rows.columns).alias("_row"))

    every = asked.unionByName(told, allowMissingColumns=True)
    so_far = Window.partitionBy(place, "_block").orderBy(time, F.col("_row").isNotNull())
    within = every.withColumn("_event", F.last("_event", ignorenulls=True).over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("_row").isNotNull())

    ends = told.groupBy(place, "_block").agg(F.max_by("_event", time).alias("_event"))
    blocks = asked.select(place, "_block").distinct().join(ends, [place, "_block"], "full")
    earlier = Window.partitionBy(place).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(place, "_block", F.last("_event", ignorenulls=True).over(earlier).alias("_carried"))

    latest = F.coalesce("_event", "_carried")
    return within.join(carried, [place, "_block"], "left").select(
        "_row.*", *[latest[v].alias(v) for v in values])


def episodes_above(readings: DataFrame, measure: str, limit: float, max_gap: int,
                   block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Longest runs of a city's consecutive readings whose ``measure`` is above ``limit``.

    ``readings`` has one row for each ``city`` and ``timestamp``, without NULLs.
    Neighbours in a run lie at most ``max_gap`` seconds apart.  Returns
    ``city``, ``start_timestamp``, ``end_timestamp``, ``readings`` and ``peak``.
    """
    high, time = F.col(measure) > limit, F.col("timestamp")
    by_time = Window.partitionBy("city", "_block").orderBy("timestamp")
    marked = readings.select("city", "timestamp", F.col(measure).alias("_value"), high.alias("_high"),
                             F.floor(time / F.lit(block_seconds)).alias("_block"))
    goes_on = F.lag("_high").over(by_time) & F.col("_high") & (time - F.lag("timestamp").over(by_time) <= max_gap)
    begun = marked.withColumn("_first", F.lag("timestamp").over(by_time).isNull()).withColumn(
        "_last", F.lead("timestamp").over(by_time).isNull()).withColumn(
        "_run", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = begun.withColumn("_run", F.sum("_run").over(by_time))
    # Readings below the limit matter only at a block's edge, where they end a run of the block beside it.
    runs = numbered.where(F.col("_high") | F.col("_first") | F.col("_last")).groupBy("city", "_block", "_run").agg(
        F.min("timestamp").alias("start_timestamp"), F.max("timestamp").alias("end_timestamp"),
        F.count(F.lit(1)).alias("readings"), F.max("_value").alias("peak"), F.first("_high").alias("_high"),
        F.max("_first").alias("_first"), F.max("_last").alias("_last"))

    edge = F.col("_first") | F.col("_last")
    across = Window.partitionBy("city").orderBy("start_timestamp")
    met = (F.col("_first") & F.col("_high") & F.lag("_high").over(across)
           & (F.col("start_timestamp") - F.lag("end_timestamp").over(across) <= max_gap))
    joined = runs.where(edge).withColumn("_new", F.when(F.coalesce(met, F.lit(False)), 0).otherwise(1)).withColumn(
        "_episode", F.sum("_new").over(across)).where("_high").groupBy("city", "_episode").agg(
        F.min("start_timestamp").alias("start_timestamp"), F.max("end_timestamp").alias("end_timestamp"),
        F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
    columns = ["city", "start_timestamp", "end_timestamp", "readings", "peak"]
    return runs.where(F.col("_high") & ~edge).select(*columns).unionByName(joined.select(*columns))
