"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned by city puts a whole city into one task, and a window
without a partition puts the whole table into one task.  These operators use
aggregations with map-side combining (``first_per_key``, ``latest_per_key``)
or a range-partitioned global sort plus small per-partition count tables
(``number_rows``) instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _pick(df: DataFrame, key: list[Column], sort_keys: list[Column], agg) -> DataFrame:
    """One row per grouping ``key`` chosen by ``agg`` (min or max) over a sort-key struct."""
    payload = df.columns
    packed = F.struct(*[k.alias(f"_s{i}") for i, k in enumerate(sort_keys)], *payload)
    chosen = df.groupBy(*key).agg(agg(packed).alias("_pick"))
    return chosen.select(*[F.col(f"_pick.{c}").alias(c) for c in payload])


def first_per_key(df: DataFrame, key: list[str], order: list[str], keep_null_keys: bool = True,
                  row_id: list[str] | None = None) -> DataFrame:
    """Keeps the first row per key in ascending ``order``; later rows are dropped.

    The choice is one aggregation, so a hot key is reduced map-side before
    the shuffle and the input is read once.  Rows with a NULL key part never
    conflict: they are grouped by ``row_id`` instead (which collapses exact
    copies of one record) or, without ``row_id``, by ``order``.  With
    ``keep_null_keys=False`` they are dropped.  ``order`` must not be NULL.
    """
    full = _all_present(key)
    if not keep_null_keys:
        return _pick(df.where(full), [F.col(k) for k in key], [F.col(c) for c in order], F.min)
    own = row_id or order
    groups = [F.when(full, F.col(k)).alias(f"_gk_{k}") for k in key]
    groups += [F.when(~full, F.col(c)).alias(f"_gr_{c}") for c in own]
    return _pick(df, groups, [F.col(c) for c in order], F.min)


def latest_per_key(df: DataFrame, key: list[str], ts: str = "timestamp", tie: str = "id",
                   skip_null_keys: bool = True) -> DataFrame:
    """The row with the greatest ``ts`` per key; NULL ``ts`` ranks last, ties to smaller ``tie``."""
    src = df.where(_all_present(key)) if skip_null_keys else df
    # ~ts orders like -ts but cannot overflow.
    sort_keys = [F.col(ts).isNull(), F.bitwise_not(F.col(ts)), F.col(tie)]
    return _pick(src, [F.col(k) for k in key], sort_keys, F.min)


def number_rows(df: DataFrame, order: list[Column], within: list[str] | tuple = (),
                name: str = "pos") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` within ``within`` groups.

    ``order`` must be a total order inside each group (end it with a unique
    column).  The rows are sorted once with a range-partitioned sort, which
    spreads even a single hot group over many tasks; the sorted rows are
    checkpointed so that the partition-local row indexes are fixed, and a
    small table of per-partition group counts turns local indexes into
    group positions.  Its size is bounded by partitions plus groups.
    """
    within = list(within)
    sort_cols = [F.col(c).asc_nulls_first() for c in within] + list(order)
    tagged = materialize(df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in within],
        "_start",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    if not within:
        offsets = F.broadcast(offsets)  # one row for each partition
    cond = [tagged["_part"] == offsets["_o_part"]] + [tagged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in within]
    joined = tagged.join(offsets, on=reduce(lambda a, b: a & b, cond), how="inner")
    pos = F.col("_before") + (F.col("_local") - F.col("_start")) + F.lit(1)
    return joined.select(*df.columns, pos.alias(name))


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``name`` column.

    The limit is the feature: a top-k report.  Spark plans it as a
    partial top-k per partition followed by a merge of at most ``n`` rows
    per partition, so the single ranking window below sees at most ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
