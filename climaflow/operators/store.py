"""Insert-if-absent and id assignment for the append-only reading stores.

The stored table itself is the memory of which keys exist: a new row is kept
only when no stored row and no earlier new row has its (city, timestamp).
This also makes a replay harmless: running the same input again after the
append adds no keyed row.  Rows with a NULL key part never conflict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaflow.operators.ordering import first_per_key, number_rows

KEY = ["city", "timestamp"]


def _full(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def new_readings(incoming: DataFrame, stored: DataFrame | None, order: list[str], key: list[str] | None = None,
                 record_id: list[str] | None = None) -> DataFrame:
    """Incoming rows whose key is neither stored nor taken by an earlier incoming row.

    With ``stored=None`` this is plain first-wins de-duplication.  ``order``
    defines "earlier" and must be unique per record.  Landing copies of one
    record (same ``record_id``) collapse to one row: keyed rows by the
    first-wins choice, NULL-key rows by grouping on ``record_id``; both
    happen in one aggregation, so the input is parsed and read once.  The
    anti-join keeps NULL-key rows by itself, since a NULL never matches.
    """
    key = key or KEY
    firsts = first_per_key(incoming, key, order, row_id=record_id)
    if stored is None:
        return firsts
    return firsts.join(stored.select(*key).where(_full(key)), on=key, how="left_anti")


def stored_in_range(stored: DataFrame, incoming: DataFrame, column: str = "timestamp") -> DataFrame:
    """Stored rows that can share a key with ``incoming``: those inside its ``column`` range.

    One small aggregate over the incoming rows gives the range; the
    predicate reaches the Parquet scan of the store, whose row groups are
    skipped by their min/max statistics.  Stores are appended roughly in
    time order, so a batch touches few row groups even when it carries
    late readings.
    """
    bounds = incoming.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return stored.where(F.lit(False))
    return stored.where(F.col(column).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))


def next_id(stored: DataFrame) -> int:
    """The largest stored id (0 for an empty store); only one number reaches the Spark driver."""
    top = stored.agg(F.max("id").alias("m")).first()
    return int(top["m"]) if top is not None and top["m"] is not None else 0


def with_ids(rows: DataFrame, order: list[str], after: int) -> DataFrame:
    """Adds ``id = after + rank`` in ``order``: unique, gap-free and growing with arrival."""
    numbered = number_rows(rows, [F.col(c).asc() for c in order], name="_rank")
    return numbered.withColumn("id", F.lit(after) + F.col("_rank")).drop("_rank")
