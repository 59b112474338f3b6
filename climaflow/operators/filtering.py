"""Filtering on columns that are expensive to compute.

``df.where(cond)`` on a derived column is pushed below the projection that
computes it, with the column's whole expression copied into the filter.  For
the JSON checks in this package that means every message is parsed twice,
and stacked checks (a response check feeding a message check) grow the plan
without bound.  :func:`keep_rows` filters through a zero-or-one-row
generator that emits the kept columns itself, so neither this filter nor a
later one on those columns can be pushed below the computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, cond: Column, columns: list[str] | None = None) -> DataFrame:
    """Rows where ``cond`` is true (NULL counts as false), projected to ``columns``."""
    cols = columns or df.columns
    packed = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.inline(packed))
