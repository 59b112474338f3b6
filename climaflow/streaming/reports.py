"""Findings about a stream that may still change, each reported once.

Messages can land late and in any order, so a finding may be disproved later.
A query keeps a running aggregate; after every trigger the findings are derived
from it and compared with what has been reported.  Only differences are written:
a new finding, a changed one, or one that is withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climaflow.streaming.jobs import DRAIN, Trigger

RAISED, CHANGED, WITHDRAWN = "raised", "changed", "withdrawn"


def _newest(key: list[str], rows: DataFrame) -> DataFrame:
    """The latest row for each key; a NULL key counts as one."""
    values = [c for c in rows.columns if c not in (*key, "epoch")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "epoch").alias("_newest")).select(*key, "_newest.*")


def start_reports(aggregate: DataFrame, group: list[str], find: Callable[[DataFrame], DataFrame], key: list[str], run: str,
                  trigger: Trigger = DRAIN) -> StreamingQuery:
    """Reports what ``find`` finds in the streaming ``aggregate``, whose rows ``group`` names.

    ``find`` gets the whole current aggregate and returns findings, named by
    ``key``.  Each trigger's output has a folder of its own; a retried trigger
    replaces it and compares with earlier triggers only, so nothing is reported
    twice, also after a restart.
    """
    spark = aggregate.sparkSession
    found = find(spark.createDataFrame([], aggregate.schema))
    none = spark.createDataFrame([], found.schema).withColumn("status", F.lit(RAISED))
    none.write.mode("ignore").parquet(f"{run}/reports/epoch=-1")

    def report(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/changes/epoch={epoch}")
        session = batch.sparkSession
        changes = session.read.option("basePath", f"{run}/changes").parquet(f"{run}/changes").where(F.col("epoch") <= epoch)
        now = find(_newest(group, changes)).withColumn("_now", F.lit(True))
        told = reported(session, run, key, epoch).withColumn("_told", F.lit(True))
        values = [c for c in found.columns if c not in key]
        both = now.join(told.withColumnsRenamed({v: f"_was_{v}" for v in values}), key, "full")
        same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.col(f"_was_{v}")) for v in values], F.lit(True))
        status = (F.when(F.col("_told").isNull(), RAISED).when(F.col("_now").isNull(), WITHDRAWN).when(~same, CHANGED))
        differences = both.withColumn("status", status).where(F.col("status").isNotNull())
        differences.select(*found.columns, "status").write.mode("overwrite").parquet(f"{run}/reports/epoch={epoch}")

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", f"{run}/checkpoint")
    return trigger.apply(writer.foreachBatch(report)).start()


def reported(spark: SparkSession, run: str, key: list[str], before: int | None = None) -> DataFrame:
    """The findings that stand, as last reported (before trigger ``before``)."""
    rows = spark.read.option("basePath", f"{run}/reports").parquet(f"{run}/reports")
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    return _newest(key, rows).where(F.col("status") != WITHDRAWN).drop("status")
