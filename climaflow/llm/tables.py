"""Reading source tables, storing intermediate ones, and numbering rows in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaflow.session import run_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The landed table ``name``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost, and Spark plans their joins with the table's real size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_number(docs: DataFrame, name: str, id_column: str = "doc_id", text_column: str = "text",
                    nulls_first: bool = False) -> DataFrame:
    """``docs`` with ``name``, a whole number that differs for every row and grows with the id.

    That is the id itself if it can be.  If ids repeat, are NULL or aren't whole
    numbers, the rows are sorted and numbered: by id, NULL last (or first), then by a
    hash of the text, equal rows in any order.
    """
    whole = docs.schema[id_column].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    if whole and docs.groupBy(id_column).agg(F.count(F.lit(1)).alias("_n")).where(
            (F.col("_n") > 1) | F.col(id_column).isNull()).isEmpty():
        return docs.withColumn(name, F.col(id_column).cast("long"))
    by_id = F.col(id_column).asc_nulls_first() if nulls_first else F.col(id_column).asc_nulls_last()
    order = [by_id, F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256), F.rand(0)]
    placed = docs.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    return stored(placed.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_position(rows: DataFrame, group: str, slot: str, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: the position of each row within its ``group``, from 0 and without gaps.

    ``slot`` spreads a group over many tasks: rows are numbered within
    (group, slot), and a table with one count for each of these pairs gives
    every slot its offset.  The caller bounds the number of pairs, so that
    table is broadcast.  ``rows`` is read twice and should be stored.
    """
    counts = rows.groupBy(group, slot).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, slot, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(group, slot).orderBy(*order)) - 1
    numbered = rows.withColumn("_local", local).join(F.broadcast(offsets), [group, slot])
    return numbered.withColumn(name, (F.col("_before") + F.col("_local")).cast("long")).drop("_before", "_local")
