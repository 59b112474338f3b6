"""Which offsets of the message log have landed, kept as one bit for each.

Landed files may repeat records, in any order and at any time later, so a stream
must remember every record it has seen.  The offsets of a partition are cut
into blocks, and a block's state is a bitmap: it costs one bit for a record
where a table of ids would cost a row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package
BLOCK = 1 << 15  # offsets in a block; a full bitmap takes 4 kB


def _blocks(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with the number of their block, and the columns that name a block."""
    key = [c for c in ("topic", "partition") if c in rows.columns] + ["_block"]
    return rows.withColumn("_block", F.floor(F.col("offset") / F.lit(BLOCK)).cast("long")), key


def _landed(state: GroupState) -> np.ndarray:
    """The block's offsets as booleans."""
    if not state.exists:
        return np.zeros(BLOCK, np.bool_)
    return np.unpackbits(np.frombuffer(state.get[0], np.uint8), count=BLOCK).astype(np.bool_)


def first_copies(rows: DataFrame) -> DataFrame:
    """A stream's rows with every record once, whichever copy is read first.

    A record is named by ``topic`` (if the stream has it), ``partition`` and
    ``offset``.  Cut the columns down first: the rows are shuffled by block.
    """
    dealt, key = _blocks(rows)

    def unseen(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        landed = _landed(state)
        for frame in frames:
            at, first = np.unique(frame["offset"].to_numpy() % BLOCK, return_index=True)
            new = first[~landed[at]]
            landed[at] = True
            if len(new):
                yield frame.iloc[new].drop(columns="_block")
        state.update((np.packbits(landed).tobytes(),))

    return dealt.groupBy(*key).applyInPandasWithState(
        unseen, rows.schema, "landed binary", "append", GroupStateTimeout.NoTimeout)


def landed_blocks(records: DataFrame) -> DataFrame:
    """The unbroken ranges of landed offsets within each block that a trigger changes.

    ``records`` is a stream with ``topic``, ``partition`` and ``offset``.  Returns
    these blocks with ``firsts``, ``lasts`` and ``copies``, one entry for each
    range; ``copies`` counts what landed beyond the first record of each offset.
    Ranges only ever grow together, so the state holds one count for each.
    """
    dealt, key = _blocks(records.select("topic", "partition", "offset"))

    def ranges(name: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        landed = _landed(state)
        starts, counts = (np.array(x, np.int64) for x in state.get[1:]) if state.exists else (np.zeros(0, np.int64),) * 2
        for frame in frames:
            at, times = np.unique(frame["offset"].to_numpy() % BLOCK, return_counts=True)
            again = times - ~landed[at]
            starts, counts = np.append(starts, at[again > 0]), np.append(counts, again[again > 0])
            landed[at] = True
        turns = np.flatnonzero(np.diff(landed, prepend=False, append=False)).reshape(-1, 2)
        copies = np.bincount(np.searchsorted(turns[:, 0], starts, "right") - 1, counts, len(turns)).astype(np.int64)
        held = copies > 0
        state.update((np.packbits(landed).tobytes(), turns[held, 0].tolist(), copies[held].tolist()))
        begin = name[-1] * BLOCK
        yield pd.DataFrame({"topic": [name[0]], "partition": [name[1]], "block": [name[2]], "firsts": [begin + turns[:, 0]],
                            "lasts": [begin + turns[:, 1] - 1], "copies": [copies]})

    return dealt.groupBy(*key).applyInPandasWithState(
        ranges, "topic string, partition int, block long, firsts array<long>, lasts array<long>, copies array<long>",
        "landed binary, starts array<long>, counts array<long>", "update", GroupStateTimeout.NoTimeout)


def offset_ranges(spark: SparkSession, changes: str) -> DataFrame:
    """Longest unbroken ranges of landed offsets, from the changes of :func:`landed_blocks`.

    Only ranges that touch the border of a block are joined across blocks, so
    a partition's window sees two rows for each block at most.
    """
    newest = F.max_by(F.arrays_zip("firsts", "lasts", "copies"), "epoch").alias("_ranges")
    parts = spark.read.parquet(changes).groupBy("topic", "partition", "block").agg(newest).select(
        "topic", "partition", F.inline("_ranges").alias("first_offset", "last_offset", "copies"))
    border = (F.col("first_offset") % BLOCK == 0) | ((F.col("last_offset") + 1) % BLOCK == 0)
    along = Window.partitionBy("topic", "partition").orderBy("first_offset")
    goes_on = F.coalesce(F.lag("last_offset").over(along) + 1 == F.col("first_offset"), F.lit(False))
    joined = parts.where(border).withColumn("_new", (~goes_on).cast("int")).withColumn("_range", F.sum("_new").over(along))
    whole = joined.groupBy("topic", "partition", "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("copies").alias("copies"))
    return parts.where(~border).unionByName(whole.drop("_range"))
