"""Exact duplicate detection by sorting texts.

Texts are range-partitioned with sampled splitters and sorted, so that equal
texts are neighbours; neighbours are then compared in full.  The sort key
starts with the text itself and ends with its digest and the row's id.  The
digest keeps the sampled splitters short, and the id lets a splitter fall
inside a large group of copies, so that no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaflow.llm.tables import shuffle_partitions, stored, with_row_number

KEY_CHARS = 64


def _closed(ids: pa.Array, digests: pa.Array, starts: np.ndarray, stop: int, part: int, edges: dict) -> pa.RecordBatch:
    """Result rows of the runs of equal texts that begin at ``starts`` and end before ``stop``.

    ``edges`` maps a run's number to (its place in the partition, its text).
    """
    sizes = np.diff(np.append(starts, stop))
    first = np.repeat(starts, sizes)
    kept = np.arange(stop) == first
    places, texts = [None] * stop, [None] * stop
    for run, (place, text) in edges.items():
        begin = int(starts[run])
        places[begin:begin + int(sizes[run])] = [place] * int(sizes[run])
        texts[begin] = text
    return pa.RecordBatch.from_arrays(
        [ids.slice(0, stop), ids.take(pa.array(first)), pa.array(np.repeat(sizes, sizes), pa.int64()),
         pa.array(kept), digests.slice(0, stop), pa.array(np.full(stop, part), pa.int32()),
         pa.array(places, pa.int32()), pa.array(texts, pa.string())],
        names=["doc_id", "keep_id", "group_size", "kept", "text_sha256", "part", "place", "edge_text"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds the runs of equal texts in one sorted partition.

    A run that may go on in a neighbouring partition, the first (place 0) or
    the last one (place 1), carries its place and, in one row, its text.
    """
    part = TaskContext.get().partitionId()
    ids = digests = text = None  # the run that is still open
    opened = False  # a run of this partition has been given out
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        change = np.flatnonzero(~np.asarray(pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)))) + 1
        if ids is None:
            ids, digests, starts, text = batch.column("doc_id"), batch.column("digest"), np.append(0, change), texts[0]
        else:
            held = len(ids)
            begins = [] if texts[0].equals(text) else [held]
            starts = np.concatenate([[0], begins, change + held]).astype(np.int64)
            ids = pa.concat_arrays([ids, batch.column("doc_id")])
            digests = pa.concat_arrays([digests, batch.column("digest")])
        stop = int(starts[-1])
        if stop:
            edges = {} if opened else {0: (0, text.as_py())}
            yield _closed(ids, digests, starts[:-1], stop, part, edges)
            opened = True
        ids, digests, text = ids.slice(stop), digests.slice(stop), texts[len(texts) - 1]
    if ids is not None:
        yield _closed(ids, digests, np.array([0]), len(ids), part, {0: (1, text.as_py())})


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep: str = "smallest") -> DataFrame:
    """For every row, the group of rows with the same text and the row that stays.

    Returns ``doc_id``, ``keep_id`` (the smallest or, with
    ``keep="largest"``, the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  Texts are equal when all their bytes are.
    A NULL text counts as empty.  NULL ids come after all others, and of rows
    that repeat both id and text one is kept.  No rows give no rows; other
    columns are ignored.
    """
    by_id = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.sha2("text", 256).alias("digest"), F.substring("text", 1, KEY_CHARS).alias("head"))
    order = [F.col("head"), F.col("digest"), by_id]
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = stored(ordered.select("doc_id", "digest", "text").mapInArrow(
        _runs, f"doc_id {id_type}, keep_id {id_type}, group_size long, kept boolean, text_sha256 string, "
               "part int, place int, edge_text string"), "equal-texts")

    # At most two runs for each partition touch its borders.  Digests tell which of them may go on
    # in the next partition; only the texts of those are fetched and compared.
    at = ["part", "place"]
    line = Window.orderBy(*at)
    border = found.where(F.col("kept") & F.col("place").isNotNull())
    edges = border.select(*at, "keep_id", "group_size", "text_sha256",
                          F.lag(F.struct(*at, "text_sha256")).over(line).alias("_last"))
    texts = border.select(*at, "edge_text")
    alike = edges.where(F.col("_last.text_sha256") == F.col("text_sha256")).select(
        *at, F.col("_last.part").alias("_part"), F.col("_last.place").alias("_place"))
    same = alike.join(texts, at).join(texts.toDF("_part", "_place", "_text"), ["_part", "_place"]).where(
        F.col("edge_text") == F.col("_text")).select(*at, F.lit(True).alias("_more"))
    edges = edges.join(same, at, "left").withColumn("_more", F.coalesce("_more", F.lit(False)))
    edges = edges.withColumn("_chain", F.sum(F.when(F.col("_more"), 0).otherwise(1)).over(line))
    chain = Window.partitionBy("_chain")
    edges = edges.select(
        "part", "place", "_more", F.sum("group_size").over(chain).alias("_size"),
        F.first("keep_id").over(chain.orderBy("part", "place")).alias("_keep"))
    whole = found.join(F.broadcast(edges), at, "left")
    at_edge = F.col("_size").isNotNull()
    return whole.select(
        "doc_id",
        F.when(at_edge, F.col("_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & ~F.coalesce("_more", F.lit(False))).alias("kept"),
        "text_sha256")


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each different text: that with the smallest or largest id.

    Ids may repeat or be NULL, as each row is judged by its own text; a row with a
    NULL id stays only if no other has its text.  NULL and empty texts are equal.
    """
    rows = with_row_number(docs, "_row", id_column, text_column, nulls_first=keep == "largest")
    groups = equal_texts(rows, "_row", text_column, keep)
    dropped = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_row")), "dropped-texts")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
