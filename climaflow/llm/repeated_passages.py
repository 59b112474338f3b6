"""Removes passages that an earlier text already has, by relative Lempel-Ziv parsing.

A passage counts from ``window`` words on.  Each window of a text is marked with
the smallest hash of the short word sequences in it.  Equal windows have equal
marks, and neighbouring windows mostly share theirs, so a text falls into runs
of windows with one mark.

1. Marks are counted.  A run whose mark occurs nowhere else repeats nothing.
2. The words of the other runs go to reference blocks, dealt by mark.  A block
   reads its runs from the first document to the last and parses each greedily
   into factors: the longest stretch that follows an indexed passage word for
   word.  Windows inside a factor are repeated.  At its end the parse checks
   the first window that reaches over the boundary, which may belong to another
   factor.  Windows without a match are new and join the index.
3. Each text learns which of its windows are new and drops every word that one
   of the others covers.

The windows of a very frequent mark are dealt one by one, each by its own words,
and within a batch of texts equal runs are sent once.  So no passage fills a
block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from climaflow.llm.tables import shuffle_partitions, stored, with_row_number

SEED_WORDS = 5  # words in the sequences that mark a window
FREQUENT = 1000  # runs from which on a mark is frequent
MOST_FREQUENT = 1_000_000  # at most so many marks are frequent, which bounds what is broadcast
KNOWN_WORDS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd: multiplying by it loses nothing
_LOW = (1 << 32) - 1


class _Hashes(dict):
    """Hashes of words, remembered while they are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def packed(first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A run of windows as one number: where it starts and how many there are."""
    return first << 32 | windows


def marked_runs(words: list[bytes], window: int, hashes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark and place of each run of windows, and whether the run may repeat a window of its own."""
    size = min(SEED_WORDS, window)
    width = window - size + 1  # sequences in a window
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    seeds = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        seeds = seeds * _MIX + single[i:i + len(seeds)]
    seeds = (seeds ^ seeds >> np.uint64(32)) * _MIX
    seeds ^= seeds >> np.uint64(29)
    least, reach = seeds, 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    marks, windows = least[first], np.diff(np.append(first, len(least)))
    close = [seeds[i:][seeds[i:] == seeds[:-i]] for i in range(1, min(width, len(seeds)))]
    return marks.view(np.int64), packed(first, windows), (windows > width) | np.isin(marks, np.concatenate([seeds[:0], *close]))


def new_windows(text: bytes, index: dict[bytes, tuple[bytes, int]], window: int) -> list[int]:
    """Windows of ``text`` that ``index`` lacks; they are added to it.

    A space ends every word.  The index maps a passage to a text that holds it
    and the place behind it there.
    """
    starts = [0, *accumulate(len(word) + 1 for word in text.split(b" ")[:-1])]
    last, at, new = len(starts) - 1, 0, []
    while at + window <= last:
        behind = starts[at + window]
        passage = text[starts[at]:behind]
        met = index.get(passage)
        if met is None:
            index[passage] = text, behind
            new.append(at)
            at += 1
            continue
        other, there = met
        if other.startswith(text[behind:], there):
            break
        end = at + window
        while other.startswith(text[starts[end]:starts[end + 1]], there):
            there += starts[end + 1] - starts[end]
            end += 1
        at = end - window + 1
    return new


def _counted_marks(rows: DataFrame, window: int) -> tuple[DataFrame, np.ndarray]:
    """``doc`` and ``run`` of each run whose mark occurs once, and the frequent marks."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            marks, docs, runs = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
            for text in batch.column(1):
                words = text.as_py().split()
                found = marked_runs(words, window, hashes) if len(words) >= window else (marks[0], runs[0], runs[0])
                times = 1 + found[2]  # a run that may repeat itself counts twice
                marks.append(np.repeat(found[0], times))
                runs.append(np.repeat(found[1], times))
                docs.append(len(marks[-1]))
            owner = batch.column(0).to_numpy().repeat(docs)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(owner), pa.array(np.concatenate(runs))],
                                             names=["mark", "doc", "run"])

    counts = rows.select("doc", "text").mapInArrow(mark, "mark long, doc long, run long").groupBy("mark").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"), F.min("run").alias("run"))
    seen = Observation()
    once = F.col("n") == 1
    found = stored(counts.observe(seen, F.sum("n").alias("runs")).where(once | (F.col("n") > FREQUENT)).select(
        F.when(once, F.col("doc")).alias("doc"), F.when(once, F.col("run")).alias("run"),
        F.when(~once, F.col("mark")).alias("mark"), F.when(~once, F.col("n")).alias("n")), "counted-marks")
    limit = max(FREQUENT, (seen.get["runs"] or 0) // MOST_FREQUENT)
    frequent = found.where(F.col("n") > limit).select("mark").toArrow().column(0).to_numpy()
    return found.where(F.col("doc").isNotNull()).select("doc", "run"), np.sort(frequent)


def _new_runs(rows: DataFrame, frequent: np.ndarray, window: int) -> DataFrame:
    """``doc`` and ``run`` of the new windows among the runs that are not in ``once``; ``rows`` has ``doc``, ``text`` and ``once``."""
    sent = rows.sparkSession.sparkContext.broadcast(frequent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, frequent = _Hashes(), sent.value
        for batch in batches:
            earliest: dict[tuple[int, bytes], tuple[int, int]] = {}
            for doc, text, once in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                marks, runs, _ = marked_runs(words, window, hashes)
                if once.is_valid:
                    open_ = ~np.isin(runs, once.values.to_numpy())
                    marks, runs = marks[open_], runs[open_]
                for mark, run, often in zip(marks.tolist(), runs.tolist(), np.isin(marks, frequent).tolist()):
                    first, windows = run >> 32, run & _LOW
                    for start in range(first, first + windows) if often else (first,):
                        part = b" ".join(words[start:start + window - 1 + (1 if often else windows)]) + b" "
                        key = (xxhash.xxh64_intdigest(part) - (1 << 63) if often else mark), part
                        earliest[key] = min((doc, start), earliest.get(key, (doc, start)))
            marks, parts = zip(*earliest) if earliest else ((), ())
            docs, starts = zip(*earliest.values()) if earliest else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(parts, pa.binary())],
                names=["mark", "doc", "first", "words"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[bytes, tuple[bytes, int]] = {}
        present = None
        for batch in batches:
            docs, runs = [], []
            for mark, doc, first, text in zip(*(column.to_pylist() for column in batch.columns)):
                if mark != present:
                    index, present = {}, mark
                new = new_windows(text, index, window)
                begin = 0
                for i in range(1, len(new) + 1):
                    if i == len(new) or new[i] != new[i - 1] + 1:
                        docs.append(doc)
                        runs.append((first + new[begin]) << 32 | i - begin)
                        begin = i
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(runs, pa.int64())], names=["doc", "run"])

    parts = rows.mapInArrow(send, "mark long, doc long, first int, words binary")
    blocks = parts.repartition(shuffle_partitions(rows.sparkSession), "mark").sortWithinPartitions("mark", "doc", "first")
    return blocks.mapInArrow(parse, "doc long, run long")


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """Every text without the passages of ``window`` or more words that occur earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Words end at ASCII white space and are compared as they are.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the words that stay, one space
    between them) and ``removed``, the places of the others as ``start`` and ``end``
    in words, the end exclusive.

    NULL counts as a text without words.  Rows that repeat an id are documents
    of their own, in the order of a hash of their texts; a NULL id comes last.
    No rows give no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = with_row_number(docs.select(id_column, text_column), "_row", id_column, text_column).select(
        F.col("_row").alias("doc"), F.col(id_column).alias("doc_id"), text.alias("text"))
    once, frequent = _counted_marks(rows, window)

    def listed(runs: DataFrame, name: str) -> DataFrame:
        return runs.groupBy("doc").agg(F.collect_list("run").alias(name))

    known = rows.join(listed(once, "once"), "doc", "left")
    # Both uses of the documents read the same columns, so Spark shuffles the texts once.
    new = _new_runs(known.select("doc", "text", "once", "doc_id"), frequent, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts, spans, held = [], [], [], [], [0]
            for text, *lists in zip(*batch.columns[1:]):
                words = text.as_py().split()
                windows = max(0, len(words) - window + 1)
                runs = np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in lists if x.is_valid)])
                step = np.zeros(windows + 1, np.int32)
                np.add.at(step, runs >> 32, 1)
                np.add.at(step, (runs >> 32) + (runs & _LOW), -1)
                repeated = np.flatnonzero(np.cumsum(step[:-1]) == 0)
                edge = np.zeros(len(words) + 1, np.int32)
                edge[repeated] += 1
                edge[repeated + window] -= 1
                gone = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False))
                spans.append(turns)
                held.append(held[-1] + len(turns) // 2)
                counts.append(len(words))
                removed.append(int(np.count_nonzero(gone)))
                texts.append(b" ".join(compress(words, (~gone).tolist()) if removed[-1] else words))
            places = np.concatenate([np.zeros(0, np.int64), *spans]).reshape(-1, 2).astype(np.int32)
            ranges = pa.StructArray.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1])], names=["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(held, pa.int32()), ranges)],
                names=["doc_id", "n_words", "n_removed", "text", "removed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    told = known.join(listed(new, "new"), "doc", "left").select("doc_id", "text", "once", "new")
    cleaned = told.mapInArrow(
        clean, f"doc_id {id_type}, n_words long, n_removed long, text binary, removed array<struct<start:int,end:int>>")
    return cleaned.withColumn("text", F.col("text").cast("string"))
