"""Finds benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Passages are compared in a latent space: the strongest directions of the TF-IDF
weighted texts of all documents and the benchmark, found by a distributed
randomised singular value decomposition.  A leak is a stretch of a document that comes close to a
benchmark passage there and whose longest common subsequence with it holds most
of the passage, wherever the other words were changed or left out.  If the
benchmark has answers, the document must hold the answer, too.  Counts of shared
words, which no match can fall short of, choose the stretches to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.llm.tables import stored

LONGEST = 64  # words in the longest passage; longer benchmark texts are cut
GRID = 4  # words between the stretches that are compared
MARGIN = 12  # words before and after a stretch in which parts of the passage may lie
TOGETHER = 64  # passages compared at a time
FEWEST = 5  # words in the shortest benchmark text that is searched for
TERMS = 1 << 13  # words share them by a hash, so any number of words has a place in bounded memory
LEAST_WEIGHT = 0.01  # of a word that every document holds
CHUNK_WORDS = 1 << 16
RANK, SPARE, ROUNDS = 64, 8, 3
ROWS = 128  # texts multiplied at a time
SLICE = 1 << 16  # numbers added up together
# Bytes that end a word: all of ASCII but letters and digits.
SIGNS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Passage:
    """A part of the benchmark text with number ``item`` in its block."""

    item: int
    words: tuple[bytes, ...]
    answer: tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters and digits."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(SIGNS).split()


def passages_of(item: int, text: str | None, answer: str | None = None) -> list[Passage]:
    """The text cut into equal passages of at most LONGEST words; the answer belongs to the last."""
    words = words_of(text)
    if len(words) < FEWEST:
        return []
    parts = -(-len(words) // LONGEST)
    cuts = [len(words) * i // parts for i in range(parts + 1)]
    return [Passage(item, tuple(words[i:j]), tuple(words_of(answer)) if j == len(words) else ()) for i, j in zip(cuts, cuts[1:])]


def terms_of(words: list[bytes] | tuple[bytes, ...]) -> np.ndarray:
    """The term of each word."""
    return (pd.util.hash_array(np.array(words, object), categorize=False) % TERMS).astype(np.int32)


def counted_terms(texts: DataFrame) -> DataFrame:
    """How often each whole text has each term.

    ``terms`` are those that occur, ``n`` their counts, both as 32-bit integers, and
    ``texts`` is the number of texts in the row: one, since Spark sends Python up to
    10,000 rows at once, and rows of many texts would fill an executor's memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                found = [np.unique(terms_of(words_of(text.as_py())), return_counts=True) for text in batch.column(0).slice(start, ROWS)]
                yield pa.RecordBatch.from_pydict({"texts": pa.array([1] * len(found), pa.int32()), "terms": [terms.tobytes() for terms, _ in found],
                                                  "n": [n.astype(np.int32).tobytes() for _, n in found]})

    return stored(texts.select("text").mapInArrow(count, "texts int, terms binary, n binary"), "counted-terms")


def _joined(numbers: pa.Array) -> np.ndarray:
    """The 32-bit integers of all rows."""
    return np.frombuffer(b"".join(numbers.to_pylist()), np.int32)


def _summed(rows: DataFrame, total_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum of the arrays that ``total_of`` makes of each task's rows, added up in slices."""
    dealt = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)  # no more arrays than tasks run at once

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = total_of(batches).astype(np.float64)
        cuts = range(0, len(total), SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(cuts, pa.int32()), pa.array([total[i:i + SLICE].tobytes() for i in cuts])], names=["first", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in parts["sums"])
        return pa.table({"first": parts["first"][:1], "sums": [total.tobytes()]})

    kind = "first int, sums binary"
    slices = dealt.mapInArrow(cut, kind).groupBy("first").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(part["sums"]) for part in sorted(slices)])


def inverse_frequencies(rows: DataFrame) -> np.ndarray:
    """For each term the log of the inverse share of all texts that hold it, and a little more: none weighs nothing."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(TERMS + 1)  # the last counts the texts
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                total[:-1] += np.bincount(_joined(batch["terms"].slice(start, ROWS)), minlength=TERMS)
            total[-1] += batch["texts"].to_numpy().sum()
        return total

    *counted, texts = _summed(rows, count)
    return (np.log((texts + 1) / (np.array(counted) + 1)) + LEAST_WEIGHT).astype(np.float32)


def _orthogonal(product: np.ndarray, rows: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """QR decomposition in blocks of ``rows``, as the double-precision copies of a whole table take much memory."""
    parts = [[part.astype(np.float32) for part in np.linalg.qr(product[i:i + rows])] for i in range(0, len(product), rows)]
    joint, triangle = np.linalg.qr(np.vstack([r for _, r in parts]))
    cuts = np.cumsum([len(r) for _, r in parts])[:-1]
    return np.vstack([q @ turn for (q, _), turn in zip(parts, np.split(joint, cuts))]), triangle


def latent_terms(rows: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Each term's weighted place in the latent space of all texts, whose ``counted_terms`` are ``rows``.

    Each round multiplies the TF-IDF rows, spread over tasks, with the current
    directions and back; the products are summed and made orthogonal.
    """
    context = rows.sparkSession.sparkContext

    def round_trip(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        idf, directions = sent.value
        total, weights = np.zeros_like(directions), np.zeros((ROWS, TERMS), np.float32)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                held = batch["terms"].slice(start, ROWS)
                terms = _joined(held)
                lines = np.repeat(np.arange(len(held)), [len(t) // terms.itemsize for t in held.to_pylist()])
                weight = _joined(batch["n"].slice(start, ROWS)) * idf[terms]
                lengths = np.sqrt(np.bincount(lines, weight * weight, ROWS))
                weights[lines, terms] = weight / lengths[lines]
                total += weights.T @ (weights @ directions)
                weights[lines, terms] = 0
        return total.reshape(-1)

    directions = np.random.default_rng(0).standard_normal((TERMS, RANK + SPARE)).astype(np.float32)
    for _ in range(ROUNDS):
        sent = context.broadcast((idf, directions))
        product = _summed(rows, round_trip).reshape(directions.shape).astype(np.float32)
        sent.destroy()
        directions, triangle = _orthogonal(product)
    left = np.linalg.svd(triangle)[0][:, :RANK]  # the strongest directions within the last product
    return ((directions @ left) * idf[:, None]).astype(np.float32)


def common_subsequence(passage: tuple[bytes, ...], words: list[bytes]) -> int:
    """Length of the longest common subsequence; one bit stands for each word of the passage."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(passage):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    open_ = full
    for word in words:
        if at := places.get(word):
            met = open_ & at
            open_ = ((open_ + met) | (open_ - met)) & full
    return len(passage) - open_.bit_count()


def _unit(places: np.ndarray) -> np.ndarray:
    return places / np.maximum(np.sqrt(np.einsum("ij,ij->i", places, places)), 1e-6)[:, None]


def _search(docs: DataFrame, passages: list[Passage], idf: np.ndarray, latent: np.ndarray,
            min_cosine: float, min_common: float, min_answer: float) -> DataFrame:
    order = {word: i for i, word in enumerate(sorted({w for p in passages for w in p.words}))}
    by_length: dict[int, list[Passage]] = {}
    for p in passages:
        by_length.setdefault(-(-len(p.words) // 8) * 8, []).append(p)
    asked = []
    for length, same in sorted(by_length.items()):
        for found in (same[i:i + TOGETHER] for i in range(0, len(same), TOGETHER)):
            held = np.zeros((len(order) + 1, -(-len(found) // 8) * 8), np.uint8)
            for column, p in enumerate(found):
                held[[order[w] for w in p.words], column] = 1
            terms = [terms_of(p.words) for p in found]
            places = np.stack([latent[t].sum(axis=0) for t in terms])
            # With more than the allowed share of words missing there is no match, so one of these must occur.
            rarest = [[p.words[i] for i in np.argsort(-idf[t], kind="stable")[:int(len(t) * (1 - min_common) + 1e-9) + 1]]
                      for p, t in zip(found, terms)]
            asked.append((length, found, rarest, _unit(places), held.view(np.uint64)))
    sent = docs.sparkSession.sparkContext.broadcast((order, latent, asked))

    def compare(texts: list[list[bytes]], order: dict, latent: np.ndarray, asked: list) -> Iterator[tuple]:
        """(text, item, cosine, share of the passage, share of its answer, first word) of each passage found."""
        sizes = np.array([-(-len(words) // GRID) * GRID for words in texts])
        begin = np.cumsum(sizes) - sizes + GRID + MARGIN  # the first stretch starts here
        known = np.full(int(sizes.sum()) + GRID + LONGEST + 2 * MARGIN, len(order), np.int32)
        for i, words in zip(begin.tolist(), texts):
            known[i:i + len(words)] = np.fromiter(map(order.get, words, repeat(len(order))), np.int32, len(words))
        steps = np.ascontiguousarray(known.reshape(-1, GRID).T)
        best: dict[tuple[int, int], tuple] = {}
        for length, found, rarest, places, held in asked:
            # No subsequence is longer than the number of words in the stretch that occur in the passage at all.
            # Eight passages share a number, a byte each.  Sums may overflow: their differences, at most ``width``, stay right.
            width = length + 2 * MARGIN
            inside = held.take(steps[0], axis=0)
            for words in steps[1:]:
                inside += held.take(words, axis=0)
            sums = np.cumsum(inside, axis=0, out=inside)
            shared = (sums[width // GRID:] - sums[:-(width // GRID)]).view(np.uint8)[:, :len(found)]
            needs = [min_common * len(p.words) for p in found]
            enough = shared >= np.ceil(np.array(needs) - 1e-9).astype(np.uint8)
            rows, columns = np.divmod(np.flatnonzero(enough), len(found))
            starts = (rows + 1) * GRID
            inner = np.searchsorted(begin, starts + MARGIN, "right") - 1
            present = None
            for text, start, column in zip(inner.tolist(), starts.tolist(), columns.tolist()):
                if start != present:  # one stretch is compared with several passages in a row
                    present, last = start, start - int(begin[text]) + width
                    first = max(0, last - width)
                    words = texts[text][first:last]
                    here = set(words)
                passage, need = found[column], needs[column]
                if here.isdisjoint(rarest[column]) or sum(map(here.__contains__, passage.words)) < need:
                    continue
                common = common_subsequence(passage.words, words)
                if common < need:
                    continue
                reached = np.cumsum(np.pad(latent[terms_of(words)], ((1, len(passage.words)), (0, 0))), axis=0)
                cosine = float((_unit(reached[len(passage.words):] - reached[:-len(passage.words)]) @ places[column]).max())
                if cosine < min_cosine:
                    continue
                told = None
                if passage.answer:
                    near = texts[text][first:last + 2 * len(passage.answer)]
                    told = common_subsequence(passage.answer, near) / len(passage.answer)
                    if told < min_answer:
                        continue
                hit = common / len(passage.words), cosine, told, first
                best[text, passage.item] = max(hit, best.get((text, passage.item), hit), key=lambda h: h[:2])
        for (text, item), (common, value, told, first) in best.items():
            yield text, item, value, common, told, first

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, held, size, begin = [], [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                held.append(words_of(text.as_py()))
                size += len(held[-1])
                if size > CHUNK_WORDS or row == batch.num_rows:
                    if size:
                        hits += [(begin + hit[0], *hit[1:]) for hit in compare(held, *sent.value)]
                    held, size, begin = [], 0, row
            columns = list(zip(*hits)) or [[]] * 6
            kinds = [pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)],
                names=["doc_id", "_item", "cosine", "common", "answer", "first_word"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, _item int, cosine double, common double, answer double, first_word int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.5, min_common: float = 0.7,
               min_answer: float = 0.5, block: int = 1000) -> DataFrame:
    """Documents that hold a benchmark text or a close rewording of one.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` (of any type),
    ``text`` and maybe ``answer``.  Returns one row for each document and item:
    ``cosine`` in the latent space, ``common`` (share of the passage in the longest
    common subsequence, at least ``min_common``), ``answer`` (the same for the answer
    that follows, at least ``min_answer``; NULL if the item has none) and
    ``first_word``, where the compared words begin.  A benchmark text of over 64
    words counts as found if one of its passages is.

    The latent space comes from all documents and benchmark texts.  The benchmark is
    searched for in blocks of ``block`` texts, each over all documents.  NULL texts and texts of fewer than FEWEST words match nothing, as
    any document might hold those; repeated rows count once; without documents or
    benchmark there are no rows.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).distinct().toLocalIterator()
    found, space = [], None
    while rows := list(islice(items, block)):
        passages = [p for i, r in enumerate(rows) for p in passages_of(i, r["text"], r["answer"])]
        if passages:
            if space is None:
                fitted = counted_terms(docs.select("text").unionByName(benchmark.select("text")))
                idf = inverse_frequencies(fitted)
                space = idf, latent_terms(fitted, idf)
            names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"_item int, item_id {item_type}")
            hits = _search(docs, passages, *space, min_cosine, min_common, min_answer)
            found.append(hits.join(F.broadcast(names), "_item").drop("_item"))  # one row for each text of the block
    if not found:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {id_type}, item_id {item_type}, cosine double, common double, answer double, first_word int")
    best = F.max(F.struct("common", "cosine", "answer", "first_word")).alias("_best")
    every = reduce(DataFrame.unionByName, found)
    return every.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "_best.cosine", "_best.common", "_best.answer", "_best.first_word")
