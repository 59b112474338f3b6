"""Compresses vectors to short codes: one codebook entry for each part of a vector.

A vector of whole numbers is cut into equal parts, and each part is replaced by
the number of the nearest entry in that part's codebook.  The nearest entry is
found exactly without comparing all of them.  For each dimension the entries'
coordinates are sorted, and every place in that order carries a 64-bit mask of
the entries before it.  A point's distance to one close entry is the radius
beyond which no nearer one can lie: two lookups give the mask of all entries
within it in one dimension, the masks of all dimensions are intersected, and
only the entries left are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaflow.llm.tables import stored

MOST_ENTRIES = 64  # one bit of a machine word for each
LARGEST = 65_536  # components beyond this are not coded: sums of their squares might not fit into a long
CHUNK = 1 << 22  # components processed at a time


class Slices:
    """One part's codebook, sliced along every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.orders = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, self.orders.T, axis=0).T)
        bits = np.uint64(1) << self.orders.astype(np.uint64)
        self.before = np.zeros((len(bits), len(entries) + 1), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits, axis=1)

    def _distance(self, points: np.ndarray, index: np.ndarray) -> np.ndarray:
        apart = points - self.entries[index]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, the lowest of equally near ones, and the squared distance."""
        last = len(self.entries) - 1
        near = np.full(len(points), np.iinfo(np.int64).max)
        for axis, (order, line) in enumerate(zip(self.orders, self.coordinates)):
            beside = order[np.minimum(np.searchsorted(line, points[:, axis]), last)]
            near = np.minimum(near, self._distance(points, beside))
        radius = np.sqrt(near).astype(np.int64) + 1
        inside = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for axis, (line, before) in enumerate(zip(self.coordinates, self.before)):
            at = points[:, axis]
            inside &= before[np.searchsorted(line, at + radius, "right")] ^ before[np.searchsorted(line, at - radius)]
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        rows = np.arange(len(points))
        while len(rows):
            lowest = inside & (~inside + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = self._distance(points[rows], entry)
            nearer = distance < least[rows]
            best[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
            inside ^= lowest
            left = inside != 0
            rows, inside = rows[left], inside[left]
        return best, least


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, place]``: the whole numbers that codes stand for, ``scale`` for each unit."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all numbers in order, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that ``code`` stands for, each component in the middle of its step."""
        parts = self.entries[np.arange(len(code)), np.frombuffer(code, np.uint8)]
        return (parts.ravel() + 0.5) / self.scale


def whole_vectors(vectors: DataFrame, parts: int = 16, scale: int = 256, id_column: str = "vec_id",
                  vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``point``: each component times ``scale``, rounded down.

    Leaves out NULL vectors and those with a NULL, non-finite or very large
    component (beyond 65,536), and vectors that can't be cut into ``parts``.  Of
    different lengths, only that of the smallest id stays.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = stored(vectors.where(vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & usable).select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), whole.alias("point")), "whole-vectors")
    first = rows.select(F.size("point").alias("n"), "vec_id").orderBy(F.col("vec_id").asc_nulls_last(), "n").first()
    return rows.where(F.size("point") == (first["n"] if first else 0))


def _points(column: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """The vectors of an Arrow column, some at a time, as [vector, part, place]."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), parts, -1)
    step = max(1, CHUNK * len(rows) // max(1, flat.size))
    for begin in range(0, len(rows), step):
        yield rows[begin:begin + step].astype(np.int64)


def train(points: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks for the rows of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest ids, ties in the
    order of the vectors.  In each round every part goes to its nearest entry,
    and each entry moves to the mean of its parts, rounded down; unused ones
    stay.  Fewer vectors than ``entries`` give fewer entries; none give none.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries")
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    books = np.array([r["point"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        def assign(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            slices = [Slices(book) for book in books]
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for rows in _points(batch.column(0), parts):
                    for part, book in enumerate(slices):
                        found, _ = book.nearest(rows[:, part])
                        counts[part] += np.bincount(found, minlength=len(book.entries))
                        np.add.at(sums[part], found, rows[:, part])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"])

        moved = points.select("point").mapInArrow(assign, "part long, entry long, n long, sums array<long>")
        width = books.shape[2]
        books = books.copy()
        for r in moved.groupBy("part", "entry").agg(
                F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect():
            books[r["part"], r["entry"]] = [total // r["n"] for total in r["sums"]]
    return Codebooks(books, scale)


def encode(points: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``, the squared distance to what it stands for."""
    parts, entries = len(books.entries), books.entries

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in entries]
        for batch in batches:
            codes, errors = [], []
            for rows in _points(batch.column(2), parts):
                found = [book.nearest(rows[:, part]) for part, book in enumerate(slices)]
                codes += map(bytes, np.stack([index for index, _ in found], axis=1).astype(np.uint8))
                errors.append(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(np.concatenate([[], *errors]).astype(np.int64))],
                names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    return points.select("vec_id", "label", "point").mapInArrow(
        code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def with_group_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``: the error summed over all vectors with the same label, those without one together."""
    codes = stored(codes, "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def code_text(code: Column) -> Column:
    """A code as two lower-case hexadecimal digits for each part."""
    return F.lower(F.hex(code))
