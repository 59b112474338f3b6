"""Rearranges texts so that a model learns to fill in their middle.

A text is cut in two places, and the middle is moved to the end, behind marks
that name the pieces.  Cuts are counted in tokens or characters but made in
UTF-8 bytes.  The two scales differ only behind characters of several bytes, so
just the places of those and their extra bytes are recorded; a binary search
among them converts a cut, and in plain ASCII both scales are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# ASCII white space becomes 1, all other bytes 0.
WHITE = bytes(c == 32 or 9 <= c <= 13 for c in range(256))


class WideCharacters:
    """Where a UTF-8 text has characters of several bytes, and how many bytes they add."""

    def __init__(self, text: bytes):
        octets = np.frombuffer(text, np.uint8)
        self.places = np.zeros(0, np.int64) if text.isascii() else np.flatnonzero(octets >= 0xC0)
        first = octets[self.places]
        self.extra = np.append(0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0)))

    def characters(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each cut in bytes."""
        return cuts - self.extra[np.searchsorted(self.places, cuts)]

    def octets(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each cut in characters."""
        return cuts + self.extra[np.searchsorted(self.places - self.extra[:-1], cuts)]


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end."""
    white = np.frombuffer(text.translate(WHITE), np.bool_)
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def rearrange(text: bytes, draws: tuple[int, int, int, int], share: int, suffix_first: int,
              unit: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the new text."""
    wide = WideCharacters(text)
    ends = token_ends(text) if unit == "token" else None
    n = len(ends) if ends is not None else int(wide.characters(np.array([len(text)]))[0])
    if not text or draws[2] % 100 >= share or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    chosen = np.sort(np.array([draws[0] % (n + 1), draws[1] % (n + 1)]))
    cuts = wide.octets(chosen) if ends is None else np.append(0, ends)[chosen]
    before, upto = wide.characters(cuts).tolist()
    first, second = cuts.tolist()
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        form, pieces = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix)
    else:
        form, pieces = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix)
    return n, form, before, upto - before, b"".join((*pieces, MIDDLE.encode(), middle))


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, unit: str = "token",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rearranges about ``share`` percent of the texts, of these ``suffix_first`` percent with the suffix first.

    Returns ``doc_id``, ``n`` (tokens or, with ``unit="character"``, characters),
    ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars``
    (NULL for plain texts) and ``output``.  A hash of ``seed`` and the id draws
    cuts and form, so rows that repeat an id are cut by the same draws.  NULL
    counts as empty; empty texts and texts that contain a mark stay plain.  No
    rows give no rows, and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in (1, 9, 17, 25)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            drawn = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            made = [rearrange(text.as_py(), row, share, suffix_first, unit) for text, row in zip(batch.column(1), drawn)]
            columns = zip(*made) if made else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    made = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), *draws).mapInArrow(
        build, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    pieces = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
