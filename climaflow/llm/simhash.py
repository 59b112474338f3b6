"""Near-duplicate documents by SimHash fingerprints, compared bit by bit in vertical planes.

Two fingerprints within the radius differ in few bits, so of a few equal
pieces most are identical.  Fingerprints are grouped by the bits of every
combination of pieces that must agree; only members of a group are compared.
The comparison stores 64 fingerprints in one machine word for each bit
position.  One XOR then finds that bit's difference for 64 pairs, and carry-save
counters add the differences up; a word is abandoned once all its pairs
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaflow.llm.components import components
from climaflow.llm.tables import shuffle_partitions, stored

BITS = 64
SEED = 42
ALL = np.uint64(2**64 - 1)
BLOCK = 1 << 15  # words compared at a time
COUNTED = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: str | None, size: int) -> int:
    """SimHash of the ``size``-word shingles of ``text`` as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[size - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, last)), "<u8", len(last))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), COUNTED):
        octets = hashes[k:k + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text, for every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "bits"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(sign, f"doc_id {id_type}, bits long")


def planes_of(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b, word w holds bit b of the fingerprints 64w to 64w+63."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def near(prints: np.ndarray, planes: np.ndarray, rows: np.ndarray, words: np.ndarray,
         radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compares fingerprint ``rows[i]`` with the 64 of word ``words[i]``.

    Returns the rows and words that are left and, for each, a mask of the
    fingerprints within ``radius`` bits.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius  # the counters overflow just beyond the radius
    counters = [np.full(len(rows), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    far = np.zeros(len(rows), np.uint64)
    own = prints[rows]
    for bit in range(BITS):
        carry = planes[bit][words] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k] = counter ^ carry
            carry = counter & carry
        far |= carry
        if bit % 8 == 7:
            alive = far != ALL
            if np.count_nonzero(alive) < 0.75 * len(alive):
                rows, words, own, far = rows[alive], words[alive], own[alive], far[alive]
                counters = [c[alive] for c in counters]
    return rows, words, ~far


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of ``a[i]`` and ``b[i]``; afterwards every node points to its root, the smallest node."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up


def spanning_links(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits inside each group.

    ``prints`` is sorted by group and ``ends[i]`` is where the group of row i
    ends.  Each row is linked to the smallest row it is connected to, so a
    group gives fewer links than it has rows.
    """
    n = len(prints)
    planes, parent, index = planes_of(prints), np.arange(n), np.arange(n)
    first = index // BITS
    count = (ends - 1) // BITS - first + 1
    upto = np.cumsum(count)
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + BLOCK, "right")))
        each = count[begin:end]
        rows = np.repeat(index[begin:end], each)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(each) - each, each)
        rows, words, mask = near(prints, planes, rows, first[rows] + within, radius)
        some = mask != 0
        rows, words, mask = rows[some], words[some], mask[some]
        which, lane = np.nonzero(np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = rows[which], words[which] * BITS + lane
        real = (b > a) & (b < n)
        _unite(parent, a[real], b[real])
        begin = end
    linked = np.flatnonzero(parent != index)
    return prints[linked], prints[parent[linked]]


def _group_keys(bits: Column, radius: int, pieces: int) -> Column:
    """One key for each set of pieces that agree if all differing bits lie in the others."""
    cuts = [BITS * i // pieces for i in range(pieces + 1)]
    keys = []
    for chosen in combinations(range(pieces), pieces - radius):
        mask = sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(len(keys)), bits.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, radius: int, pieces: int, group_rows: int) -> DataFrame:
    """Links ``a``-``b`` that connect all different ``bits`` within ``radius`` of each other.

    A group of over ``group_rows`` members is dealt into parts, and every two
    parts meet in one task, so that no group has to be compared in one place.
    """
    keyed = prints.select("bits").distinct().select("bits", F.explode(_group_keys(F.col("bits"), radius, pieces)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_size"))
    large = stored(sizes.where(F.col("_size") > group_rows), "large-groups")
    parts = F.coalesce(F.ceil(F.col("_size") / group_rows), F.lit(1)).cast("int")
    dealt = keyed.join(large, "key", "left").withColumn("_parts", parts).withColumn(
        "_own", F.pmod(F.xxhash64("bits"), F.col("_parts")).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).select(
        F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("key"), "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links_of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            shared = np.repeat(sizes, sizes) > 1
            sizes = sizes[sizes > 1]
            a, b = spanning_links(prints[shared], np.repeat(np.cumsum(sizes), sizes), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("bits").to_numpy().view(np.uint64)])
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if whole:
                    yield links_of(keys[:whole], prints[:whole])
                    keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links_of(keys, prints)

    sorted_groups = met.repartition(shuffle_partitions(prints.sparkSession), "key").sortWithinPartitions("key")
    return sorted_groups.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text", pieces: int | None = None, group_rows: int = 1 << 16) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group, for every row.  NULL and
    empty texts have fingerprint 0 and are linked like any other; a NULL id is
    never the smallest unless the group has no other.  Rows may repeat; no
    rows give no rows.  ``pieces`` (radius + 2 if not given) trades more, but
    smaller, comparison groups against fewer.
    """
    signed = stored(fingerprints(docs, size, id_column, text_column), "fingerprints")
    roots = components(fingerprint_links(signed, radius, pieces or radius + 2, group_rows))
    smallest = signed.groupBy("bits").agg(F.min("doc_id").alias("_min"))
    rooted = smallest.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "_min", F.coalesce("root", "bits").alias("root"))
    rooted = stored(rooted, "rooted-fingerprints")
    groups = stored(rooted.groupBy("root").agg(F.min("_min").alias("component_id")), "groups")
    named = stored(rooted.join(groups, "root").select("bits", "component_id"), "fingerprint-groups")
    return signed.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
