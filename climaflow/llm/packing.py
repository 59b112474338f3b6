"""Batches of similar sequence lengths with as little padding as possible.

Sequences in a bucket are padded to the bucket's length.  Dynamic programming
over the histogram of all lengths finds the bucket lengths with the least
padding; each bucket is then cut into batches that fill a token budget.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaflow.llm.tables import stored, with_position

SLOTS = 256


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths that minimise the padding of all sequences.

    ``histogram`` maps length to number of sequences.  With the lengths
    sorted, a bucket from i to j costs length[j] * (count of its sequences)
    minus a constant, so for each j the best i minimises a line in length[j];
    the lower envelope of these lines gives each answer in constant time.
    """
    lengths = sorted(histogram)
    before = [0]  # sequences up to each length
    for length in lengths:
        before.append(before[-1] + histogram[length])
    n = len(lengths)
    cost, cuts = [0] + [float("inf")] * n, []
    for _ in range(min(buckets, n)):
        hull: list[int] = []  # candidates for i; the slope of their lines falls
        new, cut, at = [0] + [float("inf")] * n, [0] * (n + 1), 0
        for j in range(1, n + 1):
            i = j - 1
            if cost[i] != float("inf"):
                while len(hull) - at > 1:
                    a, b = hull[-2], hull[-1]
                    if (cost[b] - cost[a]) * (before[i] - before[b]) < (cost[i] - cost[b]) * (before[b] - before[a]):
                        break
                    hull.pop()
                hull.append(i)
            x = lengths[j - 1]
            value = lambda k: cost[k] + x * (before[j] - before[k])
            while len(hull) - at > 1 and value(hull[at + 1]) <= value(hull[at]):
                at += 1
            if len(hull) > at:
                new[j], cut[j] = value(hull[at]), hull[at]
        cuts.append(cut)
        cost = [0] + new[1:]
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(lengths[j - 1])
            j = cut[j]
    return ends[::-1]


def pack(rows: DataFrame, id_column: str = "doc_id", length_column: str = "tokens", buckets: int = 16,
         max_length: int = 8192, batch_tokens: int = 65_536) -> DataFrame:
    """One row for each sequence with its place in a batch.

    A document of over ``max_length`` tokens becomes several sequences that
    follow each other, so every token is in exactly one sequence.  Returns
    ``doc_id``, ``start`` (its first token), ``length``, ``bucket``,
    ``padded_length``, ``batch`` (from 0 in each bucket) and ``row`` (from 0
    in each batch).  Every batch but a bucket's last holds as many rows as
    fit into ``batch_tokens``, one at least.  Documents of NULL, zero or
    negative length have no tokens and give no sequence.  Ids may be NULL or
    repeat; no rows give no rows.
    """
    sized = rows.select(F.col(id_column).alias("doc_id"), F.col(length_column).cast("long").alias("_tokens"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tokens") - 1, F.lit(max_length).cast("long")))
    cut = stored(sized.where("_tokens > 0").select("doc_id", "_tokens", starts.alias("start")).select(
        "doc_id", "start", F.least(F.lit(max_length), F.col("_tokens") - F.col("start")).cast("int").alias("length")),
        "sequences")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # max_length rows at most
    ends = bucket_lengths(histogram, buckets)
    if not ends:
        ends = [max_length]
    of_length = F.array(*[F.lit(bisect_left(ends, length)) for length in range(ends[-1] + 1)])
    table = cut.sparkSession.range(1).select(F.posexplode(of_length).alias("length", "bucket"))
    padded = F.element_at(F.array(*[F.lit(e) for e in ends]), F.col("bucket") + 1)
    placed = cut.join(F.broadcast(table), "length").withColumn("padded_length", padded).withColumn(
        "_slot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLOTS)))
    numbered = with_position(placed, "bucket", "_slot", [F.col("doc_id"), F.col("start")], "_at")
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length"))).cast("long")
    return numbered.select("doc_id", "start", "length", "bucket", "padded_length",
                           F.floor(F.col("_at") / fit).cast("long").alias("batch"),
                           F.pmod(F.col("_at"), fit).cast("int").alias("row"))
