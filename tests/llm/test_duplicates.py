"""Exact and near duplicates against brute-force versions."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from climaflow.llm.components import components
from climaflow.llm.exact_dedup import drop_equal_texts, equal_texts
from climaflow.llm.simhash import fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, kept int"


def docs(spark, texts, partitions=3):
    """Rows with an extra column named like one of the results."""
    return spark.createDataFrame([(i, t, 0) for i, t in texts], SCHEMA).repartition(partitions)


def odd_texts():
    rng = random.Random(3)
    pool = ["", None, " ", "a", "A", "é", "x" * 30_000, "x" * 30_000 + "y"] + [f"text {i}" for i in range(20)]
    return [(i, rng.choice(pool)) for i in range(150)] + [(i, "many copies") for i in range(150, 400)]


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_equal_texts(spark, keep, pick):
    rows = odd_texts()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = {i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = equal_texts(docs(spark, rows), keep=keep).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want
    assert len(got) == len(rows)


def test_rows_that_repeat_an_id_count_as_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c"), (3, "b")]
    left = drop_equal_texts(docs(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "c"), (1, "a"), (1, "b")]


def test_no_documents(spark):
    empty = docs(spark, [])
    assert equal_texts(empty).count() == 0
    assert drop_equal_texts(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def plain_fingerprint(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest index reachable for each fingerprint, all pairs compared."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                low = min(root[i], root[j])
                if (a ^ b).bit_count() <= radius and (root[i], root[j]) != (low, low):
                    root[i] = root[j] = low
                    changed = True
    return root


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = [f"Wort{i}" for i in range(300)] + ["ÄÖ", " x"]
    base = [rng.choices(words, k=rng.choice([1, 2, 5, 400])) for _ in range(25)]
    texts = [None, "", " \t", "ONE", "one"]
    for text in base:
        for edits in (0, 0, 1, 2):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy))
    got = {r["doc_id"]: r for r in near_duplicates(docs(spark, enumerate(texts))).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints, 3)


@pytest.mark.parametrize("group_rows", [4, 1 << 16])
def test_links_of_close_fingerprints(spark, group_rows):
    """Chains and clusters of fingerprints; small groups are compared in parts."""
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for start in prints[:12]:
        for _ in range(8):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    links = components(fingerprint_links(table, 3, 5, group_rows)).collect()
    root = {r["node"]: r["root"] for r in links}
    want = plain_components(prints, 3)
    groups = {}
    for i, p in enumerate(signed):
        groups.setdefault(want[i], set()).add(root.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(1000, 1001), (1001, 1000), (7, 7)], "a long, b long"))
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
