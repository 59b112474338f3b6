"""Vector codes, rearranged texts and repeated passages against plain versions."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaflow.llm import repeated_passages
from climaflow.llm.fill_in_middle import WideCharacters, fill_in_middle, restored
from climaflow.llm.repeated_passages import drop_repeated_passages
from climaflow.llm.vector_codes import Slices, encode, train, whole_vectors, with_group_error

SPACE = "\x20\x09-\x0d"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks; every entry is compared with every part."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in vectors
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for row in cut.values():
                members[nearest(row[p], book)[1]].append(row[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = {i: [nearest(row[p], books[p]) for p in range(parts)] for i, row in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def odd_vectors(rng, n=300):
    rows = [(i, [float(np.float32(rng.choice([rng.gauss(0, .2), 0.0, 0.25]))) for _ in range(8)]) for i in range(n)]
    rows += [(n + i, rows[5][1]) for i in range(40)]
    return rows + [(-1, None), (-2, [1.0] * 7 + [None]), (-3, [math.nan] * 8), (-4, [math.inf] + [0.0] * 7)]


def test_vector_codes(spark):
    rng = random.Random(1)
    rows = odd_vectors(rng)
    labels = [rng.choice([None, 1, 2]) for _ in rows]
    table = spark.createDataFrame([(i, v, l, 0) for (i, v), l in zip(rows, labels)],
                                  "vec_id long, embedding array<float>, label int, code int").repartition(5)
    points = whole_vectors(table, parts=4)
    books = train(points, parts=4, entries=20)
    got = {r["vec_id"]: r for r in with_group_error(encode(points, books)).collect()}
    want, plain = plain_codes(rows, 4, 20, 2)
    assert books.entries.tolist() == plain
    assert {i: (bytes(r["code"]), r["error"]) for i, r in got.items()} == want
    label_of = {i: l for (i, _), l in zip(rows, labels)}
    for i, r in got.items():
        assert r["label_error"] == sum(e for j, (_, e) in want.items() if label_of[j] == label_of[i])
    assert np.abs(books.decode(got[0]["code"]) - np.array(rows[0][1])).max() < 1


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    one = whole_vectors(spark.createDataFrame([(1, [0.5] * 16, None), (2, [0.5] * 15, 1), (3, [], 1)], schema))
    row = encode(one, train(one)).first()
    assert (row["vec_id"], row["error"], bytes(row["code"])) == (1, 0, bytes(16))
    none = whole_vectors(spark.createDataFrame([], schema))
    assert with_group_error(encode(none, train(none))).count() == 0


def test_nearest_entry_of_many_points():
    rng = np.random.default_rng(2)
    entries, points = rng.integers(-9, 9, (64, 3)), rng.integers(-30, 30, (4000, 3))
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    index, distance = Slices(entries).nearest(points)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def odd_texts(rng):
    """Texts made up for the test: wide characters, all kinds of white space, marks, very long ones."""
    signs = ["a", "Wort", "é", "日本", "🙂", " ", "\t\n", " ", "x y", "\x0b", "\x1f"]
    texts = [None, "", " ", "\n\n ", "one", " one ", "a <P> b", "<S>", "<M", "é" * 5, "🙂 日本 é " * 4000]
    return texts + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]


@pytest.mark.parametrize("unit", ["token", "character"])
def test_fill_in_middle(spark, unit):
    texts = odd_texts(random.Random(4))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    made = fill_in_middle(docs, unit=unit)
    got = {r["doc_id"]: r for r in made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    assert len(got) == len(texts)
    forms = set()
    for i, text in enumerate(t or "" for t in texts):
        units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text) if unit == "token" else list(text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want = "plain", None, None, text
        elif h[3] % 100 < 80:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        r = got[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"]) == (len(units), *want, text)
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_cuts_in_characters_and_bytes():
    for text in ("", "abc", "aé日🙂b", "🙂" * 9):
        wide, places = WideCharacters(text.encode()), np.arange(len(text) + 1)
        octets = [len(text[:i].encode()) for i in places]
        assert wide.octets(places).tolist() == octets
        assert wide.characters(np.array(octets)).tolist() == places.tolist()


def without_repeats(texts, window):
    """Words, and those removed, for each text in order."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(f"[^{SPACE}]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def repeating_texts(rng):
    """Texts made up for the test: shared passages of all lengths, copies, loops, and one line in most of them."""
    words = [f"w{i}" for i in range(400)] + ["é", "w", "a"]
    shared = [rng.choices(words, k=k) for k in (19, 20, 21, 35, 60, 200)]
    line = rng.choices(words, k=12)
    texts = [None, "", " ", "a", "a " * 19, "a " * 20, "a " * 21, "a b c " * 30, "b c a " * 9, "a " * 3000]
    for _ in range(250):
        text = []
        for _ in range(rng.randint(1, 5)):
            piece = rng.choice(shared)
            cut = rng.randint(0, 5)
            text += rng.choice([rng.choices(words, k=rng.randint(1, 40)), piece, piece[cut:], piece[:-cut or None], line, line + piece])
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    return texts + texts[20:60] + ["\n".join(rng.choices(texts[20:], k=40))]


@pytest.mark.parametrize("window, frequent", [(20, 1000), (20, 3), (4, 5)])
def test_repeated_passages(spark, monkeypatch, window, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    texts = repeating_texts(random.Random(window + frequent))
    docs = spark.createDataFrame([(i - 9, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, doc int").repartition(7)
    got = {r["doc_id"] + 9: r for r in drop_repeated_passages(docs, window).collect()}
    want = without_repeats(texts, window)
    assert [(got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) for i in range(len(texts))] == want
    for i, text in enumerate(texts):
        left = (text or "").split()
        for span in reversed(got[i]["removed"]):
            del left[span["start"]:span["end"]]
        assert " ".join(left) == got[i]["text"]


def test_documents_that_repeat_an_id(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    docs = spark.createDataFrame([(None, a), (None, b), (3, a), (3, a), (1, b), (2, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 9, r["n_removed"]) for r in drop_repeated_passages(docs).collect())
    assert got == [(1, 0), (2, 0), (3, 0), (3, 30), (9, 30), (9, 30)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
