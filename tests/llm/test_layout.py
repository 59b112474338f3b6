"""Archives, batches, shards, tool calls and the pipeline."""

import base64
import hashlib
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from climaflow.llm import packing, sharding, tool_calls, warc
from climaflow.session import run_folder
from tests.conftest import data_dir


def test_archives_round_trip(spark):
    """Made-up pages; one holds the text of an archive record itself."""
    pages = ["<p>é</p>", "", None, "same", "same", "x\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:crawl:1:2>\r\n\r\n", "y" * 200_000]
    urls = ["http://a/ b", None, "http://c\r\nWARC-Type: none", "d", "e", "f", "g"]
    table = spark.createDataFrame([(i, u, p, "z") for i, (u, p) in enumerate(zip(urls, pages))],
                                  "page_id long, url string, html string, payload string").repartition(3)
    path = run_folder(spark, "archive-test")
    archive = warc.write_archive(table.select("page_id", "url", "html"), path, "2025-01-31T12:00:00Z")
    got = {int(r["page_id"]): r for r in warc.read_archive(spark, path, archive).collect()}
    assert len(got) == len(pages)
    refers = {1: "2", 3: "4"}
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", refers[i]) if i in refers else ("response", None))
        assert got[i]["payload"] == (None if i in refers else page or "")


def test_archives_keep_every_row_of_a_repeated_id(spark):
    """Made-up pages that share ids, with equal and with different payloads."""
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "c")]
    table = spark.createDataFrame([(i, "u", p) for i, p in rows], "page_id long, url string, html string")
    path = run_folder(spark, "archive-test")
    archive = warc.write_archive(table, path, "2025-01-31T12:00:00Z")
    got = sorted((r["page_id"], r["refers_to"] or "", r["payload"] or "") for r in warc.read_archive(spark, path, archive).collect())
    assert got == [("1", "", "b"), ("1", "2", ""), ("1", "2", ""), ("2", "", "a"), ("3", "", "c"), ("3", "", "c")]


def test_bucket_lengths_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(200):
        histogram = {rng.randint(1, 40): rng.randint(1, 9) for _ in range(rng.randint(1, 9))}
        buckets = rng.randint(1, 5)

        def padding(ends):
            return sum(n * (min(e for e in ends if e >= length) - length) for length, n in histogram.items())

        *inner, longest = sorted(histogram)
        best = min(padding([*cuts, longest]) for k in range(min(buckets - 1, len(inner)) + 1)
                   for cuts in itertools.combinations(inner, k))
        found = packing.bucket_lengths(histogram, buckets)
        assert len(found) <= buckets and padding(found) == best


def test_every_token_is_in_one_batch(spark):
    lengths = [0, None, -3, 1, 5, 99, 100, 101, 250] + [7] * 500
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, tokens int")
    got = packing.pack(rows, buckets=3, max_length=100, batch_tokens=210).collect()
    total = {}
    for r in got:
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["length"]
        assert r["length"] <= r["padded_length"]
    assert total == {i: n for i, n in enumerate(lengths) if n and n > 0}
    places = {(r["bucket"], r["batch"], r["row"]) for r in got}
    assert len(places) == len(got)
    for bucket in {r["bucket"] for r in got}:
        mine = [r for r in got if r["bucket"] == bucket]
        fit = max(1, 210 // mine[0]["padded_length"])
        assert sorted(r["batch"] * fit + r["row"] for r in mine) == list(range(len(mine)))
    assert packing.pack(rows.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = ["x" * (i % 50) for i in range(3000)] + [None, "y" * 1000]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    got = sharding.shard(docs, shards=7).collect()
    sizes, slots = {}, {}
    for r in got:
        assert r["size"] == len(texts[r["doc_id"]] or "") + 1
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(texts) and len(sizes) == 7
    assert max(sizes.values()) - min(sizes.values()) <= 1001
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs.limit(0)).count() == 0


def test_editing_the_slot_map_moves_few_slots(spark):
    slots = spark.range(200).select(F.col("id").cast("int").alias("slot"), (F.col("id") % 13 + 5).alias("bytes")).cache()
    first = sharding.edit_slot_map(slots, 4).cache()
    second = sharding.edit_slot_map(slots, 5, first).cache()
    size = {r["slot"]: r["bytes"] for r in slots.collect()}
    old, new = ({r["slot"]: r["shard"] for r in m.collect()} for m in (first, second))
    assert {r["version"] for r in second.collect()} == {2} and len(new) == 200
    loads = [sum(size[s] for s in new if new[s] == shard) for shard in range(5)]
    assert max(loads) - min(loads) <= max(size.values())
    assert sum(size[s] for s in new if new[s] != old[s]) <= 1.3 * sum(size.values()) / 5


SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"enum": ["x", "y"]}},
                   "required": ["a"], "additionalProperties": False}}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls and results, some broken on purpose."""
    rows = [
        (1, 5, "call", "c1", "add", '{"b": "x", "a": 2.0}'), (1, 3, "result", "c1", None, "late"),
        (1, 6, "call", "c2", "add", '{"a": -1, "z": NaN}'), (1, 7, "call", "c3", "add", '{"b": "q", "c": 1}'),
        (1, 8, "result", "c9", None, "lost"), (1, 9, "call", "c1", "add", "{}"), (1, 2, "call", "c4", "none", "[]"),
        (2, 1, "call", None, "add", '{"a": 1}'), (None, 1, "result", "c1", None, None), (3, 1, "text", "c1", None, "hi"),
        (1, 9, "call", "c5", "add", '{"a": "\\ud800"}'),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, name string, body string")
    got = tool_calls.link_tool_calls(messages, SCHEMAS).collect()
    at = {(r["conv_id"], r["call_id"], r["kind"]): r for r in got if r["copy"] == 0}
    call, result = at[1, "c1", "call"], at[1, "c1", "result"]
    assert call["json"] == '{"arguments":{"a":2,"b":"x"},"id":"c1","name":"add","type":"tool_call"}'
    assert call["status"] == result["status"] == "linked" and call["repeats"] == 1 and call["problems"] == []
    assert (call["order_turn"], call["order_step"]) < (result["order_turn"], result["order_step"])
    assert json.loads(result["json"]) == {"type": "tool_result", "id": "c1", "name": "add", "content": "late"}
    assert at[1, "c2", "call"]["problems"] == ["not JSON"] and at[1, "c5", "call"]["problems"] == ["not JSON"]
    assert at[1, "c3", "call"]["problems"] == ["/a: missing", "/b: not in enum", "/c: unknown"]
    assert at[1, "c4", "call"]["problems"] == ["unknown tool"] and at[1, "c4", "call"]["status"] == "no_result"
    assert at[1, "c9", "result"]["status"] == "no_call"
    assert at[2, None, "call"]["status"] == at[None, "c1", "result"]["status"] == "no_id"
    assert len(got) == 10
    assert tool_calls.link_tool_calls(messages.limit(0), SCHEMAS).count() == 0


def test_tool_calls_that_reuse_an_identifier_keep_their_results(spark):
    """Made-up calls and results."""
    rows = [(1, turn, kind, "call_1", "add" if kind == "call" else None, '{"a": %d}' % turn if kind == "call" else f"of {turn - 1}")
            for turn, kind in enumerate(["call", "result"] * 3 + ["call"])]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, name string, body string")
    got = tool_calls.link_tool_calls(messages, SCHEMAS).orderBy("order_turn", "order_step").collect()
    assert [(r["copy"], r["kind"], r["status"]) for r in got] == [
        (0, "call", "linked"), (0, "result", "linked"), (1, "call", "linked"), (1, "result", "linked"),
        (2, "call", "linked"), (2, "result", "linked"), (3, "call", "no_result")]
    parts = [json.loads(r["json"]) for r in got]
    assert [p["content"] for p in parts if "content" in p] == ["of 0", "of 2", "of 4"]
    assert [p["arguments"]["a"] for p in parts if "arguments" in p] == [0, 2, 4, 6]


def test_pipeline_keeps_clean_documents_once(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    kept = docs
    for name, stage in pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, data_dir("odd")).cache()
        assert kept.columns == docs.columns, name
        assert kept.join(before, "doc_id", "left_anti").isEmpty(), name
    texts = [r["text"] for r in kept.collect()]
    assert len(set(texts)) == len(texts) and None not in texts
    assert len(texts) > 0.85 * docs.select("text").distinct().count()
    batches = pipeline.STAGES[-1][1](spark, kept, data_dir("odd"))
    assert batches.select("doc_id").distinct().count() == len(texts)


def test_documents_stay_without_language_labels(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, text, None) for i, text in enumerate(["the dog", "Hund 1", None, "", "12 !"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, text, _ in rows if text in ("the dog", "Hund 1")}
