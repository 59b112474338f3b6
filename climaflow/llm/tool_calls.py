"""Links tool calls in conversations to their results and writes both as canonical JSON."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaflow.llm.tables import stored

KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _is_kind(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (kind == "number" or isinstance(value, int) or value.is_integer())
    return isinstance(value, KINDS[kind])


def violations(value: object, schema: dict, at: str = "") -> list[str]:
    """What ``value`` breaks in a JSON schema of types, enums, limits, properties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{at or '/'}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at or '/'}: not in enum")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", -math.inf) or value > schema.get("maximum", math.inf):
            found.append(f"{at or '/'}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}/{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, part in value.items():
            if name in known:
                found += violations(part, known[name], f"{at}/{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}/{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, part in enumerate(value):
            found += violations(part, schema["items"], f"{at}/{i}")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def canonical(value: object) -> str:
    """JSON with sorted names, no white space and whole numbers without a fraction."""
    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parse(text: str | None) -> tuple[object, bool]:
    """The JSON value of ``text`` and whether it is one that can be written again."""
    try:
        value = json.loads(text or "", parse_constant=_no_constant)
        canonical(value).encode()
        return value, True
    except (ValueError, RecursionError):
        return None, False


def _number_copies(messages: DataFrame, kind: str) -> DataFrame:
    """Calls or results with their place, ``copy``, among those of the same conversation and identifier."""
    rows = messages.where((F.col("kind") == kind) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    same = Window.partitionBy("conv_id", "call_id")
    return rows.select("conv_id", "call_id", "turn", "name", "body",
                       (F.row_number().over(same.orderBy("turn", "name", "body")) - 1).alias("copy"),
                       (F.count(F.lit(1)).over(same) - 1).alias("repeats"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call and result, with its partner, place and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``kind`` (``call`` or ``result``),
    ``call_id``, ``name`` and ``body``: a call's arguments as JSON, a result's
    text.  ``schemas`` maps tool names to the JSON schema of their arguments.

    Returns ``conv_id``, ``call_id``, ``kind``, ``status``, ``order_turn``,
    ``order_step``, ``copy``, ``repeats``, ``problems`` and ``json``.  Sorting by
    ``conv_id``, ``order_turn``, ``order_step``, ``call_id`` puts every call
    before its result and keeps turns in order otherwise: a result recorded
    before its call moves to the call's turn.  ``status`` is ``linked``, or
    ``no_result`` or ``no_call`` without a partner.  ``problems`` lists what
    the arguments break; tools without schema and text that isn't JSON are
    problems too.

    Messages may repeat conversation, kind and identifier: ``copy`` numbers them
    from 0 by turn, name and body, ``repeats`` is the number of others, and each
    call's partner is the result with the same number.  A NULL turn comes first.  Messages without conversation
    or identifier can't be linked; they stay as rows of their own with
    status ``no_id``.  No messages give no rows.
    """
    narrow = messages.select("conv_id", "turn", "kind", "call_id", "name", "body").where(F.col("kind").isin("call", "result"))
    keys = ["conv_id", "call_id", "copy"]
    calls = stored(_number_copies(narrow, "call"), "tool-calls")
    results = stored(_number_copies(narrow, "result"), "tool-results")

    def partner(rows: DataFrame) -> DataFrame:
        """Narrow rows with unique keys, so that each task's hash table stays small."""
        return rows.select(*keys, F.col("turn").alias("_turn"), F.col("name").alias("_name"),
                           F.lit(True).alias("_met")).hint("shuffle_hash")

    def row(kind: str, status: Column, turn: Column, name: Column, repeats: Column) -> list[Column]:
        step = 0 if kind == "call" else 1
        return [*map(F.col, keys), F.lit(kind).alias("kind"), status.alias("status"), turn.alias("order_turn"),
                F.lit(step).alias("order_step"), repeats.alias("repeats"), name.alias("name"), "body"]

    def met(otherwise: str) -> Column:
        return F.when(F.col("_met"), F.lit("linked")).otherwise(F.lit(otherwise))

    of_calls = calls.join(partner(results), keys, "left").select(
        *row("call", met("no_result"), F.col("turn"), F.col("name"), F.col("repeats")))
    of_results = results.join(partner(calls), keys, "left").select(
        *row("result", met("no_call"), F.greatest("turn", "_turn"), F.coalesce("_name", "name"), F.col("repeats")))
    loose = narrow.where(F.col("conv_id").isNull() | F.col("call_id").isNull()).withColumn("copy", F.lit(0))
    of_loose = [loose.where(F.col("kind") == kind).select(
        *row(kind, F.lit("no_id"), F.col("turn"), F.col("name"), F.lit(0).cast("long"))) for kind in ("call", "result")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, texts = [], []
            for kind, call_id, name, body in zip(*(batch.column(c).to_pylist() for c in ("kind", "call_id", "name", "body"))):
                value, found = body, []
                if kind == "call":
                    value, readable = parse(body)
                    if not readable:
                        value, found = body, ["not JSON"]
                    elif name not in schemas:
                        found = ["unknown tool"]
                    else:
                        found = violations(value, schemas[name])
                part = "arguments" if kind == "call" else "content"
                texts.append(canonical({"type": f"tool_{kind}", "id": call_id, "name": name, part: value}))
                problems.append(found)
            kept = [c for c in batch.schema.names if c not in ("name", "body")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(problems, pa.list_(pa.string())), pa.array(texts, pa.string())],
                names=[*kept, "problems", "json"])

    every = of_calls.unionByName(of_results).unionByName(of_loose[0]).unionByName(of_loose[1])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in every.schema if f.name not in ("name", "body"))
    return every.mapInArrow(write, f"{schema}, problems array<string>, json string")
