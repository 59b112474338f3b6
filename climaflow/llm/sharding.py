"""Shards of nearly equal size through fixed virtual slots.

Records hash into a fixed number of slots.  Only slots are assigned to shards,
in a small table with versions; a record finds its shard through its slot.
Rebalancing edits that table and moves as few slots as it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaflow.llm.tables import stored, with_position

SLOTS = 4096


def edit_slot_map(slot_bytes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map: ``version``, ``slot``, ``shard``.

    ``slot_bytes`` holds ``slot`` and ``bytes`` for every slot.  A shard keeps
    slots of the ``previous`` map as long as they fit into an equal share of all
    bytes; the rest, and slots without a shard, go one by one, the largest
    first, to the shard that is then the smallest.  Ties go to the smaller
    shard number.
    """
    total = Window.partitionBy(F.lit(0))
    sized = slot_bytes.select("slot", "bytes", (F.sum("bytes").over(total) / shards).alias("_share"))
    if previous is None:
        old = sized.withColumn("shard", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    else:
        old = sized.join(previous, "slot", "left").withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(
        Window.unboundedPreceding, 0))
    stay = F.col("shard").isNotNull() & (filled <= F.col("_share"))
    marked = old.withColumn("_stay", stay)
    version = F.max("version") + 1
    gathered = marked.agg(  # SLOTS rows
        version.alias("version"),
        F.sort_array(F.collect_list(F.when(F.col("_stay"), F.struct("shard", "slot", "bytes")))).alias("stay"),
        F.sort_array(F.collect_list(F.when(~F.col("_stay"), F.struct((-F.col("bytes")).alias("less"), "slot")))).alias("loose"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(
        F.aggregate(F.filter("stay", lambda x: x["shard"] == s), F.lit(0).cast("long"), lambda a, x: a + x["bytes"]).alias("bytes"),
        s.alias("shard")))

    def place(state, item):
        to = F.array_min(state["loads"])
        return F.struct(
            F.transform(state["loads"], lambda x: F.struct(
                F.when(x["shard"] == to["shard"], x["bytes"] - item["less"]).otherwise(x["bytes"]).alias("bytes"),
                x["shard"].alias("shard"))).alias("loads"),
            F.concat(state["moved"], F.array(F.struct(to["shard"].alias("shard"), item["slot"].alias("slot")))).alias("moved"))

    nothing = F.array().cast("array<struct<shard:int,slot:int>>")
    moved = F.aggregate("loose", F.struct(loads.alias("loads"), nothing.alias("moved")), place)["moved"]
    both = F.concat(moved, F.transform("stay", lambda x: F.struct(x["shard"].alias("shard"), x["slot"].alias("slot"))))
    return gathered.select("version", F.explode(both).alias("_x")).select("version", "_x.slot", "_x.shard")


def shard(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
          slot_map: DataFrame | None = None) -> DataFrame:
    """Every record's shard, by a map that makes the shards' bytes nearly equal.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 plus 1; 1 for a
    NULL text), ``text_crc32``, ``virtual_slot``, ``map_version``, ``shard``
    and ``slot``, the record's position in its shard from 0 without gaps.  The map
    is stored as a table beside those of other runs; pass an earlier one as
    ``slot_map`` to edit it instead of starting anew.  Slots are chosen by id
    alone, so copies spread over all shards; rows that repeat an id share a
    slot.  No rows give no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = stored(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(id_column), F.lit(SLOTS)).cast("int").alias("virtual_slot")), "sized-records")
    every = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    used = sized.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    slot_bytes = every.join(used, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    edited = stored(edit_slot_map(slot_bytes, shards, slot_map), "slot-map")
    to_shard = F.broadcast(edited.select(F.col("slot").alias("virtual_slot"), F.col("version").alias("map_version"), "shard"))
    return with_position(sized.join(to_shard, "virtual_slot"), "shard", "virtual_slot", [F.col("doc_id")], "slot")
