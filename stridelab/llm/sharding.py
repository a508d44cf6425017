"""Splitting a corpus into shards of nearly equal size, copies together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.llm.frames import number_rows
from stridelab.sources.storage import materialise

#: Small groups share this many lots; larger groups than a lot's mean size
#: are scheduled on their own, so that there are never more of those.
LOTS = 1 << 15


def schedule(sizes: dict, shards: int) -> dict:
    """Longest processing time first: each lot, by falling size, goes to the
    shard with the least load so far; ties go by key and by shard number."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for lot, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[lot] = shard
    return placed


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards with near equal bytes.

    Documents of equal text form a group and stay together; null counts as
    the empty text.  A document weighs its UTF-8 bytes plus one.  A shard can
    only exceed the mean by a group that is itself larger than that.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (the
    document's place in its shard, gapless from 0).
    """
    text = F.coalesce("text", F.lit(""))
    slim = materialise(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.md5(text).alias("copies")))
    groups = slim.groupBy("copies").agg(F.sum("size").alias("size"))
    mean = (slim.agg(F.sum("size")).first()[0] or 0) / LOTS
    lot = F.pmod(F.xxhash64("copies"), F.lit(LOTS)).cast("string")
    lots = (groups.select(F.when(F.col("size") > mean, F.col("copies")).otherwise(lot).alias("lot"), "size")
            .groupBy("lot").agg(F.sum("size").alias("size")))
    placed = schedule({r.lot: r.size for r in lots.collect()}, shards)  # at most 2 * LOTS rows
    table = F.broadcast(docs.sparkSession.createDataFrame(list(placed.items()), "lot string, shard int"))
    own = table.select(F.col("lot").alias("copies"), F.col("shard").alias("_own"))
    placed_docs = (slim.join(own, "copies", "left").withColumn("lot", lot).join(table, "lot", "left")
                   .select("doc_id", "size", "text_crc32", F.coalesce("_own", "shard").alias("shard")))
    return number_rows(materialise(placed_docs), "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
