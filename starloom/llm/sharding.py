"""Dealing documents into shards of nearly equal size, equal texts together.

Groups are placed by longest processing time first: sorted by size, each goes
to the shard that holds the fewest bytes so far, taken from a heap.

Large groups are placed first. There can only be a bounded number of them, so
one task sees them all. The many small groups are cut into blocks that are
placed in parallel; each block starts from its share of the bytes that the
large groups left on every shard, and so evens them out.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 16
#: A group is large from this part of a shard on.
LARGE_PART = 1_000
BLOCK_GROUPS = 20_000


def longest_first(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """The shard of each size when the largest go first, each to the least loaded shard."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    shard_of = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[item], shard))
        shard_of[item] = shard
    return shard_of


def assign_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(key, shard)`` for ``groups (key, bytes)``, whose keys are distinct."""
    total = groups.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")).first()
    size = total["bytes"] or 0
    is_large = F.col("bytes") * shards * LARGE_PART > size

    def place(start: list[float], share_of: int):
        def run(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("key", ignore_index=True)
            sizes = block["bytes"].tolist()
            share = sum(sizes) / share_of if share_of else 0
            return pd.DataFrame({"key": block["key"], "bytes": block["bytes"],
                                 "shard": longest_first(sizes, [load * share for load in start])})
        return run

    kind = "key string, bytes long, shard int"
    large = groups.where(is_large).groupBy(F.lit("large")).applyInPandas(place([0.0] * shards, 0), kind).checkpoint()
    taken = {row["shard"]: row["bytes"] for row in large.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    start = [float(taken.get(shard, 0)) for shard in range(shards)]
    blocks = -(-total["n"] // BLOCK_GROUPS) or 1
    small = (groups.where(~is_large).groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)))
             .applyInPandas(place(start, size - int(sum(start))), kind))
    return large.union(small).select("key", "shard")


def with_slots(rows: DataFrame, group: str, order: str, name: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each ``group``, of which there are few.

    Rows are numbered where they lie and shifted by the number of rows of the
    group in the partitions before, so a large group needs no task of its own.
    """
    placed = rows.sortWithinPartitions(group, order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The id holds the partition in its upper bits and the position in its lower 33.
    placed = placed.select("*", F.shiftright("_at", 33).alias("_part"))
    counts = placed.groupBy(group, "_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    before = F.expr(f"sum(n) OVER (PARTITION BY {group} ORDER BY _part) - n")
    offsets = counts.select(group, "_part", (before - F.col("first")).alias("_shift"))
    return placed.join(offsets, [group, "_part"]).withColumn(name, F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift")


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's bytes and one more. NULL and empty texts are equal.
    Repeated rows and NULL ids are rows like any other.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("key")).checkpoint()
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes")).checkpoint()
    placed = rows.join(assign_groups(groups, shards), "key").drop("key")
    return with_slots(placed, "shard", "doc_id")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each row of ``documents``; shards are equal in bytes."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
