"""Cuts a corpus into contiguous shards of nearly equal bytes by global prefix sums.

Documents are put in one global order: by a hash of the text, so that equal
texts are neighbours, and within equal texts by a hash of the key.  Sums per
partition of that order give each partition its global start, and sums
inside a partition give each document its own.  A document's middle byte
then decides its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096
SPREAD = 1024


def balanced_shards(docs: DataFrame, shards: int = 24, overhead: int = 8,
                    key: str = "doc_id", text: str = "text", whole: float = 0.02) -> DataFrame:
    """Assigns each document a shard and its place there.

    Returns a row per document: ``doc`` (the input row), ``size`` (UTF-8
    bytes of the text plus ``overhead``), ``shard`` (from 0) and ``slot``
    (gapless from 0 in its shard).  A null text has no bytes and forms one
    group with the other null texts.  Copies of a text stay in one shard
    while they hold at most ``whole`` of a shard's bytes; a larger group is
    cut like any other documents, to keep the shards equal.  Repeated rows
    take a slot each.

    Only sums cross from one partition to the next.  A group of equal texts
    is spread over ``SPREAD`` cells, so that no task gets all of it.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[key].alias("key"),
        (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + overhead).cast("long").alias("size"),
        F.xxhash64(docs[text]).alias("text_hash"),
        F.pmod(F.xxhash64(docs[key], F.lit("cell")), F.lit(SPREAD)).alias("cell"))
    cells = rows.groupBy("text_hash", "cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    cells = cells.withColumn("part", F.shiftright("text_hash", 52))
    totals = cells.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.sum("n").alias("part_n"))
    order = Window.orderBy("part")
    everything = Window.partitionBy()
    starts = totals.select(
        "part", F.sum("part_bytes").over(everything).alias("all_bytes"),
        (F.sum("part_bytes").over(order) - F.col("part_bytes")).alias("byte_start"),
        (F.sum("part_n").over(order) - F.col("part_n")).alias("row_start"))
    inside = Window.partitionBy("part").orderBy("text_hash", "cell")
    group = Window.partitionBy("part", "text_hash")
    placed = cells.withColumns({
        "byte_at": F.sum("bytes").over(inside) - F.col("bytes"),
        "row_at": F.sum("n").over(inside) - F.col("n"),
    }).withColumns({
        "group_bytes": F.sum("bytes").over(group),
        "group_at": F.min("byte_at").over(group),
    }).join(F.broadcast(starts), "part")  # at most PARTS rows
    placed = placed.select(
        "text_hash", "cell", "all_bytes", "group_bytes",
        (F.col("byte_start") + F.col("byte_at")).alias("byte_at"),
        (F.col("row_start") + F.col("row_at")).alias("row_at"),
        (F.col("byte_start") + F.col("group_at")).alias("group_at"))
    nth = F.row_number().over(Window.partitionBy("text_hash", "cell").orderBy("key")) - 1
    placed = rows.withColumn("nth", nth).join(placed, ["text_hash", "cell"])
    target = F.col("all_bytes") / shards
    middle = F.when(F.col("group_bytes") <= target * whole, F.col("group_at") + F.col("group_bytes") / 2).otherwise(
        F.col("byte_at") + F.col("nth") * F.col("size") + F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("row", F.col("row_at") + F.col("nth"))
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("shard_row")))  # a row per shard
    return placed.join(first, "shard").select(
        "doc", "size", "shard", (F.col("row") - F.col("shard_row")).cast("long").alias("slot"))
