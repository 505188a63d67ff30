"""Mixes sources to target weights by capped water-filling.

Each source may be repeated at most ``max_epochs`` times.  Sources share the
whole size of the corpus by weight; one that would exceed its cap stops
there, and the others share the excess by weight.  A document is taken a
whole number of times, plus once more if it lies in the part of its source
that the fractional repetition takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources take the weights in turn, by code point with null last.
    """
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # In order of cap by weight, the level that the rest could reach if all before were at their caps.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "nth")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("level", level).withColumn("place", F.row_number().over(order))
    final = F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"),
                         F.struct("place", "level"))).over(everything)["level"]
    return ranked.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("final").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("final") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Says how many times the mix takes each document.

    Returns a row per document: ``doc`` (the input row), ``size`` (words),
    ``source_size``, ``target`` (words its source should give), ``copies``
    and ``taken`` (words it gives).  A null source is a source of its own, a
    null text has size 0, and equal rows are taken alike.  An empty table
    gives an empty result.

    Documents fall into seeded slots within their source, by key and text, and the fractional
    repetition takes the first slots up to its share, so no source is ever
    sorted or gathered: a source has at most ``SLOTS`` rows of totals.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[source].alias("source"),
                       word_count(docs[text]).alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), docs[key], docs[text]), F.lit(SLOTS)).alias("slot"))
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, max_epochs)
    plan = slots.withColumn("same", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(
        targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("same"), "source_size", "target"),
        "same")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = F.sum("slot_size").over(Window.partitionBy("same").orderBy("slot")) - F.col("slot_size") / 2
    plan = plan.withColumn("epochs", epochs).withColumn("copies", F.least(F.lit(max_epochs), (
        F.floor("epochs") + (upto <= (F.col("epochs") - F.floor("epochs")) * F.col("source_size")).cast("long"))))
    plan = plan.select("same", "slot", "source_size", "target", F.col("copies").cast("int").alias("copies"))
    return rows.withColumn("same", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(
        plan, ["same", "slot"]).select(
        "doc", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
