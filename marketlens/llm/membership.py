"""Tells rows that a list may name from those that it certainly does not.

A join with a short list of documents would shuffle every text.  A table of
bits, of a fixed size however long the list is, shows most texts to be absent
from it, so only the others have to move.  The join itself stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18  # of 64 bits each: at most some 10 MB where they are broadcast


def _place(key: Column) -> tuple[Column, Column]:
    """The word and the bit of a key."""
    return F.pmod(key, F.lit(WORDS)).cast("int"), F.pmod(F.shiftrightunsigned(key, 32), F.lit(64)).cast("int")


def mark_listed(rows: DataFrame, listed: DataFrame, key: list[str], mark: str = "may_be_listed") -> DataFrame:
    """Adds ``mark``, which holds for every row whose ``key`` columns some row of ``listed`` has.

    It also holds for a few other rows, and for more the longer the list is.
    Both sides need the same key types.  Nulls in the key equal each other.
    """
    word, bit = _place(F.xxhash64(*key))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = listed.select(word.alias("_word"), one.alias("bit")).groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left").withColumn(
        mark, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")
