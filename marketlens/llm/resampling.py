"""Draws the documents whose word n-grams look most like a target collection.

Every run of one to three words is a feature and falls into one of a fixed
number of buckets.  A bucket's gain is the logarithm of how much more common
it is in the target than in the corpus, and a document's weight is the sum
of its features' gains.  With Gumbel noise added, which depends on the
document's id alone, the highest scores are a random draw without
replacement in proportion to importance.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.parcels import pack_steps, unpack_steps
from marketlens.session import new_run_dir

BUCKETS = 10_000
# Words are runs of ASCII digits and letters and of all characters beyond ASCII; A-Z are folded.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
# After each space: a word, and what a second and a third one add to it.
_GRAMS = regex.compile(rb" ([^ ]+)(?:( [^ ]+)( [^ ]+)?)?(?![^ ])")


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, array]:
    """Number of words of a text, and the bucket of every run of one to three of them."""
    words, found = 0, array("I")
    add, crc = found.append, zlib.crc32
    plain = b" " + b" ".join(text.encode().translate(_FOLD).split())
    for match in _GRAMS.finditer(plain, overlapped=True):
        one, two, three = match.groups()
        words += 1
        code = crc(one)
        add(code % buckets)
        if two:
            code = crc(two, code)  # a checksum can be continued, so no word is read twice for its own run
            add(code % buckets)
            if three:
                add(crc(three, code) % buckets)
    return words, found


def _features(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, packed = [], [], []
            for text in batch[1]:
                n, found = feature_buckets(text.as_py() or "", buckets)
                words.append(n)
                counts.append(len(found))
                packed.append(pack_steps(np.sort(np.frombuffer(found, np.uint32))))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(words, pa.int64()), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                names=["key", "n_words", "n_features", "features"])

    return find


def _totals(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch[0]:
                total += np.bincount(unpack_steps(packed.as_py()), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return count


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket in thousandths, from the features that corpus and target have in it."""
    s_all, t_all = float(sum(corpus.values()) + buckets), float(sum(target.values()) + buckets)
    return np.array([math.floor(1000 * math.log(
        (target.get(b, 0) + 1) * s_all / ((corpus.get(b, 0) + 1) * t_all))) for b in range(buckets)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the seed and the key alone; a null key counts as empty."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Weighs every document of ``docs`` by its likeness to the texts of ``target`` and draws some.

    Returns a row per document: the key, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``.  Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred (rounded down) are drawn
    and ranked from 1 by falling score, ties by key with nulls last; the
    others have no rank.  A null or empty text has no features and weighs 0.
    Repeated rows are documents of their own, with equal scores.  With an
    empty target, all gains come from the corpus.  No other column is read.

    Texts are scanned once.  Their features are kept in a table in the
    shared folder, and only the totals per bucket reach the driver.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "resampling")
    scan, stored = _features(buckets), "n_words long, n_features long, features binary"
    kind = docs.schema[key].dataType.simpleString()
    docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(scan, f"key {kind}, {stored}").write.option(
        "compression", "zstd").parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    wanted = target.select(F.lit(0).alias("key"), target[text].alias("text")).mapInArrow(scan, f"key int, {stored}")

    def total(rows: DataFrame) -> dict[int, int]:
        counts = rows.select("features").mapInArrow(_totals(buckets), "bucket long, n long").groupBy("bucket")
        return {r.bucket: r.n for r in counts.agg(F.sum("n").alias("n")).collect()}  # at most a row per bucket

    gains = bucket_gains(total(features), total(wanted), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[unpack_steps(f.as_py())].sum()) for f in batch[3]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                             names=["key", "n_words", "n_features", "weight"])

    scored = features.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long").withColumns({
        "score": F.col("weight") + noise(F.col("key"), seed), "eligible": F.col("n_words") >= least_words})
    # Ids that rise with partition and row turn a sorted table into ranks, once each partition's first is known.
    scored.repartitionByRange(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("key")).sortWithinPartitions(
        F.desc("eligible"), F.desc("score"), F.asc_nulls_last("key")).withColumn(
        "at", F.monotonically_increasing_id()).write.parquet(f"{work}/scored")
    ordered = spark.read.parquet(f"{work}/scored").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("able"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                         F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(F.broadcast(parts), "part").select(  # a row per partition
        F.col("key").alias(key), "n_words", "n_features", "weight", "score",
        F.when(rank <= F.col("drawn"), rank).alias("rank"))
