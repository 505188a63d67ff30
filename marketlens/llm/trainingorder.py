"""Writes token sequences in their training order, as shards of equal stride.

All documents form one stream of token ids, cut into sequences of equal
length.  A keyed Feistel network permutes the numbers of the sequences; it
works on a power of two, and a number that leaves the range is permuted
again until it returns.  So each sequence has a slot of its own, known
without a sort, and a key gives the same order every time.  Shard k holds
the slots from k times the stride on.  A reader streams shards one after
another and can resume at any slot.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tokens import Encoder
from marketlens.llm.wordhash import mix
from marketlens.session import new_run_dir

ROUNDS = 6
SPANS = "array<struct<key: long, start: long, length: long, offset: long>>"


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 up to n, fixed by ``key``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    away = np.ones(len(out), bool)
    while away.any():  # cycle-walking
        left, right = out[away] >> half, out[away] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + r], np.uint64))) & mask)
        out[away] = left << half | right
        away = out >= n
    return out.astype(np.int64)


def _sequences(tokenizer: str, length: int, end_id: int, pad_id: int):
    """Joins the ids of a partition's documents and cuts them; only its last sequence is padded."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, nth = Encoder(tokenizer), TaskContext.get().partitionId(), 0
        squeeze = zstandard.ZstdCompressor(level=3).compress
        buffer, spans, out = np.empty(0, np.uint16), [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("key", "start", "length", "offset")]))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), kind))],
                names=["part", "nth", "tokens", "spans"])

        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py() or ""), "<u4"), end_id).astype("<u2")
                start = 0
                while start < len(ids):
                    n = min(length - len(buffer), len(ids) - start)
                    spans.append({"key": key, "start": start, "length": n, "offset": len(buffer)})
                    buffer = np.append(buffer, ids[start:start + n])
                    start += n
                    if len(buffer) == length:
                        out.append((part, nth, squeeze(buffer.tobytes()), spans))
                        buffer, spans, nth = np.empty(0, np.uint16), [], nth + 1
                if len(out) >= 500:
                    yield batch_of(out)
                    out = []
        if len(buffer):
            buffer = np.append(buffer, np.full(length - len(buffer), pad_id)).astype("<u2")
            out.append((part, nth, squeeze(buffer.tobytes()), spans))
        if out:
            yield batch_of(out)

    return make


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.array([zstandard.decompress(t.as_py()) for t in batch["tokens"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["slot"], tokens, batch["spans"], batch["shard"]],
                                         names=["slot", "tokens", "spans", "shard"])


def write_training_order(docs: DataFrame, path: str | None = None, tokenizer: str | None = None, length: int = 2048,
                         stride: int = 4096, order_key: int = 1, end_id: int = 1, pad_id: int = 0,
                         key: str = "doc_id", text: str = "text") -> str:
    """Writes all documents as token sequences in training order, and returns the folder.

    ``path`` must not exist yet; by default a new folder in the session's
    shared one is used.  Rows hold ``slot``, ``tokens`` (``length``
    little-endian unsigned 16-bit ids) and ``spans`` (which ids of which
    document lie where), in order of slot.  Each shard of ``stride`` slots has
    a folder, below one that tells the stride.  A null or empty text gives ``end_id``
    alone, and repeated rows are written again.  An empty table gives no
    shards.  The vocabulary must have at most 65,536 ids.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    work = new_run_dir(spark, "training-order")
    # Written once, so that a lost task can't number the sequences differently later.
    docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text")).mapInArrow(
        _sequences(tokenizer, length, end_id, pad_id), f"part int, nth long, tokens binary, spans {SPANS}").write.option(
        "compression", "zstd").parquet(f"{work}/sequences")
    made = spark.read.parquet(f"{work}/sequences")
    parts = made.groupBy("part").agg(F.max("nth").alias("last")).withColumn(
        "first", F.sum(F.col("last") + 1).over(Window.orderBy("part")) - F.col("last") - 1)
    total = parts.agg(F.coalesce(F.sum(F.col("last") + 1), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, order_key))

    placed = made.join(F.broadcast(parts), "part").select(  # a row per input partition
        slot_of(F.col("first") + F.col("nth")).alias("slot"), "tokens", "spans").withColumn(
        "shard", F.floor(F.col("slot") / stride).cast("int"))
    placed = placed.repartitionById(max(1, -(-total // stride)), F.col("shard")).sortWithinPartitions("shard", "slot")
    path = path or f"{work}/shards"
    placed.select("slot", "tokens", "spans", "shard").mapInArrow(
        _expand, f"slot long, tokens binary, spans {SPANS}, shard int").withColumn("stride", F.lit(stride)).write.option(
        "compression", "zstd").partitionBy("stride", "shard").parquet(path)
    return path


def read_training_order(spark: SparkSession, path: str, from_slot: int = 0) -> DataFrame:
    """The sequences from a slot on; whole shards before it are not read."""
    schema = f"slot long, tokens binary, spans {SPANS}, stride int, shard int"
    return spark.read.schema(schema).parquet(path).where(
        (F.col("shard") >= F.floor(F.lit(from_slot) / F.col("stride"))) & (F.col("slot") >= from_slot)).drop("stride")
