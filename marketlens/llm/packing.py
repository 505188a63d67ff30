"""Packs tokenised documents into training sequences by best fit, longest piece first.

A document longer than a sequence is first cut into full windows.  What is
left over goes, by falling length, into the open sequence that it fills
best.  A segment tree over remaining capacities finds that sequence.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tokens import Encoder

PIECES = "key long, text_hash long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = "key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Sequences with room left, by remaining capacity.

    The tree's leaf c says whether a sequence with exactly c tokens of room
    is open; inner nodes say it of a range.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, window: int) -> None:
        self.at[room].append(window)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = length + self.leaves
        if self.any[node]:
            return length
        while node > 1:
            if not node & 1 and self.any[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def take(self, room: int) -> int:
        window = self.at[room].pop()
        node = room + self.leaves
        if not self.at[room]:
            self.any[node] = 0
            node >>= 1
            while node and not (self.any[2 * node] or self.any[2 * node + 1]):
                self.any[node] = 0
                node >>= 1
        return window


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; lengths must fall and be at most ``capacity``."""
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, opened = OpenWindows(capacity), 0
    for i, n in enumerate(lengths.tolist()):
        room = tree.tightest(n)
        if room is None:
            room, window[i] = capacity, opened
            opened += 1
        else:
            window[i] = tree.take(room)
        offset[i] = capacity - room
        if room > n:
            tree.put(room - n, window[i])
    return window, offset


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids per document and a closing ``end_id``, cut into windows of ``length``, described by ``PIECES``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])
        for batch in batches:
            out: list[tuple] = []
            for k, h, body in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
                ids = encoder.encode(body.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    out.append((k, h, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else
                                             [pa.array([], pa.int64())] * len(schema), schema=schema)

    return docs.select(docs[key].cast("long").alias("key"), F.xxhash64(docs[text]).alias("text_hash"),
                       docs[text].alias("text")).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
         key: str = "doc_id", text: str = "text", group_docs: int = 20_000) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    Returns a row per piece (see ``PLACED``): document ``key``, ``start`` of
    the piece among the document's ids, ``length``, the CRC-32 of its ids,
    ``doc_tokens``, the sequence and the piece's ``offset`` in it.
    ``tokenizer`` names the vocabulary file, by default byte_bpe_50k.json in
    the folder TOKENIZER_DIR.  A null or empty text still gives ``end_id``.
    Repeated rows are packed once each.  An empty table gives no rows.

    Documents are dealt to groups of about ``group_docs`` by a hash of key
    and text, and each group fills its own sequences.  A group this large
    leaves almost no room, and no task packs more than that.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = max(1, math.ceil(docs.count() / group_docs))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "key", "text_hash", "start"], ascending=[False, True, True, True])
        window, group["offset"] = best_fit(group["length"].to_numpy(), length)
        group["sequence_id"] = (group["group"].to_numpy().astype(np.int64) << 32) + window
        return group[[c.split()[0] for c in PLACED.split(", ")]]

    pieces = token_pieces(docs, tokenizer, length, end_id, key, text)
    # Every piece is an own draw, so a very long document or a group of copies is spread over all groups.
    return pieces.withColumn("group", F.pmod(F.xxhash64("key", "text_hash", "start"), F.lit(groups)).cast("int")).groupBy(
        "group").applyInPandas(place, PLACED).withColumnRenamed("key", key)
