"""Byte-level BPE by a rank file: texts to token ids and back to bytes.

A text is split into pre-tokens, which are encoded one by one.  Two tiers
share the work:

* A minimal perfect hash of the vocabulary finds pre-tokens that are tokens
  themselves, for a whole batch of texts at once.  Each hit is confirmed
  byte by byte.
* Other pre-tokens are merged from their bytes: a heap yields the pair of
  neighbours of lowest rank, and linked positions join it in place.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from marketlens.llm.tokens import SPLIT
from marketlens.llm.wordhash import _powers, mix, pieces

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SPLIT = regex.compile(SPLIT)
KEPT_MERGES = 200_000
DECODED_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _tails(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded.tobytes(), strides=(1,))


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from sums over everything before their ends."""
    up, down = _powers(max(1 << 20, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


class PerfectHash:
    """Finds byte strings of a fixed vocabulary; as many slots as tokens, and no collisions.

    Tokens fall into buckets of about four.  Each bucket, largest first, gets
    the smallest shift that sends all its tokens to free slots.  Buckets with
    one token point straight at a slot that is left.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = list(ranks)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        length = np.array([len(t) for t in tokens], np.int64)
        start = np.cumsum(length) - length
        hashes = _span_hashes(self.data, start, start + length)
        n = len(tokens)
        self.shift = np.zeros(n // 4 + 1, np.int64)
        bucket = (hashes % _U(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        slot, free = np.empty(n, np.int64), np.ones(n, bool)
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            shift, tried = 0, 256
            while True:
                slots = self._slots(hashes[group], np.arange(shift, shift + tried)[:, None], n)
                ranked = np.sort(slots, axis=1)
                good = free[slots].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if good.any():
                    break
                shift += tried
                if shift > 1 << 24:
                    raise ValueError("two tokens share a hash")
            at = int(good.argmax())
            self.shift[bucket[group[0]]] = shift + at
            slot[group] = slots[at]
            free[slots[at]] = False
        left = iter(np.flatnonzero(free).tolist())
        for group in groups:
            if len(group) == 1:
                slot[group] = next(left)
                self.shift[bucket[group[0]]] = -1 - slot[group[0]]
        self.id, self.start, self.length = (np.zeros(n, np.int64) for _ in range(3))
        self.id[slot] = list(ranks.values())
        self.start[slot], self.length[slot] = start, length

    @staticmethod
    def _slots(hashes: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
        return (mix(hashes + (shift.astype(_U) + _U(1)) * _STEP) % _U(n)).astype(np.int64)

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The id of each span of ``data`` that is a token, and -1 for the others."""
        if not len(start) or not len(self.id):
            return np.full(len(start), -1)
        hashes = _span_hashes(data, start, end)
        shift = self.shift[(hashes % _U(len(self.shift))).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, self._slots(hashes, np.maximum(shift, 0), len(self.id)))
        length = end - start
        found = np.where(self.length[slot] == length, self.id[slot], -1)
        ours, theirs = _tails(self.data), _tails(data)
        open_, at = np.flatnonzero(found >= 0), 0
        while len(open_):  # eight bytes at a time
            spare = _U(8) * np.maximum(8 - (length[open_] - at), 0).astype(_U)
            differ = (ours[self.start[slot[open_]] + at] ^ theirs[start[open_] + at]) << spare
            found[open_[differ != 0]] = -1
            at += 8
            open_ = open_[(differ == 0) & (length[open_] > at)]
        return found


def merge(word: bytes, ranks: dict[bytes, int]) -> array:
    """Ids of one pre-token, joining the neighbours of lowest rank first, the leftmost of equals."""
    size, rank_of = len(word), ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size + 1))  # where the part at i ends, and the one before it
    heap = []
    for i in range(size - 1):
        rank = rank_of(word[i:i + 2])
        if rank is not None:
            heap.append((rank, i, i + 2))
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if not middle or middle >= end or after[middle] != end:
            continue  # one of the two parts has been joined to another since
        after[start], after[middle], before[end] = end, 0, start
        if start:
            low = before[start]
            rank = rank_of(word[low:end])
            if rank is not None:
                heappush(heap, (rank, low, end))
        if end < size:
            high = after[end]
            rank = rank_of(word[start:high])
            if rank is not None:
                heappush(heap, (rank, start, high))
    ids, at = array("i"), 0
    while at < size:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class Merged(dict):
    """Ids, as bytes, of the pre-tokens that were merged; remembers up to ``KEPT_MERGES``."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = merge(word.encode(), self.ranks).tobytes()
        if len(self) < KEPT_MERGES:
            self[word] = ids
        return ids


def encode_column(texts: pa.Array, table: PerfectHash, merged: Merged) -> Iterator[pa.Array]:
    """Lists of ids for a string column, about a megabyte of text at a time."""
    for low, data, offsets in pieces(texts):
        words, per_row = [], [0]
        for text in texts[low:low + len(offsets) - 1].to_pylist():
            if text:
                words += _SPLIT.findall(text)
            per_row.append(len(words))
        # Pre-tokens cover their text without gaps, so their lengths give their places.
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        at = letters[np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))]
        ids = table.find(data, at[:-1], at[1:])
        missed = np.flatnonzero(ids < 0)
        parts = list(map(merged.__getitem__, map(words.__getitem__, missed.tolist())))
        size = np.ones(len(ids), np.int64)
        size[missed] = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        whole = np.repeat(ids, size).astype(np.int32)
        whole[whole < 0] = np.frombuffer(b"".join(parts), np.int32)
        total = np.append(0, np.cumsum(size))
        yield pa.ListArray.from_arrays(pa.array(total[per_row], pa.int32()), pa.array(whole))


def encode(docs: DataFrame, ranks_path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: the key and ``ids``.

    ``ranks_path`` names the rank file, by default byte_bpe_multi_50k.tiktoken
    in the folder TOKENIZER_DIR.  Names of special tokens are ordinary text.
    A null or empty text has no ids.  Each row is encoded, repeated ones too,
    and no other column is read.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = PerfectHash(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = Merged(ranks)
        for batch in batches:
            low = 0
            for ids in encode_column(batch[1], table, merged):
                yield pa.RecordBatch.from_arrays([batch[0].slice(low, len(ids)), ids], names=["key", "ids"])
                low += len(ids)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_path: str | None = None, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each list of ids stands for; null ids give null.

    A column of that name is replaced.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = {i: t for t, i in ranks.items()}
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(low, DECODED_ROWS)
                texts = [b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None
                         for row in part[ids]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))
