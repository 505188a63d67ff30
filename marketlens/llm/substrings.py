"""Removes word sequences that occur earlier in the corpus, found through fixed-block anchors.

Every document is an indexed reference in non-overlapping blocks of half a
window, and a probe at every word.  Two texts that share a window always
share a block of one of them, so only places where a block is met again can
lie in a repeat.  Hits are extended to all windows around them, equal
windows are compared over the whole corpus, and overlapping repeats join
into maximal spans.

Hashes travel in parcels: each task sends one row per bucket for a megabyte
of text, with one entry per distinct hash, so even a line that a third of
all documents share adds no more than one entry per megabyte to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.parcels import SCHEMA, by_bucket, pack, pack_steps, unpack, unpack_steps
from marketlens.llm.wordhash import pieces, ranges, runs, whole, words

BUCKET_BYTES = 24_000_000
NO_KEY = (1 << 63) - 1
ANSWER = "chunk long, kind string, a binary, b binary, c binary"
MARKS = "id long, text_hash long, marks binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 6
    types = [pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[c.split()[0] for c in SCHEMA.split(", ")])


def _distinct(hashes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether it is the first of its hash by ``order``, and whether its hash comes again."""
    by = np.lexsort((order, hashes))
    fresh = np.ones(len(by) + 1, bool)
    fresh[1:-1] = hashes[by[1:]] != hashes[by[:-1]]
    first, again = np.empty(len(by), bool), np.empty(len(by), bool)
    first[by] = fresh[:-1]
    again[by] = ~(fresh[:-1] & fresh[1:])
    return first, again


def _chunk_ids() -> Iterator[int]:
    n = TaskContext.get().partitionId() << 32
    while True:
        yield n
        n += 1


def _block_parcels(buckets: int, block: int):
    """Probes of every word and the index of every block, by bucket; places that repeat within a chunk."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_ids()
        for batch in batches:
            ids, text_hash = batch[0].to_numpy(), batch[1].to_numpy()
            for low, data, offsets in pieces(batch[2]):
                chunk, found = next(chunks), words(data, offsets)
                high = low + len(offsets) - 1
                at = whole(found.first, block)
                hashes = runs(found.hash, block)[at]
                indexed = ranges(np.maximum(np.diff(found.first) - block + 1, 0)) % block == 0
                first, again = _distinct(hashes, ~indexed)  # the one sent is a block if any is
                out = [(chunk % buckets, chunk, "docs", ids[low:high].tobytes(), text_hash[low:high].tobytes(),
                        found.first.tobytes()),
                       (chunk % buckets, chunk, "hits", pack_steps(at[again].astype(np.uint32)), None, None)]
                at, hashes, indexed, again = at[first], hashes[first], indexed[first], again[first]
                code = (hashes.astype(np.uint32) & ~np.uint32(1)) | indexed
                for bucket, mine in by_bucket((hashes >> np.uint64(40)) % np.uint64(buckets)):
                    out.append((bucket, chunk, "ask", code[mine].tobytes(), pack_steps(at[mine].astype(np.uint32)), None))
                yield _rows(out)

    return make


def _met_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Answers each parcel with the places whose block hash is indexed and met in another chunk."""
    asked = group[group["kind"] == "ask"]
    out = [group[group["kind"] != "ask"]]
    if len(asked):
        codes = [np.frombuffer(a, np.uint32) for a in asked["a"]]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")  # a hash's indexed entries follow the others
        hashes = every[order] >> 1
        start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        n = np.diff(np.append(start, len(every)))
        hit = np.zeros(len(every), bool)
        hit[order] = np.repeat((n > 1) & ((every[order][start + n - 1] & 1) == 1), n)
        cut = np.cumsum([len(c) for c in codes])[:-1]
        out.append(pd.DataFrame({
            "chunk": asked["chunk"], "kind": "hits", "b": None, "c": None,
            "a": [pack_steps(unpack_steps(b)[h]) for b, h in zip(asked["b"], np.split(hit, cut))]}))
    return pd.concat(out)[["chunk", "kind", "a", "b", "c"]]


def _by_document(group: pd.DataFrame) -> pd.DataFrame:
    """Turns the marked words of a chunk into marked words of its documents."""
    docs = group[group["kind"] == "docs"].iloc[0]
    ids, text_hash, first = (np.frombuffer(docs[c], np.int64) for c in "abc")
    places = np.unique(np.concatenate([unpack_steps(a) for a in group.loc[group["kind"] == "hits", "a"]]))
    edges = np.searchsorted(places, first)
    rows = np.flatnonzero(np.diff(edges))
    return pd.DataFrame({"id": ids[rows], "text_hash": text_hash[rows], "marks": [
        pack_steps((places[edges[r]:edges[r + 1]] - first[r]).astype(np.uint32)) for r in rows]})


def _marked(lists: pa.Array, low: int, high: int, first: np.ndarray) -> np.ndarray:
    """Marked word indices of the rows of a piece; ``lists`` has the parcels of each row."""
    found = [unpack_steps(m.as_py()).astype(np.int64) + at
             for row, at in zip(lists[low:high], first) if row.is_valid for m in row.values]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _cover(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a run of ``length`` from one of ``starts``."""
    edge = np.zeros(n + length + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge)[:n] > 0


def _window_parcels(buckets: int, window: int, block: int):
    """Hashes of all windows around a hit, by bucket; later windows of a chunk are known to repeat."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_ids()
        for batch in batches:
            ids, text_hash = batch[0].to_numpy(), batch[1].to_numpy()
            for low, data, offsets in pieces(batch[2]):
                chunk, found = next(chunks), words(data, offsets)
                high = low + len(offsets) - 1
                reach = window - block
                hits = _marked(batch[3], low, high, found.first)
                near = _cover(hits, reach + 1, len(found.hash) + reach)[reach:]  # a window may start before its block
                at = whole(found.first, window)
                at = at[near[at]]
                hashes = runs(found.hash, window)[at]
                row = np.searchsorted(found.first, at, side="right") - 1
                place = at - found.first[row]
                rank = np.unique(ids[low:high], return_inverse=True)[1][row] << 40 | place
                first, _ = _distinct(hashes, rank)
                # Repeated rows have equal ranks; only a later start counts as a repeat.
                by = np.lexsort((rank, hashes))
                lead = np.maximum.accumulate(np.where(first[by], np.arange(len(by)), 0))
                later = np.zeros(len(by), bool)
                later[by] = rank[by] > rank[by][lead]
                out = [(chunk % buckets, chunk, "docs", ids[low:high].tobytes(), text_hash[low:high].tobytes(),
                        found.first.tobytes()),
                       (chunk % buckets, chunk, "hits", pack_steps(at[later].astype(np.uint32)), None, None)]
                hashes, at, row, place = hashes[first], at[first], row[first], place[first]
                for bucket, mine in by_bucket((hashes >> np.uint64(40)) % np.uint64(buckets)):
                    out.append((bucket, chunk, "ask", hashes[mine].tobytes(), pack_steps(at[mine].astype(np.uint32)),
                                pack_steps(ids[low:high][row[mine]]) + pack(place[mine].astype(np.uint32))))
                yield _rows(out)

    return make


def _earlier_windows(group: pd.DataFrame) -> pd.DataFrame:
    """Answers each parcel with the places whose window starts earlier in another chunk."""
    asked = group[group["kind"] == "ask"]
    out = [group[group["kind"] != "ask"]]
    if len(asked):
        parts = [np.frombuffer(a, np.uint64) for a in asked["a"]]
        ids = np.concatenate([unpack_steps(c[:8 * len(p)], np.int64) for c, p in zip(asked["c"], parts)])
        place = np.concatenate([unpack(c[8 * len(p):]) for c, p in zip(asked["c"], parts)])
        hashes = np.concatenate(parts)
        by = np.lexsort((place, ids, hashes))
        fresh = np.append(True, hashes[by[1:]] != hashes[by[:-1]]) if len(by) else np.empty(0, bool)
        lead = by[np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
        later = np.zeros(len(by), bool)
        later[by] = (ids[by] != ids[lead]) | (place[by] != place[lead])
        cut = np.cumsum([len(p) for p in parts])[:-1]
        out.append(pd.DataFrame({
            "chunk": asked["chunk"], "kind": "hits", "b": None, "c": None,
            "a": [pack_steps(unpack_steps(b)[h]) for b, h in zip(asked["b"], np.split(later, cut))]}))
    return pd.concat(out)[["chunk", "kind", "a", "b", "c"]]


def _cut(window: int):
    """The kept words of each text, and the spans removed."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in pieces(batch[1]):
                found, n = words(data, offsets), len(offsets) - 1
                gone = _cover(_marked(batch[2], low, low + n, found.first), window, len(found.hash))
                row = np.repeat(np.arange(n), np.diff(found.first))
                keep = np.flatnonzero(~gone)
                last = np.append(row[keep][1:] != row[keep][:-1], True)[:len(keep)]
                data, edge = data.copy(), np.zeros(len(data) + 2, np.int8)
                data[found.end[keep[~last]]] = 32  # the byte after a word is a gap unless the row ends there
                edge[found.start[keep]] += 1
                edge[found.end[keep] + ~last] -= 1
                body = data[np.cumsum(edge[:len(data)], dtype=np.int8) > 0]
                size = np.bincount(row[keep], found.end[keep] - found.start[keep] + ~last, n).astype(np.int64)
                at = np.append(0, np.cumsum(size))
                text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(at), pa.py_buffer(body)).cast(pa.string())
                # Spans of removed words, from the places where removal begins and ends within a row.
                edges = np.flatnonzero(gone & np.append(True, ~gone[:-1] | (row[1:] != row[:-1]))[:len(gone)])
                stops = np.flatnonzero(gone & np.append(~gone[1:] | (row[1:] != row[:-1]), True)[:len(gone)]) + 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(edges - found.first[row[edges]]), pa.array(stops - found.first[row[edges]])],
                    names=["start", "end"])
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[edges], np.arange(n + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays(
                    [batch[0][low:low + n], pa.array(np.diff(found.first)), text, spans],
                    names=["id", "n_words", "kept_text", "removed"])

    return make


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every word covered by a ``window`` of words that also starts earlier.

    Earlier means in a document with a smaller key, or earlier in the same
    one.  Repeats are judged on the input, not on what is left.  Returns a
    row per document: the key, ``n_words``, ``kept_text`` (kept words joined
    by one space) and ``removed`` (spans of word positions).  A null text
    has no words.  Null keys come last and count as one key.  Rows with
    equal keys count as one document, so exactly repeated rows give equal
    results.  An empty table gives no rows.
    """
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    keyed = docs.select(F.coalesce(docs[key].cast("long"), F.lit(NO_KEY)).alias("id"),
                        F.xxhash64(docs[text]).alias("text_hash"), docs[text].alias("text"))

    def answered(parcels: DataFrame, answer) -> DataFrame:
        marks = parcels.groupBy("bucket").applyInPandas(answer, ANSWER).groupBy("chunk").applyInPandas(
            _by_document, MARKS)
        return marks.groupBy("id", "text_hash").agg(F.collect_list("marks").alias("marks"))

    dealt = keyed.repartition("id", "text_hash")  # both joins read this one shuffle of the texts
    blocks = keyed.mapInArrow(_block_parcels(buckets, block), SCHEMA)
    near = dealt.join(answered(blocks, _met_blocks), ["id", "text_hash"]).select("id", "text_hash", "text", "marks")
    windows = near.mapInArrow(_window_parcels(buckets, window, block), SCHEMA)
    repeats = answered(windows, _earlier_windows)
    return dealt.join(repeats, ["id", "text_hash"], "left").select("id", "text", "marks").mapInArrow(
        _cut(window), "id long, n_words long, kept_text string, removed array<struct<start: long, end: long>>").select(
        F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), "n_words", "kept_text", "removed")
