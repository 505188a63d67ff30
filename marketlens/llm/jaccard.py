"""Joins documents whose sets of word n-grams are similar, by a token-group matrix.

A set is dealt over blocks by the hash of its tokens, with more blocks than
two similar sets can have differing tokens.  Similar sets therefore agree on
whole blocks, and only sets that share a block (a "meeting") are compared.

Sets are first linked to one member of each meeting, which partitions them
into groups of similar documents.  For each group, a row of the token-group
matrix holds the union of its members' tokens, as counts per hashed token
column.  The row bounds the overlap that a set can have with any member, so
only groups that could hold a similar set are opened, and the sets found are
compared exactly.  Copies with equal sets are one node throughout, and no
pairs are listed within a group.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.membership import mark_listed
from marketlens.llm.parcels import by_bucket, pack, unpack
from marketlens.llm.wordhash import mix, pieces, runs, whole, words
from marketlens.operators.graph import connected_components
from marketlens.session import new_run_dir

BUCKET_BYTES = 24_000_000
CLASS_GROWTH = 1.25
COLUMNS = 256
GROUPS_AT_ONCE = 64
MOST_BUCKETS = 100_000  # Spark's own default limit for a table
PAIRS_AT_ONCE = 1 << 20
_U = np.uint64


class Shingles:
    """Distinct token sets of rows; row r owns tokens[first[r]:first[r + 1]], in rising order."""

    def __init__(self, column: pa.Array, k: int) -> None:
        token, first = [np.empty(0, _U)], [np.zeros(1, np.int64)]
        for _, data, offsets in pieces(column):
            found = words(data, offsets, lower=True)
            at = whole(found.first, k)
            row = np.searchsorted(found.first, at, side="right") - 1
            hashes = runs(found.hash, k)[at]
            n = np.diff(found.first)
            short = np.flatnonzero((n > 0) & (n < k))
            for r in short:  # fewer words than k: all of them as one token
                part = found.hash[found.first[r]:found.first[r + 1]]
                hashes, row = np.append(hashes, runs(part, len(part))), np.append(row, r)
            by = np.lexsort((hashes, row))
            hashes, row = hashes[by], row[by]
            fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
            token.append(hashes[fresh])
            first.append(np.cumsum(np.bincount(row[fresh], minlength=len(n))) + first[-1][-1])
        self.tokens, self.first = np.concatenate(token), np.concatenate(first)
        self.n = np.diff(self.first)

    def keys(self) -> np.ndarray:
        """One 64-bit key per distinct set; 0 for an empty one."""
        total = np.append(_U(0), np.cumsum(mix(self.tokens + _U(1)), dtype=_U))
        return (mix(total[self.first[1:]] - total[self.first[:-1]] + self.n.astype(_U)) * (self.n > 0)).astype(_U)


def needed(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest overlap of two similar sets whose sizes sum to ``total``."""
    return -(-percent * total // (100 + percent))


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower bounds of the size classes, and the most tokens in which two sets that meet there can differ.

    Sets meet in the class of the smaller one.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * CLASS_GROWTH)))
    differ = []
    for high in (low - 1 for low in lows[1:]):
        totals = np.arange(2, high + high * 100 // percent + 1)
        differ.append(int((totals - 2 * needed(totals, percent)).max(initial=0)))
    return np.array(lows), np.array(differ)


def _signatures(sets: Shingles, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, signature, whether the row is of the class itself) of the blocks on which similar sets agree.

    Of the blocks, as many of the smallest ones are left out as similar sets
    must share anyway: large blocks are rarer, and both sets order them alike.
    """
    lows, differ = size_classes(int(sets.n.max(initial=1)), percent)
    own = np.searchsorted(lows, sets.n, side="right") - 1
    below = np.searchsorted(lows, -(-sets.n * percent // 100), side="right") - 1
    out = []
    for step in range(int((own - below).max(initial=0)) + 1):
        rows = np.flatnonzero((sets.n > 0) & (own - below >= step))
        level = own[rows] - step
        spare = differ[level] // 6 + 1
        blocks = differ[level] + spare
        n = sets.n[rows]
        row = np.repeat(np.arange(len(rows)), n)
        token = sets.tokens[np.repeat(sets.first[rows] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())]
        base = np.append(0, np.cumsum(blocks))
        cell = base[row] + ((token >> _U(32)) * blocks[row].astype(_U) >> _U(32)).astype(np.int64)
        size = np.bincount(cell, minlength=base[-1])
        # Sums of scrambled tokens do not depend on order; halves keep bincount exact.
        scrambled = mix(token ^ _U(0x5851F42D4C957F2D))
        low = np.bincount(cell, (scrambled & _U(0xFFFFFFF)).astype(float), base[-1]).astype(_U)
        high = np.bincount(cell, (scrambled >> _U(36)).astype(float), base[-1]).astype(_U)
        owner = np.repeat(np.arange(len(rows)), blocks)
        nth = np.arange(base[-1]) - base[owner]
        signature = mix(mix(low + (high << _U(32))) + nth.astype(_U) * _U(0x9E3779B97F4A7C15) + level[owner].astype(_U))
        by = np.lexsort((signature, -size, owner))
        kept = by[nth < (differ[level] + 1)[owner]]  # by is grouped by owner, so nth is the place within it
        out.append((rows[owner[kept]], signature[kept], np.full(len(kept), step == 0)))
    return tuple(np.concatenate(c) for c in zip(*out))


def _parcels(k: int, percent: int, buckets: int):
    """Signatures by bucket, each distinct set of a batch once.

    Within its bucket, a signature keeps 39 bits; with 31, most meetings would be chance.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                sets = Shingles(batch[0].slice(low, 500), k)
                keys = sets.keys()
                row, signature, own = _signatures(sets, percent)
                one = np.unique(keys, return_index=True)[1]
                mine = np.isin(row, one)
                row, signature, own = row[mine], signature[mine], own[mine]
                out = []
                for bucket, at in by_bucket((signature >> _U(40)) % _U(buckets)):
                    at = at[np.argsort(row[at], kind="stable")]
                    node, n = np.unique(row[at], return_counts=True)
                    out.append((bucket, ((signature[at].astype(np.uint32) & ~np.uint32(1)) | own[at]).tobytes(),
                                (signature[at] >> _U(32)).astype(np.uint8).tobytes(),
                                keys[node].tobytes(), n.astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, [pa.int32()] + [pa.binary()] * 4)],
                    names=["bucket", "codes", "more", "nodes", "n"])

    return make


def _meetings(group: pd.DataFrame) -> pd.DataFrame:
    """(meeting, node) for the sets that share a signature, each distinct company once."""
    code = np.concatenate([np.frombuffer(c, np.uint32) for c in group["codes"]]).astype(np.int64)
    code |= np.concatenate([np.frombuffer(c, np.uint8) for c in group["more"]]).astype(np.int64) << 32
    node = np.concatenate([np.repeat(np.frombuffer(k, np.int64), np.frombuffer(n, np.uint32))
                           for k, n in zip(group["nodes"], group["n"])])
    by = np.lexsort((node, code >> 1))
    code, node = code[by], node[by]
    fresh = np.append(True, (code[1:] >> 1 != code[:-1] >> 1) | (node[1:] != node[:-1]))
    own = np.maximum.reduceat(code & 1, np.flatnonzero(fresh))
    code, node = code[fresh] >> 1, node[fresh]
    start = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    n = np.diff(np.append(start, len(code)))
    company = np.add.reduceat(mix(node.view(_U)), start)  # equal for equal members
    useful = (n > 1) & (np.maximum.reduceat(own, start) == 1)
    useful[useful] = np.isin(np.flatnonzero(useful), np.flatnonzero(useful)[
        np.unique(company[useful], return_index=True)[1]])
    member = np.repeat(useful, n)
    return pd.DataFrame({"meeting": np.repeat(company, n)[member].view(np.int64), "node": node[member]})


def _describe(k: int):
    """Replaces each text by the size and the key of its set."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                sets = Shingles(part[2], k)
                yield pa.RecordBatch.from_arrays(
                    [part[0], part[1], pa.array(sets.n), pa.array(sets.keys().view(np.int64))],
                    names=["key", "text_hash", "n_shingles", "node"])

    return make


def _tokens(k: int):
    """The token sets of texts, and their counts by hashed token column."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                sets = Shingles(batch[0].slice(low, 500), k)
                column = (np.repeat(np.arange(len(sets.n)), sets.n) * COLUMNS
                          + (sets.tokens & _U(COLUMNS - 1)).astype(np.int64))
                counts = np.bincount(column, minlength=len(sets.n) * COLUMNS).astype(np.uint32).reshape(-1, COLUMNS)
                tokens = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.keys().view(np.int64)), tokens, pa.array([pack(c) for c in counts], pa.binary())],
                    names=["node", "tokens", "counts"])

    return make


def _overlaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most tokens that each row of ``a`` can share with each row of ``b``, from their counts per column.

    The smaller of two counts is the number of levels that both reach, so a
    matrix product per level adds up all pairs at once.
    """
    floor = np.minimum(a.min(axis=0), b.min(axis=0))
    a, b = a - floor, b - floor
    out = np.full((len(a), len(b)), floor.sum(), np.float64)
    for level in range(1, min(a.max(), b.max()) + 1):
        out += (a >= level).astype(np.float32) @ (b >= level).astype(np.float32).T
    return out


def _near_leaders(percent: int):
    """Pairs of the first set of a meeting and each other one whose overlap with it could suffice."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [np.empty((0, 2), np.int64)]
        for _, meeting in group.groupby("meeting"):
            meeting = meeting.sort_values("node")
            counts, node = np.stack([unpack(c) for c in meeting["counts"]]).astype(np.int32), meeting["node"].to_numpy()
            size = counts.sum(axis=1)
            near = node[1:][np.minimum(counts[0], counts[1:]).sum(axis=1) >= needed(size[0] + size[1:], percent)]
            out.append(np.stack([np.full(len(near), node[0]), near], axis=1))
        pairs = np.unique(np.concatenate(out), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def _open_groups(percent: int, best_only: bool):
    """Pairs of sets from different groups of a meeting whose overlap could suffice.

    ``best_only`` gives the likeliest member of a group for each set, which
    is enough for most sets to join it.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [np.empty((0, 2), np.int64)]
        for _, meeting in group.groupby("meeting"):
            meeting = meeting.sort_values("component")
            counts = np.stack([unpack(c) for c in meeting["counts"]]).astype(np.int32)
            node, size = meeting["node"].to_numpy(), counts.sum(axis=1)
            start = np.flatnonzero(np.append(True, np.diff(meeting["component"].to_numpy()) != 0))
            end = np.append(start[1:], len(node))
            matrix = np.maximum.reduceat(counts, start)  # a row per group: no member has more in any column
            least = np.minimum.reduceat(size, start)
            for g in range(len(start) - 1):
                if g % GROUPS_AT_ONCE == 0:
                    bound = _overlaps(matrix[g:g + GROUPS_AT_ONCE], counts)
                rest = np.arange(end[g], len(node))
                asking = rest[bound[g % GROUPS_AT_ONCE, rest] >= needed(least[g] + size[rest], percent)]
                members = np.arange(start[g], end[g])
                for q in np.array_split(asking, 1 + len(asking) * len(members) // PAIRS_AT_ONCE) if len(asking) else []:
                    overlap, total = _overlaps(counts[members], counts[q]), size[members][:, None] + size[q]
                    likely = overlap >= needed(total, percent)
                    if best_only:
                        likely &= np.argmax(likely * overlap / total, axis=0) == np.arange(len(members))[:, None]
                    m, n = np.nonzero(likely)
                    out.append(np.stack([node[q[n]], node[members[m]]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(out), axis=1), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def token_sets(texts: DataFrame, k: int, partitions: int) -> DataFrame:
    """(node, tokens, counts) of each ``node`` once.  Texts are dealt first, as their sets take more room."""
    return texts.repartition(partitions, "node").dropDuplicates(["node"]).select("text").mapInArrow(
        _tokens(k), "node long, tokens array<long>, counts binary")


def similar_pairs(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose token sets are similar, compared exactly."""
    left = tokens.select(F.col("node").alias("a"), F.col("tokens").alias("left"))
    right = tokens.select(F.col("node").alias("b"), F.col("tokens").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        both * (100 + percent) >= percent * (F.size("left") + F.size("right"))).select("a", "b")


def similar_groups(meetings: DataFrame, tokens: DataFrame, percent: int, parts: int) -> DataFrame:
    """(node, component) of the sets that are similar to another, found among the members of each meeting."""

    def met(members: DataFrame, compare) -> DataFrame:
        """Pairs that ``compare`` finds in each meeting from the counts of its members."""
        return members.join(tokens.select("node", "counts"), "node").groupBy(
            F.pmod("meeting", F.lit(parts)).alias("part")).applyInPandas(compare, "a long, b long").distinct()

    compared = met(meetings, _near_leaders(percent)).checkpoint()
    groups = connected_components(similar_pairs(compared, tokens, percent), "a", "b")

    # First each set meets the likeliest member of every other group, then whatever could still be similar.
    for best_only in (True, False):
        member = meetings.join(groups, "node", "left").select(
            "meeting", "node", F.coalesce("component", "node").alias("component"))
        mixed = member.groupBy("meeting").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                              F.max("component").alias("high")).where("n > 2 and low != high")
        pairs = met(member.join(mixed.select("meeting"), "meeting"), _open_groups(percent, best_only)).join(
            compared, ["a", "b"], "left_anti").checkpoint()
        more = similar_pairs(pairs, tokens, percent).checkpoint()
        if not more.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))  # joins in fewer rounds
            groups = connected_components(known.unionByName(more), "a", "b")
        compared = compared.unionByName(pairs)
    return groups


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent``.

    Words are lower-cased (A-Z); a document's set holds its distinct runs of
    ``shingle_words`` words, or all its words as one token if it has fewer.
    Returns a row per document: the key, ``text_hash`` (xxhash64 of the
    text), ``n_shingles``, ``component_id``, the smallest key that can be
    reached by links, and ``class_id``, which tells classes apart even if
    they share that key or have none.  A document without words is linked
    with nothing but its own repeats.  Null keys do not count, so a class
    without any key has a null ``component_id``.  Repeated rows are linked like other copies.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "near-copies")  # also sets the checkpoint folder
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    rows = docs.select(docs[key].cast("long").alias("key"), F.xxhash64(docs[text]).alias("text_hash"),
                       docs[text].alias("text"))
    meetings = rows.select("text").mapInArrow(
        _parcels(shingle_words, percent, buckets), "bucket int, codes binary, more binary, nodes binary, n binary").groupBy(
        "bucket").applyInPandas(_meetings, "meeting long, node long").distinct().checkpoint()
    keyed = rows.mapInArrow(_describe(shingle_words), "key long, text_hash long, n_shingles long, node long").checkpoint()

    # One document stands for each set that met another; the other texts stay where they are.
    last = F.lit((1 << 63) - 1)
    keyed.join(meetings.select("node").distinct(), "node").groupBy("node").agg(
        F.min(F.struct(F.coalesce("key", last).alias("id"), "text_hash")).alias("one")).select("node", "one.*").write.parquet(
        f"{run_dir}/chosen")
    one = spark.read.parquet(f"{run_dir}/chosen")
    texts = mark_listed(rows.withColumn("id", F.coalesce("key", last)), one, ["id", "text_hash"]).where(
        "may_be_listed").join(one, ["id", "text_hash"]).select("node", "text")
    # Buckets keep the token sets in place, so that only the pairs move in the joins below.
    table = f"near_copies_{uuid.uuid4().hex}"
    partitions = min(MOST_BUCKETS, max(4 * buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    token_sets(texts, shingle_words, partitions).write.bucketBy(partitions, "node").sortBy("node").option(
        "path", f"{run_dir}/tokens").saveAsTable(table)
    try:
        groups = similar_groups(meetings, spark.table(table), percent, 4 * buckets)
    finally:
        spark.sql(f"DROP TABLE {table}")

    # The smallest key of each set, then of each class of sets, so that no class is gathered.
    nodes = keyed.groupBy("node").agg(F.min("key").alias("low")).join(groups, "node", "left").select(
        "node", "low", F.coalesce("component", "node").alias("component"))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    wordless = F.col("n_shingles") == 0
    return keyed.join(nodes.join(lowest, "component").select("node", "component", "component_id"), "node").select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.when(wordless, F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(wordless, F.xxhash64("key", "text_hash")).otherwise(F.col("component")).alias("class_id"))
