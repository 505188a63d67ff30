"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the vectors again and again by the projection on the
difference of two random ones.  A query walks all trees through one shared
priority queue, which opens the nearest leaf next wherever it lies.  The
members of the leaves it opens are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Complete binary trees; node i has children 2i + 1 and 2i + 2, and the last level are leaves."""

    normals: np.ndarray  # trees x nodes x dimensions
    cuts: np.ndarray  # trees x nodes
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        out = np.empty((len(vectors), len(self.cuts)), np.int64)
        for t, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((vectors * normals[node]).sum(axis=1) > cuts[node])
            out[:, t] = (t << self.depth) + node - ((1 << self.depth) - 1)
        return out

    def search(self, vectors: np.ndarray, probes: int) -> Iterator[list[int]]:
        """For each vector, the ``probes`` leaves that a shared priority queue opens first."""
        inner = (1 << self.depth) - 1
        for vector in vectors:
            margins = (self.normals @ vector - self.cuts).tolist() if self.depth else [[]] * len(self.cuts)
            queue = [(0.0, t, 0) for t in range(len(self.cuts))]
            found: list[int] = []
            while queue and len(found) < probes:
                cost, t, node = heapq.heappop(queue)
                while node < inner:  # follow the near side; the far side waits with its squared distance
                    m = margins[t][node]
                    heapq.heappush(queue, (cost + m * m, t, 2 * node + 1 + (m <= 0)))
                    node = 2 * node + 1 + (m > 0)
                found.append((t << self.depth) + node - inner)
            yield found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Fits the projections on a sample; each node cuts its part of it in half."""
    rng = np.random.default_rng(seed)
    nodes = (1 << depth) - 1
    normals, cuts = np.zeros((trees, nodes, sample.shape[1])), np.zeros((trees, nodes))
    for t in range(trees):
        parts = {0: sample}
        for node in range(nodes):
            part = parts.pop(node)
            a, b = part[rng.integers(len(part), size=2)] if len(part) else np.zeros((2, sample.shape[1]))
            normal = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
            normals[t, node] = normal / np.linalg.norm(normal)
            shadow = part @ normals[t, node]
            cuts[t, node] = np.median(shadow) if len(part) else 0.0
            parts[2 * node + 1], parts[2 * node + 2] = part[shadow <= cuts[t, node]], part[shadow > cuts[t, node]]
    return Forest(normals, cuts, depth)


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and has only finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _rank(k: int):
    """The best k members of a block for each query, among those in a leaf that it opened."""

    def rank(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(members) and len(queries):
            members = members.sort_values("vec_id")
            ids, leaves = members["vec_id"].to_numpy(), np.stack(members["leaves"])
            vectors = np.stack(members["vector"])
            length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max())
            rough = vectors.astype(np.float32 if length < 1e15 else np.float64)
            for query_id, vector, opened in zip(queries["vec_id"], queries["vector"], queries["opened"]):
                vector = vector.astype(np.float64)
                is_open = np.unpackbits(np.frombuffer(opened, np.uint8)).view(bool)
                at = np.flatnonzero(is_open[leaves].any(axis=1) & (ids != query_id))
                if not len(at):
                    continue
                scores = rough.take(at, axis=0) @ vector.astype(rough.dtype)
                first = np.flatnonzero(np.append(True, ids[at[1:]] != ids[at[:-1]]))
                top = np.maximum.reduceat(scores, first)  # a key counts once, however many vectors it has
                n = min(k, len(top))
                slack = 1e-5 * length * np.sqrt((vector ** 2).sum())  # more than the rough scores can be off
                near = at[~(scores < np.partition(top, -n)[-n] - slack)]
                # One order of additions, so equal vectors tie.
                exact = (vectors[near].astype(np.float64) * vector).sum(axis=1)
                order = np.lexsort((ids[near], -exact))
                best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]]
                out.append((np.full(len(best), query_id), ids[near][best], exact[best]))
        return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("query_id", "vec_id", "score"), zip(*out))})

    return rank


def nearest(table: DataFrame, is_query: Column, k: int = 20, trees: int = 4, leaf_rows: int = 64,
            probe_share: float = 0.2, least_rows: int = 1024, sample_rows: int = 20_000, block_rows: int = 65_536,
            query_rows: int = 32_768, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row for which ``is_query`` holds.

    Returns query_id, ``rank`` (from 1), vec_id and ``score``, the inner
    product in double precision; ties go to the smaller key.  Rows without a
    key and vectors that are null, zero, or have null or non-finite
    components take no part; nor does a row with the query's own key.  If a
    key repeats, its best score counts, and a repeated query asks with its
    smallest vector.  An empty table gives no rows.

    A query opens ``probe_share`` of all leaves, or as many as hold
    ``least_rows`` in each tree if that is more, and each row in one of them is
    scored once, however many trees lead to it.  With four trees that is
    some 58 percent of the rows, which finds nine in ten neighbours even among
    vectors without any structure; clustered ones do with far less.

    The projections are fitted on ``sample_rows`` vectors at most; every
    vector is indexed.  All vectors must have the same length.  Tasks compare
    blocks of about ``block_rows`` members with ``query_rows`` queries, so
    memory does not grow with the table, nor with copies of one vector.
    """
    spark = table.sparkSession
    rows = table.where(table[key].isNotNull() & usable(table[vector])).select(
        table[key].cast("long").alias("vec_id"), table[vector].alias("vector"), is_query.alias("asks"))
    shared_dir(spark)
    rows = rows.groupBy("vec_id", "vector").agg(F.max("asks").alias("asks")).checkpoint()  # repeated rows fill no leaf
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"]
    sample = _vectors(drawn.combine_chunks()) if total else np.zeros((0, 1))
    depth = max(0, min(math.ceil(math.log2(max(total, 1) / leaf_rows)), int(math.log2(max(len(sample), 8) / 8))))
    forest = grow(sample, trees if depth else 1, depth)
    leaves = len(forest.cuts) << depth
    probes = max(math.ceil(probe_share * leaves), math.ceil(len(forest.cuts) * least_rows / leaf_rows))
    # Enough blocks to keep the cores busy, but none too small to be worth a task.
    blocks = max(1, math.ceil(total / block_rows), min(spark.sparkContext.defaultParallelism, total // 4096))
    slices = max(1, math.ceil(asking / query_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = forest.leaves(_vectors(batch[1])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found))],
                                                 names=["vec_id", "vector", "leaves"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                opened = []
                for found in forest.search(_vectors(batch[1]), probes):
                    bits = np.zeros(leaves, bool)
                    bits[found] = True
                    opened.append(np.packbits(bits).tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(opened, pa.binary())],
                                                 names=["vec_id", "vector", "opened"])

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    kind = rows.schema["vector"].dataType.simpleString()
    members = rows.select("vec_id", "vector").mapInArrow(
        place, f"vec_id long, vector {kind}, leaves array<int>").select(
        "*", dealt(blocks).alias("block"), each(slices).alias("slice"))
    queries = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).mapInArrow(
        ask, f"vec_id long, vector {kind}, opened binary").select(
        "*", dealt(slices).alias("slice"), each(blocks).alias("block"))
    found = members.groupBy("block", "slice").cogroup(queries.groupBy("block", "slice")).applyInPandas(_rank(k), FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
