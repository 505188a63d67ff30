"""Connected components of an undirected edge list, as DataFrame iterations.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Every round is
one aggregation and one join on the node id, so no component is ever
gathered into one task, and the number of rounds grows with the logarithm
of the component size rather than its diameter.  Each round's edge list is
checkpointed to the session's checkpoint folder to cut the lineage.  The
source of an edge is always larger than its destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    ends = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    m = ends.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(m, edges["dst"] == m["u"]).select("src", F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = edges.groupBy(F.col("src").alias("u")).agg(F.min("dst").alias("m"))
    out = edges.join(m, edges["src"] == m["u"]).select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no other, or only larger ones."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; component = smallest node id in it.

    Self-loops and repeated edges are allowed.  The rounds end as soon as each
    component is one star around its smallest node.
    """
    spark = edges.sparkSession
    shared_dir(spark)  # makes sure the checkpoint folder is set
    # The input is checkpointed once, so neither the nodes nor the rounds recompute its lineage.
    base = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).checkpoint()
    nodes = base.select(F.col("src").alias("node")).unionByName(base.select(F.col("dst").alias("node"))).distinct()
    e = base.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    while not _only_stars(e):
        e = _small_star(_large_star(e)).checkpoint()
    # At convergence every non-minimal node has exactly one edge, to its component's minimum.
    return nodes.join(e.select(F.col("src").alias("node"), F.col("dst").alias("component")), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """(node, component, size) with the number of nodes per component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
