"""Iterative graph algorithms as DataFrame jobs: weighted PageRank and
connected components.

Each iteration is a few joins and aggregations; the driver only receives one or
two numbers per iteration (convergence measures). Lineage is cut with
``checkpoint()`` into the session's checkpoint folder every iteration, so
plans stay small and a lost executor recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import checkpoint_dir, materialize


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 1000,
) -> DataFrame:
    """Weighted PageRank to a fixed point; returns (node, rank).

    rank(v) = (1 - d) / N + d * (sum over edges u->v of rank(u) * w / out(u)
    + mass of nodes without out-edges / N). Iterates until the ranks change by
    less than ``tolerance`` in total (L1); raises if they still do after
    ``max_iterations``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out"))
    share = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0))).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("node", "has_out", F.col("rank").alias("old")).join(contrib, "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"), "old"
        )
        # Each step reads the ranks twice, so an uncut plan would double per
        # iteration: cut it every time (the rank table is one row per node).
        new = new.checkpoint()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iterations} iterations")


def connected_components(links: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Components of the bipartite graph of nodes and the groups they belong to.

    Two nodes sharing a group are linked, and chains of links of any length
    join one component. Each node is linked to the smallest node of its group
    only, so no pairs of nodes are formed within a group. Returns
    (node, component) with component the smallest node id.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    first = pairs.groupBy("g").agg(F.min("n").alias("first"))
    labels = edge_components(pairs.join(first, "g"), "n", "first")
    nodes = pairs.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
    return nodes.select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))


def edge_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Components of an undirected graph given by its edges.

    Alternates two steps that re-hang edges without ever adding any: each node
    links its larger neighbours to its smallest one, then its smaller
    neighbours to the smallest of them. The number of rounds grows with the
    logarithm of the longest chain, and the loop ends only when every
    component is a star around its smallest node. Returns (node, component)
    for nodes with at least one edge to another node.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    current = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        before = now
        current = _hang_smaller(_hang_larger(current))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    # Written out so that the join below sees two plain inputs and a node with
    # very many neighbours can be split over tasks.
    least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return materialize(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return materialize(moved.union(least).distinct())
