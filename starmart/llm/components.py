"""Connected components of large graphs, one small table of edges per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import staged


def _rewire(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``larger_only`` moves the larger neighbours; otherwise the node itself and its smaller
    neighbours move.  The smallest neighbour is aggregated before the join, so a node with
    very many neighbours is not gathered in one task.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        moved = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (
            edges.join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
        )
    return moved.where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node in ``edges`` (``a``, ``b``).

    Edges have no direction; loops and repeated edges change nothing.  Nodes without an
    edge to another node are not returned.
    """
    one, other = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = staged(edges.select(one, other).where("a <> b").distinct(), "components")
    state = None
    while True:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(current.agg(F.count("*"), total).first())
        if now == state:
            break
        state = now
        stars = staged(_rewire(current, larger_only=True), "components")
        current = staged(_rewire(stars, larger_only=False).distinct(), "components")
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
