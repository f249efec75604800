"""Parent-child hierarchies: the ancestor/descendant bridge and cycle detection.

The manager tree is stored as one parent pointer per person.  The bridge pairs every
person with everyone at or below them.  Each round doubles the distance covered, so a tree
of depth ``d`` takes about ``log2(d)`` rounds, and every pair is made once.  What a round
finds is stored in the shared checkpoint folder; nodes that reach themselves are counted
while it is written.  Cycle members are found by pointer doubling in the same way.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.workdirs import cut_lineage


class HierarchyCycleError(ValueError):
    """Raised when following parent links from a node leads back to that node."""


def _nodes(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, parent) with parents that name no existing node treated as absent."""
    nodes = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent")
    ).dropDuplicates(["id"])
    known = nodes.select(F.col("id").alias("parent"))
    linked = nodes.join(known, "parent", "left_semi")
    return linked.unionByName(
        nodes.join(known, "parent", "left_anti").withColumn(
            "parent", F.lit(None).cast(nodes.schema["parent"].dataType)
        )
    )


def hierarchy_bridge(
    df: DataFrame,
    id_col: str = "staff_id",
    parent_col: str = "manager_id",
    ancestor_name: str = "staff_id",
    descendant_name: str = "subordinate_id",
) -> DataFrame:
    """Every (ancestor, descendant, depth) pair, depth 0 being the node itself.

    A parent id that names no node ends the chain there.  Raises
    :class:`HierarchyCycleError` if a chain of parents returns to a node on it.
    """
    nodes = cut_lineage(_nodes(df, id_col, parent_col))
    own = nodes.select(F.col("id").alias("anc"), F.col("id").alias("sub"), F.lit(0).alias("depth"))
    pairs = nodes.where(F.col("parent").isNotNull()).select(
        F.col("parent").alias("anc"), F.col("id").alias("sub"), F.lit(1).alias("depth")
    )
    batches = []
    reach = 1
    while True:
        seen = Observation(f"reach_{uuid.uuid4().hex[:8]}")
        pairs = cut_lineage(
            pairs.observe(
                seen,
                F.count_if(F.col("depth") == reach).alias("farthest"),
                F.count_if(F.col("anc") == F.col("sub")).alias("loops"),
            )
        )
        stats = seen.get
        if stats["loops"] > 0:
            raise HierarchyCycleError(
                f"{stats['loops']} node(s) reach themselves through their parents"
            )
        batches.append(pairs)
        if stats["farthest"] == 0:
            break
        # From the farthest ancestors known, every pair found so far leads on.
        onward = reduce(DataFrame.unionByName, batches).select(
            F.col("anc").alias("next_anc"), F.col("sub").alias("anc"), F.col("depth").alias("more")
        )
        pairs = (
            pairs.where(F.col("depth") == reach)
            .join(onward, "anc")
            .select(F.col("next_anc").alias("anc"), "sub", (F.col("more") + reach).alias("depth"))
        )
        reach *= 2
    levels = [own, *batches]
    bridge = reduce(DataFrame.unionByName, levels)
    return bridge.select(
        F.col("anc").alias(ancestor_name),
        F.col("sub").alias(descendant_name),
        F.col("depth").cast("int").alias("depth"),
    )


def cycle_members(
    df: DataFrame, id_col: str = "staff_id", parent_col: str = "manager_id"
) -> DataFrame:
    """Ids that are reached again from themselves by following parent links.

    After ``r`` rounds of doubling each node points ``2**r`` steps up its chain, or to
    nothing if the chain ended.  Once ``2**r`` exceeds the node count, every pointer that
    is still set lies on a cycle, and every cycle member is such a pointer.
    """
    sized = Observation(f"nodes_{uuid.uuid4().hex[:8]}")
    nodes = cut_lineage(
        _nodes(df, id_col, parent_col).observe(sized, F.count(F.lit(1)).alias("n"))
    )
    n = sized.get["n"]
    jumps = nodes.select("id", F.col("parent").alias("jump"))
    for _ in range(max(1, math.ceil(math.log2(n + 1)))):
        # Chains that have ended hold no cycle and are left out.
        jumps = going = cut_lineage(jumps.where(F.col("jump").isNotNull()))
        if going.isEmpty():
            break
        ahead = going.select(F.col("id").alias("jump"), F.col("jump").alias("next_jump"))
        jumps = going.join(ahead, "jump").select(
            "id", F.col("next_jump").alias("jump")
        )
    return (
        jumps.where(F.col("jump").isNotNull())
        .select(F.col("jump").alias(id_col))
        .distinct()
    )
