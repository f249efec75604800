"""Consecutive numbering of rows across a whole table, without a single-task window.

``row_number()`` over a window with no partition moves every row into one task, and a
window partitioned by a hot key puts that key in one task.  Here rows are range
partitioned on the ordering columns (a hot key spreads over several ranges), sorted within
each range, and materialised once in the shared checkpoint folder so that the per-range
counts and the rows they number cannot disagree if a task is re-run.  The per-range
counts (one row per partition) give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.workdirs import cut_lineage

_PART = "_sm_part"
_POS = "_sm_pos"


def _numbered(df: DataFrame, order_cols: list[str], name: str, start: int) -> DataFrame:
    """Rows with their number and the range partition, ``_PART``, and place in it, ``_POS``."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = cut_lineage(
        ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, place)
    )
    # One row per partition: bounded by the partition count, not by the data.
    counts = tagged.groupBy(_PART).count().collect()
    offsets, total = [], start
    for row in sorted(counts, key=lambda r: r[_PART]):
        offsets.append((row[_PART], total))
        total += row["count"]
    offset_df = spark.createDataFrame(offsets, f"{_PART} int, _sm_offset long")
    return (
        tagged.join(F.broadcast(offset_df), _PART)
        .withColumn(name, F.col("_sm_offset") + F.col(_POS))
        .drop("_sm_offset")
    )


def consecutive_numbers(
    df: DataFrame, order_cols: list[str], name: str = "row_number", start: int = 1
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ascending order of ``order_cols``.

    Ties in ``order_cols`` are numbered in an arbitrary but fixed order; pass a unique
    last column for a total order.
    """
    return _numbered(df, order_cols, name, start).drop(_PART, _POS)


def rank_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "rank"
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, in ascending order of ``order_cols``.

    The table is cut into ranges in (group, order) order and each range ranks its own rows,
    so a group with a large share of all rows is never gathered into a single task.  Only a
    group at the start of a range can have begun in an earlier one: the first numbers of
    those groups, at most one per range, are sent to all tasks.
    """
    numbered = _numbered(df, group_cols + order_cols, "_sm_n", 1)
    keys = [f"_sm_g{k}" for k in range(len(group_cols))]
    heads = numbered.where(F.col(_POS) == 0).select(
        *[F.col(c).alias(k) for c, k in zip(group_cols, keys, strict=True)]
    )
    same = F.lit(True)
    for c, k in zip(group_cols, keys, strict=True):
        same = same & F.col(c).eqNullSafe(F.col(k))
    firsts = (
        numbered.join(F.broadcast(heads.distinct()), same)
        .groupBy(*keys)
        .agg(F.min("_sm_n").alias("_sm_first"))
    )
    in_range = F.row_number().over(Window.partitionBy(_PART, *group_cols).orderBy(_POS))
    return (
        numbered.withColumn("_sm_local", in_range)
        .join(F.broadcast(firsts), same, "left")
        .withColumn(
            name, F.coalesce(F.col("_sm_n") - F.col("_sm_first") + 1, "_sm_local").cast("int")
        )
        .drop(_PART, _POS, "_sm_n", "_sm_local", "_sm_first", *keys)
    )
