"""Change-data-capture over the order-header feed.

Each feed row is the full new image of one order header after a commit (``I`` insert,
``U`` update, ``D`` delete with an empty image).  Rows may arrive late or twice; only
``(changed_at, change_id)`` decides which change is latest.

The merge is one aggregation: extract rows and feed rows are tagged with a priority and
reduced per ``order_id`` to the greatest ``(priority, changed_at, change_id, ...)``
struct.  ``max`` is associative, commutative and idempotent, so the result does not
depend on arrival order or repeats, and partial aggregation keeps a hot order from
gathering its rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dealing import dealt
from starmart.functions.numbering import rank_within_groups
from starmart.schemas import HEADER_COLUMNS

IMAGE_COLUMNS = [c for c in HEADER_COLUMNS if c != "order_id"]


def instant(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with rows delivered twice (same ``change_id``) kept once."""
    return changes.dropDuplicates(["change_id"])


def sequence_changes(changes: DataFrame) -> DataFrame:
    """One row per change with ``order_seq``: its commit-order rank within its order.

    Ranks follow ``changed_at`` and then ``change_id``, never arrival order.
    """
    return rank_within_groups(
        distinct_changes(changes), ["order_id"], ["changed_at", "change_id"], "order_seq"
    )


def _versioned(
    df: DataFrame, priority: int, at: Column, change: Column, deleted: Column, op: Column
):
    return df.select(
        "order_id",
        F.struct(
            F.lit(priority).alias("prio"),
            at.alias("at"),
            change.alias("change"),
            deleted.alias("deleted"),
            op.alias("op"),
            *[F.col(c).alias(c) for c in IMAGE_COLUMNS],
        ).alias("v"),
    )


def latest_changes(changes: DataFrame, until: str | _dt.datetime | None = None):
    """Per order, the latest change (by ``changed_at``, then ``change_id``) up to ``until``."""
    feed = changes if until is None else changes.where(F.col("changed_at") <= instant(until))
    return (
        _versioned(
            feed, 1, F.col("changed_at"), F.col("change_id"), F.col("op") == "D", F.col("op")
        )
        .groupBy("order_id")
        .agg(F.max("v").alias("v"))
    )


def change_state(
    extract: DataFrame,
    changes: DataFrame,
    until: str | _dt.datetime | None = None,
    keys: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per order, the winning version: ``order_id`` and a struct ``v``.

    ``v`` carries the priority (0 for the extract, 1 for a change), the change's
    ``changed_at`` and ``change_id``, a ``deleted`` flag and the header image.  Deleted
    orders stay in the state as tombstones, so a late, older change can never bring them
    back when the state is merged with more changes later.  ``keys`` and ``tasks`` are those
    of :func:`merge_state`.
    """
    feed = changes if until is None else changes.where(F.col("changed_at") <= instant(until))
    base = _versioned(
        extract,
        0,
        F.lit(None).cast("timestamp"),
        F.lit(None).cast("bigint"),
        F.lit(False),
        F.lit(None).cast("string"),
    )
    return merge_state(base, feed, keys, tasks)


def merge_state(
    state: DataFrame, changes: DataFrame, keys: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Merge more feed rows into a state from :func:`change_state` (or a prior merge).

    ``keys``, a frame of distinct ``order_id``, limits the merge to those orders.  ``tasks``
    is the number of tasks that share the orders, by default Spark chooses it.
    """
    updates = _versioned(
        changes, 1, F.col("changed_at"), F.col("change_id"), F.col("op") == "D", F.col("op")
    )
    versions = dealt(state.unionByName(updates), tasks, "order_id")
    if keys is not None:
        versions = versions.join(keys, "order_id")
    return versions.groupBy("order_id").agg(F.max("v").alias("v"))


def headers_from_state(state: DataFrame) -> DataFrame:
    """The header table of a state: orders whose winning version is not a delete."""
    return state.where(~F.col("v.deleted")).select(
        "order_id", *[F.col(f"v.{c}").alias(c) for c in IMAGE_COLUMNS]
    )


def headers_as_of(
    extract: DataFrame,
    changes: DataFrame,
    until: str | _dt.datetime | None = None,
) -> DataFrame:
    """Order headers as they stood at ``until`` (or after the whole feed when ``None``).

    For each order the latest change at or before ``until`` decides: ``D`` removes the
    order, ``I`` or ``U`` sets the header to the change's image.  Orders without such a
    change keep their extract row (exact repeats once); orders first seen in the feed
    appear when their latest change is not a delete.
    """
    return headers_from_state(change_state(extract, changes, until))


def apply_changes(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Current headers: the extract with the whole feed applied."""
    return headers_as_of(extract, changes, None)
