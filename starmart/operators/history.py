"""Every version that an order header has had, with the time span it held."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbering import rank_within_groups
from starmart.operators.changes import IMAGE_COLUMNS, distinct_changes, instant
from starmart.operators.facts import distinct_headers


def header_history(
    extract: DataFrame, changes: DataFrame, extracted_at: str | _dt.datetime
) -> DataFrame:
    """One row per version of each order: ``version``, ``valid_from``, ``valid_to``, header.

    An insert or update is a version from its ``changed_at`` until the order's next change;
    a delete ends the version before it.  The extract row comes first, with a null
    ``valid_from``, unless the feed already holds the change that led to it.  Versions are
    ranked over ranges of the whole feed, so an order with many changes stays spread out.
    """
    feed = distinct_changes(changes).select(
        "order_id", F.col("changed_at").alias("valid_from"), "change_id", "op", *IMAGE_COLUMNS
    )
    reflected = feed.where(F.col("valid_from") <= instant(extracted_at)).select("order_id")
    opening = (
        distinct_headers(extract)
        .join(reflected.distinct(), "order_id", "left_anti")
        .select(
            "order_id",
            F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit("I").alias("op"),
            *IMAGE_COLUMNS,
        )
    )
    in_order = ["valid_from", "change_id"]
    events = rank_within_groups(opening.unionByName(feed), ["order_id"], in_order, "_event")
    following = events.select(
        "order_id", (F.col("_event") - 1).alias("_event"), F.col("valid_from").alias("valid_to")
    )
    spans = events.join(following, ["order_id", "_event"], "left").where(F.col("op") != "D")
    return rank_within_groups(spans, ["order_id"], ["_event"], "version").select(
        "order_id", "version", "valid_from", "valid_to", *IMAGE_COLUMNS
    )
