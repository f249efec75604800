"""The accumulating order snapshot: one row per line of an order still in progress.

``open_order_snapshot`` starts it from the lines of unshipped orders.  Two maintenance
steps follow.  ``update_order_snapshot`` is the classic in-place update: rows whose
order has shipped since get the ship key, the current status and their age to the update
day; nothing else changes.  ``refresh_order_snapshot`` is the corrected maintenance: every
row is refreshed from the current header, open rows are aged, shipped rows are aged to the
ship date, and lines of newly opened orders are added.

``deliver_order_snapshot`` carries the snapshot to a later full extract instead, for sources
without a change feed, and fills in when the carrier delivered each order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_literal, key_to_date
from starmart.functions.dealing import dealt
from starmart.operators.facts import distinct_headers, distinct_lines, order_lines

SNAPSHOT_COLUMNS = [
    "order_id",
    "item_id",
    "order_date_id",
    "requirement_date_id",
    "shipment_date_id",
    "delivery_date_id",
    "order_status",
    "customer_id",
    "staff_id",
    "store_id",
    "product_id",
    "days_pending",
]


def open_rows_from_lines(lines: DataFrame, as_of) -> DataFrame:
    """Snapshot rows for the unshipped lines among joined order lines."""
    return lines.where(F.col("shipped_date").isNull()).select(
        "order_id",
        "item_id",
        date_key("order_date").alias("order_date_id"),
        date_key("required_date").alias("requirement_date_id"),
        F.lit(None).cast("int").alias("shipment_date_id"),
        F.lit(None).cast("int").alias("delivery_date_id"),
        "order_status",
        "customer_id",
        "staff_id",
        "store_id",
        "product_id",
        F.datediff(date_literal(as_of), F.col("order_date")).alias("days_pending"),
    )


def open_order_snapshot(
    orders: DataFrame, items: DataFrame, as_of: str | _dt.date, tasks: int | None = None
) -> DataFrame:
    """Snapshot rows for every distinct line of an order with no ship date.

    Rejected and completed-but-undated orders are included.  ``days_pending`` counts the
    days from the order date to ``as_of``; shipment and delivery keys are null.
    """
    unshipped = orders.where(F.col("shipped_date").isNull())
    return open_rows_from_lines(order_lines(unshipped, items, tasks), as_of)


def update_order_snapshot(
    snapshot: DataFrame, headers: DataFrame, as_of: str | _dt.date
) -> DataFrame:
    """Set ship key, status and age for rows whose order now has a ship date.

    ``headers`` holds one current row per order.  Rows of orders that are still open,
    deleted, or absent keep every value; no row is added or removed.  The age runs to
    ``as_of`` (the update day), not to the ship date.  Applying the same update twice
    gives the same rows.
    """
    shipped = headers.where(F.col("shipped_date").isNotNull()).select(
        "order_id",
        F.col("shipped_date").alias("_cur_shipped"),
        F.col("order_status").alias("_cur_status"),
        F.col("order_date").alias("_cur_order_date"),
    )
    s = snapshot.join(shipped, "order_id", "left")
    hit = F.col("_cur_shipped").isNotNull()
    return s.select(
        "order_id",
        "item_id",
        "order_date_id",
        "requirement_date_id",
        F.when(hit, date_key("_cur_shipped"))
        .otherwise(F.col("shipment_date_id"))
        .alias("shipment_date_id"),
        "delivery_date_id",
        F.when(hit, F.col("_cur_status"))
        .otherwise(F.col("order_status"))
        .alias("order_status"),
        "customer_id",
        "staff_id",
        "store_id",
        "product_id",
        F.when(hit, F.datediff(date_literal(as_of), F.col("_cur_order_date")))
        .otherwise(F.col("days_pending"))
        .alias("days_pending"),
    )


HELPER_COLUMNS = ["_cur", "_order_date", "_shipped"]


def refreshed_rows(
    snapshot: DataFrame, headers: DataFrame, items: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Snapshot rows refreshed from current headers, not yet aged.

    Returns the snapshot columns plus ``_cur`` (the order exists now), ``_order_date`` and
    ``_shipped`` (its current dates); :func:`age_rows` turns them into ``days_pending``.
    Rows of orders that no longer exist keep their values.  Lines of orders that are open
    now and have no snapshot row are added.  ``tasks`` is the number of tasks that share the
    lines, by default Spark chooses it.
    """
    cur = headers.select(
        "order_id",
        F.lit(True).alias("_cur"),
        F.col("order_status").alias("_status"),
        F.col("customer_id").alias("_customer"),
        F.col("staff_id").alias("_staff"),
        F.col("store_id").alias("_store"),
        F.col("order_date").alias("_order_date"),
        F.col("required_date").alias("_required"),
        F.col("shipped_date").alias("_shipped"),
    )
    s = snapshot.join(cur, "order_id", "left")
    hit = F.col("_cur").isNotNull()

    def pick(new, old):
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    refreshed = s.select(
        "order_id",
        "item_id",
        pick(date_key("_order_date"), "order_date_id"),
        pick(date_key("_required"), "requirement_date_id"),
        pick(date_key("_shipped"), "shipment_date_id"),
        "delivery_date_id",
        pick(F.col("_status"), "order_status"),
        pick(F.col("_customer"), "customer_id"),
        pick(F.col("_staff"), "staff_id"),
        pick(F.col("_store"), "store_id"),
        "product_id",
        "days_pending",
        F.coalesce(F.col("_cur"), F.lit(False)).alias("_cur"),
        "_order_date",
        "_shipped",
    )
    open_now = headers.where(F.col("shipped_date").isNull())
    key = ["order_id", "item_id"]
    new_lines = dealt(order_lines(open_now, items, tasks), tasks, *key).join(
        dealt(snapshot.select(*key), tasks, *key), key, "left_anti"
    )
    added = open_rows_from_lines(new_lines, "1970-01-01").select(
        *[c for c in SNAPSHOT_COLUMNS if c != "days_pending"],
        F.lit(None).cast("int").alias("days_pending"),
        F.lit(True).alias("_cur"),
        F.col("order_date_id").alias("_key"),
    ).withColumn("_order_date", key_to_date("_key")).withColumn(
        "_shipped", F.lit(None).cast("date")
    ).drop("_key")
    return refreshed.unionByName(added)


def age_rows(rows: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """``days_pending`` for refreshed rows: order date to ship date, or to ``as_of``."""
    end = F.coalesce(F.col("_shipped"), date_literal(as_of))
    return rows.withColumn(
        "days_pending",
        F.when(F.col("_cur"), F.datediff(end, F.col("_order_date"))).otherwise(
            F.col("days_pending")
        ),
    ).select(*SNAPSHOT_COLUMNS)


def refresh_order_snapshot(
    snapshot: DataFrame,
    headers: DataFrame,
    items: DataFrame,
    as_of: str | _dt.date,
) -> DataFrame:
    """Refresh every row from the current headers and add lines of newly open orders.

    For a row whose order exists now, header columns come from the current header, the
    ship key is that of the current ship date (or null), and ``days_pending`` runs from the
    order date to the ship date, or to ``as_of`` while unshipped.  Rows of deleted orders
    keep their values.  Lines of orders that are open now and have no snapshot row are
    added.  Refreshing twice with the same inputs gives the same rows.
    """
    return age_rows(refreshed_rows(snapshot, headers, items), as_of)


def deliver_order_snapshot(
    snapshot: DataFrame,
    earlier: DataFrame,
    headers: DataFrame,
    items: DataFrame,
    deliveries: DataFrame,
    as_of: str | _dt.date,
) -> DataFrame:
    """Carry the snapshot to the full extract ``headers`` and ``items``, up to delivery.

    ``earlier`` has the headers that the snapshot was opened from.  Added are the lines of
    orders that are new since then, or were unshipped in either extract.  Header columns and
    ``days_pending`` are refreshed as in :func:`refresh_order_snapshot`; lines and orders that
    the later extract lacks keep their values.  ``deliveries`` fills the delivery key and adds
    no rows.  Running it again on its own result changes nothing.
    """
    now = distinct_headers(headers)
    before = distinct_headers(earlier).select(
        "order_id", F.lit(True).alias("_known"), F.col("shipped_date").alias("_shipped_before")
    )
    moving = F.col("_known").isNull() | F.col("_shipped_before").isNull() | F.col("shipped_date").isNull()
    in_progress = now.join(before, "order_id", "left").where(moving).select("order_id")
    tracked = in_progress.union(snapshot.select("order_id")).distinct()
    current = now.select("*", F.lit(True).alias("_cur")).join(tracked, "order_id", "left_semi")
    lines = distinct_lines(
        items.select("order_id", "item_id", F.col("product_id").alias("_product")).join(
            tracked, "order_id", "left_semi"
        )
    )
    delivered = deliveries.groupBy("order_id").agg(F.max("delivered_date").alias("_delivered"))

    old = snapshot.select("order_id", "item_id", F.struct(*SNAPSHOT_COLUMNS[2:]).alias("_old"))
    rows = (
        old.join(lines, ["order_id", "item_id"], "full_outer")
        .join(current, "order_id", "left")
        .where(F.col("_old").isNotNull() | F.col("_cur"))
        .join(delivered, "order_id", "left")
    )

    def pick(new, name):
        return F.when(F.col("_cur"), new).otherwise(F.col(f"_old.{name}")).alias(name)

    end = F.coalesce(F.col("shipped_date"), date_literal(as_of))
    return rows.select(
        "order_id",
        "item_id",
        pick(date_key("order_date"), "order_date_id"),
        pick(date_key("required_date"), "requirement_date_id"),
        pick(date_key("shipped_date"), "shipment_date_id"),
        date_key("_delivered").alias("delivery_date_id"),
        *[pick(F.col(name), name) for name in ("order_status", "customer_id", "staff_id", "store_id")],
        F.coalesce("_product", "_old.product_id").alias("product_id"),
        pick(F.datediff(end, F.col("order_date")), "days_pending"),
    )
