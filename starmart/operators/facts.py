"""Transaction and periodic-snapshot facts at order-line grain.

All order-line facts come from one extract of order lines: headers and lines with exact
repeats removed, joined on ``order_id``.  Lines without a header and headers without lines
give nothing.  Measures are exact decimals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, key_of
from starmart.functions.dealing import dealt

LINE_COLUMNS = ["product_id", "quantity", "list_price", "discount"]

FACT_ORDER_COLUMNS = [
    "order_date_id",
    "requirement_date_id",
    "customer_id",
    "staff_id",
    "store_id",
    "product_id",
    "order_id",
    "item_id",
    "quantity",
    "list_price",
    "discount",
    "order_amount",
    "discounted_order_amount",
]

FACT_SHIPMENT_COLUMNS = [
    "shipment_date_id",
    "customer_id",
    "staff_id",
    "store_id",
    "product_id",
    "order_id",
    "item_id",
    "quantity",
    "list_price",
    "discount",
    "shipment_amount",
    "discounted_shipment_amount",
]

MONEY = "decimal(10,2)"


def distinct_headers(orders: DataFrame) -> DataFrame:
    """Order headers with exact repeats sent twice kept once (one row per order)."""
    return orders.dropDuplicates(["order_id"])


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with exact repeats kept once (one row per ``(order_id, item_id)``)."""
    return items.dropDuplicates(["order_id", "item_id"])


def order_lines(orders: DataFrame, items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every distinct line of every distinct header, with the header's columns.

    ``tasks`` is the number of tasks that share the lines (see
    :func:`starmart.functions.dealing.tasks_for`); by default Spark chooses it.
    """
    # Dealt by order first, copies are dropped and the join is done without another shuffle.
    lines = items.select("order_id", "item_id", *LINE_COLUMNS)
    lines = dealt(lines, tasks, "order_id") if tasks else lines.repartition("order_id")
    return distinct_headers(dealt(orders, tasks, "order_id")).join(distinct_lines(lines), "order_id")


def _amount(price, qty):
    return (price * qty).cast(MONEY)


def _discounted(discount_mode: str):
    price, qty, disc = F.col("list_price"), F.col("quantity"), F.col("discount")
    if discount_mode == "absolute":
        return ((price - disc) * qty).cast(MONEY)
    if discount_mode == "rate":
        return F.round(price * (F.lit(1) - disc) * qty, 2).cast(MONEY)
    raise ValueError(f"discount must be 'absolute' or 'rate', not {discount_mode!r}")


def fact_order_from_lines(lines: DataFrame, discount: str = "absolute") -> DataFrame:
    """The order fact from joined order lines (see :func:`order_lines`).

    ``discount='absolute'`` takes the line discount as an amount off the unit price;
    ``'rate'`` takes it as a fraction of the price, rounded half away from zero to cents
    once per line.
    """
    return lines.select(
        date_key("order_date").alias("order_date_id"),
        date_key("required_date").alias("requirement_date_id"),
        "customer_id",
        "staff_id",
        "store_id",
        "product_id",
        "order_id",
        "item_id",
        "quantity",
        "list_price",
        F.col("discount").cast(MONEY).alias("discount"),
        _amount(F.col("list_price"), F.col("quantity")).alias("order_amount"),
        _discounted(discount).alias("discounted_order_amount"),
    )


def tracked_order_lines(lines: DataFrame) -> DataFrame:
    """Order fact rows that also carry ``shipment_date_id`` and ``order_status``.

    Reports on orders and their shipments read both from one join of headers and lines.
    """
    shipped = lines.select("*", date_key("shipped_date").alias("shipment_date_id"))
    amounts = [
        _amount(F.col("list_price"), F.col("quantity")).alias("order_amount"),
        _discounted("absolute").alias("discounted_order_amount"),
    ]
    return shipped.select(
        date_key("order_date").alias("order_date_id"),
        date_key("required_date").alias("requirement_date_id"),
        *["shipment_date_id", "order_status", "customer_id", "staff_id", "store_id"],
        *["product_id", "order_id", "item_id", "quantity"],
        *amounts,
    )


def fact_shipment_from_lines(lines: DataFrame, discount: str = "absolute") -> DataFrame:
    """The shipment fact: lines of orders with a ship date, keyed by that date.

    The order status is not consulted, so a rejected order with a ship date, or one
    shipped before its order date, still counts.
    """
    return lines.where(F.col("shipped_date").isNotNull()).select(
        date_key("shipped_date").alias("shipment_date_id"),
        "customer_id",
        "staff_id",
        "store_id",
        "product_id",
        "order_id",
        "item_id",
        "quantity",
        "list_price",
        F.col("discount").cast(MONEY).alias("discount"),
        _amount(F.col("list_price"), F.col("quantity")).alias("shipment_amount"),
        _discounted(discount).alias("discounted_shipment_amount"),
    )


def fact_order(orders: DataFrame, items: DataFrame, discount: str = "absolute") -> DataFrame:
    """Order-line transaction fact: every line of every order, any status."""
    return fact_order_from_lines(order_lines(orders, items), discount)


def fact_shipment(
    orders: DataFrame, items: DataFrame, discount: str = "absolute", tasks: int | None = None
) -> DataFrame:
    """Shipment fact: the lines of every order that has a ship date.

    Repeated headers are exact copies, so the ship-date filter is applied before they
    are collapsed; that lets it reach the header scan.
    """
    shipped = orders.where(F.col("shipped_date").isNotNull())
    return fact_shipment_from_lines(order_lines(shipped, items, tasks), discount)


def fact_store_stock(stocks: DataFrame, snapshot_date: str | _dt.date) -> DataFrame:
    """Current stock of every (store, product) row stamped with ``snapshot_date``.

    Null, zero and negative quantities and unknown products are kept as they are.
    """
    return stocks.select(
        F.lit(key_of(snapshot_date)).cast("int").alias("date_id"),
        "store_id",
        "product_id",
        "quantity",
    )


def year_of_key(col: str) -> F.Column:
    """Partition year of a ``yyyymmdd`` key (``key div 10000``)."""
    return (F.col(col) / 10000).cast("int")
