"""Declared schemas of the operational source and the star-schema warehouse.

The source schema is that of a chain of bicycle shops: nine operational tables plus a
change feed of order headers.  Every reader in the package applies these declarations,
never schema inference, and the integrity checks derive their rules (NOT NULL, varchar
length, decimal range, primary/unique keys, foreign keys and their delete/update actions)
from the same place.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One declared column.

    ``max_length`` is the n of a ``varchar(n)``; ``decimal`` is ``(precision, scale)``;
    ``default`` is the value supplied when a row arrives without the column at all.
    """

    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """``child.column -> parent.parent_column`` with its ON DELETE / ON UPDATE action."""

    child: str
    column: str
    parent: str
    parent_column: str
    cascade: bool


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def with_wide_decimals(self) -> "TableSpec":
        """The same columns, with decimals that also hold values beyond their declared range."""
        wide = T.DecimalType(37, 10)
        columns = [
            replace(c, dtype=wide) if isinstance(c.dtype, T.DecimalType) else c
            for c in self.columns
        ]
        return replace(self, columns=tuple(columns))

    def required_columns(self) -> list[str]:
        """NOT NULL columns, primary-key columns included, in declared order."""
        return [
            c.name for c in self.columns if c.not_null or c.name in self.primary_key
        ]


ID = T.LongType()
INT = T.IntegerType()
SMALL = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(4, 2)


def _c(name, dtype, not_null=False, max_length=None, default=None) -> Column:
    return Column(name, dtype, not_null, max_length, default)


STORES = TableSpec(
    "stores",
    (
        _c("store_id", ID, True),
        _c("store_name", STR, True, 255),
        _c("phone", STR, False, 25),
        _c("email", STR, False, 255),
        _c("street", STR, False, 255),
        _c("city", STR, False, 255),
        _c("state", STR, False, 10),
        _c("zip_code", STR, False, 5),
    ),
    ("store_id",),
)

STAFFS = TableSpec(
    "staffs",
    (
        _c("staff_id", ID, True),
        _c("first_name", STR, True, 50),
        _c("last_name", STR, True, 50),
        _c("email", STR, True, 255),
        _c("phone", STR, False, 25),
        _c("active", SMALL, True),
        _c("store_id", ID, True),
        _c("manager_id", ID),
    ),
    ("staff_id",),
    (("email",),),
)

CATEGORIES = TableSpec(
    "categories",
    (_c("category_id", ID, True), _c("category_name", STR, True, 255)),
    ("category_id",),
)

BRANDS = TableSpec(
    "brands",
    (_c("brand_id", ID, True), _c("brand_name", STR, True, 255)),
    ("brand_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", ID, True),
        _c("product_name", STR, True, 255),
        _c("brand_id", ID, True),
        _c("category_id", ID, True),
        _c("model_year", SMALL, True),
        _c("list_price", MONEY, True),
    ),
    ("product_id",),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _c("customer_id", ID, True),
        _c("first_name", STR, True, 255),
        _c("last_name", STR, True, 255),
        _c("phone", STR, False, 25),
        _c("email", STR, True, 255),
        _c("street", STR, False, 255),
        _c("city", STR, False, 50),
        _c("state", STR, False, 25),
        _c("zip_code", STR, False, 5),
    ),
    ("customer_id",),
)

STORE_ORDERS = TableSpec(
    "store_orders",
    (
        _c("order_id", ID, True),
        _c("customer_id", ID),
        _c("order_status", SMALL, True),
        _c("order_date", DATE, True),
        _c("required_date", DATE, True),
        _c("shipped_date", DATE),
        _c("store_id", ID, True),
        _c("staff_id", ID, True),
    ),
    ("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _c("order_id", ID, True),
        _c("item_id", INT, True),
        _c("product_id", ID, True),
        _c("quantity", INT, True),
        _c("list_price", MONEY, True),
        _c("discount", RATE, True, default=0),
    ),
    ("order_id", "item_id"),
)

STOCKS = TableSpec(
    "stocks",
    (_c("store_id", ID, True), _c("product_id", ID, True), _c("quantity", INT)),
    ("store_id", "product_id"),
)

# The change feed carries the full new image of an order header after each commit.
ORDER_CHANGES = TableSpec(
    "order_changes",
    (
        _c("change_id", ID, True),
        _c("order_id", ID, True),
        _c("op", STR, True),
        _c("changed_at", TS, True),
        _c("customer_id", ID),
        _c("order_status", SMALL),
        _c("order_date", DATE),
        _c("required_date", DATE),
        _c("shipped_date", DATE),
        _c("store_id", ID),
        _c("staff_id", ID),
    ),
    ("change_id",),
)

SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        STORES,
        STAFFS,
        CATEGORIES,
        BRANDS,
        PRODUCTS,
        CUSTOMERS,
        STORE_ORDERS,
        ORDER_ITEMS,
        STOCKS,
    )
}
FEED_TABLES: dict[str, TableSpec] = {"order_changes": ORDER_CHANGES}
ALL_SOURCE_TABLES: dict[str, TableSpec] = {**SOURCE_TABLES, **FEED_TABLES}

# What the carrier reports, apart from the operational tables.
DELIVERIES = TableSpec(
    "deliveries", (_c("order_id", ID, True), _c("delivered_date", DATE)), ("order_id",)
)

HEADER_COLUMNS = STORE_ORDERS.column_names

# The eleven declared foreign keys of the operational schema.  ``cascade`` is True for
# ON DELETE CASCADE ON UPDATE CASCADE and False for NO ACTION.
SOURCE_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("staffs", "store_id", "stores", "store_id", True),
    ForeignKey("staffs", "manager_id", "staffs", "staff_id", False),
    ForeignKey("products", "category_id", "categories", "category_id", True),
    ForeignKey("products", "brand_id", "brands", "brand_id", True),
    ForeignKey("store_orders", "customer_id", "customers", "customer_id", True),
    ForeignKey("store_orders", "store_id", "stores", "store_id", True),
    ForeignKey("store_orders", "staff_id", "staffs", "staff_id", False),
    ForeignKey("order_items", "order_id", "store_orders", "order_id", True),
    ForeignKey("order_items", "product_id", "products", "product_id", True),
    ForeignKey("stocks", "store_id", "stores", "store_id", True),
    ForeignKey("stocks", "product_id", "products", "product_id", True),
)

# Keys whose values must not repeat: primary keys and the unique staff email.
SOURCE_UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stores", ("store_id",)),
    ("staffs", ("staff_id",)),
    ("staffs", ("email",)),
    ("categories", ("category_id",)),
    ("brands", ("brand_id",)),
    ("products", ("product_id",)),
    ("customers", ("customer_id",)),
    ("store_orders", ("order_id",)),
    ("order_items", ("order_id", "item_id")),
    ("stocks", ("store_id", "product_id")),
    ("order_changes", ("change_id",)),
)

# Warehouse foreign keys: (fact table, fact column, dimension table, dimension key).
WAREHOUSE_FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("fact_order", "order_date_id", "dim_date", "date_id"),
    ("fact_order", "requirement_date_id", "dim_date", "date_id"),
    ("fact_order", "customer_id", "dim_customer", "customer_id"),
    ("fact_order", "staff_id", "dim_staff", "staff_id"),
    ("fact_order", "store_id", "dim_store", "store_id"),
    ("fact_order", "product_id", "dim_product", "product_id"),
    ("fact_shipment", "shipment_date_id", "dim_date", "date_id"),
    ("fact_shipment", "customer_id", "dim_customer", "customer_id"),
    ("fact_shipment", "staff_id", "dim_staff", "staff_id"),
    ("fact_shipment", "store_id", "dim_store", "store_id"),
    ("fact_shipment", "product_id", "dim_product", "product_id"),
    ("fact_store_stock", "date_id", "dim_date", "date_id"),
    ("fact_store_stock", "store_id", "dim_store", "store_id"),
    ("fact_store_stock", "product_id", "dim_product", "product_id"),
    ("fact_order_snapshot", "order_date_id", "dim_date", "date_id"),
    ("fact_order_snapshot", "requirement_date_id", "dim_date", "date_id"),
    ("fact_order_snapshot", "shipment_date_id", "dim_date", "date_id"),
    ("fact_order_snapshot", "customer_id", "dim_customer", "customer_id"),
    ("fact_order_snapshot", "staff_id", "dim_staff", "staff_id"),
    ("fact_order_snapshot", "store_id", "dim_store", "store_id"),
    ("fact_order_snapshot", "product_id", "dim_product", "product_id"),
)

# Fact columns declared NOT NULL in the warehouse; rows without them go to quarantine.
_PARTIES = ("customer_id", "staff_id", "store_id")
FACT_REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_order": (*_PARTIES, "order_date_id", "requirement_date_id"),
    "fact_shipment": _PARTIES,
    "fact_order_snapshot": (*_PARTIES, "order_date_id", "order_status"),
    "fact_store_stock": (),
}
