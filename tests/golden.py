"""A seven-order shop, small enough to work every report out by hand.

All names, emails and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_TABLES

D = dt.date.fromisoformat


def _money(x: str) -> Decimal:
    return Decimal(x)


ROWS = {
    "stores": [
        (1, "Main", None, "main@example.test", None, "Town", "NY", "10001"),
        (2, "Side", "555-0002", None, "2 Side St", "Town", "CA", "90002"),
    ],
    "staffs": [
        (1, "Ada", "Root", "ada@example.test", "555-1001", 1, 1, None),
        (2, "Jannette", "Lee", "jan@example.test", "555-1002", 1, 1, 1),
        (3, "Sam", "Cruz", "sam@example.test", None, 1, 1, 2),
        (4, "Kit", "Moss", "kit@example.test", "555-1004", 0, 2, 3),
    ],
    "categories": [(1, "Road"), (2, "Mountain")],
    "brands": [(1, "Alpha"), (2, "Beta")],
    "products": [
        (1, "Bike One", 1, 1, 2016, _money("100.00")),
        (2, "Bike Two", 2, 2, 2017, _money("50.00")),
        (3, "Bike Three", 1, 2, 2017, _money("10.05")),
    ],
    "customers": [
        (1, "Cy", "One", "555-2001", "cy@example.test", "1 A St", "Town", "NY", "10001"),
        (2, "Di", "Two", None, "di@example.test", "2 B St", "Town", "CA", "90002"),
        (3, "Ed", "Three", None, "ed@example.test", None, "Town", None, None),
    ],
    "store_orders": [
        (1, 1, 4, D("2016-12-31"), D("2017-01-03"), D("2017-01-01"), 1, 2),
        (2, 1, 4, D("2017-01-01"), D("2017-01-03"), D("2017-01-03"), 1, 2),
        (3, 2, 4, D("2017-02-10"), D("2017-02-12"), D("2017-02-15"), 1, 3),
        (4, 2, 1, D("2017-03-31"), D("2017-04-02"), None, 2, 4),
        (5, 3, 2, D("2017-04-08"), D("2017-04-12"), None, 1, 3),
        (6, 1, 4, D("2017-01-15"), D("2017-01-20"), D("2017-01-16"), 1, 1),
        (7, 3, 3, D("2017-03-01"), D("2017-03-03"), None, 1, 3),
    ],
    "order_items": [
        (1, 1, 1, 1, _money("100.00"), Decimal("0.10")),
        (1, 2, 2, 2, _money("50.00"), Decimal("0.00")),
        (2, 1, 2, 1, _money("50.00"), Decimal("0.20")),
        (3, 1, 3, 1, _money("10.05"), Decimal("0.10")),
        (4, 1, 1, 2, _money("100.00"), Decimal("0.05")),
        (4, 2, 1, 1, _money("100.00"), Decimal("0.05")),
        (5, 1, 2, 1, _money("50.00"), Decimal("0.00")),
        (6, 1, 1, 1, _money("100.00"), Decimal("0.00")),
    ],
    "stocks": [(1, 1, 5), (1, 2, 0), (2, 1, None)],
}

FIRST_AS_OF = "2017-04-10"
SECOND_AS_OF = "2017-04-20"

# The second extract: order 4 has shipped and order 8 is new.
SECOND_HEADERS = [
    r if r[0] != 4 else (4, 2, 4, D("2017-03-31"), D("2017-04-02"), D("2017-04-11"), 2, 4)
    for r in ROWS["store_orders"]
] + [(8, 1, 1, D("2017-04-15"), D("2017-04-18"), None, 1, 2)]
SECOND_ITEMS = ROWS["order_items"] + [(8, 1, 3, 1, _money("10.05"), Decimal("0.00"))]


def frame(spark: SparkSession, table: str, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else ROWS[table], SOURCE_TABLES[table].schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: frame(spark, name) for name in ROWS}
