"""Dimension builders: product, customer, store, staff and the calendar.

Each dimension carries the current values of its source rows, keyed by the source key,
with no history.  Text is copied exactly (no trimming or case folding); only the columns
the dimension declares are filled with ``'Unknown'`` where the source is null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, date_key
from starmart.functions.joins import mark_bounded
from starmart.functions.text import fill_unknown

CALENDAR_START = "2016-01-01"
CALENDAR_DAYS = 3000


def dim_product(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products flattened with their brand and category names.

    A product whose brand or category is missing is left out (inner joins), as is a
    product with a null key.  Brands and categories are broadcast when they are small.
    """
    b = brands.select("brand_id", "brand_name")
    c = categories.select("category_id", "category_name")
    return (
        products.where(F.col("product_id").isNotNull())
        .join(b, "brand_id")
        .join(c, "category_id")
        .select(
            "product_id",
            "product_name",
            "list_price",
            F.col("model_year").cast("int").alias("model_year"),
            "brand_name",
            "category_name",
        )
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customers with null phone, email, street, zip code and state shown as 'Unknown'.

    ``city`` is not carried.  Zip codes stay text exactly as stored.
    """
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "first_name",
        "last_name",
        fill_unknown("phone"),
        fill_unknown("email"),
        fill_unknown("street"),
        fill_unknown("zip_code"),
        fill_unknown("state"),
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Stores with only phone and email filled; street, zip and city may stay null."""
    return stores.where(F.col("store_id").isNotNull()).select(
        "store_id",
        "store_name",
        fill_unknown("phone"),
        fill_unknown("email"),
        "street",
        "zip_code",
        "city",
    )


def dim_staff(staffs: DataFrame) -> DataFrame:
    """Staff with their direct manager's names and a boolean ``active`` flag.

    The manager's names come from a left self-join on ``manager_id``; they are null for
    the head of the chain and for a manager id that names nobody.  ``store_id`` is not
    carried.
    """
    managers = staffs.select(
        F.col("staff_id").alias("manager_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    return (
        staffs.where(F.col("staff_id").isNotNull()).join(managers, "manager_id", "left")
        .select(
            "staff_id",
            "first_name",
            "last_name",
            fill_unknown("phone"),
            fill_unknown("email"),
            F.col("active").cast("boolean").alias("active"),
            "manager_id",
            "manager_first_name",
            "manager_last_name",
        )
    )


def dim_date(
    spark: SparkSession,
    start: str | _dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """A calendar of exactly ``days`` consecutive days from ``start``."""
    base = spark.range(days).select(
        F.date_add(F.lit(as_date(start)), F.col("id").cast("int")).alias("date")
    )
    return mark_bounded(calendar_rows(base), days)


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar columns of each ``date``.

    Day of week follows the convention Sunday = 0 for the weekend flag (Saturday and
    Sunday); week of year is the ISO week; week of month counts days 1 to 7 as week 1.
    Day and month names are full English names.
    """
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_id"),
        d,
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
