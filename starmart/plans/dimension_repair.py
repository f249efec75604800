"""Add to the stored dimensions what the facts refer to and the dimensions lack.

Reports join facts to their dimensions, so a fact row whose key names no member drops out.
Every such key gets a member that says what is known about it and 'Unknown' for the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import key_to_date
from starmart.functions.text import UNKNOWN, fill_unknown
from starmart.functions.workdirs import cut_lineage, new_run_dir
from starmart.operators.dimensions import calendar_rows
from starmart.plans.extract import StarSchema
from starmart.plans.reports import DIM_DATE_SQL, FACTS_SQL
from starmart.schemas import WAREHOUSE_FOREIGN_KEYS
from starmart.sources.warehouse import Warehouse

DIMENSION_KEYS = {dim: key for _, _, dim, key in WAREHOUSE_FOREIGN_KEYS}


def missing_members(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """``dim_table``, ``member_id`` and ``fact_rows`` of every fact key without a member.

    Keys are counted in the tasks before they are dealt out, and all dimensions are compared
    in one join.  A fact row that holds a key in two columns counts once.
    """
    counts = []
    for name, fact in facts.items():
        held = [
            F.struct(F.lit(dim).alias("dim_table"), F.col(column).cast("bigint").alias("member_id"))
            for table, column, dim, _ in WAREHOUSE_FOREIGN_KEYS
            if table == name
        ]
        keys = fact.select(F.explode(F.array_distinct(F.array(*held))).alias("key"))
        counts.append(keys.select("key.*").where("member_id is not null"))
    used = reduce(DataFrame.unionByName, counts).groupBy("dim_table", "member_id")
    known = reduce(
        DataFrame.unionByName,
        [
            members.select(
                F.lit(dim).alias("dim_table"), F.col(DIMENSION_KEYS[dim]).cast("bigint").alias("member_id")
            )
            for dim, members in dimensions.items()
        ],
    )
    return used.agg(F.count("*").alias("fact_rows")).join(known, ["dim_table", "member_id"], "left_anti")


def unknown_members(ids: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """Members with every text 'Unknown' and every other column null."""
    columns = [
        F.col("member_id").cast(field.dataType).alias(key)
        if field.name == key
        else F.lit(UNKNOWN if field.dataType == T.StringType() else None).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return ids.select(*columns)


def partly_known_products(
    ids: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Product members with what the three tables know of them."""
    return (
        ids.select(F.col("member_id").alias("product_id"))
        .join(products, "product_id", "left")
        .join(brands, "brand_id", "left")
        .join(categories, "category_id", "left")
        .select(
            "product_id",
            fill_unknown("product_name"),
            "list_price",
            F.col("model_year").cast("int").alias("model_year"),
            fill_unknown("brand_name"),
            fill_unknown("category_name"),
        )
    )


def repair_dimensions(wh: Warehouse, star: StarSchema) -> DataFrame:
    """Append the missing members to the dimensions of ``wh``; returns one row for each.

    A dimension that lacks nothing gets no new version, so a second run changes nothing.
    """
    stored = {dim: wh.table(dim) for dim in DIMENSION_KEYS}
    facts = {
        "fact_order": star.fact_order,
        "fact_shipment": star.fact_shipment,
        "fact_store_stock": star.fact_store_stock,
        "fact_order_snapshot": star.snapshot_open,
    }
    missing = cut_lineage(missing_members(facts, stored))
    # One row per dimension.
    for (dim,) in missing.select("dim_table").distinct().collect():
        ids = missing.where(F.col("dim_table") == dim)
        if dim == "dim_date":
            added = calendar_rows(ids.select(key_to_date("member_id").alias("date")))
        elif dim == "dim_product":
            sources = [star.table(name) for name in ("products", "brands", "categories")]
            added = partly_known_products(ids, *sources)
        else:
            added = unknown_members(ids, DIMENSION_KEYS[dim], stored[dim].schema)
        wh.append(dim, added)

    named = star.table("products").select(
        F.lit("dim_product").alias("dim_table"), F.col("product_id").alias("member_id"), "product_name"
    )
    day = F.when(F.col("dim_table") == "dim_date", key_to_date("member_id").cast("string"))
    return missing.join(named, ["dim_table", "member_id"], "left").select(
        "dim_table", "member_id", F.coalesce(day, "product_name", F.lit(UNKNOWN)).alias("label"), "fact_rows"
    )


def run_warehouse_dimension_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions into a fresh warehouse, then add what the facts refer to."""
    wh = Warehouse(spark, new_run_dir(spark, "repair"))
    star = StarSchema(spark, source_dir).stage_lines()
    for dim in DIMENSION_KEYS:
        wh.replace(dim, getattr(star, dim))
    return repair_dimensions(wh, star)


def _members_sql() -> str:
    """One row per fact row and distinct key that it holds."""
    parts = []
    for fact, dim in dict.fromkeys((f, d) for f, _, d, _ in WAREHOUSE_FOREIGN_KEYS):
        columns = ", ".join(c for f, c, d, _ in WAREHOUSE_FOREIGN_KEYS if (f, d) == (fact, dim))
        parts.append(f"SELECT '{dim}' AS dim_table, unnest(list_distinct([{columns}])) AS member_id FROM {fact}")
    return "\nUNION ALL\n".join(parts)


WAREHOUSE_DIMENSION_REPAIR_SQL = f"""
WITH {FACTS_SQL}, {DIM_DATE_SQL},
fact_store_stock AS (SELECT 20210623 AS date_id, store_id, product_id FROM stocks),
held AS ({_members_sql()}),
known AS (
  SELECT 'dim_date' AS dim_table, date_id AS member_id FROM dim_date
  UNION ALL SELECT 'dim_customer', customer_id FROM customers
  UNION ALL SELECT 'dim_staff', staff_id FROM staffs
  UNION ALL SELECT 'dim_store', store_id FROM stores
  UNION ALL SELECT 'dim_product', product_id FROM products
            WHERE brand_id IN (SELECT brand_id FROM brands)
              AND category_id IN (SELECT category_id FROM categories))
SELECT h.dim_table, CAST(h.member_id AS BIGINT) AS member_id,
       CASE h.dim_table
         WHEN 'dim_date' THEN strftime(strptime(CAST(h.member_id AS VARCHAR), '%Y%m%d'), '%Y-%m-%d')
         WHEN 'dim_product' THEN COALESCE(
           (SELECT MIN(product_name) FROM products p WHERE p.product_id = h.member_id), 'Unknown')
         ELSE 'Unknown' END AS label,
       COUNT(*) AS fact_rows
FROM held h ANTI JOIN known k ON k.dim_table = h.dim_table AND k.member_id = h.member_id
WHERE h.member_id IS NOT NULL
GROUP BY h.dim_table, h.member_id
"""
