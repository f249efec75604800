"""Integrity checks, cascades and restrict checks over one source folder.

Each ``run_*`` function reads the operational tables of ``source_dir`` under their
declared schemas.  The ``*_SQL`` constants state the same results as plain SQL over the
source tables (DuckDB dialect).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dealing import dealt, tasks_for
from starmart.operators import integrity
from starmart.plans.extract import StarSchema
from starmart.schemas import (
    SOURCE_FOREIGN_KEYS,
    SOURCE_TABLES,
    SOURCE_UNIQUE_KEYS,
    WAREHOUSE_FOREIGN_KEYS,
)
from starmart.sources.readers import Source, read_table

DELETE_BRAND = 5
REKEY_STORE_FROM = 1
REKEY_STORE_TO = 5_000_000_000_000
DELETE_STORE = 1


def source_tables(spark: SparkSession, source_dir: str | Source, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in (names or SOURCE_TABLES)}


def tables_as_sent(spark: SparkSession, source_dir: str | Source) -> dict[str, DataFrame]:
    """The operational tables with decimals wide enough to hold values that break their rule."""
    return {
        name: read_table(spark, source_dir, spec.with_wide_decimals())
        for name, spec in SOURCE_TABLES.items()
    }


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated value of each declared primary or unique key, one row per value.

    Each key is grouped in its own types; only the repeated values, few by nature, are
    turned into text.  The keys of a large table are dealt to tasks by their number.
    """
    parts = []
    tasks = {name: tasks_for(df.sparkSession, df.count()) for name, df in tables.items()}
    for table, cols in SOURCE_UNIQUE_KEYS:
        if table not in tables:
            continue
        d = integrity.duplicate_keys(dealt(tables[table], tasks[table], *cols), list(cols))
        parts.append(
            d.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                integrity.key_text(list(cols)).alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan row counts for each declared foreign key, zero counts included."""
    spark = next(iter(tables.values())).sparkSession
    checks = [
        (tables[fk.child], fk.column, tables[fk.parent], fk.parent_column)
        for fk in SOURCE_FOREIGN_KEYS
    ]
    labels = spark.createDataFrame(
        [(i, fk.child, fk.column, fk.parent) for i, fk in enumerate(SOURCE_FOREIGN_KEYS)],
        "check_id int, child_table string, child_column string, parent_table string",
    )
    return (
        F.broadcast(labels)
        .join(integrity.orphan_report(checks), "check_id")
        .select("child_table", "child_column", "parent_table", "orphan_rows")
    )


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared (table, column, rule) of the operational tables."""
    parts = [
        integrity.column_violations(tables[name], SOURCE_TABLES[name])
        for name in SOURCE_TABLES
        if name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def run_check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    names = list(dict.fromkeys(t for t, _ in SOURCE_UNIQUE_KEYS))
    return duplicate_key_report(
        {n: read_table(spark, source_dir, n) for n in names}
    )


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_report(source_tables(spark, source_dir))


def run_check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_report(tables_as_sent(spark, source_dir))


def warehouse_foreign_key_report(star: StarSchema) -> DataFrame:
    """Fact rows whose dimension or calendar key is missing, per warehouse foreign key."""
    frames = {
        "fact_order": star.fact_order,
        "fact_shipment": star.fact_shipment,
        "fact_store_stock": star.fact_store_stock,
        "fact_order_snapshot": star.snapshot_open,
        "dim_date": star.dim_date,
        "dim_customer": star.dim_customer,
        "dim_staff": star.dim_staff,
        "dim_store": star.dim_store,
        "dim_product": star.dim_product,
    }
    spark = star.spark
    checks = [(frames[f], c, frames[d], k) for f, c, d, k in WAREHOUSE_FOREIGN_KEYS]
    labels = spark.createDataFrame(
        [(i, f, c, d) for i, (f, c, d, _) in enumerate(WAREHOUSE_FOREIGN_KEYS)],
        "check_id int, fact_table string, fact_column string, dim_table string",
    )
    return (
        F.broadcast(labels)
        .join(integrity.orphan_report(checks), "check_id")
        .select("fact_table", "fact_column", "dim_table", "orphan_rows")
    )


def run_check_warehouse_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_foreign_key_report(StarSchema(spark, source_dir).stage_lines())


def row_counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """One row per table: ``table_name`` and its row count under ``column``."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(column)).select(
            F.lit(name).alias("table_name"), column
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table before and after deleting brand 5 with its cascading dependants."""
    before = source_tables(spark, source_dir)
    after = integrity.cascade_delete(before, "brands", "brand_id", [DELETE_BRAND])
    return row_counts(before, "rows_before").join(
        row_counts(after, "rows_after"), "table_name"
    )


def rekey_changes(tables: dict[str, DataFrame], table: str, mapping: dict) -> DataFrame:
    """Re-key ``table`` and count, in each re-keyed table, the rows that differ."""
    rekeyed = integrity.cascade_rekey(tables, table, mapping, changed="_changed")
    counts = [
        df.agg(F.count_if("_changed").alias("rows_changed")).select(
            F.lit(name).alias("table_name"), "rows_changed"
        )
        for name, df in rekeyed.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def run_cascade_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed per table when store 1 takes the id 5000000000000."""
    tables = source_tables(spark, source_dir)
    return rekey_changes(tables, "stores", {REKEY_STORE_FROM: REKEY_STORE_TO})


def run_restrict_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that block deleting store 1 through a NO ACTION reference to its staff."""
    tables = source_tables(
        spark, source_dir, ["stores", "staffs", "store_orders", "order_items", "stocks"]
    )
    return integrity.blocking_rows(tables, "stores", "store_id", [DELETE_STORE]).select(
        "table_name", "row_id", F.col("referenced_id").alias("referenced_staff_id")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL over the source tables.


def _unique_sql() -> str:
    parts = []
    for table, cols in SOURCE_UNIQUE_KEYS:
        value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"{value} AS key_value, COUNT(*) AS occurrences FROM {table} "
            f"WHERE {not_null} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, "
        f"'{fk.parent}' AS parent_table, COUNT(*) AS orphan_rows FROM {fk.child} c "
        f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
        for fk in SOURCE_FOREIGN_KEYS
    )


def _columns_sql() -> str:
    parts = []
    for spec in SOURCE_TABLES.values():
        required = set(spec.required_columns())
        for c in spec.columns:
            rules = []
            if c.name in required:
                rules.append(("not_null", f"{c.name} IS NULL"))
            if c.max_length is not None:
                rules.append(("max_length", f"length({c.name}) > {c.max_length}"))
            if hasattr(c.dtype, "precision"):
                p, s = c.dtype.precision, c.dtype.scale
                rules.append(
                    (
                        "decimal_range",
                        f"{c.name} IS NOT NULL AND (abs({c.name}) >= {10 ** (p - s)} "
                        f"OR round({c.name}, {s}) <> {c.name})",
                    )
                )
            for rule, pred in rules:
                parts.append(
                    f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, "
                    f"'{rule}' AS rule, COUNT(*) FILTER (WHERE {pred}) AS violations "
                    f"FROM {spec.name}"
                )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_COLUMNS_SQL = _columns_sql()

CASCADE_DELETE_SQL = f"""
WITH gone_products AS (SELECT product_id FROM products WHERE brand_id = {DELETE_BRAND})
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM stores) AS rows_before,
       (SELECT COUNT(*) FROM stores) AS rows_after
UNION ALL SELECT 'staffs', (SELECT COUNT(*) FROM staffs), (SELECT COUNT(*) FROM staffs)
UNION ALL SELECT 'categories', (SELECT COUNT(*) FROM categories),
                 (SELECT COUNT(*) FROM categories)
UNION ALL SELECT 'brands', (SELECT COUNT(*) FROM brands),
                 (SELECT COUNT(*) FROM brands WHERE brand_id <> {DELETE_BRAND})
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products),
                 (SELECT COUNT(*) FROM products WHERE brand_id <> {DELETE_BRAND})
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers),
                 (SELECT COUNT(*) FROM customers)
UNION ALL SELECT 'store_orders', (SELECT COUNT(*) FROM store_orders),
                 (SELECT COUNT(*) FROM store_orders)
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
                 (SELECT COUNT(*) FROM order_items
                  WHERE product_id NOT IN (SELECT product_id FROM gone_products))
UNION ALL SELECT 'stocks', (SELECT COUNT(*) FROM stocks),
                 (SELECT COUNT(*) FROM stocks
                  WHERE product_id NOT IN (SELECT product_id FROM gone_products))
"""

CASCADE_REKEY_SQL = f"""
SELECT 'stores' AS table_name,
       (SELECT COUNT(*) FROM stores WHERE store_id = {REKEY_STORE_FROM}) AS rows_changed
UNION ALL SELECT 'staffs', (SELECT COUNT(*) FROM staffs WHERE store_id = {REKEY_STORE_FROM})
UNION ALL SELECT 'categories', 0
UNION ALL SELECT 'brands', 0
UNION ALL SELECT 'products', 0
UNION ALL SELECT 'customers', 0
UNION ALL SELECT 'store_orders',
                 (SELECT COUNT(*) FROM store_orders WHERE store_id = {REKEY_STORE_FROM})
UNION ALL SELECT 'order_items', 0
UNION ALL SELECT 'stocks', (SELECT COUNT(*) FROM stocks WHERE store_id = {REKEY_STORE_FROM})
"""

RESTRICT_VIOLATIONS_SQL = f"""
WITH removed AS (SELECT staff_id FROM staffs WHERE store_id = {DELETE_STORE})
SELECT DISTINCT 'staffs' AS table_name, s.staff_id AS row_id,
       s.manager_id AS referenced_staff_id
FROM staffs s
WHERE s.store_id <> {DELETE_STORE} AND s.manager_id IN (SELECT staff_id FROM removed)
UNION
SELECT DISTINCT 'store_orders', o.order_id, o.staff_id
FROM store_orders o
WHERE o.store_id <> {DELETE_STORE} AND o.staff_id IN (SELECT staff_id FROM removed)
"""


def _warehouse_foreign_keys_sql() -> str:
    from starmart.plans.reports import DIM_DATE_SQL, FACTS_SQL

    dims = """
dim_customer AS (SELECT customer_id FROM customers),
dim_staff AS (SELECT staff_id FROM staffs),
dim_store AS (SELECT store_id FROM stores),
dim_product AS (SELECT p.product_id FROM products p
                JOIN brands b ON p.brand_id = b.brand_id
                JOIN categories c ON p.category_id = c.category_id),
fact_store_stock AS (SELECT 20210623 AS date_id, store_id, product_id FROM stocks)
"""
    checks = "\nUNION ALL\n".join(
        f"SELECT '{fact}' AS fact_table, '{col}' AS fact_column, '{dim}' AS dim_table, "
        f"COUNT(*) AS orphan_rows FROM {fact} f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})"
        for fact, col, dim, key in WAREHOUSE_FOREIGN_KEYS
    )
    return f"WITH {FACTS_SQL}, {DIM_DATE_SQL}, {dims} {checks}"


CHECK_WAREHOUSE_FOREIGN_KEYS_SQL = _warehouse_foreign_keys_sql()
