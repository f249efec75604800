"""Load the warehouse from an operational source and account for every row of it.

Each stored row of a source table ends in exactly one way: it is an extra copy, it matches
nothing, the table does not ask for it, it is held back, or it is loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import distinct_headers
from starmart.plans.extract import StarSchema
from starmart.plans.jobs import warehouse_full_load
from starmart.sources.readers import Source

OUTCOMES = ["repeated", "unmatched", "out_of_scope", "quarantined", "loaded"]
_COLUMNS = ["table_name", "source_table", "rows_read", *[f"rows_{o}" for o in OUTCOMES]]

# The source table behind each warehouse table that takes its rows as they are.
COPIED = {"dim_customer": "customers", "dim_store": "stores", "dim_staff": "staffs", "fact_store_stock": "stocks"}


def first_outcome(unmatched: Column, out_of_scope: Column, quarantined: Column) -> Column:
    """The first outcome that applies to a distinct row."""
    return (
        F.when(unmatched, "unmatched").when(out_of_scope, "out_of_scope").when(quarantined, "quarantined")
    ).otherwise("loaded")


def outcome_counts(rows: DataFrame, source: str, outcomes: dict[str, Column]) -> DataFrame:
    """One summary row for each warehouse table in ``outcomes``, from one pass over ``rows``.

    ``rows`` holds each distinct source row once, with its number of ``copies``.
    """
    found = F.array(*[F.struct(F.lit(t).alias("table_name"), o.alias("outcome")) for t, o in outcomes.items()])
    per_table = rows.select("copies", F.inline(found)).groupBy("table_name")

    def count(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(f"rows_{name}")

    ended = [count(F.when(F.col("outcome") == o, 1), o) for o in OUTCOMES[1:]]
    counted = per_table.agg(count(F.col("copies"), "read"), count(F.col("copies") - 1, "repeated"), *ended)
    # An empty source table has its summary rows too.
    names = rows.sparkSession.createDataFrame([(t,) for t in outcomes], "table_name string")
    return names.join(counted, "table_name", "left").na.fill(0).withColumn("source_table", F.lit(source)).select(_COLUMNS)


def _with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def source_outcomes(spark: SparkSession, source: str | Source) -> DataFrame:
    """What became of every source row, per warehouse table that takes rows from it."""
    star = StarSchema(spark, source)
    no, loaded = F.lit(False), F.lit("loaded")
    parts = [outcome_counts(_with_copies(star.table(s)), s, {t: loaded}) for t, s in COPIED.items()]

    known = F.lit(True)
    products = _with_copies(star.table("products"))
    for parent, key in (("brands", "brand_id"), ("categories", "category_id")):
        ids = star.table(parent).select(key, F.lit(True).alias(f"_{parent}")).distinct()
        products = products.join(ids, key, "left")
        known = known & F.col(f"_{parent}").isNotNull()
    parts.append(outcome_counts(products, "products", {"dim_product": first_outcome(~known, no, no)}))

    headers = distinct_headers(star.table("store_orders")).select(
        "order_id",
        F.lit(True).alias("_header"),
        F.col("shipped_date").isNotNull().alias("_shipped"),
        F.col("customer_id").isNull().alias("_walk_in"),
    )
    lines = _with_copies(star.table("order_items")).join(headers, "order_id", "left")
    orphan, shipped, walk_in = F.col("_header").isNull(), F.col("_shipped"), F.col("_walk_in")
    of_lines = {
        "fact_order": first_outcome(orphan, no, walk_in),
        "fact_shipment": first_outcome(orphan, ~shipped, walk_in),
        "fact_order_snapshot": first_outcome(orphan, shipped, walk_in),
    }
    parts.append(outcome_counts(lines, "order_items", of_lines))
    return reduce(DataFrame.unionByName, parts)


def operational_source_load(spark: SparkSession, source: str | Source, warehouse_dir: str) -> DataFrame:
    """Rebuild the whole warehouse from ``source`` and return what became of its rows.

    ``source`` may be a folder, files, a catalog schema or a live database, each with its own
    names for the tables.  All ten warehouse tables are replaced, rows that lack a required
    column go to side tables, and a cycle among managers ends the load.
    """
    warehouse_full_load(spark, source, warehouse_dir)
    return source_outcomes(spark, source)


SOURCE_OUTCOMES_SQL = """
WITH hdr AS (SELECT DISTINCT order_id, customer_id, shipped_date FROM store_orders),
itm AS (SELECT DISTINCT * FROM order_items),
line AS (SELECT h.order_id IS NULL AS orphan, h.shipped_date IS NOT NULL AS shipped,
                h.customer_id IS NULL AS walk_in
         FROM itm i LEFT JOIN hdr h ON i.order_id = h.order_id),
prod AS (SELECT DISTINCT *, brand_id IN (SELECT brand_id FROM brands)
                            AND category_id IN (SELECT category_id FROM categories) AS known
         FROM products),
found(table_name, source_table, rows_read, rows_distinct, rows_unmatched, rows_out_of_scope,
      rows_quarantined) AS (
  SELECT 'dim_product', 'products', (SELECT COUNT(*) FROM products), COUNT(*),
         COUNT(*) FILTER (WHERE NOT known), 0, 0 FROM prod
  UNION ALL SELECT 'dim_customer', 'customers', (SELECT COUNT(*) FROM customers), COUNT(*), 0, 0, 0
  FROM (SELECT DISTINCT * FROM customers)
  UNION ALL SELECT 'dim_store', 'stores', (SELECT COUNT(*) FROM stores), COUNT(*), 0, 0, 0
  FROM (SELECT DISTINCT * FROM stores)
  UNION ALL SELECT 'dim_staff', 'staffs', (SELECT COUNT(*) FROM staffs), COUNT(*), 0, 0, 0
  FROM (SELECT DISTINCT * FROM staffs)
  UNION ALL SELECT 'fact_store_stock', 'stocks', (SELECT COUNT(*) FROM stocks), COUNT(*), 0, 0, 0
  FROM (SELECT DISTINCT * FROM stocks)
  UNION ALL SELECT 'fact_order', 'order_items', (SELECT COUNT(*) FROM order_items), COUNT(*),
         COUNT(*) FILTER (WHERE orphan), 0, COUNT(*) FILTER (WHERE NOT orphan AND walk_in) FROM line
  UNION ALL SELECT 'fact_shipment', 'order_items', (SELECT COUNT(*) FROM order_items), COUNT(*),
         COUNT(*) FILTER (WHERE orphan), COUNT(*) FILTER (WHERE NOT orphan AND NOT shipped),
         COUNT(*) FILTER (WHERE NOT orphan AND shipped AND walk_in) FROM line
  UNION ALL SELECT 'fact_order_snapshot', 'order_items', (SELECT COUNT(*) FROM order_items), COUNT(*),
         COUNT(*) FILTER (WHERE orphan), COUNT(*) FILTER (WHERE NOT orphan AND shipped),
         COUNT(*) FILTER (WHERE NOT orphan AND NOT shipped AND walk_in) FROM line)
SELECT table_name, source_table, rows_read, rows_read - rows_distinct AS rows_repeated,
       rows_unmatched, rows_out_of_scope, rows_quarantined,
       rows_distinct - rows_unmatched - rows_out_of_scope - rows_quarantined AS rows_loaded
FROM found
"""
