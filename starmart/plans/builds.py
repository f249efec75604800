"""Dimension, bridge, fact, snapshot and change-feed builds over one source folder.

Each ``run_*`` function reads the operational tables of ``source_dir`` under their
declared schemas and returns the result; tables of the warehouse are
stored first and read back.  The ``*_SQL`` constants state the
same results independently as plain SQL over the source tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir
from starmart.operators import changes, hierarchy, late_shipments, snapshots
from starmart.operators.facts import year_of_key
from starmart.plans.extract import UPDATE_DATE, StarSchema, later_extract
from starmart.plans.reports import FACTS_SQL, order_counts_both
from starmart.schemas import DELIVERIES
from starmart.sources.readers import FileSource, read_source, read_table
from starmart.sources.warehouse import Warehouse

AS_OF_INSTANT = "2021-07-01T00:00:00+00:00"
# Orders before this day teach the late-shipment model; those from it on are scored.
RISK_START = "2021-03-25"


def _stored(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Publish ``df`` in a fresh warehouse and return the stored table."""
    wh = Warehouse(spark, new_run_dir(spark, "build"))
    wh.replace(name, df, partition_by, sort_by)
    return wh.table(name).select(*df.columns)


def run_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_product", StarSchema(spark, source_dir).dim_product)


def run_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_customer", StarSchema(spark, source_dir).dim_customer)


def run_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_store", StarSchema(spark, source_dir).dim_store)


def run_dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_staff", StarSchema(spark, source_dir).dim_staff)


def run_staff_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "staff_hierarchy", StarSchema(spark, source_dir).staff_hierarchy)


def run_hierarchy_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hierarchy.cycle_members(StarSchema(spark, source_dir).table("staffs"))


def run_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact by order year; lines without a customer are flagged in a side table."""
    wh = Warehouse(spark, new_run_dir(spark, "build"))
    fact = StarSchema(spark, source_dir).fact_order
    dated = fact.withColumn("order_year", year_of_key("order_date_id"))
    wh.replace("fact_order", dated, ["order_year"], ["order_year", "order_date_id"])
    stored = wh.table("fact_order").select(*fact.columns)
    wh.replace("fact_order_without_customer", stored.where("customer_id is null"))
    return stored


def run_fact_order_rate_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).fact_order_rate


def run_fact_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = StarSchema(spark, source_dir).fact_shipment
    dated = fact.withColumn("shipment_year", year_of_key("shipment_date_id"))
    order = ["shipment_year", "shipment_date_id"]
    return _stored(spark, "fact_shipment", dated, ["shipment_year"], order).select(*fact.columns)


def run_fact_store_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    stock = StarSchema(spark, source_dir).fact_store_stock
    wh = Warehouse(spark, new_run_dir(spark, "build"))
    wh.overwrite_partitions("fact_store_stock", stock, ["date_id"])
    return wh.table("fact_store_stock")


def run_order_snapshot_open(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "order_snapshot", StarSchema(spark, source_dir).snapshot_open)


def run_order_changes_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.sequence_changes(StarSchema(spark, source_dir).table("order_changes"))


def run_orders_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarSchema(spark, source_dir)
    return changes.headers_as_of(
        s.table("store_orders"), s.table("order_changes"), AS_OF_INSTANT
    )


def run_order_changes_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "store_orders", StarSchema(spark, source_dir).current_headers)


def run_order_snapshot_update(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarSchema(spark, source_dir)
    updated = snapshots.update_order_snapshot(s.snapshot_open, s.current_headers, UPDATE_DATE)
    return _stored(spark, "order_snapshot", updated)


def run_order_snapshot_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarSchema(spark, source_dir)
    refreshed = snapshots.refresh_order_snapshot(
        s.snapshot_open, s.current_headers, s.table("order_items"), UPDATE_DATE
    )
    return _stored(spark, "order_snapshot", refreshed)


def run_order_snapshot_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot as opened, then its next version carried to the later extract."""
    star = StarSchema(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "build"))
    wh.replace("order_snapshot", star.snapshot_open)
    delivered = snapshots.deliver_order_snapshot(
        wh.table("order_snapshot"),
        star.table("store_orders"),
        later_extract(spark, source_dir, "store_orders"),
        later_extract(spark, source_dir, "order_items"),
        read_table(spark, source_dir, DELIVERIES),
        UPDATE_DATE,
    )
    wh.replace("order_snapshot", delivered)
    return wh.table("order_snapshot")


def run_order_counts_refreshed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts after the feed: facts rebuilt from current headers, snapshot refreshed."""
    s = StarSchema(spark, source_dir)
    now = s.after_changes()
    snap = snapshots.refresh_order_snapshot(
        s.snapshot_open, s.current_headers, s.table("order_items"), UPDATE_DATE
    )
    return order_counts_both(now.tracked_lines, None, snap)


def run_late_shipment_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn and store late shares of past orders, then score recent orders with the stored table."""
    orders = StarSchema(spark, source_dir).table("store_orders")
    shares = _stored(spark, "late_shares", late_shipments.learn_late_shares(orders, RISK_START))
    return late_shipments.late_risk(orders.where(F.col("order_date") >= RISK_START), shares)


def live_orders_with_zip(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Live order headers (exact repeats once) with their customer's zip code.

    The zip is null when the order has no customer or the customer is not in the
    dimension; 'Unknown' when the customer's zip is unknown.
    """
    headers = orders.select("order_id", "customer_id", "order_status").dropDuplicates(
        ["order_id"]
    )
    # Orders without a customer match nothing; their own id spreads them over all tasks.
    spread = F.when(F.col("customer_id").isNull(), F.col("order_id")).otherwise(0)
    zips = dim_customer.select("customer_id", "zip_code", F.lit(0).cast("bigint").alias("_spread"))
    keyed = headers.withColumn("_spread", spread.cast("bigint"))
    return keyed.join(zips, ["customer_id", "_spread"], "left").select(
        "order_id", "customer_id", "order_status", "zip_code"
    )


def run_federated_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, FileSource(source_dir), "store_orders", "order_id")


def run_federated_join(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarSchema(spark, source_dir)
    live = read_source(spark, FileSource(source_dir), "store_orders")
    return live_orders_with_zip(live, s.dim_customer)


def run_lake_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, FileSource(source_dir), "order_changes")


# ---------------------------------------------------------------------------------------
# Reference SQL over the source tables.

DIM_CUSTOMER_SQL = """
SELECT customer_id, first_name, last_name,
       COALESCE(phone, 'Unknown') AS phone, COALESCE(email, 'Unknown') AS email,
       COALESCE(street, 'Unknown') AS street, COALESCE(zip_code, 'Unknown') AS zip_code,
       COALESCE(state, 'Unknown') AS state
FROM customers WHERE customer_id IS NOT NULL
"""

DIM_STORE_SQL = """
SELECT store_id, store_name, COALESCE(phone, 'Unknown') AS phone,
       COALESCE(email, 'Unknown') AS email, street, zip_code, city
FROM stores WHERE store_id IS NOT NULL
"""

STAFF_HIERARCHY_SQL = """
WITH RECURSIVE
staff AS (SELECT DISTINCT staff_id, manager_id FROM staffs),
linked AS (SELECT s.staff_id, m.staff_id AS manager_id
           FROM staff s JOIN staff m ON s.manager_id = m.staff_id),
bridge(staff_id, subordinate_id, depth) AS (
  SELECT staff_id, staff_id, 0 FROM staff
  UNION ALL
  SELECT l.manager_id, b.subordinate_id, b.depth + 1
  FROM bridge b JOIN linked l ON l.staff_id = b.staff_id)
SELECT staff_id, subordinate_id, CAST(depth AS INTEGER) AS depth FROM bridge
"""

FACT_ORDER_SQL = f"WITH {FACTS_SQL} SELECT * FROM fact_order"

FACT_ORDER_RATE_DISCOUNT_SQL = f"""
WITH {FACTS_SQL}
SELECT f.order_date_id, f.requirement_date_id, f.customer_id, f.staff_id, f.store_id,
       f.product_id, f.order_id, f.item_id, f.quantity, f.list_price, f.discount,
       f.order_amount,
       CAST(ROUND(f.list_price * (1 - f.discount) * f.quantity, 2) AS DECIMAL(10,2))
         AS discounted_order_amount
FROM fact_order f
"""

FACT_SHIPMENT_SQL = f"WITH {FACTS_SQL} SELECT * FROM fact_shipment"

FACT_STORE_STOCK_SQL = """
SELECT CAST(20210623 AS INTEGER) AS date_id, store_id, product_id, quantity FROM stocks
"""

ORDER_SNAPSHOT_OPEN_SQL = f"WITH {FACTS_SQL} SELECT * FROM fact_order_snapshot"

ORDER_SNAPSHOT_DELIVERY_SQL = f"""
WITH {FACTS_SQL},
later AS (SELECT DISTINCT * FROM store_orders_later),
later_items AS (SELECT DISTINCT * FROM order_items_later),
wanted AS (
  SELECT order_id, item_id FROM fact_order_snapshot
  UNION
  SELECT i.order_id, i.item_id FROM later_items i JOIN later l USING (order_id)
  LEFT JOIN hdr h USING (order_id)
  WHERE h.order_id IS NULL OR h.shipped_date IS NULL OR l.shipped_date IS NULL)
SELECT w.order_id, w.item_id,
       CASE WHEN l.order_id IS NULL THEN s.order_date_id
            ELSE CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) END AS order_date_id,
       CASE WHEN l.order_id IS NULL THEN s.requirement_date_id
            ELSE CAST(strftime(l.required_date, '%Y%m%d') AS INTEGER) END AS requirement_date_id,
       CAST(strftime(l.shipped_date, '%Y%m%d') AS INTEGER) AS shipment_date_id,
       CAST(strftime(d.delivered_date, '%Y%m%d') AS INTEGER) AS delivery_date_id,
       CASE WHEN l.order_id IS NULL THEN s.order_status ELSE l.order_status END AS order_status,
       CASE WHEN l.order_id IS NULL THEN s.customer_id ELSE l.customer_id END AS customer_id,
       CASE WHEN l.order_id IS NULL THEN s.staff_id ELSE l.staff_id END AS staff_id,
       CASE WHEN l.order_id IS NULL THEN s.store_id ELSE l.store_id END AS store_id,
       CASE WHEN i.order_id IS NULL THEN s.product_id ELSE i.product_id END AS product_id,
       CASE WHEN l.order_id IS NULL THEN s.days_pending
            ELSE CAST(COALESCE(l.shipped_date, DATE '{UPDATE_DATE}') - l.order_date AS INTEGER)
       END AS days_pending
FROM wanted w
LEFT JOIN fact_order_snapshot s ON s.order_id = w.order_id AND s.item_id = w.item_id
LEFT JOIN later l ON l.order_id = w.order_id
LEFT JOIN later_items i ON i.order_id = w.order_id AND i.item_id = w.item_id
LEFT JOIN (SELECT DISTINCT * FROM deliveries) d ON d.order_id = w.order_id
"""

ORDER_CHANGES_DEDUP_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
               AS INTEGER) AS order_seq
FROM (SELECT DISTINCT * FROM order_changes)
"""

_HEADER_COLS = (
    "order_id, customer_id, order_status, order_date, required_date, shipped_date, "
    "store_id, staff_id"
)


def _headers_sql(until: str | None) -> str:
    cond = f"WHERE changed_at <= TIMESTAMPTZ '{until}'" if until else ""
    return f"""
ch AS (SELECT DISTINCT * FROM order_changes {cond}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM ch),
latest AS (SELECT * FROM ranked WHERE rn = 1),
ext AS (SELECT DISTINCT * FROM store_orders),
cur AS (
  SELECT {_HEADER_COLS} FROM latest WHERE op <> 'D'
  UNION ALL
  SELECT {_HEADER_COLS} FROM ext e
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = e.order_id))
"""


# Common table expressions naming ``cur``: the order headers after the whole feed.
CURRENT_HEADERS_CTE = _headers_sql(None)

ORDERS_AS_OF_SQL = f"WITH {_headers_sql('2021-07-01 00:00:00+00')} SELECT * FROM cur"

ORDER_CHANGES_APPLY_SQL = f"WITH {_headers_sql(None)} SELECT * FROM cur"

ORDER_SNAPSHOT_UPDATE_SQL = f"""
WITH {FACTS_SQL}, {_headers_sql(None)}
SELECT s.order_id, s.item_id, s.order_date_id, s.requirement_date_id,
       CASE WHEN c.order_id IS NOT NULL
            THEN CAST(strftime(c.shipped_date, '%Y%m%d') AS INTEGER)
            ELSE s.shipment_date_id END AS shipment_date_id,
       s.delivery_date_id,
       CASE WHEN c.order_id IS NOT NULL THEN c.order_status ELSE s.order_status END
         AS order_status,
       s.customer_id, s.staff_id, s.store_id, s.product_id,
       CASE WHEN c.order_id IS NOT NULL
            THEN CAST(DATE '2021-07-16' - c.order_date AS INTEGER)
            ELSE s.days_pending END AS days_pending
FROM fact_order_snapshot s
LEFT JOIN (SELECT * FROM cur WHERE shipped_date IS NOT NULL) c ON s.order_id = c.order_id
"""

REFRESHED_SNAPSHOT_CTE = f"""
refreshed AS (
  SELECT s.order_id, s.item_id,
         CASE WHEN c.order_id IS NULL THEN s.order_date_id
              ELSE CAST(strftime(c.order_date, '%Y%m%d') AS INTEGER) END AS order_date_id,
         CASE WHEN c.order_id IS NULL THEN s.requirement_date_id
              ELSE CAST(strftime(c.required_date, '%Y%m%d') AS INTEGER) END
           AS requirement_date_id,
         CASE WHEN c.order_id IS NULL THEN s.shipment_date_id
              ELSE CAST(strftime(c.shipped_date, '%Y%m%d') AS INTEGER) END AS shipment_date_id,
         s.delivery_date_id,
         CASE WHEN c.order_id IS NULL THEN s.order_status ELSE c.order_status END
           AS order_status,
         CASE WHEN c.order_id IS NULL THEN s.customer_id ELSE c.customer_id END
           AS customer_id,
         CASE WHEN c.order_id IS NULL THEN s.staff_id ELSE c.staff_id END AS staff_id,
         CASE WHEN c.order_id IS NULL THEN s.store_id ELSE c.store_id END AS store_id,
         s.product_id,
         CASE WHEN c.order_id IS NULL THEN s.days_pending
              ELSE CAST(COALESCE(c.shipped_date, DATE '2021-07-16') - c.order_date AS INTEGER)
         END AS days_pending
  FROM fact_order_snapshot s LEFT JOIN cur c ON s.order_id = c.order_id
  UNION ALL
  SELECT c.order_id, i.item_id,
         CAST(strftime(c.order_date, '%Y%m%d') AS INTEGER),
         CAST(strftime(c.required_date, '%Y%m%d') AS INTEGER),
         CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), c.order_status, c.customer_id,
         c.staff_id, c.store_id, i.product_id,
         CAST(DATE '2021-07-16' - c.order_date AS INTEGER)
  FROM cur c JOIN itm i ON c.order_id = i.order_id
  WHERE c.shipped_date IS NULL
    AND NOT EXISTS (SELECT 1 FROM fact_order_snapshot s
                    WHERE s.order_id = i.order_id AND s.item_id = i.item_id))
"""

ORDER_SNAPSHOT_REFRESH_SQL = f"""
WITH {FACTS_SQL}, {_headers_sql(None)}, {REFRESHED_SNAPSHOT_CTE}
SELECT * FROM refreshed
"""

ORDER_COUNTS_REFRESHED_SQL = f"""
WITH {FACTS_SQL}, {_headers_sql(None)}, {REFRESHED_SNAPSHOT_CTE},
fo AS (SELECT DISTINCT c.order_id FROM cur c JOIN itm i ON c.order_id = i.order_id),
fs AS (SELECT DISTINCT c.order_id FROM cur c JOIN itm i ON c.order_id = i.order_id
       WHERE c.shipped_date IS NOT NULL)
SELECT COUNT(DISTINCT fo.order_id) AS total_orders,
       COUNT(DISTINCT fs.order_id) AS total_shipments,
       COUNT(DISTINCT r.order_id) AS total_pending_orders,
       COUNT(DISTINCT rc.order_id) AS total_pending_orders_corrected
FROM fo
LEFT JOIN fs ON fo.order_id = fs.order_id
LEFT JOIN refreshed r ON fo.order_id = r.order_id
LEFT JOIN (SELECT * FROM refreshed
           WHERE shipment_date_id IS NULL AND order_status IN (1, 2)) rc
  ON fo.order_id = rc.order_id
"""

FEDERATED_SCAN_SQL = "SELECT * FROM store_orders"

FEDERATED_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, c.zip_code
FROM (SELECT DISTINCT order_id, customer_id, order_status FROM store_orders) o
LEFT JOIN (SELECT customer_id, COALESCE(zip_code, 'Unknown') AS zip_code FROM customers) c
  ON o.customer_id = c.customer_id
"""

LAKE_SCAN_SQL = "SELECT * FROM order_changes"

HIERARCHY_CYCLES_SQL = """
WITH RECURSIVE
staff AS (SELECT DISTINCT staff_id, manager_id FROM staffs),
linked AS (SELECT s.staff_id, m.staff_id AS manager_id
           FROM staff s JOIN staff m ON s.manager_id = m.staff_id),
walk(start_id, at_id, steps) AS (
  SELECT staff_id, manager_id, 1 FROM linked
  UNION ALL
  SELECT w.start_id, l.manager_id, w.steps + 1
  FROM walk w JOIN linked l ON l.staff_id = w.at_id
  WHERE w.at_id <> w.start_id AND w.steps <= (SELECT COUNT(*) FROM staff))
SELECT DISTINCT start_id AS staff_id FROM walk WHERE at_id = start_id
"""

