"""The warehouse reports and their corrected variants.

Every report takes warehouse tables (facts and dimensions) and returns a lazy DataFrame.
Money is summed as whole cents (exact, on Spark's fast integer path) and turned back
into ``decimal(38,2)`` once.  Several of the classic statements join two line-grain facts
on ``order_id``, so an order with n lines counts n * n times.  Those results are reproduced exactly without ever
building the pairs: each fact is first reduced to order grain (line counts and sums),
the reduced sides are joined one row per order, and the pair totals follow as products.

The ``*_SQL`` constants state each report independently as plain SQL over the source
tables (DuckDB dialect), the way the statements read; the tests compare both.

Reports on orders and shipments take the two facts as stored in a warehouse.  Without
``fact_shipment`` they read ``fact_order`` alone, which then carries ``shipment_date_id`` and
``order_status`` (see :func:`starmart.operators.facts.tracked_order_lines`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, key_to_date, quarter_key_range
from starmart.functions.joins import broadcast_bounded, keep_bound
from starmart.functions.money import cents, from_cents
from starmart.functions.text import full_name

AS_OF = "2021-06-23"
TEAM_MANAGER = "Jannette"
TEAM_YEAR = 2017
TEAM_QUARTER = 1
# The calendar has a fixed number of days; it is broadcast behind this row bound.


def revenue_totals(
    fact_order: DataFrame, fact_shipment: DataFrame | None = None, corrected: bool = False
) -> DataFrame:
    """One row of order and shipment revenue totals.

    Default: the sums over every pair of an order line and a shipment line of the same
    order (unshipped orders give no pair; each total is null without pairs).  Corrected:
    each fact summed on its own, so every line counts once.
    """
    shipped = F.lit(False) if fact_shipment is not None else F.col("shipment_date_id").isNotNull()
    u = fact_order.select(
        "order_id",
        cents("order_amount").alias("oa"),
        cents("discounted_order_amount").alias("oda"),
        F.lit(1).alias("o_line"),
        F.when(shipped, cents("order_amount")).alias("sa"),
        F.when(shipped, cents("discounted_order_amount")).alias("sda"),
        shipped.cast("int").alias("s_line"),
    )
    if fact_shipment is not None:
        s = fact_shipment.select(
            "order_id",
            F.lit(None).cast("bigint").alias("oa"),
            F.lit(None).cast("bigint").alias("oda"),
            F.lit(0).alias("o_line"),
            cents("shipment_amount").alias("sa"),
            cents("discounted_shipment_amount").alias("sda"),
            F.lit(1).alias("s_line"),
        )
        u = u.unionByName(s)
    names = [
        "total_order_revenue",
        "total_discounted_order_revenue",
        "total_shipment_revenue",
        "total_discounted_shipment_revenue",
    ]
    if corrected:
        return u.agg(
            *[from_cents(F.sum(c)).alias(n) for c, n in zip(["oa", "oda", "sa", "sda"], names)]
        )
    per_order = (
        u.groupBy("order_id")
        .agg(
            F.sum("oa").alias("oa"),
            F.sum("oda").alias("oda"),
            F.sum("sa").alias("sa"),
            F.sum("sda").alias("sda"),
            F.sum("o_line").alias("n_o"),
            F.sum("s_line").alias("n_s"),
        )
        .where((F.col("n_o") > 0) & (F.col("n_s") > 0))
    )
    return per_order.agg(
        from_cents(F.sum(F.col("oa") * F.col("n_s"))).alias(names[0]),
        from_cents(F.sum(F.col("oda") * F.col("n_s"))).alias(names[1]),
        from_cents(F.sum(F.col("sa") * F.col("n_o"))).alias(names[2]),
        from_cents(F.sum(F.col("sda") * F.col("n_o"))).alias(names[3]),
    )


def _order_flags(fact_order, fact_shipment, snapshot) -> DataFrame:
    """One row per order of ``fact_order`` with shipment and pending flags.

    Without ``snapshot``, the unshipped lines of ``fact_order`` are the open ones.
    """
    zero, one = F.lit(0), F.lit(1)
    unshipped = F.col("shipment_date_id").isNull()
    open_pending = (unshipped & F.col("order_status").isin(1, 2)).cast("int")

    def flags(df, o, s, p, pc):
        return df.select("order_id", o.alias("o"), s.alias("s"), p.alias("p"), pc.alias("pc"))

    u = flags(
        fact_order,
        one,
        zero if fact_shipment is not None else (~unshipped).cast("int"),
        zero if snapshot is not None else unshipped.cast("int"),
        zero if snapshot is not None else open_pending,
    )
    if fact_shipment is not None:
        u = u.unionByName(flags(fact_shipment, zero, one, zero, zero))
    if snapshot is not None:
        u = u.unionByName(flags(snapshot, zero, zero, one, open_pending))
    return (
        u.groupBy("order_id")
        .agg(*[F.max(c).alias(c) for c in ["o", "s", "p", "pc"]])
        .where(F.col("o") == 1)
    )


def order_counts(
    fact_order: DataFrame,
    fact_shipment: DataFrame | None = None,
    snapshot: DataFrame | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Distinct orders, those shipped, and those pending, in one row.

    Default: an order is pending when it has any snapshot row, whatever its status.
    Corrected: only snapshot rows with no ship key and status Pending or Processing.
    """
    flags = _order_flags(fact_order, fact_shipment, snapshot)
    pending = "pc" if corrected else "p"
    return flags.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("s") == 1, 1)).alias("total_shipments"),
        F.count(F.when(F.col(pending) == 1, 1)).alias("total_pending_orders"),
    )


def order_counts_both(
    fact_order: DataFrame, fact_shipment: DataFrame | None, snapshot: DataFrame
) -> DataFrame:
    """Order counts with both definitions of pending, in one pass."""
    flags = _order_flags(fact_order, fact_shipment, snapshot)
    return flags.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("s") == 1, 1)).alias("total_shipments"),
        F.count(F.when(F.col("p") == 1, 1)).alias("total_pending_orders"),
        F.count(F.when(F.col("pc") == 1, 1)).alias("total_pending_orders_corrected"),
    )


def staff_processing(
    fact_order: DataFrame, fact_shipment: DataFrame | None = None, corrected: bool = False
) -> DataFrame:
    """Orders handled per staff member and mean processing time in days.

    Default: the mean over every pair of an order line and a shipment line of the same
    order of (order date - ship date), so usually negative, each order weighing
    n_lines * n_shipped_lines.  Corrected: the mean of (ship date - order date) over the
    staff member's shipped orders, one term per order.  Null when nothing shipped.
    """
    per_order = ["order_id", "staff_id", "order_date_id"]
    lines = F.count(F.lit(1))
    if fact_shipment is not None:
        o = fact_order.groupBy(*per_order).agg(lines.alias("n_o"))
        s = fact_shipment.where(F.col("shipment_date_id").isNotNull()).groupBy(
            "order_id", "shipment_date_id"
        ).agg(lines.alias("n_s"))
        j = o.join(s, "order_id", "left")
    else:
        j = fact_order.groupBy(*per_order, "shipment_date_id").agg(
            lines.alias("n_o"), F.nullif(F.count("shipment_date_id"), F.lit(0)).alias("n_s")
        )
    days = F.datediff(key_to_date("shipment_date_id"), key_to_date("order_date_id"))
    if corrected:
        per_order = j.groupBy("staff_id", "order_id").agg(F.min(days).alias("d"))
        return per_order.groupBy("staff_id").agg(
            F.count(F.lit(1)).alias("total_orders_handled"),
            F.avg("d").cast("double").alias("avg_order_processing_time"),
        )
    w = F.col("n_o") * F.col("n_s")
    per_order = j.groupBy("staff_id", "order_id").agg(
        F.sum(w * (-days)).alias("wd"), F.sum(w).alias("w")
    )
    return per_order.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("total_orders_handled"),
        (F.sum("wd") / F.sum("w")).cast("double").alias("avg_order_processing_time"),
    )


def _with_ship_date(
    fact_order: DataFrame, fact_shipment: DataFrame | None, cols: list[str]
) -> DataFrame:
    """Distinct orders with ``cols`` and their ``shipment_date_id``, null when unshipped."""
    if fact_shipment is None:
        return fact_order.select(*cols, "shipment_date_id").distinct()
    ships = fact_shipment.select("order_id", "shipment_date_id").distinct()
    return fact_order.select(*cols).distinct().join(ships, "order_id", "left")


def on_time_shipments(
    fact_order: DataFrame, fact_shipment: DataFrame | None = None, corrected: bool = False
) -> DataFrame:
    """Distinct orders counted as shipped on time.

    Default: required date minus ship date is zero or less, which selects orders shipped
    on or after their due date.  Corrected: shipped on or before the due date.
    """
    dated = _with_ship_date(fact_order, fact_shipment, ["order_id", "requirement_date_id"])
    slack = F.datediff(key_to_date("requirement_date_id"), key_to_date("shipment_date_id"))
    cond = slack >= 0 if corrected else slack <= 0
    return (
        dated.where(cond)
        .agg(F.count_distinct("order_id").alias("total_on_time_shipments"))
    )


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    cal = keep_bound(dim_date, dim_date.select("date_id", *cols))
    return broadcast_bounded(cal)


def orders_by_period(
    fact_order: DataFrame, dim_date: DataFrame, by: list[str] | tuple[str, ...] = ("year",)
) -> DataFrame:
    """Distinct orders per calendar period of the order date, sorted by period.

    Orders dated outside the calendar drop out; periods without orders are absent.
    """
    by = list(by)
    cal = _calendar(dim_date, *by).withColumnRenamed("date_id", "order_date_id")
    return (
        fact_order.select("order_id", "order_date_id")
        .join(cal, "order_date_id")
        .groupBy(*by)
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .select(*[F.col(c).cast("int").alias(c) for c in by], "total_orders")
        .orderBy(*by)
    )


def orders_by_period_approx(
    fact_order: DataFrame,
    dim_date: DataFrame,
    by: list[str] | tuple[str, ...] = ("year", "quarter"),
    lg_config_k: int = 18,
) -> DataFrame:
    """As :func:`orders_by_period` with a HyperLogLog estimate of distinct orders.

    Each task builds a mergeable HLL sketch per period and the sketches are unioned, so
    no order id is shuffled.  ``lg_config_k`` sets the sketch size (2**k buckets); at 18
    the relative standard error is about 0.2 %, far inside a 2 % tolerance.  Repeated
    lines hash to the same bucket and cannot inflate the estimate.
    """
    by = list(by)
    cal = _calendar(dim_date, *by).withColumnRenamed("date_id", "order_date_id")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k))
    return (
        fact_order.select("order_id", "order_date_id")
        .join(cal, "order_date_id")
        .groupBy(*by)
        .agg(estimate.cast("bigint").alias("total_orders"))
        .select(*[F.col(c).cast("int").alias(c) for c in by], "total_orders")
        .orderBy(*by)
    )


def delayed_by_zip(
    fact_order: DataFrame,
    fact_shipment: DataFrame | None,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    as_of: str | _dt.date = AS_OF,
) -> DataFrame:
    """Delayed orders and all orders per customer zip code.

    An order is delayed when it shipped after its required date, or is unshipped and was
    due before ``as_of``.  Both dates come from the calendar, so a date outside it counts
    as missing.  All orders count in ``shipments_count``, shipped or not.  Orders are
    reduced per customer before the customer lookup, so a customer or zip with a large
    share of orders is pre-aggregated rather than shuffled row by row.
    """
    orders = _with_ship_date(
        fact_order, fact_shipment, ["order_id", "customer_id", "requirement_date_id"]
    )
    rdate = _calendar(dim_date, "date").select(
        F.col("date_id").alias("requirement_date_id"), F.col("date").alias("rdate")
    )
    sdate = _calendar(dim_date, "date").select(
        F.col("date_id").alias("shipment_date_id"), F.col("date").alias("sdate")
    )
    o = (
        orders.join(rdate, "requirement_date_id", "left")
        .join(sdate, "shipment_date_id", "left")
    )
    delayed = (
        F.when(F.col("sdate").isNotNull() & (F.col("rdate") < F.col("sdate")), 1)
        .when(F.col("sdate").isNull() & (F.col("rdate") < date_literal(as_of)), 1)
        .otherwise(0)
    )
    per_customer = o.groupBy("customer_id").agg(
        F.sum(delayed).alias("d"), F.count(F.lit(1)).alias("n")
    )
    zips = dim_customer.select("customer_id", F.col("zip_code").alias("customer_zip_code"))
    return (
        per_customer.join(zips, "customer_id", "left")
        .groupBy("customer_zip_code")
        .agg(
            F.sum("d").cast("bigint").alias("delayed_shipments_count"),
            F.sum("n").cast("bigint").alias("shipments_count"),
        )
    )


def team_sales(
    fact_order: DataFrame,
    bridge: DataFrame,
    dim_staff: DataFrame,
    dim_date: DataFrame,
    manager_first_name: str = TEAM_MANAGER,
    year: int = TEAM_YEAR,
    quarter: int = TEAM_QUARTER,
    min_depth: int = 0,
) -> DataFrame:
    """Gross sales in one quarter of everyone at or below any manager with a first name.

    A line counts once per qualifying (manager, subordinate) bridge row, so people under
    two nested namesakes count twice.  ``min_depth=1`` leaves the managers' own sales out.
    Sales are summed per person before meeting the bridge, so a person with a large share
    of the lines is pre-aggregated, and the key-range filter reaches the fact scan.
    """
    lo, hi = quarter_key_range(year, quarter)
    in_quarter = dim_date.where((F.col("year") == year) & (F.col("quarter") == quarter))
    days = broadcast_bounded(
        keep_bound(dim_date, in_quarter.select(F.col("date_id").alias("order_date_id"))),
    )
    sales = (
        fact_order.where(F.col("order_date_id").between(lo, hi))
        .join(days, "order_date_id", "left_semi")
        .groupBy("staff_id")
        .agg(F.sum(cents("order_amount")).alias("amount"))
    )
    managers = dim_staff.where(F.col("first_name") == manager_first_name).select(
        F.col("staff_id").alias("manager_id")
    )
    team = (
        bridge.where(F.col("depth") >= min_depth)
        .join(managers, bridge["staff_id"] == managers["manager_id"], "left_semi")
        .groupBy(F.col("subordinate_id").alias("staff_id"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    names = dim_staff.select("staff_id", full_name("first_name", "last_name").alias("name"))
    return sales.join(team, "staff_id").join(names, "staff_id", "left").select(
        "staff_id",
        "name",
        from_cents(F.col("amount") * F.col("times")).alias("sales_amount"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL over the source tables, as plain joins.

FACTS_SQL = """
hdr AS (SELECT DISTINCT * FROM store_orders),
itm AS (SELECT DISTINCT * FROM order_items),
fact_order AS (
  SELECT CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS order_date_id,
         CAST(strftime(h.required_date, '%Y%m%d') AS INTEGER) AS requirement_date_id,
         h.customer_id, h.staff_id, h.store_id, i.product_id, h.order_id, i.item_id,
         i.quantity, i.list_price, CAST(i.discount AS DECIMAL(10,2)) AS discount,
         CAST(i.list_price * i.quantity AS DECIMAL(10,2)) AS order_amount,
         CAST((i.list_price - i.discount) * i.quantity AS DECIMAL(10,2))
           AS discounted_order_amount
  FROM hdr h JOIN itm i ON h.order_id = i.order_id),
fact_shipment AS (
  SELECT CAST(strftime(h.shipped_date, '%Y%m%d') AS INTEGER) AS shipment_date_id,
         h.customer_id, h.staff_id, h.store_id, i.product_id, h.order_id, i.item_id,
         i.quantity, i.list_price, CAST(i.discount AS DECIMAL(10,2)) AS discount,
         CAST(i.list_price * i.quantity AS DECIMAL(10,2)) AS shipment_amount,
         CAST((i.list_price - i.discount) * i.quantity AS DECIMAL(10,2))
           AS discounted_shipment_amount
  FROM hdr h JOIN itm i ON h.order_id = i.order_id
  WHERE h.shipped_date IS NOT NULL),
fact_order_snapshot AS (
  SELECT h.order_id, i.item_id,
         CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS order_date_id,
         CAST(strftime(h.required_date, '%Y%m%d') AS INTEGER) AS requirement_date_id,
         CAST(NULL AS INTEGER) AS shipment_date_id, CAST(NULL AS INTEGER) AS delivery_date_id,
         h.order_status, h.customer_id, h.staff_id, h.store_id, i.product_id,
         CAST(DATE '2021-06-23' - h.order_date AS INTEGER) AS days_pending
  FROM hdr h JOIN itm i ON h.order_id = i.order_id
  WHERE h.shipped_date IS NULL)
"""

DIM_DATE_SQL = """
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date,
         dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(DATE '2016-01-01' + CAST(i AS INTEGER) AS DATE) AS d
        FROM range(3000) t(i)))
"""

REVENUE_TOTALS_CORRECTED_SQL = f"""
WITH {FACTS_SQL}
SELECT (SELECT CAST(SUM(order_amount) AS DECIMAL(38,2)) FROM fact_order) AS total_order_revenue,
       (SELECT CAST(SUM(discounted_order_amount) AS DECIMAL(38,2)) FROM fact_order)
         AS total_discounted_order_revenue,
       (SELECT CAST(SUM(shipment_amount) AS DECIMAL(38,2)) FROM fact_shipment)
         AS total_shipment_revenue,
       (SELECT CAST(SUM(discounted_shipment_amount) AS DECIMAL(38,2)) FROM fact_shipment)
         AS total_discounted_shipment_revenue
"""

# Each order header that has lines, once.
_ORDERED_SQL = """
ordered AS (SELECT DISTINCT * FROM store_orders
            WHERE order_id IN (SELECT order_id FROM order_items))
"""

ORDER_COUNTS_CORRECTED_SQL = f"""
WITH {_ORDERED_SQL}
SELECT COUNT(*) AS total_orders, COUNT(shipped_date) AS total_shipments,
       COUNT(*) FILTER (WHERE shipped_date IS NULL AND order_status IN (1, 2))
         AS total_pending_orders
FROM ordered
"""

STAFF_PROCESSING_CORRECTED_SQL = f"""
WITH {FACTS_SQL},
o AS (SELECT DISTINCT staff_id, order_id, order_date_id FROM fact_order),
s AS (SELECT DISTINCT order_id, shipment_date_id FROM fact_shipment)
SELECT o.staff_id, COUNT(DISTINCT o.order_id) AS total_orders_handled,
       AVG(CAST(strptime(CAST(s.shipment_date_id AS VARCHAR), '%Y%m%d') AS DATE)
           - CAST(strptime(CAST(o.order_date_id AS VARCHAR), '%Y%m%d') AS DATE))
         AS avg_order_processing_time
FROM o LEFT JOIN s ON o.order_id = s.order_id
GROUP BY o.staff_id
"""

ON_TIME_SHIPMENTS_CORRECTED_SQL = f"""
WITH {_ORDERED_SQL}
SELECT COUNT(*) FILTER (WHERE shipped_date <= required_date) AS total_on_time_shipments
FROM ordered
"""


def _orders_per_sql(*parts: str) -> str:
    """Orders counted by parts of their order date, for days that the calendar holds."""
    shown = ", ".join(f"CAST({part}(order_date) AS INTEGER) AS {part}" for part in parts)
    return f"""
WITH {_ORDERED_SQL}
SELECT {shown}, COUNT(*) AS total_orders
FROM ordered
WHERE order_date >= DATE '2016-01-01' AND order_date < DATE '2016-01-01' + 3000
GROUP BY ALL ORDER BY ALL
"""


ORDERS_BY_YEAR_SQL = _orders_per_sql("year")
ORDERS_BY_QUARTER_SQL = _orders_per_sql("year", "quarter")
ORDERS_BY_MONTH_SQL = _orders_per_sql("year", "month")

# ---------------------------------------------------------------------------------------
# Reports over the star schema built from one source folder.


def _star(spark, source_dir):
    from starmart.plans.extract import StarSchema

    return StarSchema(spark, source_dir)


def run_revenue_totals(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return revenue_totals(s.tracked_lines)


def run_revenue_totals_corrected(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return revenue_totals(s.tracked_lines, corrected=True)


def run_order_counts(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return order_counts(s.tracked_lines)


def run_order_counts_corrected(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return order_counts(s.tracked_lines, corrected=True)


def run_staff_processing(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return staff_processing(s.tracked_lines)


def run_staff_processing_corrected(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return staff_processing(s.tracked_lines, corrected=True)


def run_on_time_shipments(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return on_time_shipments(s.tracked_lines)


def run_on_time_shipments_corrected(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return on_time_shipments(s.tracked_lines, corrected=True)


def run_orders_by_year(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return orders_by_period(s.fact_order, s.dim_date, ["year"])


def run_orders_by_quarter(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return orders_by_period(s.fact_order, s.dim_date, ["year", "quarter"])


def run_orders_by_quarter_approx(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return orders_by_period_approx(s.fact_order, s.dim_date, ["year", "quarter"])


def run_delayed_by_zip(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return delayed_by_zip(s.tracked_lines, None, s.dim_customer, s.dim_date, AS_OF)


def run_team_sales(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return team_sales(s.fact_order, s.staff_hierarchy, s.dim_staff, s.dim_date)


def run_team_sales_subordinates(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return team_sales(
        s.fact_order, s.staff_hierarchy, s.dim_staff, s.dim_date, min_depth=1
    )


def stock_by_brand(fact_store_stock: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stock per store and brand on each snapshot day.

    ``stock_rows`` counts (store, product) rows, ``units`` sums the known quantities
    (null when none is known), ``out_of_stock`` counts rows with no stock (zero, negative
    or unknown quantity).  Products missing from the product dimension form the group with
    a null brand.  The product lookup is broadcast when the dimension is small, and the
    grouping is partially aggregated, so a store or brand with most of the stock rows is
    reduced before the shuffle.
    """
    brands = dim_product.select("product_id", "brand_name")
    q = F.col("quantity")
    return (
        fact_store_stock.join(brands, "product_id", "left")
        .groupBy("date_id", "store_id", "brand_name")
        .agg(
            F.count(F.lit(1)).alias("stock_rows"),
            F.sum(q).cast("bigint").alias("units"),
            F.count(F.when(q.isNull() | (q <= 0), 1)).alias("out_of_stock"),
        )
    )


def run_orders_by_month(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return orders_by_period(s.fact_order, s.dim_date, ["year", "month"])


def run_stock_by_brand(spark, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return stock_by_brand(s.fact_store_stock, s.dim_product)


STOCK_BY_BRAND_SQL = """
WITH dim_product AS (
  SELECT p.product_id, b.brand_name FROM products p
  JOIN brands b ON p.brand_id = b.brand_id
  JOIN categories c ON p.category_id = c.category_id)
SELECT CAST(20210623 AS INTEGER) AS date_id, s.store_id, d.brand_name,
       COUNT(*) AS stock_rows, CAST(SUM(s.quantity) AS BIGINT) AS units,
       COUNT(*) FILTER (WHERE s.quantity IS NULL OR s.quantity <= 0) AS out_of_stock
FROM stocks s LEFT JOIN dim_product d ON s.product_id = d.product_id
GROUP BY s.store_id, d.brand_name
"""
