"""Bring the loaded order facts up to date with the change feed of order headers.

The feed names the orders that changed.  Only their lines are built again and compared with
the stored ones, line by line, and only the partitions in which a line differs are written
anew.  Lines that lack a required column are kept in the fact's quarantine table; a change can
move a line from there into the fact or back.

Every table is published as one version.  A run that finds no difference publishes nothing, so
repeated and late changes have no effect and a run that was stopped is simply started again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.concurrency import run_all
from starmart.functions.workdirs import cut_lineage, new_run_dir
from starmart.operators import changes, facts, snapshots
from starmart.plans.builds import CURRENT_HEADERS_CTE, REFRESHED_SNAPSHOT_CTE
from starmart.plans.extract import EXTRACT_DATE, UPDATE_DATE, StarSchema
from starmart.plans.jobs import FACT_PARTITIONS, split_required, with_year
from starmart.plans.reports import FACTS_SQL
from starmart.sources.warehouse import Warehouse

LINE_KEY = ["order_id", "item_id"]
_SUMMARY = (
    "table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint, "
    "rows_deleted bigint, rows_after bigint, rows_quarantined bigint"
)


def quarantine(name: str) -> str:
    """The side table with the rows of a fact that lack a required column."""
    return f"{name}_quarantine"


def line_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines that differ: ``order_id``, ``item_id``, ``change`` and both rows.

    ``change`` is ``inserted``, ``deleted`` or ``updated``; ``old`` and ``new`` hold the other
    columns.  Two nulls are equal.  Both tables have one row per line and the same columns.
    """
    values = F.struct(*[c for c in old.columns if c not in LINE_KEY])
    both = old.select(*LINE_KEY, values.alias("old")).join(
        new.select(*LINE_KEY, values.alias("new")), LINE_KEY, "full_outer"
    )
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of ``orders``; the range of their ids lets the scan skip other files."""
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    near = lines.where(F.col("order_id").between(low, high)) if low is not None else lines.limit(0)
    return near.join(orders.select("order_id"), "order_id", "left_semi")


def merge_lines(
    wh: Warehouse, table: str, partition: str, sort: str, new: DataFrame, orders: DataFrame, gather: bool = True
) -> dict:
    """Make ``new`` the stored lines of ``orders`` and leave all other lines as they are.

    Only partitions with a difference are rewritten.  Returns the number of lines by kind of
    change.  ``orders`` and ``new`` must be stored, as they are read several times.  ``gather``
    is that of :func:`starmart.sources.warehouse.laid_out`.
    """
    stored = wh.table(table)
    new = new.select(*stored.columns)
    old_part, new_part = F.col(f"old.{partition}"), F.col(f"new.{partition}")
    # As many rows as there are pairs of partitions with a change.
    found = (
        line_differences(of_orders(stored, orders), new)
        .groupBy("change", old_part.alias("before"), new_part.alias("after"))
        .count()
        .collect()
    )
    touched = {r.before for r in found if r.change != "inserted"} | {r.after for r in found if r.change != "deleted"}
    if touched:
        there = F.coalesce(F.col(partition).isin([p for p in touched if p is not None]), F.lit(None in touched))
        others = stored.where(there).join(orders.select("order_id"), "order_id", "left_anti")
        rows = others.unionByName(new.where(there))
        wh.overwrite_partitions(table, rows, [partition], [sort], [(p,) for p in touched], gather)
    counts = dict.fromkeys(("inserted", "updated", "deleted"), 0)
    for row in found:
        counts[row.change] += row["count"]
    return counts


def _merge_fact(wh: Warehouse, name: str, rows: DataFrame, orders: DataFrame) -> tuple:
    """Merge the lines of changed orders into a fact and its quarantine; returns the summary."""
    partition, sort = FACT_PARTITIONS[name]
    good, held = split_required(with_year(rows, name), name)
    before = wh.table(name).count()
    counts = merge_lines(wh, name, partition, sort, good, orders, gather=False)
    merge_lines(wh, quarantine(name), partition, sort, held, orders)
    return _summary_row(wh, name, before, counts)


def _summary_row(wh: Warehouse, name: str, before: int, counts: dict) -> tuple:
    after = before + counts["inserted"] - counts["deleted"]
    held = wh.table(quarantine(name)).count()
    return name, before, counts["inserted"], counts["updated"], counts["deleted"], after, held


def _refresh_snapshot(
    wh: Warehouse, star: StarSchema, headers: DataFrame, items: DataFrame, orders: DataFrame, as_of
) -> tuple:
    """Refresh and age the accumulating snapshot; returns the summary.

    Orders that the feed does not name keep the header of the extract.
    """
    name = "fact_order_snapshot"
    table, held = wh.table(name), wh.table(quarantine(name))
    # A stopped run can leave a line in both tables.
    stored = table.unionByName(held).dropDuplicates(LINE_KEY)
    unchanged = (
        facts.distinct_headers(star.table("store_orders"))
        .join(stored.select("order_id"), "order_id", "left_semi")
        .join(orders.select("order_id"), "order_id", "left_anti")
    )
    current = unchanged.unionByName(headers)
    fresh = cut_lineage(snapshots.refresh_order_snapshot(stored, current, items, as_of))
    good, bad = split_required(fresh, name)
    before = table.count()
    found = {r.change: r["count"] for r in line_differences(table, good).groupBy("change").count().collect()}
    # Lines leave the quarantine only once the fact holds them.
    leaving = held.join(bad.select(*LINE_KEY), LINE_KEY, "left_anti")
    if not line_differences(held, bad).isEmpty():
        wh.replace(quarantine(name), bad.unionByName(leaving))
    if found:
        wh.replace(name, good)
    if not leaving.isEmpty():
        wh.replace(quarantine(name), bad)
    return _summary_row(wh, name, before, {k: found.get(k, 0) for k in ("inserted", "updated", "deleted")})


def load_order_facts(wh: Warehouse, star: StarSchema) -> None:
    """Load the order facts from the extract where the warehouse does not have them yet."""
    frames = {
        "fact_order": lambda: star.fact_order,
        "fact_shipment": lambda: star.fact_shipment,
        "fact_order_snapshot": lambda: star.snapshot_open,
    }
    missing = [name for name in frames if not (wh.exists(name) and wh.exists(quarantine(name)))]
    if not missing:
        return
    star.stage_lines()
    writes = {}
    for name in missing:
        parts = dict(zip((name, quarantine(name)), split_required(frames[name](), name), strict=True))
        for table, rows in parts.items():
            if name in FACT_PARTITIONS:
                partition, sort = FACT_PARTITIONS[name]
                # Tasks hold many lines of a fact, but few of its quarantine.
                writes[table] = lambda t=table, r=with_year(rows, name), p=partition, s=sort, g=table != name: (
                    wh.replace(t, r, [p], [s], g)
                )
            else:
                writes[table] = lambda t=table, r=rows: wh.replace(t, r)
    run_all(writes)


def warehouse_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    opened_at: str | _dt.date = EXTRACT_DATE,
    as_of: str | _dt.date = UPDATE_DATE,
) -> DataFrame:
    """Carry new, changed and deleted orders of the feed into all three order facts.

    The facts are loaded from the extract first if the warehouse lacks them.  Returns one row
    per fact: its rows before and after, the lines inserted, updated and deleted in between
    (by order and line number, without the quarantine), and the lines in quarantine now.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir, as_of=opened_at)
    load_order_facts(wh, star)

    orders = cut_lineage(changes.latest_changes(star.table("order_changes")))
    headers = changes.headers_from_state(orders)
    items = of_orders(star.table("order_items"), orders)
    lines = cut_lineage(facts.order_lines(headers, items))
    rows = run_all(
        {
            "fact_order": lambda: _merge_fact(wh, "fact_order", facts.fact_order_from_lines(lines), orders),
            "fact_shipment": lambda: _merge_fact(wh, "fact_shipment", facts.fact_shipment_from_lines(lines), orders),
            "fact_order_snapshot": lambda: _refresh_snapshot(wh, star, headers, items, orders, as_of),
        }
    )
    return spark.createDataFrame(list(rows.values()), _SUMMARY)


def run_warehouse_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_catch_up(spark, source_dir, new_run_dir(spark, "catch-up"))


def _differences_sql(name: str, before: str, after: str, required: str) -> str:
    """One summary row from the states before and after; ``required`` tells whether a row is complete."""
    return f"""
SELECT '{name}' AS table_name, COUNT(b.order_id) AS rows_before,
       COUNT(*) FILTER (WHERE b.order_id IS NULL) AS rows_inserted,
       COUNT(*) FILTER (WHERE b.order_id IS NOT NULL AND a.order_id IS NOT NULL AND b IS DISTINCT FROM a)
         AS rows_updated,
       COUNT(*) FILTER (WHERE a.order_id IS NULL) AS rows_deleted,
       COUNT(a.order_id) AS rows_after,
       (SELECT COUNT(*) FROM ({after}) WHERE NOT ({required})) AS rows_quarantined
FROM (SELECT * FROM ({before}) WHERE {required}) b
FULL JOIN (SELECT * FROM ({after}) WHERE {required}) a ON a.order_id = b.order_id AND a.item_id = b.item_id
"""


_PARTIES_SQL = "customer_id IS NOT NULL AND staff_id IS NOT NULL AND store_id IS NOT NULL"
_AFTER_SQL = """
SELECT c.*, i.* EXCLUDE (order_id) FROM cur c JOIN itm i ON c.order_id = i.order_id
"""
_BEFORE_SQL = _AFTER_SQL.replace("cur c", "hdr c")

WAREHOUSE_CATCH_UP_SQL = f"""
WITH {FACTS_SQL}, {CURRENT_HEADERS_CTE}, {REFRESHED_SNAPSHOT_CTE}
{_differences_sql(
    "fact_order",
    f"SELECT * EXCLUDE (shipped_date, order_status) FROM ({_BEFORE_SQL})",
    f"SELECT * EXCLUDE (shipped_date, order_status) FROM ({_AFTER_SQL})",
    _PARTIES_SQL + " AND order_date IS NOT NULL AND required_date IS NOT NULL",
)}
UNION ALL {_differences_sql(
    "fact_shipment",
    f"SELECT * EXCLUDE (order_date, required_date, order_status) FROM ({_BEFORE_SQL}) WHERE shipped_date IS NOT NULL",
    f"SELECT * EXCLUDE (order_date, required_date, order_status) FROM ({_AFTER_SQL}) WHERE shipped_date IS NOT NULL",
    _PARTIES_SQL,
)}
UNION ALL {_differences_sql(
    "fact_order_snapshot",
    "SELECT * FROM fact_order_snapshot",
    "SELECT * FROM refreshed",
    _PARTIES_SQL + " AND order_date_id IS NOT NULL AND order_status IS NOT NULL",
)}
"""
