"""What changed between two full extracts, and where a change feed disagrees with an extract.

A source without a change feed is compared with its extract of the day before, so that the
warehouse loads only the difference.  A source with one is compared with a full extract from
time to time, so that lost or wrong changes are found before the warehouse relies on the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir
from starmart.operators import changes
from starmart.plans.builds import CURRENT_HEADERS_CTE
from starmart.plans.extract import StarSchema, later_extract
from starmart.schemas import ALL_SOURCE_TABLES
from starmart.sources.readers import Source, read_table
from starmart.sources.warehouse import Warehouse

KEYS = {"store_orders": ["order_id"], "order_items": ["order_id", "item_id"]}


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that differ between two states of a table, known by ``keys``.

    Returns the keys, ``op`` (``I`` if only ``after`` has the row, ``D`` if only ``before`` has
    it, ``U`` if a column differs), ``changed_columns`` in alphabetical order (empty for ``I``
    and ``D``) and ``new``, the other columns as ``after`` has them.  Repeated rows count once;
    two nulls are equal.
    """
    columns = sorted(c for c in before.columns if c not in keys)
    old, new = (
        df.dropDuplicates(keys).select(*keys, F.struct(*columns).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    op = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").otherwise("U")
    found = old.join(new, keys, "full_outer").select(
        *keys,
        op.alias("op"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        "new",
    )
    return found.where((F.col("op") != "U") | (F.size("changed_columns") > 0))


def apply_table_changes(before: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """The later state of a table, from the earlier one and its :func:`table_changes`."""
    kept = before.dropDuplicates(keys).join(found.select(*keys), keys, "left_anti")
    fresh = found.where("op <> 'D'").select(*keys, "new.*")
    return kept.unionByName(fresh.select(*before.columns))


def extract_change_set(spark: SparkSession, source_dir: str | Source, warehouse_dir: str) -> DataFrame:
    """Store what changed in order headers and lines from one full extract to the next.

    Each table's changes are kept with their new values as ``changes_{table}``.  Returns one row
    per changed header or line.
    """
    wh = Warehouse(spark, warehouse_dir)
    parts = []
    for table, keys in KEYS.items():
        before = read_table(spark, source_dir, table)
        wh.replace(f"changes_{table}", table_changes(before, later_extract(spark, source_dir, table), keys))
        item = F.col("item_id") if "item_id" in keys else F.lit(None).cast("int")
        parts.append(
            wh.table(f"changes_{table}").select(
                F.lit(table).alias("table_name"), "order_id", item.alias("item_id"), "op", "changed_columns"
            )
        )
    return parts[0].unionByName(parts[1])


def change_feed_reconcile(feed_state: DataFrame, extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Order headers on which the change feed and a full extract disagree.

    ``feed_state`` has the headers after the feed.  ``last_change_id`` is the order's latest
    change in the feed, deletes included; null if the feed never names the order.
    """
    finding = F.when(F.col("op") == "I", "not_in_feed").when(F.col("op") == "D", "not_in_extract")
    last = changes.latest_changes(feed).select("order_id", F.col("v.change").alias("last_change_id"))
    return (
        table_changes(feed_state, extract, ["order_id"])
        .join(last, "order_id", "left")
        .select(
            "order_id",
            finding.otherwise("different").alias("finding"),
            F.col("changed_columns").alias("differing_columns"),
            "last_change_id",
        )
    )


def run_extract_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_change_set(spark, source_dir, new_run_dir(spark, "change-set"))


def run_change_feed_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    star = StarSchema(spark, source_dir)
    later = later_extract(spark, source_dir, "store_orders")
    return change_feed_reconcile(star.current_headers, later, star.table("order_changes"))


def _changes_sql(before: str, after: str, keys: list[str], columns: list[str]) -> str:
    """Keys, op and differing columns of the rows that differ between two queries."""
    same = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    shown = ", ".join(f"COALESCE(a.{k}, b.{k}) AS {k}" for k in keys)
    cases = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT {shown}, CASE WHEN b.order_id IS NULL THEN 'I' WHEN a.order_id IS NULL THEN 'D' ELSE 'U' END AS op,
       CASE WHEN a.order_id IS NULL OR b.order_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{cases}], lambda c: c IS NOT NULL) END AS differing
FROM ({before}) b FULL JOIN ({after}) a ON {same}
WHERE a IS DISTINCT FROM b
"""


_HEADER = [c for c in ALL_SOURCE_TABLES["store_orders"].column_names if c != "order_id"]
_LINE = [c for c in ALL_SOURCE_TABLES["order_items"].column_names if c not in ("order_id", "item_id")]

EXTRACT_CHANGE_SET_SQL = f"""
SELECT 'store_orders' AS table_name, order_id, CAST(NULL AS INTEGER) AS item_id, op, differing AS changed_columns
FROM ({_changes_sql("SELECT DISTINCT * FROM store_orders", "SELECT DISTINCT * FROM store_orders_later",
                    ["order_id"], _HEADER)})
UNION ALL
SELECT 'order_items', order_id, item_id, op, differing
FROM ({_changes_sql("SELECT DISTINCT * FROM order_items", "SELECT DISTINCT * FROM order_items_later",
                    ["order_id", "item_id"], _LINE)})
"""

_STATE = ", ".join(["order_id", *_HEADER])
CHANGE_FEED_RECONCILE_SQL = f"""
WITH {CURRENT_HEADERS_CTE}
SELECT d.order_id,
       CASE d.op WHEN 'I' THEN 'not_in_feed' WHEN 'D' THEN 'not_in_extract' ELSE 'different' END AS finding,
       differing AS differing_columns, l.change_id AS last_change_id
FROM ({_changes_sql(f"SELECT {_STATE} FROM cur", f"SELECT DISTINCT {_STATE} FROM store_orders_later",
                    ["order_id"], _HEADER)}) d
LEFT JOIN latest l ON l.order_id = d.order_id
"""
