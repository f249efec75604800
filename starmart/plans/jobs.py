"""Warehouse jobs: staging and validation, full and partial loads, snapshot maintenance,
incremental fact appends, the report suite and the integrity audit.

Each job takes the source folder and the warehouse (or staging) folder it writes to, and
returns a small summary DataFrame read back from what it wrote.  The ``run_*`` variants
take only ``(spark, source_dir)`` and write into a fresh folder under the session's shared
checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.concurrency import run_all
from starmart.functions.workdirs import cut_lineage, new_run_dir
from starmart.operators import facts, integrity, snapshots
from starmart.plans import integrity_runs, reports
from starmart.plans.builds import CURRENT_HEADERS_CTE
from starmart.plans.extract import EXTRACT_DATE, UPDATE_DATE, StarSchema
from starmart.schemas import (
    ALL_SOURCE_TABLES,
    FACT_REQUIRED_COLUMNS,
    SOURCE_UNIQUE_KEYS,
)
from starmart.sources.readers import Source, read_table
from starmart.sources.warehouse import Warehouse

# Year partition column of each stored fact, from its date key.
FACT_PARTITIONS = {
    "fact_order": ("order_year", "order_date_id"),
    "fact_shipment": ("shipment_year", "shipment_date_id"),
}


def split_required(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows meeting the fact's NOT NULL rules, rows breaking them)."""
    required = FACT_REQUIRED_COLUMNS.get(table, ())
    if not required:
        return df, df.limit(0)
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return df.where(ok), df.where(~ok)


def with_year(df: DataFrame, table: str) -> DataFrame:
    year_col, key = FACT_PARTITIONS[table]
    return df.withColumn(year_col, facts.year_of_key(key))


def _publish(wh: Warehouse, name: str, df: DataFrame, partition_by=None, sort_by=None):
    """A deferred ``wh.replace`` for :func:`run_all`."""
    return lambda: wh.replace(name, df, partition_by, sort_by)


def _overwrite(wh: Warehouse, name: str, df: DataFrame, partition_by, sort_by=None, emptied=()):
    """A deferred ``wh.overwrite_partitions`` for :func:`run_all`."""
    return lambda: wh.overwrite_partitions(name, df, partition_by, sort_by, emptied)


def _summary(rows: list[tuple], schema: str, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------------------
# Full rebuild.


def warehouse_full_load(
    spark: SparkSession,
    source_dir: str | Source,
    warehouse_dir: str,
    as_of: str | _dt.date = EXTRACT_DATE,
) -> DataFrame:
    """Rebuild the whole star schema from the operational extract and publish it.

    Reads the sources under their declared schemas, stores the results of the key,
    foreign-key and column checks, builds the five dimensions, the staff bridge (failing
    on a manager cycle), the order, shipment, stock and snapshot facts, sends fact rows
    that break a NOT NULL rule to a quarantine table, and publishes every table as a new
    version.  The order lines are staged once and shared by all line-grain facts.
    Returns ``table_name, rows_written, rows_quarantined`` per warehouse table.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir, as_of=as_of)
    tables = integrity_runs.source_tables(spark, source_dir)

    checks = {
        "audit_unique": integrity_runs.duplicate_key_report(tables),
        "audit_foreign_keys": integrity_runs.foreign_key_report(tables),
        "audit_columns": integrity_runs.column_report(
            integrity_runs.tables_as_sent(spark, source_dir)
        ),
    }
    dims = {
        "dim_product": star.dim_product,
        "dim_customer": star.dim_customer,
        "dim_store": star.dim_store,
        "dim_staff": star.dim_staff,
        "dim_date": star.dim_date,
    }
    written: dict[str, int] = {}
    held: dict[str, int] = {}

    def bridge():
        return wh.replace("staff_hierarchy", star.staff_hierarchy)

    first = run_all(
        {
            **{n: _publish(wh, n, df) for n, df in {**checks, **dims}.items()},
            "staff_hierarchy": bridge,
            "staging_order_lines": _publish(wh, "staging_order_lines", star.lines),
        }
    )
    for name in [*dims, "staff_hierarchy"]:
        written[name], held[name] = first[name], 0

    lines = wh.table("staging_order_lines")
    fact_frames = {
        "fact_order": facts.fact_order_from_lines(lines),
        "fact_shipment": facts.fact_shipment_from_lines(lines),
        "fact_store_stock": star.fact_store_stock,
        "fact_order_snapshot": snapshots.open_rows_from_lines(lines, as_of),
    }
    writes = {}
    for name, df in fact_frames.items():
        good, bad = split_required(df, name)
        if name in FACT_PARTITIONS:
            year_col, key = FACT_PARTITIONS[name]
            writes[name] = _publish(wh, name, with_year(good, name), [year_col], [key])
            writes[f"{name}_quarantine"] = _publish(
                wh, f"{name}_quarantine", with_year(bad, name)
            )
        else:
            writes[name] = _publish(wh, name, good)
            writes[f"{name}_quarantine"] = _publish(wh, f"{name}_quarantine", bad)
    done = run_all(writes)
    for name in fact_frames:
        written[name], held[name] = done[name], done[f"{name}_quarantine"]
    order = [*dims, "staff_hierarchy", *fact_frames]
    rows = [(n, written[n], held[n]) for n in order]
    return _summary(
        rows, "table_name string, rows_written bigint, rows_quarantined bigint", spark
    )


def run_warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_full_load(spark, source_dir, new_run_dir(spark, "warehouse"))


# ---------------------------------------------------------------------------------------
# Partial loads.


def dimension_load(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Replace the five dimensions and the staff bridge; fails on a manager cycle."""
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir)
    built = {
        "dim_product": star.dim_product,
        "dim_customer": star.dim_customer,
        "dim_store": star.dim_store,
        "dim_staff": star.dim_staff,
        "dim_date": star.dim_date,
        "staff_hierarchy": star.staff_hierarchy,
    }
    counts = run_all({name: _publish(wh, name, df) for name, df in built.items()})
    rows = [(name, counts[name]) for name in built]
    return _summary(rows, "table_name string, row_count bigint", spark)


def run_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_load(spark, source_dir, new_run_dir(spark, "dimensions"))


def fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    snapshot_date: str | _dt.date = EXTRACT_DATE,
) -> DataFrame:
    """Load order, shipment and stock facts into their year (or day) partitions.

    Only the partitions present in this load are replaced, so a rerun replaces exactly
    what it wrote and leaves other years alone.  Rows with a null customer go to the
    fact's quarantine table.  Returns, per table and partition year, the rows written and
    quarantined.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir)
    wh.replace("staging_order_lines", star.lines)
    lines = wh.table("staging_order_lines")
    loads = {
        "fact_order": facts.fact_order_from_lines(lines),
        "fact_shipment": facts.fact_shipment_from_lines(lines),
    }
    writes = {}
    for name, df in loads.items():
        year_col, key = FACT_PARTITIONS[name]
        staged = with_year(df, name)
        good, bad = split_required(staged, name)
        # A year of this load is replaced in both tables, also where one has no rows for it now.
        years = [tuple(row) for row in staged.select(year_col).distinct().collect()]
        writes[name] = _overwrite(wh, name, good, [year_col], [key], years)
        writes[f"{name}_quarantine"] = _overwrite(
            wh, f"{name}_quarantine", bad, [year_col], emptied=years
        )
    stock = facts.fact_store_stock(star.table("stocks"), snapshot_date)
    writes["fact_store_stock"] = _overwrite(wh, "fact_store_stock", stock, ["date_id"])
    written = run_all(writes)
    counts = []
    for table, batch in written.items():
        name, held = table.removesuffix("_quarantine"), table.endswith("_quarantine")
        year = F.col(FACT_PARTITIONS[name][0]) if name in FACT_PARTITIONS else facts.year_of_key("date_id")
        # The rows of this load alone; counting them by folder reads no column.
        per_year = wh.written(table, batch).groupBy(year.cast("int").alias("partition_year")).count()
        counts.append(per_year.select(F.lit(name).alias("table_name"), "*", F.lit(held).alias("held")))
    total = F.coalesce(F.sum(F.when(~F.col("held"), F.col("count"))), F.lit(0).cast("bigint"))
    kept_back = F.coalesce(F.sum(F.when(F.col("held"), F.col("count"))), F.lit(0).cast("bigint"))
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("table_name", "partition_year")
        .agg(total.alias("rows_written"), kept_back.alias("rows_quarantined"))
    )


def run_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_load(spark, source_dir, new_run_dir(spark, "facts"))


# ---------------------------------------------------------------------------------------
# Accumulating snapshot maintenance.


def order_snapshot_maintenance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    opened_at: str | _dt.date = EXTRACT_DATE,
    updated_at: str | _dt.date = UPDATE_DATE,
) -> DataFrame:
    """Open the snapshot at the extract, then update shipped orders from current headers.

    Version 1 is the opened snapshot; version 2 the updated one.  Each is published only
    after it is fully written, so readers never see a mix.  Opening is skipped when a
    version already exists, so a rerun after a stop continues with the update, and the
    update is idempotent: updating again gives the same rows.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir, as_of=opened_at)
    if wh.current_version("order_snapshot") is None:
        wh.replace("order_snapshot", star.snapshot_open)
    start = wh.table("order_snapshot")
    updated = snapshots.update_order_snapshot(start, star.current_headers, updated_at)
    wh.replace("order_snapshot", updated)
    return wh.table("order_snapshot").select(*snapshots.SNAPSHOT_COLUMNS)


def run_order_snapshot_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_snapshot_maintenance(spark, source_dir, new_run_dir(spark, "snapshot"))


# ---------------------------------------------------------------------------------------
# Incremental fact appends from the change feed.


def _ensure_base_fact(wh: Warehouse, name: str, star: StarSchema) -> None:
    if wh.exists(name):
        return
    base = star.fact_order if name == "fact_order" else star.fact_shipment
    wh.overwrite_partitions(name, with_year(base, name), [FACT_PARTITIONS[name][0]])


def _append_new_lines(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Append fact rows whose line is not yet in the table; returns the appended rows.

    The range of order ids in ``rows`` is pushed into the scan of the stored fact, so files
    that hold other orders only are skipped.
    """
    rows = cut_lineage(rows)
    low, high = rows.agg(F.min("order_id"), F.max("order_id")).first()
    existing = wh.table(name).select("order_id", "item_id")
    if low is not None:
        existing = existing.where(F.col("order_id").between(low, high))
    fresh = rows.join(existing, ["order_id", "item_id"], "left_anti")
    batch = wh.append(name, with_year(fresh, name), [FACT_PARTITIONS[name][0]])
    return wh.written(name, batch)


def fact_order_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append to ``fact_order`` the lines of orders placed after the extract.

    New orders are those present in the headers after the change feed but absent from
    the extract; their lines take header values from the current header.  Lines already in
    the fact are skipped, so a second run appends nothing.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir)
    _ensure_base_fact(wh, "fact_order", star)
    new_orders = star.current_headers.join(
        star.table("store_orders").select("order_id"), "order_id", "left_anti"
    )
    rows = facts.fact_order(new_orders, star.table("order_items"))
    batch = _append_new_lines(wh, "fact_order", rows)
    return batch.select(*facts.FACT_ORDER_COLUMNS)


def fact_shipment_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append to ``fact_shipment`` the lines of orders that shipped after the extract."""
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir)
    _ensure_base_fact(wh, "fact_shipment", star)
    extract = facts.distinct_headers(star.table("store_orders")).select(
        "order_id", F.col("shipped_date").alias("_was_shipped")
    )
    shipped_since = (
        star.current_headers.where(F.col("shipped_date").isNotNull())
        .join(extract, "order_id", "left")
        .where(F.col("_was_shipped").isNull())
        .drop("_was_shipped")
    )
    rows = facts.fact_shipment(shipped_since, star.table("order_items"))
    batch = _append_new_lines(wh, "fact_shipment", rows)
    return batch.select(*facts.FACT_SHIPMENT_COLUMNS)


def run_fact_order_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_order_incremental(spark, source_dir, new_run_dir(spark, "increment"))


def run_fact_shipment_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_shipment_incremental(spark, source_dir, new_run_dir(spark, "increment"))


# ---------------------------------------------------------------------------------------
# Report suite and integrity audit.

REPORTS = (
    "revenue_totals",
    "order_counts",
    "staff_processing",
    "on_time_shipments",
    "orders_by_year",
    "orders_by_quarter",
    "delayed_by_zip",
    "team_sales",
)


def report_suite(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Run the eight reports over staged warehouse tables and store each result.

    The facts, snapshot, bridge and dimensions are built as defined (null customers
    kept), written once, and read back by every report.  Each report's result replaces
    its previous table.  Returns ``report_name, row_count``.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir).stage_lines()
    inputs = {
        "fact_order": star.fact_order,
        "fact_shipment": star.fact_shipment,
        "fact_order_snapshot": star.snapshot_open,
        "dim_date": star.dim_date,
        "dim_customer": star.dim_customer,
        "dim_staff": star.dim_staff,
        "staff_hierarchy": star.staff_hierarchy,
    }
    run_all({name: _publish(wh, name, df) for name, df in inputs.items()})
    t = {name: wh.table(name) for name in inputs}
    results = {
        "revenue_totals": reports.revenue_totals(t["fact_order"], t["fact_shipment"]),
        "order_counts": reports.order_counts(
            t["fact_order"], t["fact_shipment"], t["fact_order_snapshot"]
        ),
        "staff_processing": reports.staff_processing(t["fact_order"], t["fact_shipment"]),
        "on_time_shipments": reports.on_time_shipments(t["fact_order"], t["fact_shipment"]),
        "orders_by_year": reports.orders_by_period(t["fact_order"], t["dim_date"], ["year"]),
        "orders_by_quarter": reports.orders_by_period(
            t["fact_order"], t["dim_date"], ["year", "quarter"]
        ),
        "delayed_by_zip": reports.delayed_by_zip(
            t["fact_order"], t["fact_shipment"], t["dim_customer"], t["dim_date"]
        ),
        "team_sales": reports.team_sales(
            t["fact_order"], t["staff_hierarchy"], t["dim_staff"], t["dim_date"]
        ),
    }
    counts = run_all({name: _publish(wh, f"report_{name}", results[name]) for name in REPORTS})
    rows = [(name, counts[name]) for name in REPORTS]
    return _summary(rows, "report_name string, row_count bigint", spark)


def run_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_suite(spark, source_dir, new_run_dir(spark, "reports"))


def audit(tables: dict[str, DataFrame], sent: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys, orphan foreign keys and broken column rules, one row per rule.

    Column rules are checked on ``sent``, the tables with their values as they were sent.
    """
    unique_parts = []
    for table, cols in SOURCE_UNIQUE_KEYS:
        dups = integrity.duplicate_keys(tables[table], list(cols))
        unique_parts.append(
            dups.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit("unique").alias("check_name"),
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("detail"),
                "violations",
            )
        )
    fk = integrity_runs.foreign_key_report(tables).select(
        F.lit("foreign_key").alias("check_name"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("detail"),
        F.col("orphan_rows").alias("violations"),
    )
    cols = integrity_runs.column_report(sent).select(
        F.lit("column").alias("check_name"),
        "table_name",
        F.concat_ws(":", "column_name", "rule").alias("detail"),
        "violations",
    )
    return reduce(DataFrame.unionByName, [*unique_parts, fk, cols])


def integrity_audit(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Run the audit over the source extracts and publish it as the audit table."""
    wh = Warehouse(spark, warehouse_dir)
    names = list(dict.fromkeys([*integrity_runs.SOURCE_TABLES, "order_changes"]))
    tables = {n: read_table(spark, source_dir, n) for n in names}
    sent = integrity_runs.tables_as_sent(spark, source_dir)
    wh.replace("integrity_audit", audit(tables, sent))
    return wh.table("integrity_audit")


def run_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_audit(spark, source_dir, new_run_dir(spark, "audit"))


# ---------------------------------------------------------------------------------------
# Staging and validation of the raw extracts.


def validate_extract(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a raw extract with ``copies``, ``broken_rule`` and ``outcome``.

    Exact repeats become one row with their copy count.  A row is quarantined, with every
    copy, when it breaks a declared NOT NULL or varchar length, or when its primary key
    also occurs in a row that is not identical to it; ``broken_rule`` names the first rule
    it breaks.  Repeats are collapsed with a partial aggregation first, so a row sent many
    times costs one row in every later shuffle.
    """
    spec = ALL_SOURCE_TABLES[table]
    cols = spec.column_names
    pk = list(spec.primary_key)
    variants = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy(*[F.col(c).alias(f"_k_{c}") for c in pk]).agg(
        F.count(F.lit(1)).alias("_variants")
    )
    cond = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in pk]
    )
    keyed = variants.join(per_key, cond, "left")
    broken = [
        (f"{c}:not_null", F.col(c).isNull()) for c in spec.required_columns()
    ] + [
        (f"{c.name}:max_length", F.length(c.name) > c.max_length)
        for c in spec.columns
        if c.max_length is not None
    ] + [("primary_key:conflict", F.col("_variants") > 1)]
    rule = F.coalesce(*[F.when(pred, F.lit(name)) for name, pred in broken])
    return keyed.select(
        *cols,
        "copies",
        rule.alias("broken_rule"),
        F.when(rule.isNull(), F.lit("staged")).otherwise(F.lit("quarantined")).alias("outcome"),
    )


def staged_rows(staging: Warehouse, table: str) -> DataFrame:
    """The staged rows of ``table``: repeats once, no broken rule, declared columns."""
    cols = ALL_SOURCE_TABLES[table].column_names
    return staging.table(f"validated_{table}").where(F.col("outcome") == "staged").select(*cols)


def quarantined_rows(staging: Warehouse, table: str) -> DataFrame:
    """The quarantined rows of ``table`` with the rule they break and their copy count."""
    cols = ALL_SOURCE_TABLES[table].column_names
    return (
        staging.table(f"validated_{table}")
        .where(F.col("outcome") == "quarantined")
        .select(*cols, "broken_rule", "copies")
    )


def source_extract_validate(
    spark: SparkSession, source_dir: str, staging_dir: str
) -> DataFrame:
    """Stage every raw extract: declared schema, repeats once, rule breakers held back.

    Each table is written once, as ``validated_{table}`` partitioned by outcome, so the
    staged rows and the quarantined rows (with the broken rule) are separate partition
    folders that :func:`staged_rows` and :func:`quarantined_rows` read with partition
    pruning.  Returns per table the rows read, repeats removed, rows quarantined and rows
    staged, all counted from what was written.
    """
    wh = Warehouse(spark, staging_dir)
    run_all(
        {
            table: _publish(
                wh,
                f"validated_{table}",
                validate_extract(read_table(spark, source_dir, table), table),
                ["outcome"],
            )
            for table in ALL_SOURCE_TABLES
        }
    )
    summaries = []
    for table in ALL_SOURCE_TABLES:
        written = wh.table(f"validated_{table}")
        staged = F.col("outcome") == "staged"
        summaries.append(
            written.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce(F.sum(F.when(staged, F.col("copies") - 1)), F.lit(0))
                .cast("bigint").alias("repeats_removed"),
                F.coalesce(F.sum(F.when(~staged, F.col("copies"))), F.lit(0))
                .cast("bigint").alias("rows_quarantined"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, summaries).withColumn(
        "rows_staged",
        F.col("rows_read") - F.col("repeats_removed") - F.col("rows_quarantined"),
    )


def run_source_extract_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_extract_validate(spark, source_dir, new_run_dir(spark, "staging"))



# ---------------------------------------------------------------------------------------
# The warehouse's own operations over real tables: scan, append by name, rebuild.


def warehouse_scan(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Load the customer dimension into the warehouse and read it back in full."""
    wh = Warehouse(spark, warehouse_dir)
    wh.replace("dim_customer", StarSchema(spark, source_dir).dim_customer)
    return wh.table("dim_customer")


def warehouse_append(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Append order headers by column name: the extract, then orders new in the feed.

    The new headers arrive with their columns in another order and are matched to the
    table by name and cast to its types.  Returns the table after both appends.
    """
    wh = Warehouse(spark, warehouse_dir)
    star = StarSchema(spark, source_dir)
    extract = star.table("store_orders")
    wh.append("order_headers", extract)
    new_orders = star.current_headers.join(extract.select("order_id"), "order_id", "left_anti")
    wh.append("order_headers", new_orders.select(*reversed(new_orders.columns)))
    return wh.table("order_headers")


def warehouse_rebuild(spark: SparkSession, source_dir: str, warehouse_dir: str) -> DataFrame:
    """Rebuild the store dimension: publish, retire, publish again; returns the result.

    Each step is a new committed version; the retired table is hidden, not deleted.
    """
    wh = Warehouse(spark, warehouse_dir)
    built = StarSchema(spark, source_dir).dim_store
    wh.replace("dim_store", built)
    wh.reset(["dim_store"])
    wh.replace("dim_store", built)
    return wh.table("dim_store")


def run_warehouse_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_scan(spark, source_dir, new_run_dir(spark, "scan"))


def run_warehouse_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_append(spark, source_dir, new_run_dir(spark, "append"))


def run_warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_rebuild(spark, source_dir, new_run_dir(spark, "rebuild"))


WAREHOUSE_APPEND_SQL = f"""
WITH {CURRENT_HEADERS_CTE}
SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date,
       store_id, staff_id
FROM store_orders
UNION ALL
SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date,
       store_id, staff_id
FROM cur WHERE order_id NOT IN (SELECT order_id FROM store_orders)
"""
