"""Writing jobs: results read back from what they wrote, checked against DuckDB counts,
and reruns that replace rather than append."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_rows
from starmart.plans import builds, jobs, reports
from starmart.plans.reports import FACTS_SQL
from starmart.sources.warehouse import Warehouse


def fresh() -> str:
    return tempfile.mkdtemp(prefix="starmart-job-")


def scalar(sf, sql):
    return duckdb_rows(sf, sql)[1][0][0]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_extract_validation_counts(spark, request, folder):
    sf = request.getfixturevalue(folder)
    got = {r.table_name: tuple(r)[1:] for r in jobs.source_extract_validate(spark, sf, fresh()).collect()}
    for table in ("store_orders", "order_items", "order_changes", "customers"):
        read = scalar(sf, f"SELECT COUNT(*) FROM {table}")
        distinct = scalar(sf, f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})")
        assert got[table][0] == read
        assert got[table][1] + got[table][2] >= 0
        assert got[table][0] - got[table][1] - got[table][2] == got[table][3]
        if got[table][2] == 0:
            assert got[table][1] == read - distinct


def test_extract_validation_quarantines_broken_rows(spark):
    import golden

    root = fresh()
    # Made-up store rows for the test: a missing name, an over-long phone number, a key
    # shared by two different rows, and an exact repeat.
    rows = list(golden.ROWS["stores"]) + [
        (3, None, None, None, None, None, None, None),
        (4, "Four", "555-0004-with-a-far-too-long-number", None, None, None, None, None),
        (1, "Main again", None, None, None, None, None, None),
        (2, "Side", "555-0002", None, "2 Side St", "Town", "CA", "90002"),
    ]
    df = golden.frame(spark, "stores", rows)
    validated = jobs.validate_extract(df, "stores")
    wh = Warehouse(spark, root)
    wh.replace("validated_stores", validated, ["outcome"])
    held = {(r.store_id, r.broken_rule) for r in jobs.quarantined_rows(wh, "stores").collect()}
    assert held == {
        (3, "store_name:not_null"),
        (4, "phone:max_length"),
        (1, "primary_key:conflict"),
    }
    assert [r.store_id for r in jobs.staged_rows(wh, "stores").collect()] == [2]


def test_full_load_counts_and_rerun(spark, sf01):
    root = fresh()
    first = {r.table_name: (r.rows_written, r.rows_quarantined)
             for r in jobs.warehouse_full_load(spark, sf01, root).collect()}
    lines = scalar(sf01, f"WITH {FACTS_SQL} SELECT COUNT(*) FROM fact_order")
    held = scalar(sf01, f"WITH {FACTS_SQL} SELECT COUNT(*) FROM fact_order WHERE customer_id IS NULL")
    assert first["fact_order"] == (lines - held, held)
    assert first["dim_date"] == (3000, 0)
    assert first["staff_hierarchy"][0] == len(duckdb_rows(sf01, builds.STAFF_HIERARCHY_SQL)[1])
    second = {r.table_name: (r.rows_written, r.rows_quarantined)
              for r in jobs.warehouse_full_load(spark, sf01, root).collect()}
    assert second == first
    wh = Warehouse(spark, root)
    assert wh.table("fact_order").count() == lines - held
    assert wh.current_version("fact_order")[0] == 2


def test_fact_load_replaces_only_written_partitions(spark, sf01):
    root = fresh()
    first = sorted(map(tuple, jobs.fact_load(spark, sf01, root).collect()))
    by_year = dict(
        duckdb_rows(
            sf01,
            f"WITH {FACTS_SQL} SELECT order_date_id // 10000, COUNT(*) FROM fact_order "
            "WHERE customer_id IS NOT NULL GROUP BY 1",
        )[1]
    )
    got = {r[1]: r[2] for r in first if r[0] == "fact_order"}
    assert got == by_year
    again = sorted(map(tuple, jobs.fact_load(spark, sf01, root).collect()))
    assert again == first
    wh = Warehouse(spark, root)
    assert wh.table("fact_order").count() == sum(by_year.values())
    assert wh.table("fact_store_stock").count() == scalar(sf01, "SELECT COUNT(*) FROM stocks")


def test_snapshot_maintenance_publishes_two_versions(spark, sf01):
    root = fresh()
    result = jobs.order_snapshot_maintenance(spark, sf01, root)
    assert_same_rows(result, sf01, builds.ORDER_SNAPSHOT_UPDATE_SQL)
    wh = Warehouse(spark, root)
    assert wh.current_version("order_snapshot")[0] == 2
    again = jobs.order_snapshot_maintenance(spark, sf01, root)
    assert_same_rows(again, sf01, builds.ORDER_SNAPSHOT_UPDATE_SQL)


def test_report_suite_row_counts(spark, sf01):
    got = {r.report_name: r.row_count for r in jobs.report_suite(spark, sf01, fresh()).collect()}
    expected = {
        "revenue_totals": 1,
        "order_counts": 1,
        "on_time_shipments": 1,
        "staff_processing": reports.run_staff_processing(spark, sf01).count(),
        "orders_by_year": len(duckdb_rows(sf01, reports.ORDERS_BY_YEAR_SQL)[1]),
        "orders_by_quarter": len(duckdb_rows(sf01, reports.ORDERS_BY_QUARTER_SQL)[1]),
        "delayed_by_zip": reports.run_delayed_by_zip(spark, sf01).count(),
        "team_sales": reports.run_team_sales(spark, sf01).count(),
    }
    assert got == expected


def test_audit_agrees_with_the_checks(spark, sf01):
    from starmart.plans import integrity_runs

    audit = {(r.check_name, r.table_name, r.detail): r.violations
             for r in jobs.integrity_audit(spark, sf01, fresh()).collect()}
    for r in integrity_runs.run_check_foreign_keys(spark, sf01).collect():
        assert audit[("foreign_key", r.child_table, r.child_column)] == r.orphan_rows
    for r in integrity_runs.run_check_columns(spark, sf01).collect():
        assert audit[("column", r.table_name, f"{r.column_name}:{r.rule}")] == r.violations
    dups = integrity_runs.run_check_unique(spark, sf01).groupBy("table_name", "key_columns").count()
    for r in dups.collect():
        assert audit[("unique", r.table_name, r.key_columns)] == r["count"]
    assert len(audit) == 11 + 11 + len(integrity_runs.run_check_columns(spark, sf01).collect())


NEW_ORDER_LINES_SQL = f"""
WITH {builds._headers_sql(None)},
itm AS (SELECT DISTINCT * FROM order_items)
SELECT COUNT(*) FROM cur c JOIN itm i ON c.order_id = i.order_id
WHERE c.order_id NOT IN (SELECT order_id FROM store_orders)
"""

SHIPPED_SINCE_LINES_SQL = f"""
WITH {builds._headers_sql(None)},
itm AS (SELECT DISTINCT * FROM order_items),
before AS (SELECT DISTINCT order_id, shipped_date FROM store_orders)
SELECT COUNT(*) FROM cur c JOIN itm i ON c.order_id = i.order_id
LEFT JOIN before e ON e.order_id = c.order_id
WHERE c.shipped_date IS NOT NULL AND e.shipped_date IS NULL
"""


def test_incremental_order_fact_appends_once(spark, sf01):
    root = fresh()
    added = jobs.fact_order_incremental(spark, sf01, root).count()
    assert added == scalar(sf01, NEW_ORDER_LINES_SQL)
    assert jobs.fact_order_incremental(spark, sf01, root).count() == 0
    base = scalar(sf01, f"WITH {FACTS_SQL} SELECT COUNT(*) FROM fact_order")
    assert Warehouse(spark, root).table("fact_order").count() == base + added


def test_incremental_shipment_fact_appends_once(spark, sf01):
    root = fresh()
    added = jobs.fact_shipment_incremental(spark, sf01, root)
    assert added.where(F.col("shipment_date_id").isNull()).count() == 0
    n = added.count()
    assert n == scalar(sf01, SHIPPED_SINCE_LINES_SQL)
    assert jobs.fact_shipment_incremental(spark, sf01, root).count() == 0
