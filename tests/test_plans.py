"""Physical plans: filters and columns reach the scan, no Cartesian products, no Python."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from starmart.operators import dimensions, facts, hierarchy, snapshots
from starmart.plans import builds, reports
from starmart.plans.catch_up import of_orders
from starmart.plans.extract import UPDATE_DATE, StarSchema
from starmart.sources.readers import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def current_headers(spark, source_dir):
    return StarSchema(spark, source_dir).current_headers


def refreshed_snapshot(spark, source_dir):
    star = StarSchema(spark, source_dir)
    items = star.table("order_items")
    return snapshots.refresh_order_snapshot(star.snapshot_open, star.current_headers, items, UPDATE_DATE)


READ_ONLY = [
    reports.run_revenue_totals,
    reports.run_order_counts,
    reports.run_staff_processing,
    reports.run_on_time_shipments,
    reports.run_orders_by_quarter,
    reports.run_orders_by_quarter_approx,
    reports.run_delayed_by_zip,
    current_headers,
    refreshed_snapshot,
    builds.run_order_counts_refreshed,
    builds.run_federated_join,
]


@pytest.mark.parametrize("run", READ_ONLY, ids=lambda f: f.__name__)
def test_no_cartesian_product_or_python(spark, sf01, run):
    plan = plan_of(run(spark, sf01))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_ship_date_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(StarSchema(spark, sf01).fact_shipment)
    assert "PushedFilters: [IsNotNull(shipped_date)" in plan


def test_appends_read_the_stored_fact_in_the_range_of_the_new_lines(spark, sf01):
    orders = spark.createDataFrame([(7,), (9,)], "order_id long")
    stored = read_table(spark, sf01, "order_items")
    plan = plan_of(of_orders(stored, orders))
    assert "GreaterThanOrEqual(order_id,7), LessThanOrEqual(order_id,9)" in plan


def test_only_needed_columns_are_read(spark, sf01):
    plan = plan_of(builds.run_federated_join(spark, sf01))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_status:smallint>" in plan


def test_quarter_filter_reaches_a_stored_fact(spark, sf01):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact_order"
    fo = facts.fact_order(read_table(spark, sf01, "store_orders"), read_table(spark, sf01, "order_items"))
    fo.write.parquet(path)
    staffs = read_table(spark, sf01, "staffs")
    df = reports.team_sales(
        spark.read.parquet(path),
        hierarchy.hierarchy_bridge(staffs),
        dimensions.dim_staff(staffs),
        dimensions.dim_date(spark),
    )
    plan = plan_of(df)
    assert "GreaterThanOrEqual(order_date_id,20170101)" in plan
    assert "LessThanOrEqual(order_date_id,20170331)" in plan


def test_calendar_is_broadcast(spark, sf01):
    plan = plan_of(reports.run_orders_by_year(spark, sf01))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
