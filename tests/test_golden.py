"""Reports, facts and maintenance steps on the hand-worked seven-order shop."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from starmart.operators import dimensions, facts, hierarchy, integrity, snapshots
from starmart.plans import reports


@pytest.fixture(scope="module")
def shop(spark):
    t = golden.tables(spark)
    lines = facts.order_lines(t["store_orders"], t["order_items"])
    return {
        **t,
        "fo": facts.fact_order_from_lines(lines),
        "fs": facts.fact_shipment_from_lines(lines),
        "snap": snapshots.open_order_snapshot(
            t["store_orders"], t["order_items"], golden.FIRST_AS_OF
        ),
        "dates": dimensions.dim_date(spark),
        "bridge": hierarchy.hierarchy_bridge(t["staffs"]),
        "dim_staff": dimensions.dim_staff(t["staffs"]),
        "dim_customer": dimensions.dim_customer(t["customers"]),
    }


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_calendar_row(shop):
    row = shop["dates"].where(F.col("date_id") == 20170101).first()
    assert (row.day_name, row.day_of_month, row.week_of_month, row.week_of_year) == (
        "Sunday", 1, 1, 52,
    )
    assert (row.month_name, row.quarter, row.year, row.is_weekend) == ("January", 1, 2017, True)
    assert shop["dates"].count() == 3000


def test_bridge(shop):
    rows = shop["bridge"].collect()
    assert len(rows) == 10
    assert max(r.depth for r in rows) == 3


def test_order_fact_totals(shop):
    assert one(shop["fo"].agg(F.count("*"), F.sum("order_amount"), F.sum("discounted_order_amount"))) == (
        8, Decimal("710.05"), Decimal("709.50"),
    )
    rate = facts.fact_order(shop["store_orders"], shop["order_items"], discount="rate")
    assert one(rate.agg(F.sum("discounted_order_amount"))) == (Decimal("674.05"),)


def test_shipment_fact_totals(shop):
    assert one(shop["fs"].agg(F.count("*"), F.sum("shipment_amount"), F.sum("discounted_shipment_amount"))) == (
        5, Decimal("360.05"), Decimal("359.65"),
    )


def test_open_snapshot(shop):
    got = sorted((r.order_id, r.days_pending) for r in shop["snap"].collect())
    assert got == [(4, 10), (4, 10), (5, 2)]


def test_revenue_totals(shop):
    assert one(reports.revenue_totals(shop["fo"], shop["fs"])) == tuple(
        Decimal(x) for x in ("560.05", "559.55", "560.05", "559.55")
    )
    assert one(reports.revenue_totals(shop["fo"], shop["fs"], corrected=True)) == tuple(
        Decimal(x) for x in ("710.05", "709.50", "360.05", "359.65")
    )


def test_order_counts(shop):
    assert one(reports.order_counts(shop["fo"], shop["fs"], shop["snap"])) == (6, 4, 2)
    assert one(reports.order_counts(shop["fo"], shop["fs"], shop["snap"], corrected=True)) == (6, 4, 2)


def test_staff_processing(shop):
    got = {r.staff_id: (r.total_orders_handled, r.avg_order_processing_time)
           for r in reports.staff_processing(shop["fo"], shop["fs"]).collect()}
    assert got == {1: (1, -1.0), 2: (2, -1.2), 3: (2, -5.0), 4: (1, None)}
    fixed = {r.staff_id: r.avg_order_processing_time
             for r in reports.staff_processing(shop["fo"], shop["fs"], corrected=True).collect()}
    assert fixed == {1: 1.0, 2: 1.5, 3: 5.0, 4: None}


def test_on_time(shop):
    assert one(reports.on_time_shipments(shop["fo"], shop["fs"])) == (2,)
    assert one(reports.on_time_shipments(shop["fo"], shop["fs"], corrected=True)) == (3,)


def test_orders_by_period(shop):
    by_year = [tuple(r) for r in reports.orders_by_period(shop["fo"], shop["dates"], ["year"]).collect()]
    assert by_year == [(2016, 1), (2017, 5)]
    by_q = [tuple(r) for r in reports.orders_by_period(shop["fo"], shop["dates"], ["year", "quarter"]).collect()]
    assert by_q == [(2016, 4, 1), (2017, 1, 4), (2017, 2, 1)]


def test_delayed_by_zip(shop):
    got = {tuple(r) for r in reports.delayed_by_zip(
        shop["fo"], shop["fs"], shop["dim_customer"], shop["dates"], golden.FIRST_AS_OF
    ).collect()}
    assert got == {("10001", 0, 3), ("90002", 2, 2), ("Unknown", 0, 1)}


def test_team_sales(shop):
    got = {(r.name, r.sales_amount) for r in reports.team_sales(
        shop["fo"], shop["bridge"], shop["dim_staff"], shop["dates"]
    ).collect()}
    assert got == {("Jannette Lee", Decimal("50.00")), ("Sam Cruz", Decimal("10.05")),
                   ("Kit Moss", Decimal("300.00"))}
    below = {r.name for r in reports.team_sales(
        shop["fo"], shop["bridge"], shop["dim_staff"], shop["dates"], min_depth=1
    ).collect()}
    assert below == {"Sam Cruz", "Kit Moss"}


def test_snapshot_maintenance_with_second_extract(spark, shop):
    headers = golden.frame(spark, "store_orders", golden.SECOND_HEADERS)
    items = golden.frame(spark, "order_items", golden.SECOND_ITEMS)
    upd = {(r.order_id, r.item_id): (r.shipment_date_id, r.days_pending)
           for r in snapshots.update_order_snapshot(shop["snap"], headers, golden.SECOND_AS_OF).collect()}
    assert upd[(4, 1)] == (20170411, 20) and upd[(5, 1)] == (None, 2) and (8, 1) not in upd
    ref = snapshots.refresh_order_snapshot(shop["snap"], headers, items, golden.SECOND_AS_OF)
    days = {(r.order_id, r.item_id): r.days_pending for r in ref.collect()}
    assert days[(4, 1)] == 11 and days[(5, 1)] == 12 and days[(8, 1)] == 5
    lines = facts.order_lines(headers, items)
    fo, fs = facts.fact_order_from_lines(lines), facts.fact_shipment_from_lines(lines)
    assert one(reports.order_counts(fo, fs, ref)) == (7, 5, 3)
    assert one(reports.order_counts(fo, fs, ref, corrected=True)) == (7, 5, 2)
    twice = snapshots.refresh_order_snapshot(ref, headers, items, golden.SECOND_AS_OF)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, ref.collect()))


def test_delete_store_two_cascades(spark):
    t = golden.tables(spark)
    after = integrity.cascade_delete(t, "stores", "store_id", [2])
    assert after["staffs"].where("staff_id = 4").count() == 0
    assert after["store_orders"].where("order_id = 4").count() == 0
    assert after["order_items"].count() == 6
    assert after["stocks"].count() == 2


def test_delete_brand_two_keeps_orders(spark):
    t = golden.tables(spark)
    after = integrity.cascade_delete(t, "brands", "brand_id", [2])
    assert after["products"].count() == 2
    assert after["order_items"].count() == 5
    assert after["stocks"].count() == 2
    assert after["store_orders"].count() == 7


def test_delete_store_one_is_refused(spark):
    t = golden.tables(spark)
    blocking = {tuple(r) for r in integrity.blocking_rows(t, "stores", "store_id", [1]).collect()}
    assert blocking == {("staffs", 4, 3)}
    with pytest.raises(integrity.RestrictViolation):
        integrity.cascade_delete(t, "stores", "store_id", [1])


def test_delete_staff_three_is_refused(spark):
    t = golden.tables(spark)
    blocking = {(r.table_name, r.row_id) for r in integrity.blocking_rows(t, "staffs", "staff_id", [3]).collect()}
    assert blocking == {("store_orders", 3), ("store_orders", 5), ("store_orders", 7), ("staffs", 4)}


def test_rekey_store_two(spark):
    t = golden.tables(spark)
    after = integrity.cascade_rekey(t, "stores", {2: 20})
    assert sorted(r.store_id for r in after["stores"].collect()) == [1, 20]
    assert after["staffs"].where("staff_id = 4").first().store_id == 20
    assert after["store_orders"].where("order_id = 4").first().store_id == 20
    assert after["stocks"].where("store_id = 20").count() == 1
    assert after["order_items"].count() == 8


def test_order_id_alone_repeats_in_the_fact(shop):
    dups = {r.order_id for r in integrity.duplicate_keys(shop["fo"], ["order_id"]).collect()}
    assert dups == {1, 4}


def test_manager_cycle_is_an_error(spark):
    rows = [r if r[0] != 1 else r[:7] + (4,) for r in golden.ROWS["staffs"]]
    staffs = golden.frame(spark, "staffs", rows)
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.hierarchy_bridge(staffs)
    assert sorted(r.staff_id for r in hierarchy.cycle_members(staffs).collect()) == [1, 2, 3, 4]


def test_null_customer_breaks_the_fact_rule(spark):
    rows = [r if r[0] != 2 else (2, None) + r[2:] for r in golden.ROWS["store_orders"]]
    orders = golden.frame(spark, "store_orders", rows)
    fo = facts.fact_order(orders, golden.frame(spark, "order_items"))
    assert fo.where(F.col("customer_id").isNull()).count() == 1


def test_approximate_quarters_stay_within_two_percent(spark, sf01):
    exact = {(r.year, r.quarter): r.total_orders for r in reports.run_orders_by_quarter(spark, sf01).collect()}
    approx = {(r.year, r.quarter): r.total_orders for r in reports.run_orders_by_quarter_approx(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_keys_to_remove_may_be_a_table(spark):
    tables = golden.tables(spark)
    keys = spark.createDataFrame([(2,), (2,)], "brand_id int")
    by_table = integrity.cascade_delete(tables, "brands", "brand_id", keys)
    by_list = integrity.cascade_delete(tables, "brands", "brand_id", [2])
    for name in tables:
        assert sorted(map(tuple, by_table[name].collect()), key=str) == sorted(
            map(tuple, by_list[name].collect()), key=str
        )
    stores = spark.createDataFrame([(1,)], "store_id long")
    assert integrity.blocking_rows(tables, "stores", "store_id", stores).count() > 0
