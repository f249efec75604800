"""Properties that must hold whatever the data: round trips, order independence,
consecutive numbering, cascades that leave no orphans."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import golden
from starmart.functions.dates import date_key, key_to_date
from starmart.functions.numbering import consecutive_numbers, rank_within_groups
from starmart.operators import changes, facts, integrity
from starmart.schemas import ORDER_CHANGES, SOURCE_FOREIGN_KEYS, STORE_ORDERS
from starmart.sources.readers import read_table

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.dates(dt.date(1990, 1, 1), dt.date(2090, 12, 31)), min_size=1, max_size=30))
def test_date_keys_round_trip(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(key_to_date(date_key("d")).alias("back"), date_key("d").alias("k")).collect()
    assert [r.back for r in got] == days
    assert [r.k for r in got] == [int(d.strftime("%Y%m%d")) for d in days]


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=0, max_size=60))
def test_numbering_is_consecutive_and_ordered(spark, pairs):
    rows = [(g, v, i) for i, (g, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g int, v int, i int").repartition(5)
    got = sorted((r.n, r.g, r.v, r.i) for r in consecutive_numbers(df, ["g", "v", "i"], "n").collect())
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert [r[1:] for r in got] == sorted(rows)
    ranked = {(r.g, r.i): r.rk for r in rank_within_groups(df, ["g"], ["v", "i"], "rk").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for k, r in enumerate(sorted(x for x in rows if x[0] == g), start=1):
            expected[(g, r[2])] = k
    assert ranked == expected


def test_rank_within_groups_with_a_hot_group(spark):
    # One group holds most rows; ranks must still be 1..n within it.
    rows = [(0 if i % 10 else i + 1, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = rank_within_groups(df, ["g"], ["v"], "rk").where("g = 0")
    assert sorted(r.rk for r in got.collect()) == list(range(1, 2701))


def test_merge_ignores_arrival_order_and_repeats(spark, sf01):
    extract = read_table(spark, sf01, "store_orders")
    feed = read_table(spark, sf01, "order_changes")
    base = sorted(map(tuple, changes.apply_changes(extract, feed).collect()))
    rows = feed.collect()
    rnd = random.Random(7)
    shuffled = rows + rnd.sample(rows, 50)
    rnd.shuffle(shuffled)
    again = spark.createDataFrame(shuffled, ORDER_CHANGES.schema).repartition(7)
    assert sorted(map(tuple, changes.apply_changes(extract, again).collect())) == base
    twice = changes.apply_changes(changes.apply_changes(extract, feed), feed)
    assert sorted(map(tuple, twice.collect())) == base


def test_as_of_before_the_feed_is_the_extract(spark, sf01):
    extract = read_table(spark, sf01, "store_orders")
    feed = read_table(spark, sf01, "order_changes")
    early = changes.headers_as_of(extract, feed, "2021-06-01T00:00:00+00:00")
    assert sorted(map(tuple, early.collect())) == sorted(map(tuple, extract.distinct().collect()))


def test_shipped_and_open_lines_make_all_lines(spark, sf01):
    lines = facts.order_lines(read_table(spark, sf01, "store_orders"), read_table(spark, sf01, "order_items"))
    n = lines.count()
    shipped = facts.fact_shipment_from_lines(lines).count()
    open_ = lines.where(F.col("shipped_date").isNull()).count()
    assert shipped + open_ == n == facts.fact_order_from_lines(lines).count()


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from starmart.plans import reports
    from starmart.operators import dimensions

    o, i = read_table(spark, sf01, "store_orders"), read_table(spark, sf01, "order_items")
    a = reports.orders_by_period(facts.fact_order(o, i), dimensions.dim_date(spark), ["year"])
    b = reports.orders_by_period(
        facts.fact_order(o.repartition(13), i.repartition(3, "product_id")),
        dimensions.dim_date(spark), ["year"],
    )
    assert a.collect() == b.collect()


def test_cascades_leave_no_orphans(spark):
    t = golden.tables(spark)
    after = integrity.cascade_delete(t, "stores", "store_id", [2])
    for fk in SOURCE_FOREIGN_KEYS:
        if fk.cascade:
            assert integrity.orphans(after[fk.child], fk.column, after[fk.parent], fk.parent_column).count() == 0


def test_conform_supplies_absent_defaults_only(spark):
    from starmart.schemas import ORDER_ITEMS

    without = golden.frame(spark, "order_items").drop("discount")
    conformed = integrity.conform(without, ORDER_ITEMS)
    assert conformed.schema == ORDER_ITEMS.schema
    assert {r.discount for r in conformed.collect()} == {0}
    with_null = golden.frame(spark, "order_items").withColumn("discount", F.lit(None))
    assert integrity.conform(with_null, ORDER_ITEMS).where("discount is null").count() == 8


def test_column_rules_find_injected_faults(spark):
    rows = list(golden.ROWS["store_orders"]) + [(9, None, None, None, None, None, 1, 1)]
    bad = golden.frame(spark, "store_orders", rows)
    got = {(r.column_name, r.rule): r.violations
           for r in integrity.column_violations(bad, STORE_ORDERS).collect()}
    assert got[("order_status", "not_null")] == 1
    assert got[("order_date", "not_null")] == 1
    assert ("customer_id", "not_null") not in got


def test_rekey_changes_count_the_rows_that_differ(spark, sf01):
    from starmart.plans import integrity_runs

    before = integrity_runs.source_tables(spark, sf01)
    mapping = {1: 5_000_000_000_000}
    after = integrity.cascade_rekey(before, "stores", mapping)
    reported = {r.table_name: r.rows_changed
                for r in integrity_runs.rekey_changes(before, "stores", mapping).collect()}
    for name, df in before.items():
        # Rows of the old table that no longer appear unchanged after the re-key
        # (exceptAll compares nulls as equal and keeps repeats).
        gone = df.exceptAll(after[name].select(*df.columns)).count()
        assert gone == reported[name], name
        assert after[name].count() == df.count()
