"""Reports from one join of order lines, wide decimals and ranks of dominant groups."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.numbering import rank_within_groups
from starmart.operators.integrity import column_violations
from starmart.plans import reports
from starmart.plans.extract import StarSchema
from starmart.schemas import SOURCE_TABLES
from starmart.sources.readers import FileSource, read_files
from test_plans import plan_of


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_one_join_gives_what_separate_facts_give(spark, odd):
    star = StarSchema(spark, odd)
    order, ship = star.fact_order.cache(), star.fact_shipment.cache()
    tracked = star.tracked_lines.cache()
    for corrected in (False, True):
        for report in (reports.revenue_totals, reports.staff_processing, reports.on_time_shipments):
            both = report(order, ship, corrected=corrected)
            assert _rows(report(tracked, corrected=corrected)) == _rows(both), report.__name__
        both = reports.order_counts(order, ship, star.snapshot_open, corrected)
        assert _rows(reports.order_counts(tracked, corrected=corrected)) == _rows(both)
    dims = (star.dim_customer, star.dim_date)
    both = reports.delayed_by_zip(order, ship, *dims)
    assert _rows(reports.delayed_by_zip(tracked, None, *dims)) == _rows(both)


@pytest.mark.parametrize("run", [reports.run_revenue_totals, reports.run_order_counts])
def test_headers_meet_lines_once(spark, sf001, run):
    tree = plan_of(run(spark, sf001)).split("\n\n")[0]
    assert tree.count("Join") == 1


def test_a_price_beyond_its_declared_range_is_counted(spark, tmp_path):
    # The products are made up for this test; the declared price has ten digits, two decimals.
    prices = [Decimal("99999999.99"), Decimal("100000000.00"), Decimal("1.005"), None]
    rows = [(k, "bike", 1, 1, 2020, price) for k, price in enumerate(prices)]
    fields = (
        "product_id long, product_name string, brand_id long, category_id long, "
        "model_year short, list_price decimal(20,3)"
    )
    spark.createDataFrame(rows, fields).write.parquet(f"{tmp_path}/products.parquet")
    spec = SOURCE_TABLES["products"]
    sent = read_files(spark, FileSource(str(tmp_path)), spec.with_wide_decimals())
    found = column_violations(sent, spec).where("rule = 'decimal_range'").collect()
    assert [(r.column_name, r.violations) for r in found] == [("list_price", 2)]


def test_a_dominant_group_is_ranked_across_ranges(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 4 > 0, 7).when(F.col("id") % 8 == 0, F.col("id")).alias("key"), "id"
    )
    ranked = rank_within_groups(rows, ["key"], ["id"]).collect()
    groups = {}
    for row in sorted(ranked, key=lambda r: r.id):
        groups.setdefault(row.key, []).append(row["rank"])
    assert len(ranked) == 5000 and len(groups) == 627
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in groups.values())
