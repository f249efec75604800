"""Large tables are dealt to tasks by their number of rows, whatever their compressed size."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import dealing
from starmart.plans import integrity_runs, reports
from starmart.plans.extract import StarSchema
from starmart.schemas import ALL_SOURCE_TABLES, ORDER_CHANGES
from starmart.streaming import order_streams
from test_plans import plan_of

ORDERS, TASKS = 1500, 30


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder with two lines for each order and nothing in the other tables."""
    root = tmp_path_factory.mktemp("shop")
    day = dt.date(2017, 2, 1)
    rows = {
        "store_orders": [(k, 1, 4, day, day, day, 1, 1) for k in range(ORDERS)],
        "order_items": [(k, i, i, 1, Decimal(5), Decimal(0)) for k in range(ORDERS) for i in (1, 2)],
    }
    for name, spec in ALL_SOURCE_TABLES.items():
        spark.createDataFrame(rows.get(name, []), spec.schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2 * ORDERS // TASKS)


def snapshot_open(spark, source_dir):
    return StarSchema(spark, source_dir).snapshot_open


QUERIES = [
    reports.run_revenue_totals,
    reports.run_staff_processing,
    reports.run_delayed_by_zip,
    reports.run_revenue_totals_corrected,
    reports.run_staff_processing_corrected,
    reports.run_order_counts_corrected,
    reports.run_team_sales,
    reports.run_team_sales_subordinates,
    reports.run_order_counts,
    reports.run_orders_by_month,
    reports.run_orders_by_quarter,
    reports.run_orders_by_year,
    snapshot_open,
    integrity_runs.run_check_unique,
]


@pytest.mark.parametrize("run", QUERIES, ids=lambda f: f.__name__)
def test_lines_are_dealt_by_their_number(spark, shop, small_tasks, run):
    assert f", {TASKS}), REPARTITION_BY_NUM" in plan_of(run(spark, shop))


def test_no_task_holds_many_lines(spark, shop, small_tasks):
    sizes = StarSchema(spark, shop).lines.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 2 * ORDERS and max(sizes) <= 3 * dealing.ROWS_PER_TASK


def test_a_batch_that_touches_many_orders_is_dealt_by_lines(spark, shop, small_tasks, monkeypatch, tmp_path):
    monkeypatch.setattr(order_streams, "BROADCAST_ROWS", 10, raising=False)
    star, day = StarSchema(spark, shop), dt.date(2017, 2, 1)
    stream = order_streams.OrderHeaderStream(
        *[spark, star.table("store_orders"), f"{tmp_path}/state", f"{tmp_path}/checkpoint"],
        snapshot_start=star.snapshot_open,
        items=star.table("order_items"),
    )
    # All orders are open again.
    moment = dt.datetime(2017, 3, 1)
    rows = [(k, k, "U", moment, 1, 1, day, day, None, 1, 1) for k in range(ORDERS)]
    stream._process(spark.createDataFrame(rows, ORDER_CHANGES.schema), 0)
    stored = spark.read.parquet(stream.snapshot_rows_dir).groupBy(F.input_file_name()).count()
    sizes = [row["count"] for row in stored.collect()]
    assert sum(sizes) == 2 * ORDERS and max(sizes) <= 3 * dealing.ROWS_PER_TASK
    read = stream.snapshot("2017-02-11").rdd.mapPartitions(lambda rows: [[r.days_pending for r in rows]]).collect()
    assert sum(read, []) == [10] * 2 * ORDERS and max(map(len, read)) <= 3 * dealing.ROWS_PER_TASK


def test_few_rows_are_left_to_spark(spark):
    assert dealing.tasks_for(spark, dealing.ROWS_PER_TASK) is None
