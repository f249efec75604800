"""The risk of late shipment: better than the overall share, blind to what comes later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.late_shipments import late_risk, learn_late_shares
from starmart.plans import builds
from starmart.sources.readers import read_table


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_recent_orders_are_told_apart(spark, request, folder):
    source = request.getfixturevalue(folder)
    scored = builds.run_late_shipment_risk(spark, source).toPandas()
    recent = read_table(spark, source, "store_orders").where(F.col("order_date") >= builds.RISK_START)
    assert sorted(scored.order_id) == sorted(r.order_id for r in recent.select("order_id").distinct().collect())
    assert scored.late_risk.between(0, 1).all()

    past = read_table(spark, source, "store_orders").distinct().where(
        (F.col("order_date") < builds.RISK_START) & (F.col("shipped_date") < builds.RISK_START)
    )
    overall = past.agg(F.avg((F.col("shipped_date") > F.col("required_date")).cast("int"))).first()[0]
    shipped = scored.dropna()
    late = shipped.shipped_late.astype(bool)
    assert ((shipped.late_risk - late) ** 2).mean() < ((overall - late) ** 2).mean()
    ranks = shipped.late_risk.rank()
    pairs = late.sum() * (~late).sum()
    assert (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / pairs >= 0.6


SCHEMA = (
    "order_id long, store_id long, staff_id long, order_date date, required_date date, "
    "shipped_date date, order_status short"
)


def order(number, term, days, store=1, staff=1, placed=dt.date(2020, 1, 1)):
    shipped = None if days is None else placed + dt.timedelta(days)
    return number, store, staff, placed, placed + dt.timedelta(term), shipped, 4


def test_shares_follow_the_record_and_ignore_later_shipments(spark):
    # Short terms are late nine times in ten, long ones once in ten.
    rows = [order(k, 1, 2 if k % 10 else 1) for k in range(100)]
    rows += [order(100 + k, 5, 2 if k % 10 else 6) for k in range(100)]
    # Shipped after the record ends, sent twice, and without a store.
    rows += [order(200 + k, 5, 400) for k in range(50)] + rows[:1] + [order(300, 1, 2, store=None)]
    shares = learn_late_shares(spark.createDataFrame(rows, SCHEMA), "2021-01-01")
    fresh = [order(1, 1, None), order(2, 5, None), order(3, 5, 9), order(4, 5, None, 77, 77)]
    fresh.append(order(5, 3, 1, None, None))
    found = {r.order_id: r for r in late_risk(spark.createDataFrame(fresh, SCHEMA), shares).collect()}
    assert found[1].late_risk == pytest.approx(0.9, abs=0.02)
    assert found[2].late_risk == found[3].late_risk == found[4].late_risk == pytest.approx(0.1, abs=0.02)
    assert found[5].late_risk == pytest.approx(101 / 201)
    assert [found[k].shipped_late for k in range(1, 6)] == [None, None, True, None, False]


def test_without_a_record_both_outcomes_are_equally_likely(spark):
    none = spark.createDataFrame([], SCHEMA)
    shares = learn_late_shares(none, "2021-01-01")
    scored = late_risk(spark.createDataFrame([order(1, 2, None)], SCHEMA), shares)
    assert [tuple(r) for r in scored.collect()] == [(1, 0.5, None)]
