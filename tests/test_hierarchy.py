"""The management bridge of deep trees."""

from __future__ import annotations

from starmart.functions.workdirs import cut_lineage
from starmart.operators import hierarchy


def test_bridge_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []

    def counted(df):
        stored.append(df)
        return cut_lineage(df)

    monkeypatch.setattr(hierarchy, "cut_lineage", counted)
    people = 500
    staff = spark.range(1, people + 1).selectExpr("id as staff_id", "nullif(id - 1, 0) as manager_id")
    bridge = hierarchy.hierarchy_bridge(staff)
    right = bridge.where("depth = subordinate_id - staff_id").distinct().count()
    assert bridge.count() == right == people * (people + 1) // 2
    assert len(stored) <= 11
