"""Catching up with the change feed: counts, reruns, stopped runs and quarantined lines."""

from __future__ import annotations

import tempfile

import pytest

from oracle import assert_same_rows
from starmart.plans import catch_up
from starmart.plans.builds import run_order_snapshot_refresh
from starmart.plans.extract import StarSchema
from starmart.sources.warehouse import Warehouse, laid_out

TABLES = [t for n in ("fact_order", "fact_shipment", "fact_order_snapshot") for t in (n, catch_up.quarantine(n))]


def rows_of(wh: Warehouse, name: str, columns: list[str]) -> list[tuple]:
    both = wh.table(name).unionByName(wh.table(catch_up.quarantine(name)))
    return sorted(map(tuple, both.select(*columns).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_counts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(catch_up.run_warehouse_catch_up(spark, source), source, catch_up.WAREHOUSE_CATCH_UP_SQL)


def test_tables_equal_a_rebuild_and_reruns_change_nothing(spark, sf01, monkeypatch):
    root = tempfile.mkdtemp(prefix="catch-up-")
    wh = Warehouse(spark, root)

    # The first run stops before the second fact is merged.
    merge, stopped = catch_up._merge_fact, []

    def stop_once(wh, name, *rest):
        if name == "fact_shipment" and not stopped:
            stopped.append(name)
            raise RuntimeError("stopped")
        return merge(wh, name, *rest)

    monkeypatch.setattr(catch_up, "_merge_fact", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        catch_up.warehouse_catch_up(spark, sf01, root)
    catch_up.warehouse_catch_up(spark, sf01, root)

    rebuilt = StarSchema(spark, sf01).after_changes()
    for name, want in (
        ("fact_order", rebuilt.fact_order),
        ("fact_shipment", rebuilt.fact_shipment),
        ("fact_order_snapshot", run_order_snapshot_refresh(spark, sf01)),
    ):
        assert rows_of(wh, name, want.columns) == sorted(map(tuple, want.collect()), key=str)
        assert wh.table(name).where("customer_id is null").isEmpty()
        assert wh.table(catch_up.quarantine(name)).where("customer_id is not null").isEmpty()

    versions = {name: wh.current_version(name) for name in TABLES}
    again = catch_up.warehouse_catch_up(spark, sf01, root).collect()
    assert all(r.rows_inserted == r.rows_updated == r.rows_deleted == 0 for r in again)
    assert {name: wh.current_version(name) for name in TABLES} == versions


def test_only_partitions_with_a_difference_are_written(spark, sf01):
    root = tempfile.mkdtemp(prefix="catch-up-")
    wh = Warehouse(spark, root)
    catch_up.load_order_facts(wh, StarSchema(spark, sf01))
    before = set(wh.current_version("fact_order").folders)
    catch_up.warehouse_catch_up(spark, sf01, root)
    after = set(wh.current_version("fact_order").folders)
    assert {f.split("=")[-1] for f in after - before} < {f.split("=")[-1] for f in before}


def test_facts_are_written_by_the_tasks_that_hold_their_lines(spark, sf01, monkeypatch):
    moved, write = {}, Warehouse._write

    def noted(self, name, df, *layout):
        plan = laid_out(df, *layout)._jdf.queryExecution().executedPlan().toString()
        moved.setdefault(name, []).append("REBALANCE" in plan)
        return write(self, name, df, *layout)

    monkeypatch.setattr(Warehouse, "_write", noted)
    catch_up.warehouse_catch_up(spark, sf01, tempfile.mkdtemp(prefix="catch-up-"))
    assert moved["fact_order"] == moved["fact_shipment"] == [False, False]
