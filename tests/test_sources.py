"""Sources: declared schemas on every file format, SQL over registered source views."""

from __future__ import annotations

import tempfile

import pytest

from starmart.operators import dimensions, snapshots
from starmart.plans import builds
from starmart.plans.extract import StarSchema
from starmart.schemas import ORDER_CHANGES, STORE_ORDERS
from starmart.sources.readers import FileSource, read_source, read_table, register_sources


@pytest.mark.parametrize("fmt", ["json", "csv", "orc"])
def test_lake_files_read_under_the_declared_schema(spark, sf01, fmt):
    root = tempfile.mkdtemp(prefix="lake-")
    feed = read_table(spark, sf01, "order_changes")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    options = {"timestampFormat": micros} if fmt != "orc" else {}
    if fmt == "csv":
        options["header"] = "true"
    feed.write.options(**options).format(fmt).save(f"{root}/order_changes.{fmt}")
    got = read_source(spark, FileSource(root, fmt, options), "order_changes")
    assert got.schema == ORDER_CHANGES.schema
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, feed.collect()))


def test_sql_joins_registered_sources_with_the_warehouse(spark, sf01):
    register_sources(spark, FileSource(sf01), ["store_orders", "customers"], prefix="live_")
    dimensions.dim_customer(spark.table("live_customers")).createOrReplaceTempView("wh_dim_customer")
    via_sql = spark.sql(
        """
        SELECT o.order_id, o.customer_id, o.order_status, c.zip_code
        FROM (SELECT DISTINCT order_id, customer_id, order_status FROM live_store_orders) o
        LEFT JOIN wh_dim_customer c ON o.customer_id = c.customer_id
        """
    )
    direct = builds.run_federated_join(spark, sf01)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))
    assert spark.table("live_store_orders").schema == STORE_ORDERS.schema


def test_snapshot_update_is_idempotent(spark, sf01):
    s = StarSchema(spark, sf01)
    once = snapshots.update_order_snapshot(s.snapshot_open, s.current_headers, "2021-07-16")
    twice = snapshots.update_order_snapshot(once, s.current_headers, "2021-07-16")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_warehouse_versions_drop_and_reset(spark):
    from starmart.sources.warehouse import Warehouse

    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    assert wh.replace("t", spark.range(3)) == 3
    assert wh.replace("t", spark.range(5)) == 5
    other = Warehouse(spark, root)
    assert other.current_version("t")[0] == 2 and other.table("t").count() == 5
    other.drop("t")
    assert not Warehouse(spark, root).exists("t")
    with pytest.raises(LookupError):
        Warehouse(spark, root).table("t")
    assert wh.replace("t", spark.range(2)) == 2
    wh.replace("u", spark.range(1))
    Warehouse(spark, root).reset(["t", "u", "never_written"])
    fresh = Warehouse(spark, root)
    assert not fresh.exists("t") and not fresh.exists("u")


def test_one_of_two_writers_commits_a_version(spark):
    from concurrent.futures import ThreadPoolExecutor

    from starmart.sources.warehouse import CommitConflict, Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace("t", spark.range(1))
    schema = wh.current_version("t").schema

    def commit(writer: int) -> bool:
        try:
            wh._commit("t", 2, [f"writer-{writer}"], schema)
        except CommitConflict:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(commit, range(8)))
    assert won.count(True) == 1
    assert wh.current_version("t").folders == [f"writer-{won.index(True)}"]
    assert wh.current_version("t", 1).version == 1 and wh.current_version("t", 3) is None


def test_partitions_are_replaced_or_emptied(spark):
    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None), (4, "c")], "id int, part string")
    assert wh.overwrite_partitions("t", rows, ["part"]).rows == 4
    batch = wh.overwrite_partitions("t", rows.where("id = 1"), ["part"], emptied=[(None,)])
    assert [tuple(r) for r in wh.written("t", batch).collect()] == [(1, "a b")]
    assert sorted(map(tuple, wh.table("t").collect())) == [(1, "a b"), (4, "c")]
    wh.overwrite_partitions("t", rows.limit(0), ["part"], emptied=[("a b",), ("c",)])
    assert wh.table("t").isEmpty()
