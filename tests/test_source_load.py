"""Loading from a source with its own names: every source row has exactly one outcome."""

from __future__ import annotations

import tempfile

import pytest

from oracle import assert_same_rows
from starmart.plans.source_load import SOURCE_OUTCOMES_SQL, operational_source_load, source_outcomes
from starmart.schemas import ALL_SOURCE_TABLES
from starmart.sources.readers import (
    CatalogSource,
    FileSource,
    range_predicates,
    read_source,
    read_table,
)
from starmart.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_outcomes_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = source_outcomes(spark, source)
    assert_same_rows(found, source, SOURCE_OUTCOMES_SQL)
    for row in found.collect():
        assert row.rows_read == sum(row[3:])


def test_loaded_rows_are_in_the_warehouse(spark, sf01):
    # The source calls order headers "orders" and keeps them with the other tables of a schema.
    source = CatalogSource("global_temp", {"store_orders": "orders"})
    for table in ALL_SOURCE_TABLES:
        read_table(spark, sf01, table).createOrReplaceGlobalTempView(source.names.get(table, table))
    root = tempfile.mkdtemp(prefix="source-load-")
    found = {r.table_name: r for r in operational_source_load(spark, source, root).collect()}
    wh = Warehouse(spark, root)
    assert len(found) == 8
    for name, row in found.items():
        assert wh.table(name).count() == row.rows_loaded
        if name.startswith("fact_"):
            assert wh.table(f"{name}_quarantine").count() == row.rows_quarantined


def test_files_under_their_own_names(spark, sf01):
    root = tempfile.mkdtemp(prefix="own-names-")
    want = read_table(spark, sf01, "store_orders")
    want.write.parquet(f"{root}/orders.parquet")
    got = read_table(spark, FileSource(root, names={"store_orders": "orders"}), "store_orders")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("ranges", [1, 7, 64])
def test_key_ranges_lose_and_add_nothing(spark, sf01, ranges):
    want = sorted(map(tuple, read_table(spark, sf01, "store_orders").collect()), key=str)
    split = read_source(spark, FileSource(sf01), "store_orders", "order_id", ranges)
    assert split.rdd.getNumPartitions() <= ranges
    assert sorted(map(tuple, split.collect()), key=str) == want


@pytest.mark.parametrize("bounds", [[], [5], [3, 3, 9], [-10**15, 4, 10**15], [100, 200]])
def test_every_row_meets_exactly_one_range(spark, bounds):
    keys = spark.createDataFrame([(k,) for k in [None, None, *range(12), 2, 150]], "k long")
    found = [row.k for p in range_predicates("k", bounds) for row in keys.where(p).collect()]
    assert sorted(found, key=str) == sorted((row.k for row in keys.collect()), key=str)
