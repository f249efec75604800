"""Changes between extracts against SQL; applying them gives the later extract."""

from __future__ import annotations

import pytest

from oracle import duckdb_rows
from starmart.plans import extract_changes as ec
from starmart.sources.readers import read_table


def rows(columns: list[str], found) -> list[tuple]:
    # Lists as tuples, so that rows can be ordered.
    return [tuple(columns), *sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found), key=str)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    "run,sql",
    [
        (ec.run_extract_change_set, ec.EXTRACT_CHANGE_SET_SQL),
        (ec.run_change_feed_reconcile, ec.CHANGE_FEED_RECONCILE_SQL),
    ],
    ids=["change_set", "reconcile"],
)
def test_equals_sql(spark, request, folder, run, sql):
    source = request.getfixturevalue(folder)
    df = run(spark, source)
    assert rows(df.columns, df.collect()) == rows(*duckdb_rows(source, sql))


@pytest.mark.parametrize("table", ["store_orders", "order_items"])
def test_applied_changes_give_the_later_extract(spark, sf01, table):
    before, after, keys = read_table(spark, sf01, table), ec.later_extract(spark, sf01, table), ec.KEYS[table]
    applied = ec.apply_table_changes(before, ec.table_changes(before, after, keys), keys)
    assert rows(applied.columns, applied.collect()) == rows(after.columns, after.distinct().collect())
