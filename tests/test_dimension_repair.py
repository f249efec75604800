"""Members that facts refer to are added once, and no fact row is left without one."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from starmart.functions.workdirs import new_run_dir
from starmart.plans import dimension_repair as repair
from starmart.plans.extract import StarSchema
from starmart.plans.integrity_runs import warehouse_foreign_key_report
from starmart.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = repair.run_warehouse_dimension_repair(spark, source)
    assert_same_rows(found, source, repair.WAREHOUSE_DIMENSION_REPAIR_SQL)


def test_repaired_dimensions_cover_all_facts_and_stay_as_they_are(spark, sf001):
    star = StarSchema(spark, sf001).stage_lines()
    wh = Warehouse(spark, new_run_dir(spark, "test-repair"))
    before = {}
    for dim in repair.DIMENSION_KEYS:
        before[dim] = getattr(star, dim)
        wh.replace(dim, before[dim])
    added = repair.repair_dimensions(wh, star).collect()
    assert added
    versions = {dim: wh.current_version(dim).version for dim in before}
    for dim, members in before.items():
        assert members.exceptAll(wh.table(dim)).isEmpty()
        assert wh.table(dim).count() - members.count() == sum(r.dim_table == dim for r in added)
        setattr(star, dim, wh.table(dim))
    assert warehouse_foreign_key_report(star).where("orphan_rows > 0").isEmpty()

    assert repair.repair_dimensions(wh, star).isEmpty()
    assert {dim: wh.current_version(dim).version for dim in before} == versions


def test_a_product_keeps_what_is_known_of_it(spark):
    ids = spark.createDataFrame([(1,), (2,)], "member_id long")
    products = spark.createDataFrame(
        [(1, "Gravel 3", 7, 9, 2018, 10.5)],
        "product_id long, product_name string, brand_id long, category_id long, model_year int, list_price double",
    )
    brands = spark.createDataFrame([(8, "Other")], "brand_id long, brand_name string")
    categories = spark.createDataFrame([(9, "Road")], "category_id long, category_name string")
    rows = repair.partly_known_products(ids, products, brands, categories).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Gravel 3", 10.5, 2018, "Unknown", "Road"),
        (2, "Unknown", None, None, "Unknown", "Unknown"),
    ]
