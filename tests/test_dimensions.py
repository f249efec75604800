"""Product and staff dimensions against lookups in the source tables."""

from __future__ import annotations

import pytest

from oracle import duckdb_rows
from starmart.plans import builds


def source_rows(folder: str, table: str) -> list[dict]:
    columns, rows = duckdb_rows(folder, f"SELECT DISTINCT * FROM {table}")
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_products_carry_their_brand_and_category(spark, request, folder):
    source = request.getfixturevalue(folder)
    brands = {b["brand_id"]: b["brand_name"] for b in source_rows(source, "brands")}
    categories = {c["category_id"]: c["category_name"] for c in source_rows(source, "categories")}
    want = {
        p["product_id"]: {
            "product_name": p["product_name"],
            "brand_name": brands[p["brand_id"]],
            "category_name": categories[p["category_id"]],
            "model_year": p["model_year"],
            "list_price": p["list_price"],
        }
        for p in source_rows(source, "products")
        if p["brand_id"] in brands and p["category_id"] in categories
    }
    found = [row.asDict() for row in builds.run_dim_product(spark, source).collect()]
    assert len(found) == len(want)
    for row in found:
        assert row == {"product_id": row["product_id"], **want[row["product_id"]]}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_staff_carry_their_managers_names_and_an_active_flag(spark, request, folder):
    source = request.getfixturevalue(folder)
    staff = {s["staff_id"]: s for s in source_rows(source, "staffs")}
    found = [row.asDict() for row in builds.run_dim_staff(spark, source).collect()]
    assert sorted(row["staff_id"] for row in found) == sorted(staff)
    for row in found:
        own = staff[row["staff_id"]]
        manager = staff.get(own["manager_id"], {"first_name": None, "last_name": None})
        assert (row["manager_first_name"], row["manager_last_name"]) == (manager["first_name"], manager["last_name"])
        assert row["active"] is (own["active"] == 1)
        assert row["phone"] == (own["phone"] or "Unknown") and row["first_name"] == own["first_name"]
