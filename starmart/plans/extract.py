"""One run's view of the operational extract and the star schema derived from it.

``StarSchema`` reads the source tables of one folder under their declared schemas and
derives dimensions, bridge and facts lazily, each at most once per instance, so a report
that needs two facts plans them from the same extract.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dealing import tasks_for
from starmart.functions.workdirs import cut_lineage
from starmart.operators import changes, dimensions, facts, hierarchy, snapshots
from starmart.schemas import ALL_SOURCE_TABLES
from starmart.sources.readers import Source, read_table

EXTRACT_DATE = "2021-06-23"
UPDATE_DATE = "2021-07-16"


def later_extract(spark: SparkSession, source: str | Source, table: str) -> DataFrame:
    """The second full extract of ``table``, stored as ``{table}_later``."""
    return read_table(spark, source, replace(ALL_SOURCE_TABLES[table], name=f"{table}_later"))


class StarSchema:
    """Source tables of ``source_dir``, a folder or a source, and the warehouse tables built from them.

    ``headers`` replaces the extract's order headers (for example with the headers after
    the change feed); by default they are ``store_orders`` as extracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | Source,
        headers: DataFrame | None = None,
        as_of: str | _dt.date = EXTRACT_DATE,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._headers = headers
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]

    @property
    def headers(self) -> DataFrame:
        return self._headers if self._headers is not None else self.table("store_orders")

    @cached_property
    def line_tasks(self) -> int | None:
        """Tasks that share the order lines, by their number."""
        return tasks_for(self.spark, self.table("order_items").count())

    @cached_property
    def lines(self) -> DataFrame:
        return facts.order_lines(self.headers, self.table("order_items"), self.line_tasks)

    @cached_property
    def tracked_lines(self) -> DataFrame:
        return facts.tracked_order_lines(self.lines)

    def stage_lines(self) -> "StarSchema":
        """Join the order lines once, keep them in the shared folder and derive all line facts."""
        self.lines = cut_lineage(self.lines)
        self.fact_shipment = facts.fact_shipment_from_lines(self.lines)
        self.snapshot_open = snapshots.open_rows_from_lines(self.lines, self.as_of)
        return self

    @cached_property
    def fact_order(self) -> DataFrame:
        return facts.fact_order_from_lines(self.lines)

    @cached_property
    def fact_order_rate(self) -> DataFrame:
        return facts.fact_order_from_lines(self.lines, discount="rate")

    @cached_property
    def fact_shipment(self) -> DataFrame:
        return facts.fact_shipment(self.headers, self.table("order_items"), tasks=self.line_tasks)

    @cached_property
    def snapshot_open(self) -> DataFrame:
        return snapshots.open_order_snapshot(
            self.headers, self.table("order_items"), self.as_of, self.line_tasks
        )

    @cached_property
    def fact_store_stock(self) -> DataFrame:
        return facts.fact_store_stock(self.table("stocks"), EXTRACT_DATE)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(
            self.table("products"), self.table("brands"), self.table("categories")
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.table("customers"))

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(self.table("stores"))

    @cached_property
    def dim_staff(self) -> DataFrame:
        return dimensions.dim_staff(self.table("staffs"))

    @cached_property
    def staff_hierarchy(self) -> DataFrame:
        return hierarchy.hierarchy_bridge(self.table("staffs"))

    @cached_property
    def current_headers(self) -> DataFrame:
        """Headers after the whole change feed (extract plus every change)."""
        return changes.apply_changes(
            self.table("store_orders"), self.table("order_changes")
        )

    def after_changes(self) -> "StarSchema":
        """The same star schema rebuilt from the headers after the change feed."""
        return StarSchema(self.spark, self.source_dir, self.current_headers, self.as_of)
