"""The warehouse as a set of DataFrames: built from sources or read from storage.

Reports are written against :class:`Warehouse`, so the same report code runs
either over a persisted warehouse (``Warehouse.from_path``) or straight over
the sources (``Warehouse.from_sources``), in which case Catalyst optimises
the dimension build, fact build and report as one plan.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import PARTITION_COL, read_snapshot, table_path

DIMENSIONS = ["dim_channel", "dim_location", "dim_tax", "date_dimension", "dim_supplier", "dim_carrier",
              "dim_category", "dim_customer", "dim_employee", "dim_product", "dim_product_snowflake"]
FACTS = ["fact_sales", "fact_inventory", "fact_shipments", "fact_payments", "fact_commissions"]
TABLES = DIMENSIONS + FACTS


class Warehouse:
    """Accessors for every dimension and fact of the warehouse."""

    def __init__(self, spark: SparkSession, src: SourceSet | None = None, path: str | None = None,
                 stored: set[str] | None = None):
        """``stored`` names the tables read from ``path`` (all when omitted); the
        others are built from ``src``."""
        self.spark = spark
        self.src = src
        self.path = path
        self.stored = set(TABLES) if stored is None else stored

    @classmethod
    def from_sources(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(spark, src=SourceSet(spark, root))

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, root: str | None = None) -> "Warehouse":
        """A stored warehouse. ``root`` is the folder of the sources, which analyses of
        stock levels, sales targets and invoices also read."""
        return cls(spark, src=SourceSet(spark, root) if root else None, path=path)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame],
                    src: SourceSet | None = None) -> "Warehouse":
        """A warehouse whose named tables are the given DataFrames; the rest are built from ``src``."""
        wh = cls(spark, src=src)
        for name, df in tables.items():
            wh.__dict__[name] = df
        return wh

    def _stored(self, name: str) -> DataFrame | None:
        if self.path is None or name not in self.stored:
            return None
        path = table_path(self.path, name)
        return self.spark.read.parquet(path).drop(PARTITION_COL) if name in FACTS else read_snapshot(self.spark, path)

    def _get(self, name: str, build) -> DataFrame:
        stored = self._stored(name)
        return stored if stored is not None else build()

    def _versions(self, name: str, key: str, build) -> DataFrame:
        """A type-2 dimension. One built from its extracts comes shuffled by member, and Spark splits
        hot keys only in joins that shuffle both sides; spread by version, it is shuffled again there."""
        return self._get(name, lambda: build(self.src).repartition(key, "version"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def sales_between(self, periods: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
        """Sales lines of orders dated in any of the periods, both ends included; a stored fact is read in their months only."""
        def inside(column: str, digits: str) -> Column:
            return reduce(or_, [F.col(column).between(int(a.strftime(digits)), int(b.strftime(digits))) for a, b in periods])

        stored = self.path is not None and "fact_sales" in self.stored and "fact_sales" not in self.__dict__
        sales = (self.spark.read.parquet(table_path(self.path, "fact_sales")).filter(inside(PARTITION_COL, "%Y%m")).drop(PARTITION_COL)
                 if stored else self.fact_sales)
        return sales.filter(inside("date_key", "%Y%m%d"))

    # dimensions -----------------------------------------------------------
    @cached_property
    def dim_channel(self) -> DataFrame:
        return self._get("dim_channel", lambda: dims.dim_channel(self.spark))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: dims.dim_location(self.spark))

    @cached_property
    def dim_tax(self) -> DataFrame:
        return self._get("dim_tax", lambda: dims.dim_tax(self.spark))

    @cached_property
    def date_dimension(self) -> DataFrame:
        return self._get("date_dimension", lambda: dims.date_dimension(self.spark))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._get("dim_supplier", lambda: dims.dim_supplier(self.src))

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return self._get("dim_carrier", lambda: dims.dim_carrier(self.src))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._get("dim_category", lambda: dims.dim_category(self.src))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._versions("dim_customer", "customer_id", dims.dim_customer)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return self._versions("dim_employee", "employee_id", dims.dim_employee)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._versions("dim_product", "product_id", dims.dim_product)

    @cached_property
    def dim_product_snowflake(self) -> DataFrame:
        return self._get("dim_product_snowflake", lambda: dims.dim_product_snowflake(
            self.dim_product, self.dim_supplier))

    # facts ----------------------------------------------------------------
    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: facts.fact_sales(
            self.src.lines, self.src.orders_with(*facts.ORDER_COLS), self.dim_product, self.dim_customer, self.dim_employee,
            self.dim_tax))

    @cached_property
    def fact_sales_as_of(self) -> DataFrame:
        return facts.fact_sales_as_of(
            self.src.lines, self.src.orders_with(*facts.ORDER_COLS), self.dim_product, self.dim_customer, self.dim_employee,
            self.dim_tax)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._get("fact_inventory", lambda: facts.fact_inventory(
            self.src.table("stock_moves"), self.dim_product, self.dim_supplier, self.dim_location,
            dims.latest_stock(self.src)))

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return self._get("fact_shipments", lambda: facts.fact_shipments(
            self.src.table("shipments"), self.src.orders_with("customer_id"), self.dim_customer, self.dim_carrier))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._get("fact_payments", lambda: facts.fact_payments(
            self.src.table("payments"), self.src.table("invoices"), self.dim_customer, self.dim_tax))

    @cached_property
    def fact_commissions(self) -> DataFrame:
        return self._get("fact_commissions", lambda: facts.fact_commissions(
            self.src.table("commissions"), self.dim_employee, dims.latest_targets(self.src)))
