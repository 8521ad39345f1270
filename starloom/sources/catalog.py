"""Typed reads of the operational sources and their de-duplicated views."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.latest import first_rows, latest_per_key
from starloom.sources.schemas import MAY_REPEAT, MEMBER_KEY, PARENT_KEY, ROW_IDENTITY, SOURCE_SCHEMAS


def scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with its declared schema (``root/table.parquet``)."""
    schema = SOURCE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parquet")


def distinct_rows(df: DataFrame, identity: list[str]) -> DataFrame:
    """Keep one row per identity; the tables promise rows equal there are copies.

    ``dropDuplicates`` on the identity plans a partial (map-side) aggregate
    before the shuffle, so repeated rows never cross the network twice.
    """
    return df.dropDuplicates(identity)


class SourceSet:
    """The operational tables under one root folder.

    ``raw(name)`` is the table as stored (exact repeats included) and
    ``table(name)`` the table with exact repeats removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return scan(self.spark, self.root, name)

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """The table without exact repeats; ``where`` is applied before they are removed, so that it reaches the scan."""
        df = self.raw(name) if where is None else self.raw(name).filter(where)
        if name in PARENT_KEY:
            parent, (row_id,) = PARENT_KEY[name], ROW_IDENTITY[name]
            return first_rows(df, [parent, row_id], F.col(row_id), clustered_by=[parent])
        if name in MEMBER_KEY:
            df = df.repartition(MEMBER_KEY[name])
        return distinct_rows(df, ROW_IDENTITY[name]) if name in MAY_REPEAT else df

    @cached_property
    def orders(self) -> DataFrame:
        """Current state of every order: its row with the latest ``changed_at``."""
        cols = SOURCE_SCHEMAS["order_headers"].fieldNames()
        return self.orders_with(*[c for c in cols if c not in ("order_id", "changed_at")]).select(*cols)

    def orders_with(self, *cols: str) -> DataFrame:
        """Current state of every order, carrying only ``cols`` (plus order_id and changed_at).

        Only the listed columns enter the latest-row aggregate, so the scan
        reads just those (long free-text columns stay on disk).
        """
        rows = self.raw("order_headers").select("order_id", "changed_at", *cols)
        return latest_per_key(rows, ["order_id"], "changed_at")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    def latest_extract(self, name: str, key: str) -> DataFrame:
        """Each member's row in the latest extract that contains it."""
        return latest_per_key(self.raw(name), [key], "extracted_on")

