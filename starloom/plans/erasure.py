"""Removing the personal data of customers who stopped buying, without changing any report.

The warehouse remembers whose data it erased (only their ids), and every later load of the
customer dimension leaves these values out again. Snapshots of the dimension that were
stored before an erasure still hold them until the storage's retention rules delete them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import update_where
from starloom.plans import dimensions as dims
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import read_snapshot, table_path, write_snapshot

ERASED = "_erased_customers"
PERSONAL = ["name", "email", "phone", "address", "postal_code", "tax_id"]


def inactive_customers(customers: DataFrame, orders: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Ids of the private customers who signed up by ``cutoff`` and have no order dated after it."""
    private = customers.filter(F.col("is_current") & (F.col("segment") == "B2C") & (F.col("signup_date") <= F.lit(cutoff)))
    buying = orders.filter(F.col("order_date") > F.lit(cutoff)).select("customer_id").distinct()
    return private.select("customer_id").join(buying, "customer_id", "left_anti")


def without_personal_data(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``customers`` with a column ``erased``: true, and personal values NULL, where the id is one of ``ids``."""
    marked = customers.join(ids.select("customer_id", F.lit(True).alias("erased")), "customer_id", "left") \
        .withColumn("erased", F.coalesce("erased", F.lit(False)))
    return update_where(marked, F.col("erased"), {c: F.lit(None) for c in PERSONAL})


def keep_erased(spark: SparkSession, warehouse: str, customers: DataFrame) -> DataFrame:
    """``customers`` as a load may store them: without the values that were erased from this warehouse."""
    ids = read_snapshot(spark, table_path(warehouse, ERASED))
    return customers if ids is None else without_personal_data(customers, ids).drop("erased")


def erase_customers(src: SourceSet, warehouse: str, cutoff: _dt.date) -> DataFrame:
    """Erase inactive private customers from the stored dimension; returns it with the column ``erased``.

    A warehouse that has no customer dimension yet gets one that never held the erased
    values. The ids are stored first, so a run that fails midway is completed by the next
    load or erasure. Once erased, a customer stays erased; a second run changes nothing.
    """
    spark = src.spark
    path, remembered = table_path(warehouse, "dim_customer"), table_path(warehouse, ERASED)
    stored = read_snapshot(spark, path)
    customers = dims.dim_customer(src) if stored is None else stored
    ids, before = inactive_customers(customers, src.raw("order_headers"), cutoff), read_snapshot(spark, remembered)
    write_snapshot(ids if before is None else ids.union(before).distinct(), remembered)
    write_snapshot(keep_erased(spark, warehouse, customers), path)
    return without_personal_data(read_snapshot(spark, path), read_snapshot(spark, remembered))
