"""Regular loads that bring the stored facts up to date, each from a mark of its own.

A load takes the source rows dated on or after the mark's day and binds them to the
dimension versions valid on their date. Ids that the fact does not hold are added. Known
sales lines take the order's new status, and known shipments everything but the customer
version they were bound to, as deliveries and customs come in later; rows of the other
facts never change. Only months that a change falls into are written, and the new mark
after them, so a load that fails half-way is simply run again.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, month_of_key
from starloom.operators.delta import extract_since
from starloom.operators.lookups import lookup_as_of
from starloom.operators.scd2 import any_differs
from starloom.plans import dimensions as dims
from starloom.plans import facts as fx
from starloom.plans.loads import FACT_KEYS, full_load, read_mark, record_load
from starloom.plans.warehouse import FACTS, Warehouse
from starloom.session import fresh_folder
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import (
    PARTITION_COL, clustered, insert_missing_rows, overwrite_partitions, replace_months, table_path, with_month,
)

# The source table whose rows each fact holds, and the columns that date a row or a change to it.
DATED_BY = {
    "fact_inventory": ("stock_moves", ["move_date"]),
    "fact_shipments": ("shipments", ["dispatched_on", "delivered_on"]),
    "fact_payments": ("payments", ["paid_on"]),
    "fact_commissions": ("commissions", ["commission_date"]),
}
# What a known row takes from the source; rows of facts not named here never change.
REFRESHED = {
    "fact_sales": ["order_status"],
    "fact_shipments": [c for c in fx.SHIPMENT_COLUMNS if c not in ("shipment_id", "customer_version")],
}
VERSIONS = {"fact_inventory": "product_version", "fact_shipments": "customer_version",
            "fact_payments": "customer_version", "fact_commissions": "employee_version"}


# --------------------------------------------------------------------------
# Earlier states of the sources


class SourcesAsOf(SourceSet):
    """The sources as they stood at an instant: order rows recorded before it and
    extracts dated on or before its day."""

    EXTRACTS = {"supplier_master", "carrier_master", "customer_master", "product_master", "employee_master"}

    def __init__(self, spark: SparkSession, root: str, instant: _dt.datetime):
        super().__init__(spark, root)
        self.instant = instant

    def raw(self, name: str) -> DataFrame:
        df = super().raw(name)
        if name in self.EXTRACTS:
            return df.filter(F.col("extracted_on") <= F.lit(self.instant.date()))
        if name == "order_headers":
            return df.filter(F.col("changed_at") < F.lit(self.instant))
        return df


class SourcesUntil(SourcesAsOf):
    """Extracts and one fact's rows up to an instant's day; orders and invoices as they stand now."""

    def __init__(self, spark: SparkSession, root: str, instant: _dt.datetime, fact: str):
        super().__init__(spark, root, instant)
        self.table_name, (self.dated_by, *self.completed_by) = DATED_BY[fact]

    def raw(self, name: str) -> DataFrame:
        if name != self.table_name:
            return super().raw(name) if name in self.EXTRACTS else SourceSet.raw(self, name)
        day = F.lit(self.instant.date())
        known = SourceSet.raw(self, name).filter(F.col(self.dated_by) <= day)
        return known.withColumns({c: F.when(F.col(c) <= day, F.col(c)) for c in self.completed_by})


def store_prior_fact(spark: SparkSession, root: str, warehouse: str, fact: str, mark: _dt.datetime) -> None:
    """Store one fact as a full load at ``mark`` would have left it, with that mark."""
    src = SourcesAsOf(spark, root, mark) if fact == "fact_sales" else SourcesUntil(spark, root, mark, fact)
    key, date_key_col = FACT_KEYS[fact]
    rows = Warehouse(spark, src=src).table(fact)
    insert_missing_rows(spark, rows, table_path(warehouse, fact), [key], date_key_col)
    record_load(spark, warehouse, fact, mark, 0, 0)


def prepare_prior_warehouse(spark: SparkSession, root: str, warehouse: str, mark: _dt.datetime) -> Warehouse:
    """Load the whole warehouse as it stood at ``mark`` and store that mark for the sales fact."""
    at_mark = Warehouse(spark, src=SourcesAsOf(spark, root, mark))
    full_load(at_mark, warehouse)
    record_load(spark, warehouse, "fact_sales", mark, 0, 0)
    return at_mark


# --------------------------------------------------------------------------
# Deltas


def sales_delta(src: SourceSet, wh_at_mark: Warehouse, mark: _dt.datetime, lookback_days: int = 0) -> DataFrame:
    """Fact rows for the lines of orders dated on or after the mark's day.

    Orders are taken in their latest state; product, customer and employee
    bind to the version valid on the order date among the extracts known at
    the mark; cost is the product's latest extract cost.
    """
    orders = extract_since(src.orders_with(*fx.ORDER_COLS), "order_date", mark, lookback_days)
    x = fx.lines_of_bound_orders(src.lines, orders, wh_at_mark.dim_customer, wh_at_mark.dim_employee, fx.on_order_date)
    x = fx.on_order_date(x, wh_at_mark.dim_product, "product_id", "product_version")
    cost = src.latest_extract("product_master", "product_id").select(
        "product_id", F.col("cost.unit_cost").alias("unit_cost"))
    x = x.join(cost, "product_id", "left")
    return fx.sales_measures(fx.sales_tax_member(x, wh_at_mark.dim_tax)).select(*fx.SALES_COLUMNS)


def valid_on(date_col: str) -> fx.Binding:
    """Bind rows to the version valid on their date. Rows without one stay, as the fact may know them already."""
    def bind(df: DataFrame, dim: DataFrame, key: str, version_as: str, extra: dict[str, str] | None = None) -> DataFrame:
        return lookup_as_of(df, dim, key, date_col, version_as, extra, how="left")

    return bind


def fact_delta(src: SourceSet, wh: Warehouse, fact: str, mark: _dt.datetime) -> DataFrame:
    """Fact rows for the source rows of any fact but sales that are dated or completed on or after the mark's day.

    The version is NULL where the member has none on that date.
    """
    table, dates = DATED_BY[fact]
    since = reduce(lambda a, b: a | b, [F.col(c) >= F.lit(mark.date()) for c in dates])
    rows, bind = src.table(table, since), valid_on(dates[0])
    if fact == "fact_shipments":
        return fx.fact_shipments(rows, src.orders_with("customer_id"), wh.dim_customer, wh.dim_carrier, bind)
    if fact == "fact_payments":
        return fx.fact_payments(rows, src.table("invoices"), wh.dim_customer, wh.dim_tax, bind)
    if fact == "fact_commissions":
        return fx.fact_commissions(rows, wh.dim_employee, dims.latest_targets(src), bind)
    latest = src.latest_extract("product_master", "product_id").select(
        "product_id", F.col("cost.unit_cost").alias("unit_cost"), F.col("cost.supplier_id").alias("supplier_id"))
    versions = wh.dim_product.select("product_id", "version", "valid_from", "valid_to").join(latest, "product_id")
    return fx.fact_inventory(rows, versions, wh.dim_supplier, wh.dim_location, dims.latest_stock(src), bind)


# --------------------------------------------------------------------------
# Merge


class Increment(NamedTuple):
    """What one load did: rows before and after, rows added, and ids of the delta that the fact already held."""

    fact_name: str
    prior_rows: int
    inserted: int
    matched: int
    total_rows: int


def stored_rows(stored: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key is in ``delta``, which has a month column.

    They are looked for in the months of the delta first. Keys not found there, most of
    them new, can still stand in another month if a row's date was corrected: these months
    are searched for the range of such keys only, which the files' statistics rule out
    where all stored keys are smaller. That search shuffles bare keys; whole rows are
    taken only from the months in which it finds one.
    """
    months = [row[0] for row in delta.select(PARTITION_COL).distinct().collect()]  # a few per year
    near = F.col(PARTITION_COL).isin(months)
    found = stored.filter(near).join(delta.select(key), key, "left_semi")
    missing = delta.select(key).join(stored.filter(near).select(key), key, "left_anti")
    low, high = missing.agg(F.min(key), F.max(key)).first()
    if low is None:
        return found
    others = stored.filter(~near & F.col(key).between(low, high))
    hits = others.select(PARTITION_COL, key).join(missing, key, "left_semi")
    moved_from = [row[0] for row in hits.select(PARTITION_COL).distinct().collect()]
    if not moved_from:
        return found
    return found.unionByName(others.filter(F.col(PARTITION_COL).isin(moved_from)).join(missing, key, "left_semi"))


def merge_delta(spark: SparkSession, path: str, fact: str, delta: DataFrame) -> Increment:
    """Add the new rows of ``delta`` to the stored fact and refresh known ones; writes only months with changes."""
    key, date_key_col = FACT_KEYS[fact]
    staging = fresh_folder(spark, f"{fact}-delta")
    with_month(delta, date_key_col).write.parquet(f"{staging}/delta")
    delta, stored = spark.read.parquet(f"{staging}/delta"), spark.read.parquet(path)
    prior = stored.count()
    stored_rows(stored, delta, key).write.parquet(f"{staging}/known")
    known = spark.read.parquet(f"{staging}/known")
    inserted = delta.join(known.select(key), key, "left_anti")
    if fact in VERSIONS:
        inserted = inserted.filter(F.col(VERSIONS[fact]).isNotNull())
    inserted, columns = inserted.withColumn("_was_in", F.lit(None).cast("int")), REFRESHED.get(fact, [])
    if columns:
        fresh = delta.select(key, *[F.col(c).alias(f"_{c}") for c in columns])
        changed = known.join(fresh, key).filter(any_differs([(F.col(c), F.col(f"_{c}")) for c in columns])) \
            .withColumn("_was_in", F.col(PARTITION_COL)).withColumns({c: F.col(f"_{c}") for c in columns})
        inserted = inserted.unionByName(with_month(changed, date_key_col).select(*inserted.columns))
    inserted.write.parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    added = changes.filter(F.col("_was_in").isNull())
    rewritten = {month for row in changes.filter(F.col("_was_in").isNotNull()).select("_was_in", PARTITION_COL).distinct().collect()
                 for month in row}
    n_added = added.count()
    # Months that only gain rows are appended to; the others are written anew, from a copy, as they are read here.
    is_rewritten = F.col(PARTITION_COL).isin(list(rewritten))
    if rewritten:
        kept = stored.filter(is_rewritten).join(changes.select(key), key, "left_anti")
        months = kept.unionByName(changes.filter(is_rewritten).select(*stored.columns))
        clustered(months, [key]).write.parquet(f"{staging}/months")
        overwrite_partitions(spark.read.parquet(f"{staging}/months"), path)
    grown = added.filter(~is_rewritten).select(*stored.columns)
    clustered(grown, [key]).write.mode("append").partitionBy(PARTITION_COL).parquet(path)
    return Increment(fact, prior, n_added, known.count(), prior + n_added)


def _load_from(spark: SparkSession, src: SourceSet, wh: Warehouse, warehouse: str, fact: str, mark: _dt.datetime) -> Increment:
    if fact == "fact_sales":
        delta = sales_delta(src, Warehouse(spark, src=SourcesAsOf(spark, src.root, mark)), mark)
    else:
        delta = fact_delta(src, wh, fact, mark)
    return merge_delta(spark, table_path(warehouse, fact), fact, delta)


def _timed(load: Callable[[], Increment]) -> tuple[Increment, _dt.datetime, int]:
    """Run a load; returns its outcome, when it began (the next mark) and its milliseconds."""
    began, started = _dt.datetime.now(), time.monotonic()
    return load(), began, int((time.monotonic() - started) * 1000)


def incremental_sales_load(spark: SparkSession, src: SourceSet, warehouse: str,
                           wh_at_mark: Warehouse, lookback_days: int = 0) -> Increment:
    """Bring the stored sales fact up to date from its mark.

    ``lookback_days`` also reads orders dated so many days before the mark, to
    catch late state changes of recent orders.
    """
    mark = read_mark(spark, warehouse, "fact_sales")
    done, began, duration = _timed(lambda: merge_delta(
        spark, table_path(warehouse, "fact_sales"), "fact_sales", sales_delta(src, wh_at_mark, mark, lookback_days)))
    record_load(spark, warehouse, "fact_sales", began, done.inserted + done.matched, duration)
    return done


def incremental_load(spark: SparkSession, src: SourceSet, warehouse: str, facts: list[str] = FACTS,
                     wh: Warehouse | None = None, at_once: int = 3) -> list[Increment]:
    """Bring stored facts up to date, each from its own mark, ``at_once`` at a time.

    Rows bind to the dimensions of ``wh`` (by default built from the sources). A fact whose
    load fails keeps its mark and is marked as failed; the others finish, and then the
    errors are raised together.
    """
    wh = wh or Warehouse(spark, src=src)
    marks = {fact: read_mark(spark, warehouse, fact) for fact in facts}
    done, errors = {}, []
    with ThreadPoolExecutor(at_once) as pool:
        running = {pool.submit(_timed, lambda f=fact: _load_from(spark, src, wh, warehouse, f, marks[f])): fact for fact in facts}
        for future in as_completed(running):
            fact = running[future]
            if future.exception():
                errors.append(future.exception())
                record_load(spark, warehouse, fact, None, 0, 0, status="failed")
                continue
            done[fact], began, duration = future.result()
            record_load(spark, warehouse, fact, began, done[fact].inserted + done[fact].matched, duration)
    if errors:
        raise ExceptionGroup("some facts were not loaded", errors)
    return [done[fact] for fact in facts]


# --------------------------------------------------------------------------
# Repair


def backfill_sales(spark: SparkSession, src: SourceSet, warehouse: str, first: int, last: int) -> None:
    """Rebuild the stored sales lines of the months ``first`` to ``last`` (``yyyyMM``) from the sources.

    Regular loads read recent orders only, so that orders recorded late, and late changes to
    older ones, never reach the fact. Here every line that the fact or the sources date in
    the chosen months takes its whole row from the sources, bound to the versions valid on
    its order date, or goes if they have none. Other lines and the loads' marks stay, and a
    second run changes nothing. Only months that hold such a line are written.
    """
    path, staging = table_path(warehouse, "fact_sales"), fresh_folder(spark, "sales-backfill")
    wh, stored, chosen = Warehouse(spark, src=src), spark.read.parquet(path), F.col(PARTITION_COL).between(first, last)
    orders = src.orders_with(*fx.ORDER_COLS)
    dated = orders.filter(month_of_key(date_key("order_date")).between(first, last)).select("order_id")
    wanted = stored.filter(chosen).select("line_id") \
        .unionAll(src.lines.join(dated, "order_id", "left_semi").select("line_id")).distinct()
    rebuilt = fx.fact_sales_as_of(src.lines.join(wanted, "line_id", "left_semi"), orders, wh.dim_product, wh.dim_customer,
                                  wh.dim_employee, wh.dim_tax)
    with_month(rebuilt, "date_key").write.parquet(f"{staging}/rebuilt")
    rebuilt = spark.read.parquet(f"{staging}/rebuilt")
    left = stored.filter(~chosen).join(rebuilt.select("line_id"), "line_id", "left_semi")
    months = [row[0] for row in stored.filter(chosen).select(PARTITION_COL).unionAll(rebuilt.select(PARTITION_COL))
              .unionAll(left.select(PARTITION_COL)).distinct().collect()]
    kept = stored.filter(~chosen & F.col(PARTITION_COL).isin(months)).join(rebuilt.select("line_id"), "line_id", "left_anti")
    clustered(kept.unionByName(rebuilt).select(*stored.columns), ["line_id"]).write.parquet(f"{staging}/months")
    replace_months(spark.read.parquet(f"{staging}/months"), path, months)
