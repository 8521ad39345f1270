"""One job per published query: ``job(spark, source_root) -> DataFrame``.

``source_root`` is the folder holding the operational tables as
``<table>.parquet``. Star and snowflake reports build the warehouse from
those sources lazily, so each job is a single Spark plan from the source
scans to the report; :mod:`starloom.plans.loads` persists the warehouse when
reports should read stored tables instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import analyses as A
from starloom.plans import checks as C
from starloom.plans import erasure as E
from starloom.plans import increments as I
from starloom.plans import loads as L
from starloom.plans import normalized as N
from starloom.plans import orders as O
from starloom.plans import planning as P
from starloom.plans import reports as R
from starloom.plans import stock as K
from starloom.plans.facts import (
    COMMISSION_COLUMNS, INVENTORY_COLUMNS, PAYMENT_COLUMNS, SALES_COLUMNS, SHIPMENT_COLUMNS,
)
from starloom.plans.warehouse import FACTS, Warehouse
from starloom.session import fresh_folder
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import read_snapshot, table_path, write_snapshot
from starloom.streaming import sales as S

# Default mark of the incremental sales load and of the late-change report, and that of the other facts' loads.
DEFAULT_MARK = _dt.datetime(2024, 7, 1, 12, 0, 0)
FACTS_MARK = _dt.datetime(2023, 7, 1, 12, 0, 0)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_sources(spark, root)


# dimensions -----------------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer dimension replayed from the customer extracts."""
    return _wh(spark, root).dim_customer


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 employee dimension with the department flattened."""
    return _wh(spark, root).dim_employee


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product dimension with category, cost and supplier flattened."""
    return _wh(spark, root).dim_product


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 supplier dimension."""
    return _wh(spark, root).dim_supplier


def dim_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 carrier dimension."""
    return _wh(spark, root).dim_carrier


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 category sub-dimension of the snowflake layout."""
    return _wh(spark, root).dim_category


def dim_product_snowflake(spark: SparkSession, root: str) -> DataFrame:
    """Snowflake product dimension holding category and supplier keys."""
    return _wh(spark, root).dim_product_snowflake


# facts ----------------------------------------------------------------------
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales-line fact bound to current dimension versions."""
    return _wh(spark, root).fact_sales


def fact_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Sales-line fact bound to the versions valid on each order date."""
    return _wh(spark, root).fact_sales_as_of


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory-movement fact."""
    return _wh(spark, root).fact_inventory


def fact_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment fact with three date roles."""
    return _wh(spark, root).fact_shipments


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact."""
    return _wh(spark, root).fact_payments


def fact_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Commission fact with quarterly targets."""
    return _wh(spark, root).fact_commissions


# star and snowflake reports -------------------------------------------------
def revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_year(_wh(spark, root))


def revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_quarter(_wh(spark, root))


def margin_by_category_tax(spark: SparkSession, root: str) -> DataFrame:
    return R.margin_by_category_tax(_wh(spark, root))


def margin_by_category_tax_snowflake(spark: SparkSession, root: str) -> DataFrame:
    return R.margin_by_category_tax_snowflake(_wh(spark, root))


def margin_pct_by_category_tax(spark: SparkSession, root: str) -> DataFrame:
    return R.margin_pct_by_category_tax(_wh(spark, root))


def margin_pct_by_category_tax_snowflake(spark: SparkSession, root: str) -> DataFrame:
    return R.margin_pct_by_category_tax_snowflake(_wh(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_category(_wh(spark, root))


def sales_by_category_snowflake(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_category_snowflake(_wh(spark, root))


def units_by_supplier_product(spark: SparkSession, root: str) -> DataFrame:
    return R.units_by_supplier_product(_wh(spark, root))


def units_by_supplier_product_snowflake(spark: SparkSession, root: str) -> DataFrame:
    return R.units_by_supplier_product_snowflake(_wh(spark, root))


def customs_delay_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return R.customs_delay_by_carrier(_wh(spark, root))


def carrier_lateness(spark: SparkSession, root: str) -> DataFrame:
    return R.carrier_lateness(_wh(spark, root))


def sales_by_province(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_province(_wh(spark, root))


def net_margin_by_province(spark: SparkSession, root: str) -> DataFrame:
    return R.net_margin_by_province(_wh(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return R.discount_impact(_wh(spark, root))


def employee_ranking(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_ranking(_wh(spark, root))


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_turnover(_wh(spark, root))


# normalized reports ---------------------------------------------------------
def revenue_by_year_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.revenue_by_year_normalized(SourceSet(spark, root))


def revenue_by_quarter_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.revenue_by_quarter_normalized(SourceSet(spark, root))


def margin_by_category_tax_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.margin_by_category_tax_normalized(SourceSet(spark, root))


def customs_delay_by_carrier_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.customs_delay_by_carrier_normalized(SourceSet(spark, root))


def carrier_lateness_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.carrier_lateness_normalized(SourceSet(spark, root))


def sales_by_province_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.sales_by_province_normalized(SourceSet(spark, root))


def employee_ranking_normalized(spark: SparkSession, root: str) -> DataFrame:
    return N.employee_ranking_normalized(SourceSet(spark, root))


# roll-ups and drill-across --------------------------------------------------
def revenue_rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_rollup_calendar(_wh(spark, root))


def margin_rollup_product(spark: SparkSession, root: str) -> DataFrame:
    return A.margin_rollup_product(_wh(spark, root))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_activity(_wh(spark, root))


def customs_delay_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return A.customs_delay_by_weekday(_wh(spark, root))


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    return A.target_attainment(_wh(spark, root))


def running_stock(spark: SparkSession, root: str) -> DataFrame:
    return A.running_stock(_wh(spark, root))


def free_shipping_provinces(spark: SparkSession, root: str) -> DataFrame:
    return A.free_shipping_provinces(_wh(spark, root))


def safety_stock_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.safety_stock_candidates(_wh(spark, root))


def net_margin_by_province_across(spark: SparkSession, root: str) -> DataFrame:
    return A.net_margin_by_province_across(_wh(spark, root))


def employee_ranking_across(spark: SparkSession, root: str) -> DataFrame:
    return A.employee_ranking_across(_wh(spark, root))


def inventory_turnover_across(spark: SparkSession, root: str) -> DataFrame:
    return A.inventory_turnover_across(_wh(spark, root))


def discount_impact_across(spark: SparkSession, root: str) -> DataFrame:
    return A.discount_impact_across(_wh(spark, root))


def approx_sales_by_province(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_sales_by_province(_wh(spark, root))


def stock_cover_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left per product and warehouse at the recent outbound pace."""
    return A.stock_cover_by_location(_wh(spark, root))


def payment_delay_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Payments, amount and mean days to pay per method and month."""
    return A.payment_delay_by_method(_wh(spark, root))


def invoice_collection(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced against paid totals per invoice status, each invoice once."""
    return A.invoice_collection(_wh(spark, root))


# stock, orders and invoices --------------------------------------------------
def stock_aging(spark: SparkSession, root: str) -> DataFrame:
    """Age and cost of the stock on hand, by the movement it came with."""
    return K.stock_aging(_wh(spark, root))


def supplier_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Shortages per supplier and the mean days until stock came in."""
    return K.supplier_lead_time(_wh(spark, root))


def landed_line_margin(spark: SparkSession, root: str) -> DataFrame:
    """Margin of every sales line after freight and customs."""
    return O.landed_line_margin(_wh(spark, root))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The dates of every order from placing to full payment."""
    return O.order_lifecycle(SourceSet(spark, root))


def product_sales_growth(spark: SparkSession, root: str, start: _dt.date = _dt.date(2024, 10, 1),
                         end: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Sales per product in a period against the same days one year earlier."""
    return O.product_sales_growth(_wh(spark, root), start, end)


def quarterly_tax_filings(spark: SparkSession, root: str) -> DataFrame:
    """Taxable base and tax due per quarter and filed tax."""
    return O.quarterly_tax_filings(SourceSet(spark, root))


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, invoiced and paid amounts of every order, with their gaps."""
    src = SourceSet(spark, root)
    return O.billing_reconciliation(src, L.line_measures_report(src))


def receivables_aging(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """What each customer owes on a day, by days overdue."""
    return O.receivables_aging(SourceSet(spark, root), as_of)


# planning --------------------------------------------------------------------
def monthly_profit_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each month earned after goods, freight, customs and commissions."""
    return P.monthly_profit_statement(_wh(spark, root))


def sales_cube(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the sales cube in ``warehouse`` (a new shared folder by default) and return it."""
    path = table_path(warehouse or fresh_folder(spark, "warehouse"), "sales_cube")
    write_snapshot(P.sales_cube(_wh(spark, root)), path)
    return read_snapshot(spark, path)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together more often than chance."""
    return P.product_affinity(_wh(spark, root))


# source-level jobs ----------------------------------------------------------
def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of every source table, by table name."""
    return C.row_count_audit(SourceSet(spark, root))


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every order from the order change feed."""
    return L.order_current_state(SourceSet(spark, root))


def line_measures(spark: SparkSession, root: str) -> DataFrame:
    """Money measures of every line of a known order."""
    return L.line_measures_report(SourceSet(spark, root))


def late_order_changes(spark: SparkSession, root: str, mark: _dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Order state changes an incremental load dated at ``mark`` would skip."""
    return L.late_order_changes(SourceSet(spark, root), mark)


# validation and integrity ---------------------------------------------------
def validate_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_keys(SourceSet(spark, root))


def validate_domains(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_domains(SourceSet(spark, root))


def validate_ranges(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_ranges(SourceSet(spark, root))


def validate_references(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_references(SourceSet(spark, root))


def validate_lengths(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_lengths(SourceSet(spark, root))


def validate_not_null(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_not_null(SourceSet(spark, root))


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.load_rejects(_wh(spark, root))


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    return C.scd2_history_check(_wh(spark, root))


def warehouse_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.warehouse_foreign_keys(_wh(spark, root))


# loads ----------------------------------------------------------------------
def warehouse_full_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the whole warehouse into ``warehouse`` (a new shared folder by default)
    and return the rows stored per table."""
    target = warehouse or fresh_folder(spark, "warehouse")
    return L.full_load(_wh(spark, root), target)


def customer_data_erasure(spark: SparkSession, root: str, cutoff: _dt.date = _dt.date(2023, 12, 31),
                          warehouse: str | None = None) -> DataFrame:
    """Remove the personal data of private customers without an order after ``cutoff``; return the customer dimension."""
    return E.erase_customers(SourceSet(spark, root), warehouse or fresh_folder(spark, "warehouse"), cutoff)


def incremental_sales_load(spark: SparkSession, root: str, mark: _dt.datetime = DEFAULT_MARK,
                           warehouse: str | None = None) -> DataFrame:
    """Load the warehouse as of ``mark``, run the incremental sales load, return the merged fact."""
    target = warehouse or fresh_folder(spark, "warehouse")
    at_mark = I.prepare_prior_warehouse(spark, root, target, mark)
    I.incremental_sales_load(spark, SourceSet(spark, root), target, at_mark)
    return Warehouse.from_path(spark, target).fact_sales.select(*SALES_COLUMNS)


def backfill_sales_months(spark: SparkSession, root: str, first: int = 202401, last: int = 202406,
                          warehouse: str | None = None) -> DataFrame:
    """Bring the sales fact up to date from its mark, then repair the months ``first`` to ``last``; returns the fact."""
    target = warehouse or fresh_folder(spark, "warehouse")
    incremental_sales_load(spark, root, warehouse=target)
    I.backfill_sales(spark, SourceSet(spark, root), target, first, last)
    return Warehouse.from_path(spark, target).fact_sales.select(*SALES_COLUMNS)


def _incremental_fact(spark: SparkSession, root: str, fact: str, mark: _dt.datetime, warehouse: str | None) -> DataFrame:
    """Load one fact as of ``mark``, run its incremental load, return the merged fact."""
    target = warehouse or fresh_folder(spark, "warehouse")
    I.store_prior_fact(spark, root, target, fact, mark)
    I.incremental_load(spark, SourceSet(spark, root), target, [fact])
    return Warehouse.from_path(spark, target).table(fact)


def incremental_inventory_load(spark: SparkSession, root: str, mark: _dt.datetime = FACTS_MARK,
                               warehouse: str | None = None) -> DataFrame:
    """The inventory fact of ``mark`` with all movements since, bound to the product version of their date."""
    return _incremental_fact(spark, root, "fact_inventory", mark, warehouse).select(*INVENTORY_COLUMNS)


def incremental_shipments_load(spark: SparkSession, root: str, mark: _dt.datetime = FACTS_MARK,
                               warehouse: str | None = None) -> DataFrame:
    """The shipment fact of ``mark`` with all shipments and deliveries since."""
    return _incremental_fact(spark, root, "fact_shipments", mark, warehouse).select(*SHIPMENT_COLUMNS)


def incremental_payments_load(spark: SparkSession, root: str, mark: _dt.datetime = FACTS_MARK,
                              warehouse: str | None = None) -> DataFrame:
    """The payment fact of ``mark`` with all payments since, bound to the customer version of their date."""
    return _incremental_fact(spark, root, "fact_payments", mark, warehouse).select(*PAYMENT_COLUMNS)


def incremental_commissions_load(spark: SparkSession, root: str, mark: _dt.datetime = FACTS_MARK,
                                 warehouse: str | None = None) -> DataFrame:
    """The commission fact of ``mark`` with all commissions since, bound to the employee version of their date."""
    return _incremental_fact(spark, root, "fact_commissions", mark, warehouse).select(*COMMISSION_COLUMNS)


def incremental_warehouse_load(spark: SparkSession, root: str, sales_mark: _dt.datetime = DEFAULT_MARK,
                               mark: _dt.datetime = FACTS_MARK, warehouse: str | None = None) -> DataFrame:
    """Bring all five facts up to date from their marks; returns what each load did."""
    target = warehouse or fresh_folder(spark, "warehouse")
    for fact in FACTS:
        I.store_prior_fact(spark, root, target, fact, sales_mark if fact == "fact_sales" else mark)
    done = I.incremental_load(spark, SourceSet(spark, root), target)
    return spark.createDataFrame(done, "fact_name string, prior_rows long, inserted long, matched long, total_rows long")


def stream_sales_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the order lines and order states into the sales fact; return the fact."""
    return S.stream_sales_load(spark, root, target or fresh_folder(spark, "sales-stream"))


def compact_sales_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the streamed sales fact with one row per line; return its months."""
    return S.compact_sales_stream(spark, root, target or fresh_folder(spark, "sales-stream"))
