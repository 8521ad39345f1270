"""Fact builders: one function per fact table.

Each returns the fact rows for the full source tables; the load jobs in
:mod:`starloom.plans.loads` insert them idempotently into stored facts.
Rows whose lookups fail are dropped here; :mod:`starloom.plans.checks`
reports them as rejects with the first failed lookup.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_key_or_unknown, days_between
from starloom.functions.money import dec, zero_money, line_measures
from starloom.operators.lookups import lookup_as_of, lookup_current, lookup_period, lookup_with_fallback

SALES_COLUMNS = [
    "line_id", "order_id", "date_key", "product_id", "product_version", "customer_id",
    "customer_version", "employee_id", "employee_version", "channel", "tax_type", "tax_pct",
    "order_status", "quantity", "unit_price", "discount_pct", "gross", "discount", "net", "tax",
    "total", "line_cost", "line_margin",
]
INVENTORY_COLUMNS = ["move_id", "date_key", "product_id", "product_version", "supplier_id", "location",
                     "move_type", "reference", "quantity", "stock_after", "unit_cost", "total_cost"]
SHIPMENT_COLUMNS = ["shipment_id", "order_id", "dispatch_key", "estimated_key", "delivered_key",
                    "customer_id", "customer_version", "carrier_id", "status", "dest_province", "dest_city",
                    "freight", "weight_kg", "transit_days", "late_days", "customs_cost", "customs_hours",
                    "total_logistics_cost"]
PAYMENT_COLUMNS = ["payment_id", "invoice_id", "order_id", "invoice_no", "paid_key", "issued_key", "due_key",
                   "customer_id", "customer_version", "tax_type", "tax_pct", "method", "invoice_status",
                   "amount", "invoice_gross", "invoice_tax", "invoice_total", "days_to_pay"]
COMMISSION_COLUMNS = ["commission_id", "date_key", "employee_id", "employee_version", "order_id", "amount",
                      "rate_pct", "quarter_target"]



# Attaches a member's version to rows, as lookup_current does: (rows, dimension, key, name of the version, extra columns).
Binding = Callable[..., DataFrame]


def exempt_member() -> dict:
    """The fallback tax member ('EXENTO', 0.00)."""
    return {"tax_type": F.lit("EXENTO"), "tax_pct": F.lit(Decimal("0.00")).cast(dec(5))}


# Order columns the sales facts carry.
ORDER_COLS = ["customer_id", "employee_id", "order_date", "status", "channel", "discount_pct"]


def lines_of_bound_orders(lines: DataFrame, orders: DataFrame, customer: DataFrame, employee: DataFrame,
                          bind: Binding) -> DataFrame:
    """Distinct lines joined to their order's current state and to its customer's and employee's version.

    Lines whose order, customer or employee is unknown drop. Orders are bound before their
    lines join them: they are fewer and narrower, so that a dimension too big to broadcast
    costs a shuffle of the orders and none of the lines. ``bind`` is one of the inner lookups,
    called with (rows, dimension, key, name of the version).
    """
    o = orders.select("order_id", "customer_id", "employee_id", "order_date",
                      F.col("status").alias("order_status"), "channel", "discount_pct")
    o = bind(o, customer, "customer_id", "customer_version")
    o = bind(o, employee, "employee_id", "employee_version")
    return lines.join(o, on="order_id", how="inner")


def on_order_date(df: DataFrame, dim: DataFrame, key: str, version_as: str, extra: dict[str, str] | None = None) -> DataFrame:
    """Attach the version valid on the order date; rows without one drop."""
    return lookup_as_of(df, dim, key, "order_date", version_as, extra)


def sales_tax_member(df: DataFrame, tax: DataFrame) -> DataFrame:
    """Tax member of a sales line: ('IPSI', line rate) when listed, else ('EXENTO', 0)."""
    return lookup_with_fallback(df, tax, {"tax_type": F.lit("IPSI"), "tax_pct": F.col("tax_rate_pct")},
                                exempt_member())


def sales_measures(df: DataFrame, unit_cost_col: str = "unit_cost") -> DataFrame:
    """The seven money measures, the date key and the discount as applied (NULL counts 0)."""
    m = line_measures("quantity", "unit_price", "discount_pct", "tax_rate_pct", unit_cost_col)
    m.pop("net_unrounded")
    return (df.withColumns(m).withColumn("date_key", date_key("order_date"))
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), zero_money()).cast(dec(5))))


def fact_sales(lines: DataFrame, orders: DataFrame, product: DataFrame, customer: DataFrame,
               employee: DataFrame, tax: DataFrame) -> DataFrame:
    """Sales-line fact bound to the current dimension versions.

    One row per distinct line whose order, product, customer and employee
    all resolve; the line keeps the order's status, channel and discount.
    """
    x = lines_of_bound_orders(lines, orders, customer, employee, lookup_current)
    x = lookup_current(x, product, "product_id", "product_version", {"unit_cost": "unit_cost"})
    return sales_measures(sales_tax_member(x, tax)).select(*SALES_COLUMNS)


def fact_sales_as_of(lines: DataFrame, orders: DataFrame, product: DataFrame, customer: DataFrame,
                     employee: DataFrame, tax: DataFrame) -> DataFrame:
    """Sales-line fact bound to the versions valid on each order date.

    Cost comes from the bound product version. Lines dated outside every
    version of a member (e.g. before its first extract) are dropped.
    """
    x = lines_of_bound_orders(lines, orders, customer, employee, on_order_date)
    x = on_order_date(x, product, "product_id", "product_version", {"unit_cost": "unit_cost"})
    return sales_measures(sales_tax_member(x, tax)).select(*SALES_COLUMNS)


def fact_inventory(moves: DataFrame, product: DataFrame, supplier: DataFrame, location: DataFrame,
                   stock: DataFrame, bind: Binding = lookup_current) -> DataFrame:
    """Inventory fact: one row per movement of a known product at a listed warehouse.

    ``stock_after`` is the product's stock at that warehouse in its latest
    extract (stock at extract time, not after the movement).
    """
    x = bind(moves, product, "product_id", "product_version",
             {"unit_cost": "unit_cost", "supplier_id": "_cost_supplier"})
    x = x.join(F.broadcast(location.select("location")), on="location", how="inner")
    known = supplier.select(F.col("supplier_id").alias("_known_supplier"))
    x = x.join(known, x["_cost_supplier"] == known["_known_supplier"], "left")
    levels = stock.groupBy("product_id", "location").agg(F.max("quantity").alias("stock_after"))
    x = x.join(levels, on=["product_id", "location"], how="left")
    return x.select(
        "move_id", date_key("move_date").alias("date_key"), "product_id", "product_version",
        F.col("_known_supplier").alias("supplier_id"), "location", "move_type", "reference", "quantity",
        "stock_after", "unit_cost",
        F.coalesce((F.col("quantity") * F.col("unit_cost")).cast(dec(12)), zero_money().cast(dec(12)))
        .alias("total_cost"),
    ).select(*INVENTORY_COLUMNS)


def fact_shipments(shipments: DataFrame, orders: DataFrame, customer: DataFrame,
                   carrier: DataFrame, bind: Binding = lookup_current) -> DataFrame:
    """Shipment fact with dispatch, estimated and delivery date roles.

    Only the customs declaration with the lowest id counts (``array_min`` on
    the declaration structs, whose first field is the id); missing cost or
    hours count as 0.
    """
    o = orders.select("order_id", "customer_id")
    x = shipments.join(o, on="order_id", how="inner")
    x = bind(x, customer, "customer_id", "customer_version")
    x = x.join(carrier.select("carrier_id"), on="carrier_id", how="inner")
    first = F.array_min("customs")
    customs_cost = F.coalesce(first.getField("cost"), zero_money()).cast(dec(10))
    customs_hours = F.coalesce(first.getField("hold_hours"), zero_money()).cast(dec(6))
    return x.select(
        "shipment_id", "order_id",
        date_key("dispatched_on").alias("dispatch_key"),
        date_key("estimated_on").alias("estimated_key"),
        date_key_or_unknown("delivered_on").alias("delivered_key"),
        "customer_id", "customer_version", "carrier_id", "status", "dest_province", "dest_city",
        "freight", "weight_kg",
        days_between("delivered_on", "dispatched_on").alias("transit_days"),
        days_between("delivered_on", "estimated_on").alias("late_days"),
        customs_cost.alias("customs_cost"), customs_hours.alias("customs_hours"),
        (F.col("freight") + customs_cost).cast(dec(12)).alias("total_logistics_cost"),
    )


def fact_payments(payments: DataFrame, invoices: DataFrame, customer: DataFrame,
                  tax: DataFrame, bind: Binding = lookup_current) -> DataFrame:
    """Payment fact: each payment with its invoice, the invoice's customer and tax member.

    Invoice amounts repeat on every payment of the invoice; never sum them.
    """
    inv = invoices.select("invoice_id", "order_id", "invoice_no", "issued_on", "due_on", "customer_id",
                          F.col("tax_type").alias("_inv_type"), F.col("tax_pct").alias("_inv_pct"),
                          F.col("status").alias("invoice_status"), F.col("gross").alias("invoice_gross"),
                          F.col("tax_amount").alias("invoice_tax"), F.col("total").alias("invoice_total"))
    x = payments.join(inv, on="invoice_id", how="inner")
    x = bind(x, customer, "customer_id", "customer_version")
    x = lookup_with_fallback(x, tax, {"tax_type": F.col("_inv_type"), "tax_pct": F.col("_inv_pct")}, exempt_member())
    return x.select(
        "payment_id", "invoice_id", "order_id", "invoice_no",
        date_key("paid_on").alias("paid_key"), date_key("issued_on").alias("issued_key"),
        date_key("due_on").alias("due_key"), "customer_id", "customer_version", "tax_type", "tax_pct",
        "method", "invoice_status", "amount", "invoice_gross", "invoice_tax", "invoice_total",
        days_between("paid_on", "issued_on").alias("days_to_pay"),
    )


def fact_commissions(commissions: DataFrame, employee: DataFrame, targets: DataFrame,
                     bind: Binding = lookup_current) -> DataFrame:
    """Commission fact with the current employee version and its quarter's target.

    Amount and rate are copied as recorded. The target repeats on every
    commission of the quarter; never sum it.
    """
    x = bind(commissions, employee, "employee_id", "employee_version")
    per_quarter = targets.groupBy("employee_id", "year", "quarter").agg(F.max("amount").alias("amount"))
    x = lookup_period(x, per_quarter, "employee_id", "commission_date", "amount", "quarter_target")
    return x.select(
        "commission_id", date_key("commission_date").alias("date_key"), "employee_id", "employee_version",
        "order_id", "amount", "rate_pct", "quarter_target",
    )
