"""Orders from placing to payment, and what each of their lines earned in the end."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, days_between
from starloom.functions.money import dec, percent
from starloom.operators.running import sums_before
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet

D12, D22, WHOLE = dec(12), dec(22), dec(38, 0)
FILED_TAXES = ["IVA", "IPSI"]
VOID = "anulada"


def _money(column: Column | str, to: object = D22) -> Column:
    """An amount, 0.00 where there is none."""
    return F.coalesce(column, F.lit(0)).cast(to)


def carried(cost: Column, part: Column, whole: Column) -> Column:
    """``cost * part / whole`` to the cent, half away from zero, by whole numbers only; part and whole are not negative."""
    cents, part, whole = ((c * 100).cast(WHOLE) for c in (F.abs(cost), part, whole))
    doubled = (2 * cents * part).cast(WHOLE) + whole
    rounded = F.call_function("div", doubled, (2 * whole).cast(WHOLE))
    return (F.signum(cost).cast("int") * rounded.cast(dec(20, 0)) * F.lit(0.01).cast(dec(3))).cast(D12)


def landed_line_margin(wh: Warehouse) -> DataFrame:
    """Margin of every sales line after its share of the order's freight and customs cost.

    Costs are spread in proportion to gross (a negative one counts as 0). A line's share is
    what all lines up to it carry, rounded, minus what those before it carry, so the shares
    of an order always sum to its cost. Without any gross, the order's first line pays all.
    """
    lines = wh.fact_sales.select("line_id", "order_id", "product_id", "net", "line_margin",
                                 F.greatest("gross", F.lit(0).cast(D12)).alias("weight"))
    costs = wh.fact_shipments.groupBy("order_id").agg(F.sum("freight").alias("freight"), F.sum("customs_cost").alias("customs"))
    orders = lines.groupBy("order_id").agg(F.sum("weight").alias("whole")).join(costs, "order_id", "left")
    lines = sums_before(lines, ["order_id"], ["line_id"], {"before": F.col("weight"), "lines_before": F.lit(1)}).join(orders, "order_id")

    def share(cost: str) -> Column:
        amount, before = _money(cost), F.col("before").cast(D22)
        upto = before + F.col("weight")
        spread = carried(amount, upto, F.col("whole")) - carried(amount, before, F.col("whole"))
        return F.when(F.col("whole") > 0, spread).when(F.col("lines_before") == 0, amount).otherwise(F.lit(0)).cast(D12)

    shares = lines.withColumns({"freight_share": share("freight"), "customs_share": share("customs")})
    return shares.select("line_id", "order_id", "product_id", "net", "line_margin", "freight_share", "customs_share",
                         (F.col("line_margin") - F.col("freight_share") - F.col("customs_share")).cast(D12).alias("landed_margin"))


def settled_on(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Adds to invoices the first day by whose end their payments reach the total; NULL while they do not.

    Payments are summed per day first, so an invoice's running sum is over days.
    """
    by_day = payments.groupBy("invoice_id", "paid_on").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("invoice_id").orderBy("paid_on").rowsBetween(Window.unboundedPreceding, 0)
    reached = by_day.withColumn("so_far", F.sum("amount").over(so_far)).join(invoices.select("invoice_id", "total"), "invoice_id") \
        .filter(F.col("so_far") >= F.col("total")).groupBy("invoice_id").agg(F.min("paid_on").alias("settled_on"))
    return invoices.join(reached, "invoice_id", "left")


def order_lifecycle(src: SourceSet) -> DataFrame:
    """When every order was placed, dispatched, cleared, delivered, invoiced and fully paid.

    Clearance, delivery and payment take the latest date, and stay open while any of the
    order's declarations, shipments or invoices is.
    """
    def once_all(column: str) -> Column:
        return F.when(F.count(F.lit(1)) == F.count(column), F.max(column))

    released = F.transform("customs", lambda c: c["released_on"])
    shipments = src.table("shipments").select(
        "order_id", "dispatched_on", "delivered_on", F.array_max(released).alias("released_on"),
        F.exists(released, lambda day: day.isNull()).alias("held"))
    shipped = shipments.groupBy("order_id").agg(
        F.min("dispatched_on").alias("dispatched_on"), once_all("delivered_on").alias("delivered_on"),
        F.when(~F.coalesce(F.bool_or("held"), F.lit(False)), F.max("released_on")).alias("cleared_on"))
    invoices = settled_on(src.table("invoices").select("invoice_id", "order_id", "issued_on", "total"),
                          src.table("payments").select("invoice_id", "paid_on", "amount"))
    billed = invoices.groupBy("order_id").agg(F.min("issued_on").alias("invoiced_on"), once_all("settled_on").alias("paid_on"))
    orders = src.orders_with("status", "order_date").select("order_id", "status", F.col("order_date").alias("ordered_on"))
    return orders.join(shipped, "order_id", "left").join(billed, "order_id", "left").select(
        "order_id", "status", "ordered_on", "dispatched_on", "cleared_on", "delivered_on", "invoiced_on", "paid_on",
        days_between("delivered_on", "ordered_on").alias("days_to_deliver"), days_between("paid_on", "ordered_on").alias("days_to_cash"))


def product_sales_growth(wh: Warehouse, start: _dt.date, end: _dt.date) -> DataFrame:
    """Units, net revenue and margin per product from ``start`` to ``end``, against the same days one year earlier.

    A stored fact is read in the months of both periods only.
    """
    def year_before(day: _dt.date) -> _dt.date:
        return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)

    earlier = year_before(start), year_before(end)
    lines = wh.sales_between([(start, end), earlier]).select("product_id", "date_key", "quantity", "net", "line_margin")
    parts = {}
    for suffix, (first, last) in {"": (start, end), "_before": earlier}.items():
        inside = F.col("date_key").between(date_key(F.lit(first)), date_key(F.lit(last)))
        parts |= {f"units{suffix}": F.sum(F.when(inside, F.col("quantity"))), f"net{suffix}": F.sum(F.when(inside, F.col("net"))),
                  f"margin{suffix}": F.sum(F.when(inside, F.col("line_margin")))}
    sums = lines.groupBy("product_id").agg(*[_money(total, "long" if name.startswith("units") else D22).alias(name)
                                             for name, total in parts.items()])
    names = wh.dim_product.filter("is_current").select("product_id", F.col("name").alias("product"), "category")
    growth = F.when(F.col("net_before") > 0, percent(F.col("net") - F.col("net_before"), "net_before", dec(20), D22))
    return sums.join(names, "product_id", "left").select("product_id", "product", "category", *parts, growth.alias("growth_pct"))


def quarterly_tax_filings(src: SourceSet) -> DataFrame:
    """Invoices, taxable base and tax due per quarter and filed tax; void invoices are left out."""
    invoices = src.table("invoices").filter(F.col("tax_type").isin(FILED_TAXES) & (F.col("status") != VOID))
    period = F.concat(F.year("issued_on"), F.lit("-T"), F.quarter("issued_on"))
    return invoices.groupBy(period.alias("period"), "tax_type").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("gross").cast(dec(14)).alias("base"), F.sum("tax_amount").cast(dec(14)).alias("tax_due"))


def billing_reconciliation(src: SourceSet, line_nets: DataFrame) -> DataFrame:
    """What was ordered, invoiced and paid for every order; payments of unknown invoices form one row without order.

    ``line_nets`` holds order_id and net of all order lines. Void invoices are not billed, but their payments count.
    """
    invoices = src.table("invoices").select("invoice_id", "order_id", "gross", "total", "status")
    payments = src.table("payments").groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    valid = F.col("status") != VOID
    billed = invoices.join(payments, "invoice_id", "left").groupBy("order_id").agg(
        F.sum(F.when(valid, F.col("gross"))).alias("billed"), F.sum(F.when(valid, F.col("total"))).alias("due"), F.sum("paid").alias("paid"))
    ordered = line_nets.groupBy("order_id").agg(F.sum("net").alias("ordered"))
    orders = src.orders_with("status").select("order_id", "status").join(ordered, "order_id", "left").join(billed, "order_id", "full_outer")
    stray = payments.join(invoices.select("invoice_id"), "invoice_id", "left_anti").agg(F.sum("paid").alias("paid")).filter("paid IS NOT NULL")
    amounts = ["ordered", "billed", "due", "paid"]
    rows = orders.unionByName(stray, allowMissingColumns=True).select("order_id", "status", *[_money(c).alias(c) for c in amounts])
    return rows.withColumns({"billing_gap": (F.col("ordered") - F.col("billed")).cast(D22), "payment_gap": (F.col("due") - F.col("paid")).cast(D22)})


def receivables_aging(src: SourceSet, as_of: _dt.date) -> DataFrame:
    """What each customer owes on a day, by how long it has been overdue; overpaid invoices are credit."""
    day = F.lit(as_of)
    invoices = src.table("invoices").filter((F.col("issued_on") <= day) & (F.col("status") != VOID))
    paid = src.table("payments", F.col("paid_on") <= day).groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    owed = invoices.join(paid, "invoice_id", "left").withColumn("open", F.col("total") - F.coalesce("paid", F.lit(0))).filter("open <> 0")
    late, owing = days_between(day, "due_on"), F.col("open") > 0
    classes = {"not_due": late <= 0, "overdue_30": late.between(1, 30), "overdue_60": late.between(31, 60),
               "overdue_90": late.between(61, 90), "overdue_more": late > 90}
    sums = {name: _money(F.sum(F.when(owing & inside, F.col("open")))) for name, inside in classes.items()}
    sums |= {"credit": _money(F.sum(F.when(~owing, F.col("open")))), "balance": F.sum("open").cast(D22)}
    return owed.groupBy("customer_id").agg(F.count_if(owing).alias("invoices"), F.min(F.when(owing, F.col("due_on"))).alias("oldest_due"),
                                           *[total.alias(name) for name, total in sums.items()])
