"""Business reports over the star and snowflake layouts.

Every report aggregates the fact to the grain of the dimension key it needs
*before* joining the dimension (sums and counts distribute over a
many-to-one join), so the large side never shuffles by a dimension key and
the dimension joins touch one row per key instead of one per fact row.

Reports that pair two facts (sales lines with shipments, commissions or
stock movements) reproduce the pairing exactly, counting a line once per
partner row, but without building the pairs: each side is aggregated to the
shared key, then its sums are multiplied by the other side's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import dec, percent
from starloom.plans.warehouse import Warehouse

D22 = dec(22, 2)


def _desc_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _sum(c: str, alias: str, out=D22) -> Column:
    return F.sum(c).cast(out).alias(alias)


def _mean_of(total: Column, count: Column) -> Column:
    """Exact mean from a sum and a count, rounded to 2 places (NULL on no values)."""
    return F.round(F.try_divide(total.cast(dec(28, 2)), count), 2).cast(dec(18, 2))


# --------------------------------------------------------------------------
# Calendar roll-up and drill-down


def _net_by_date_key(wh: Warehouse) -> DataFrame:
    return wh.fact_sales.groupBy("date_key").agg(F.sum("net").alias("net"))


def _calendar(wh: Warehouse) -> DataFrame:
    """The calendar is a fixed-size dimension (a row per day), safe to broadcast."""
    return F.broadcast(wh.date_dimension.select("date_key", "year", "quarter", "month", "iso_weekday"))


def revenue_by_year(wh: Warehouse) -> DataFrame:
    """Roll-up: net revenue per calendar year of the sales fact, by year."""
    j = _net_by_date_key(wh).join(_calendar(wh), "date_key")
    return j.groupBy("year").agg(_sum("net", "total_net")).orderBy("year")


def revenue_by_quarter(wh: Warehouse) -> DataFrame:
    """Drill-down: net revenue per year and quarter; quarters add up to years."""
    j = _net_by_date_key(wh).join(_calendar(wh), "date_key")
    return j.groupBy("year", "quarter").agg(_sum("net", "total_net")).orderBy("year", "quarter")


# --------------------------------------------------------------------------
# Category and tax


def _sales_by_product_version(wh: Warehouse, *extra: str) -> DataFrame:
    return wh.fact_sales.groupBy("product_id", "product_version", *extra).agg(
        F.sum("net").alias("net"), F.sum("line_cost").alias("cost"),
        F.sum("line_margin").alias("margin"), F.sum("quantity").alias("units"))


def _star_category(wh: Warehouse) -> DataFrame:
    return wh.dim_product.select("product_id", F.col("version").alias("product_version"), "category",
                                 F.col("name").alias("product"), F.col("supplier_name").alias("supplier"),
                                 F.col("supplier_country").alias("country"))


def _snowflake_category(wh: Warehouse) -> DataFrame:
    cat = wh.dim_category.select("category_id", F.col("name").alias("category"))
    return wh.dim_product_snowflake.select(
        "product_id", F.col("version").alias("product_version"), "category_id", "supplier_id",
        F.col("name").alias("product")).join(cat, "category_id", "inner")


def _margin_report(pv: DataFrame, products: DataFrame) -> DataFrame:
    j = pv.join(products, ["product_id", "product_version"], "inner")
    return (j.groupBy("category", "tax_type")
            .agg(_sum("net", "net"), _sum("cost", "cost"), _sum("margin", "margin"))
            .orderBy("category", "tax_type"))


def margin_by_category_tax(wh: Warehouse) -> DataFrame:
    """Net revenue, cost and margin per product category and tax type (star)."""
    return _margin_report(_sales_by_product_version(wh, "tax_type"), _star_category(wh))


def margin_by_category_tax_snowflake(wh: Warehouse) -> DataFrame:
    """The category-and-tax margin report through the category sub-dimension (latest names)."""
    return _margin_report(_sales_by_product_version(wh, "tax_type"), _snowflake_category(wh))


def _margin_pct_report(pv: DataFrame, products: DataFrame, wh: Warehouse) -> DataFrame:
    tax = F.broadcast(wh.dim_tax.select("tax_type", "tax_pct", "territory"))
    j = pv.join(products, ["product_id", "product_version"], "inner").join(tax, ["tax_type", "tax_pct"], "left")
    agg = j.groupBy("category", "tax_type", "territory").agg(
        _sum("net", "net"), _sum("cost", "cost"), _sum("margin", "margin"))
    return agg.withColumn("margin_pct", percent("margin", "net")).orderBy("category", "tax_type", "territory")


def margin_pct_by_category_tax(wh: Warehouse) -> DataFrame:
    """Category, tax type and territory with margin as a percentage of net revenue (star)."""
    return _margin_pct_report(_sales_by_product_version(wh, "tax_type", "tax_pct"), _star_category(wh), wh)


def margin_pct_by_category_tax_snowflake(wh: Warehouse) -> DataFrame:
    """The margin-percentage report through the category sub-dimension."""
    return _margin_pct_report(_sales_by_product_version(wh, "tax_type", "tax_pct"),
                              _snowflake_category(wh), wh)


def sales_by_category(wh: Warehouse) -> DataFrame:
    """Net revenue per category of the bound product versions, largest first."""
    j = _sales_by_product_version(wh).join(_star_category(wh), ["product_id", "product_version"])
    return j.groupBy("category").agg(_sum("net", "total_net")).orderBy(_desc_first("total_net"))


def sales_by_category_snowflake(wh: Warehouse) -> DataFrame:
    """Net revenue per category through the category sub-dimension, largest first."""
    j = _sales_by_product_version(wh).join(_snowflake_category(wh), ["product_id", "product_version"])
    return j.groupBy("category").agg(_sum("net", "total_net")).orderBy(_desc_first("total_net"))


def units_by_supplier_product(wh: Warehouse) -> DataFrame:
    """Units sold per supplier, supplier country and product; products without supplier kept."""
    j = _sales_by_product_version(wh).join(_star_category(wh), ["product_id", "product_version"])
    return (j.groupBy("supplier", "country", "product").agg(F.sum("units").cast("long").alias("units"))
            .orderBy(_desc_first("units")))


def units_by_supplier_product_snowflake(wh: Warehouse) -> DataFrame:
    """Units per supplier (latest type-1 values) through the supplier link; no supplier, no row."""
    sup = wh.dim_supplier.select("supplier_id", F.col("name").alias("supplier"), "country")
    prod = wh.dim_product_snowflake.select("product_id", F.col("version").alias("product_version"),
                                           "supplier_id", F.col("name").alias("product"))
    j = (_sales_by_product_version(wh).join(prod, ["product_id", "product_version"])
         .join(sup, "supplier_id", "inner"))
    return (j.groupBy("supplier", "country", "product").agg(F.sum("units").cast("long").alias("units"))
            .orderBy(_desc_first("units")))


# --------------------------------------------------------------------------
# Carriers


def _shipments_by_carrier(wh: Warehouse) -> DataFrame:
    return wh.fact_shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("customs_hours").alias("hours"),
        F.sum("total_logistics_cost").alias("cost"),
        F.sum("late_days").alias("late"), F.count("late_days").alias("n_late"))


def _carrier_groups(wh: Warehouse) -> DataFrame:
    car = wh.dim_carrier.select("carrier_id", F.col("name").alias("carrier"), "service_type")
    return (_shipments_by_carrier(wh).join(car, "carrier_id")
            .groupBy("carrier", "service_type")
            .agg(F.sum("n").alias("n"), F.sum("hours").alias("hours"), F.sum("cost").alias("cost"),
                 F.sum("late").alias("late"), F.sum("n_late").alias("n_late")))


def customs_delay_by_carrier(wh: Warehouse) -> DataFrame:
    """Shipments, mean customs hold hours and mean logistics cost per carrier and service."""
    g = _carrier_groups(wh)
    return g.select("carrier", "service_type", F.col("n").cast("long").alias("shipments"),
                    _mean_of(F.col("hours"), F.col("n")).alias("avg_hold_hours"),
                    _mean_of(F.col("cost"), F.col("n")).alias("avg_logistics_cost")
                    ).orderBy(_desc_first("avg_hold_hours"))


def carrier_lateness(wh: Warehouse) -> DataFrame:
    """The customs-delay report plus mean days late over delivered shipments."""
    g = _carrier_groups(wh)
    return g.select("carrier", "service_type", F.col("n").cast("long").alias("shipments"),
                    _mean_of(F.col("hours"), F.col("n")).alias("avg_hold_hours"),
                    _mean_of(F.col("cost"), F.col("n")).alias("avg_logistics_cost"),
                    _mean_of(F.col("late"), F.col("n_late")).alias("avg_late_days")
                    ).orderBy(_desc_first("avg_hold_hours"))


# --------------------------------------------------------------------------
# Sales paired with shipments (line-level fan-out)


def in_own_tasks(sums: DataFrame) -> DataFrame:
    """Sums per order, shuffled once more by order.

    Lines, shipments and orders all lie by order, so that Spark would join and add them up in
    the same tasks, each holding the sorted rows and the sums of every step at once. After this
    shuffle, which moves one small row per order, every fact is read in tasks of its own.
    """
    return sums.hint("rebalance", "order_id")


def mark_orders(df: DataFrame, *groups: str) -> DataFrame:
    """Adds ``counts``, true on one row of every order in each group: counting those counts distinct orders.

    An order has several rows in a group when its lines were bound to several customer versions.
    Rows are sorted for it; a distinct count would hold two tables of all orders in a task's memory.
    """
    nth = F.row_number().over(Window.partitionBy("order_id", *groups).orderBy("customer_version"))
    return df.withColumn("counts", nth == 1)


def orders_with_shipments(wh: Warehouse, order_cols: list[str]) -> DataFrame:
    """Per sales order: its line sums and the sums of its shipments.

    ``n_lines`` and ``n_ship`` are the row counts of the two facts for the
    order; pairing every line with every shipment multiplies line sums by
    ``max(n_ship, 1)`` and shipment sums by ``n_lines``.
    """
    lines = wh.fact_sales.groupBy("order_id", *order_cols).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("net").alias("net"), F.sum("line_cost").alias("cost"),
        F.sum("line_margin").alias("margin"))
    ships = wh.fact_shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_ship"), F.sum("freight").alias("freight"),
        F.sum("total_logistics_cost").alias("logistics"))
    return in_own_tasks(lines).join(in_own_tasks(ships), "order_id", "left").withColumn("n_ship", F.coalesce("n_ship", F.lit(0)))


def _with_customer_province(wh: Warehouse, df: DataFrame) -> DataFrame:
    cust = wh.dim_customer.select("customer_id", F.col("version").alias("customer_version"), "province")
    return df.join(cust, ["customer_id", "customer_version"], "inner")


def _paired(df: DataFrame) -> DataFrame:
    m = F.greatest(F.col("n_ship"), F.lit(1))
    return df.select(
        "*",
        (F.col("net") * m).alias("p_net"), (F.col("cost") * m).alias("p_cost"),
        (F.col("margin") * m).alias("p_margin"),
        (F.col("freight") * F.col("n_lines")).alias("p_freight"),
        (F.col("n_lines") * F.col("n_ship")).alias("p_n_freight"),
        (F.col("n_lines") * m).alias("p_n"))


def sales_by_province(wh: Warehouse) -> DataFrame:
    """Orders, net, cost, margin and mean freight per customer province, lines paired with shipments."""
    per_order = _paired(_with_customer_province(
        wh, orders_with_shipments(wh, ["customer_id", "customer_version"])))
    return (mark_orders(per_order, "province").groupBy("province").agg(
        F.count_if("counts").alias("orders"), _sum("p_net", "net"), _sum("p_cost", "cost"),
        _sum("p_margin", "margin"),
        _mean_of(F.sum("p_freight"), F.sum("p_n_freight")).alias("avg_freight"))
        .orderBy(_desc_first("net")))


def net_margin_by_province(wh: Warehouse) -> DataFrame:
    """Province report with margin after freight; freight counts once per line, as paired."""
    per_order = _paired(_with_customer_province(
        wh, orders_with_shipments(wh, ["customer_id", "customer_version"])))
    agg = mark_orders(per_order, "province").groupBy("province").agg(
        F.count_if("counts").alias("orders"), _sum("p_net", "net"), _sum("p_margin", "margin"),
        _mean_of(F.sum("p_freight"), F.sum("p_n_freight")).alias("avg_freight"),
        F.sum("p_margin").alias("_m"), F.sum("p_freight").alias("_f"))
    net_margin = F.round(F.col("_m") - F.coalesce(F.col("_f"), F.lit(0)), 2).cast(D22)
    return (agg.withColumn("net_margin", net_margin).drop("_m", "_f").orderBy(_desc_first("net")))


DISCOUNT_BANDS = ("Sin descuento", "< 5%", "5-10%", ">= 10%")


def discount_band(d: Column) -> Column:
    """Band of a discount percent: 0, below 5, below 10, otherwise."""
    return (F.when(d == 0, F.lit(DISCOUNT_BANDS[0])).when(d < 5, F.lit(DISCOUNT_BANDS[1]))
            .when(d < 10, F.lit(DISCOUNT_BANDS[2])).otherwise(F.lit(DISCOUNT_BANDS[3])))


def discount_impact(wh: Warehouse, home_province: str = "Ceuta") -> DataFrame:
    """Outside the home province: per channel, discount band and province, lines paired with shipments.

    NULL provinces drop with the home province (exact text comparison).
    """
    per_order = _paired(_with_customer_province(
        wh, orders_with_shipments(wh, ["customer_id", "customer_version", "channel", "discount_pct"])))
    per_order = per_order.filter(F.col("province") != F.lit(home_province))
    groups = ["channel", "band", "province"]
    agg = mark_orders(per_order.withColumn("band", discount_band(F.col("discount_pct"))), *groups).groupBy(*groups).agg(
        F.count_if("counts").alias("orders"),
        _mean_of(F.sum(F.col("discount_pct") * F.col("p_n")), F.sum("p_n")).alias("avg_discount"),
        _sum("p_net", "net"), _sum("p_margin", "margin"),
        _mean_of(F.sum("p_freight"), F.sum("p_n_freight")).alias("avg_freight"),
        F.sum("p_margin").alias("_m"), F.sum("p_freight").alias("_f"))
    net_margin = F.round(F.col("_m") - F.coalesce(F.col("_f"), F.lit(0)), 2).cast(D22)
    return agg.withColumn("net_margin", net_margin).drop("_m", "_f").orderBy("province", "band")


# --------------------------------------------------------------------------
# Employees paired with commissions


def employee_ranking(wh: Warehouse) -> DataFrame:
    """Per employee name and territory: orders, net, commissions and commission rate (star).

    Each sales line pairs with every commission of the same employee version
    and order, so a commission counts once per line; namesakes merge.
    """
    keys = ["employee_id", "employee_version", "order_id"]
    lines = wh.fact_sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net").alias("net"))
    comm = wh.fact_commissions.filter(F.col("order_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_comm"), F.sum("amount").alias("amount"))
    j = lines.join(comm, keys, "left")
    emp = wh.dim_employee.select("employee_id", F.col("version").alias("employee_version"),
                                 F.col("full_name").alias("employee"), "territory")
    j = j.join(emp, ["employee_id", "employee_version"], "inner")
    m = F.greatest(F.coalesce(F.col("n_comm"), F.lit(0)), F.lit(1))
    agg = j.groupBy("employee", "territory").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.col("net") * m).cast(D22).alias("net"),
        F.sum(F.col("amount") * F.col("n_lines")).cast(D22).alias("commissions"))
    return agg.withColumn("commission_pct", percent("commissions", "net")).orderBy(_desc_first("net"))


# --------------------------------------------------------------------------
# Stock turnover (sales paired with movements of the same product version)


def inventory_turnover(wh: Warehouse, n: int = 20, nulls_last: bool = False) -> DataFrame:
    """Top ``n`` products by units sold over units received, pairing sales and movements.

    Pairs are on (product_id, product_version): sales sums are multiplied by
    the version's movement count and movement sums by its sales count. Ties
    break on category and product so the top ``n`` is deterministic.
    """
    keys = ["product_id", "product_version"]
    sales = wh.fact_sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sales"),
                                             F.sum("quantity").alias("qty"))
    moves = wh.fact_inventory.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.sum(F.when(F.col("move_type") == "entrada", F.col("quantity"))).alias("inb"),
        F.sum(F.when(F.col("move_type") == "salida", F.col("quantity"))).alias("outb"))
    j = sales.join(moves, keys, "left").join(_star_category(wh), keys, "inner")
    m = F.greatest(F.coalesce(F.col("n_moves"), F.lit(0)), F.lit(1))
    agg = j.groupBy("category", "product").agg(
        F.sum(F.col("qty") * m).cast("long").alias("sold"),
        F.sum(F.col("inb") * F.col("n_sales")).cast("long").alias("inbound"),
        F.sum(F.col("outb") * F.col("n_sales")).cast("long").alias("outbound"))
    ratio = F.col("turnover_pct").desc_nulls_last() if nulls_last else _desc_first("turnover_pct")
    return (agg.filter(F.col("sold") > 0)
            .withColumn("turnover_pct", percent("sold", "inbound", dec(20, 2)))
            .orderBy(ratio, "category", "product").limit(n))
