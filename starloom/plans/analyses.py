"""Hierarchy roll-ups and drill-across analyses.

Drill-across queries aggregate each fact on its own to a shared grain
(order, customer, employee or product), then join the aggregates, so every
fact row counts exactly once whatever the cardinality between facts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import dec, exact_mean, percent
from starloom.operators.running import sums_before
from starloom.plans import dimensions as dims
from starloom.plans.reports import D22, _calendar, _desc_first, discount_band, in_own_tasks, mark_orders
from starloom.plans.warehouse import Warehouse


def _zero() -> F.Column:
    return F.lit(Decimal("0.00")).cast(D22)


# --------------------------------------------------------------------------
# Hierarchy roll-ups


def revenue_rollup_calendar(wh: Warehouse) -> DataFrame:
    """Net revenue per month, quarter, year and in total, in one result (ROLLUP)."""
    by_day = wh.fact_sales.groupBy("date_key").agg(F.sum("net").alias("net"))
    j = by_day.join(_calendar(wh), "date_key")
    r = j.rollup("year", "quarter", "month").agg(F.sum("net").cast(D22).alias("net"),
                                                 F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return r.select(level.alias("level"), "year", "quarter", "month", "net")


def margin_rollup_product(wh: Warehouse) -> DataFrame:
    """Net revenue and margin per product, per category and in total (ROLLUP).

    The category is that of the bound product version, so a product whose
    versions sit in two categories appears under both; the product's name is
    taken from its current version.
    """
    pv = wh.fact_sales.groupBy("product_id", "product_version").agg(
        F.sum("net").alias("net"), F.sum("line_margin").alias("margin"))
    cat = wh.dim_product.select("product_id", F.col("version").alias("product_version"), "category")
    r = pv.join(cat, ["product_id", "product_version"]).rollup("category", "product_id").agg(
        F.sum("net").cast(D22).alias("net"), F.sum("margin").cast(D22).alias("margin"),
        F.grouping_id().alias("_g"))
    names = wh.dim_product.filter("is_current").select(F.col("product_id").alias("_pid"),
                                                       F.col("name").alias("product"))
    r = r.join(names, (r["product_id"] == names["_pid"]) & (r["_g"] == 0), "left")
    level = F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "category").otherwise("total")
    return r.select(level.alias("level"), "category", "product_id", "product", "net", "margin")


# --------------------------------------------------------------------------
# Drill-across


def _orders(wh: Warehouse, *cols: str) -> DataFrame:
    """Sales per order (with the order-level columns asked for)."""
    return wh.fact_sales.groupBy("order_id", *cols).agg(
        F.sum("net").alias("net"), F.sum("line_margin").alias("margin"))


def _shipments_per_order(wh: Warehouse) -> DataFrame:
    return wh.fact_shipments.groupBy("order_id").agg(
        F.sum("freight").alias("freight"), F.sum("total_logistics_cost").alias("logistics"))


def _with_shipments(wh: Warehouse, orders: DataFrame, *bound: str) -> DataFrame:
    """Sales per order with the costs of its shipments, which stand on one row of each order.

    Lines of one order can be bound to several customer versions, when some were
    loaded later; the row with the greatest values of ``bound`` then has the costs.
    """
    newest = Window.partitionBy("order_id").orderBy(*[F.col(c).desc() for c in ("customer_version", *bound)])
    costs = in_own_tasks(_shipments_per_order(wh))
    joined = in_own_tasks(orders).withColumn("_nth", F.row_number().over(newest)).join(costs, "order_id", "left")
    return joined.withColumns({c: F.when(F.col("_nth") == 1, F.col(c)) for c in ("freight", "logistics")}).drop("_nth")


def _province(wh: Warehouse, df: DataFrame) -> DataFrame:
    cust = wh.dim_customer.select("customer_id", F.col("version").alias("customer_version"), "province")
    return df.join(cust, ["customer_id", "customer_version"], "inner")


def customer_activity(wh: Warehouse) -> DataFrame:
    """Purchases, shipments and payments per customer, each fact aggregated on its own."""
    s = wh.fact_sales.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"),
                                                 F.sum("net").alias("net"))
    sh = wh.fact_shipments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shipments"),
                                                      F.sum("freight").alias("freight"))
    p = wh.fact_payments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"),
                                                    F.sum("amount").alias("paid"))
    j = s.join(sh, "customer_id", "full_outer").join(p, "customer_id", "full_outer")
    return j.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("net").cast(D22), _zero()).alias("net"),
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
        F.coalesce(F.col("freight").cast(D22), _zero()).alias("freight"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce(F.col("paid").cast(D22), _zero()).alias("paid"))


def customs_delay_by_weekday(wh: Warehouse) -> DataFrame:
    """Mean customs hold hours per carrier and ISO weekday of dispatch."""
    per_day = wh.fact_shipments.groupBy("carrier_id", "dispatch_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("customs_hours").alias("hours"))
    cal = _calendar(wh).select(F.col("date_key").alias("dispatch_key"), F.col("iso_weekday").alias("weekday"))
    car = wh.dim_carrier.select("carrier_id", F.col("name").alias("carrier"))
    j = per_day.join(cal, "dispatch_key").join(car, "carrier_id")
    agg = j.groupBy("carrier", "weekday").agg(F.sum("n").cast("long").alias("shipments"),
                                              F.sum("hours").alias("hours"))
    mean = F.round(F.try_divide(F.col("hours").cast(dec(28, 2)), F.col("shipments")), 2).cast(dec(18, 2))
    return agg.select("carrier", "weekday", "shipments", mean.alias("avg_hold_hours")).orderBy("carrier", "weekday")


def _year_quarter_of_key(key: str) -> list[F.Column]:
    month = (F.col(key) / 100).cast("int") % 100
    return [(F.col(key) / 10000).cast("int").alias("year"),
            ((month - 1) / 3 + 1).cast("int").alias("quarter")]


# Place of an employee without a percentage (target 0): after every other.
BELOW_ALL = Decimal(-10 ** 23)


def target_attainment(wh: Warehouse) -> DataFrame:
    """Sales and commissions against each quarterly target, ranked within the quarter."""
    targets = dims.latest_targets(wh.src).groupBy("employee_id", "year", "quarter").agg(
        F.max("amount").alias("target"))
    sales = wh.fact_sales.select("employee_id", *_year_quarter_of_key("date_key"), "net") \
        .groupBy("employee_id", "year", "quarter").agg(F.sum("net").alias("net"))
    comm = wh.fact_commissions.select("employee_id", *_year_quarter_of_key("date_key"), "amount") \
        .groupBy("employee_id", "year", "quarter").agg(F.sum("amount").alias("commissions"))
    keys = ["employee_id", "year", "quarter"]
    j = targets.join(sales, keys, "left").join(comm, keys, "left")
    j = j.select("employee_id", "year", "quarter", F.col("target").cast(dec(12, 2)).alias("target"),
                 F.coalesce(F.col("net").cast(D22), _zero()).alias("net"),
                 F.coalesce(F.col("commissions").cast(D22), _zero()).alias("commissions"))
    j = j.withColumn("attainment_pct", percent("net", "target", dec(20, 2)))
    # Ranks come from how many employees share each percentage, so that a quarter is never one task.
    j = j.withColumn("_place", F.coalesce((F.col("attainment_pct") * 100).cast(dec(24, 0)), F.lit(BELOW_ALL).cast(dec(24, 0))))
    tied = j.groupBy("year", "quarter", "_place").agg(F.count(F.lit(1)).alias("_n"))
    ahead = sums_before(tied, ["year", "quarter"], ["_place"], {"_ahead": F.col("_n")}, newest_first=True).drop("_n")
    return j.join(ahead, ["year", "quarter", "_place"]).select(
        *keys, "target", "net", "commissions", "attainment_pct", (F.col("_ahead") + 1).cast("int").alias("rnk"))


# Sign of each movement type in a stock balance; any other type counts 0.
STOCK_SIGNS = {"entrada": 1, "devolucion": 1, "salida": -1, "ajuste": 0}


# Consecutive move ids per chunk of the running-balance window: the largest
# number of rows one window partition can hold, whatever the key skew.
STOCK_CHUNK_IDS = 4096


def running_stock(wh: Warehouse, signs: dict[str, int] = STOCK_SIGNS,
                  chunk_ids: int = STOCK_CHUNK_IDS) -> DataFrame:
    """Balance after each movement, worked back from the latest listed stock.

    ``balance_after`` = current stock minus the signed quantities of all later
    movements of the same product and warehouse, ordered by (date, move_id).

    The suffix sum is computed in two levels. Moves are cut into chunks of
    (date, block of ``chunk_ids`` consecutive move ids), which keeps the
    (date, move_id) order; a window inside a chunk holds at most ``chunk_ids``
    rows, and a second window runs over the per-chunk totals of each product
    and warehouse (one row per chunk). A hot product therefore never puts its
    whole history, or even a whole busy day, into one window partition. Stock
    levels join the chunk totals, so that movements are shuffled by chunk only.
    """
    stock = dims.latest_stock(wh.src).groupBy("product_id", "location").agg(
        F.max("quantity").alias("stock_now"))
    sign = F.lit(0)
    for t, s in signs.items():
        sign = F.when(F.col("move_type") == t, F.lit(s)).otherwise(sign)
    pair = ["product_id", "location"]
    chunk = [*pair, "move_date", "_block"]
    moves = (wh.src.table("stock_moves").select("move_id", *pair, "move_date", "move_type", "quantity")
             .withColumn("signed_quantity", (sign * F.col("quantity")).cast("int"))
             .withColumn("_block", F.floor(F.col("move_id") / chunk_ids)))
    within = Window.partitionBy(*chunk).orderBy("move_id").rowsBetween(1, Window.unboundedFollowing)
    moves = moves.withColumn("_after_in_chunk", F.coalesce(F.sum("signed_quantity").over(within), F.lit(0)))
    chunks = moves.groupBy(*chunk).agg(F.sum("signed_quantity").alias("_chunk_total")).join(stock, pair, "inner")
    later = Window.partitionBy(*pair).orderBy("move_date", "_block").rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.withColumn("_after_chunk", F.coalesce(F.sum("_chunk_total").over(later), F.lit(0))) \
        .drop("_chunk_total")
    j = moves.join(chunks, chunk, "inner")
    balance = (F.col("stock_now") - F.col("_after_in_chunk") - F.col("_after_chunk")).cast("long")
    return j.select("move_id", "product_id", "location", "move_date", "signed_quantity",
                    balance.alias("balance_after"))


def free_shipping_provinces(wh: Warehouse) -> DataFrame:
    """Provinces whose sales margin exceeds freight plus customs, at order grain."""
    o = _province(wh, _with_shipments(wh, _orders(wh, "customer_id", "customer_version")))
    agg = mark_orders(o, "province").groupBy("province").agg(
        F.count_if("counts").alias("orders"), F.sum("margin").cast(D22).alias("margin"),
        F.coalesce(F.sum("logistics"), F.lit(0)).cast(D22).alias("logistics"))
    return (agg.withColumn("surplus", (F.col("margin") - F.col("logistics")).cast(D22))
            .filter(F.col("surplus") > 0).orderBy(F.col("surplus").desc()))


def safety_stock_candidates(wh: Warehouse, k: int = 50) -> DataFrame:
    """Top ``k`` sellers with stock against minimum per warehouse and mean customs hold time.

    Only the ``k`` chosen product ids are broadcast (a size bound by the
    parameter, not by the data).
    """
    units = wh.fact_sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold"))
    top = units.orderBy(F.col("units_sold").desc(), "product_id").limit(k)
    top_b = F.broadcast(top)
    orders = wh.fact_sales.select("product_id", "order_id").join(top_b.select("product_id"), "product_id") \
        .distinct()
    hold = orders.join(wh.fact_shipments.select("order_id", "shipment_id", "customs_hours"), "order_id") \
        .groupBy("product_id").agg(exact_mean("customs_hours").alias("avg_hold_hours"))
    stock = dims.latest_stock(wh.src).join(top_b, "product_id", "inner")
    return stock.join(hold, "product_id", "left").select(
        "product_id", "location", "units_sold", "quantity", "minimum",
        (F.col("quantity") < F.col("minimum")).alias("below_minimum"), "avg_hold_hours")


def net_margin_by_province_across(wh: Warehouse) -> DataFrame:
    """Margin after freight per province, every line and every shipment counted once."""
    o = _province(wh, _with_shipments(wh, _orders(wh, "customer_id", "customer_version")))
    agg = mark_orders(o, "province").groupBy("province").agg(
        F.count_if("counts").alias("orders"), F.sum("net").cast(D22).alias("net"),
        F.sum("margin").cast(D22).alias("margin"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast(D22).alias("freight"))
    return (agg.withColumn("net_margin", (F.col("margin") - F.col("freight")).cast(D22))
            .orderBy(_desc_first("net")))


def employee_ranking_across(wh: Warehouse) -> DataFrame:
    """Per employee: orders, net and commissions on those orders, each counted once."""
    sales = wh.fact_sales.groupBy("employee_id", "order_id").agg(F.sum("net").alias("net"))
    comm = wh.fact_commissions.filter(F.col("order_id").isNotNull()) \
        .groupBy("employee_id", "order_id").agg(F.sum("amount").alias("amount"))
    per_emp = sales.join(comm, ["employee_id", "order_id"], "left").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").cast(D22).alias("net"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(D22).alias("commissions"))
    emp = wh.dim_employee.filter("is_current").select("employee_id", F.col("full_name").alias("employee"),
                                                      "territory")
    return (per_emp.join(emp, "employee_id", "left")
            .withColumn("commission_pct", percent("commissions", "net", dec(20, 2)))
            .select("employee_id", "employee", "territory", "orders", "net", "commissions", "commission_pct")
            .orderBy(_desc_first("net")))


def inventory_turnover_across(wh: Warehouse, n: int = 20) -> DataFrame:
    """Top ``n`` products by units sold over units received, each row once."""
    sales = wh.fact_sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("sold"))
    moves = wh.fact_inventory.groupBy("product_id").agg(
        F.sum(F.when(F.col("move_type") == "entrada", F.col("quantity"))).cast("long").alias("inbound"),
        F.sum(F.when(F.col("move_type") == "salida", F.col("quantity"))).cast("long").alias("outbound"))
    cur = wh.dim_product.filter("is_current").select("product_id", "category", F.col("name").alias("product"))
    j = sales.filter(F.col("sold") > 0).join(moves, "product_id", "left").join(cur, "product_id", "left")
    return (j.withColumn("turnover_pct", percent("sold", "inbound", dec(20, 2)))
            .select("product_id", "category", "product", "sold", "inbound", "outbound", "turnover_pct")
            .orderBy(_desc_first("turnover_pct"), "product_id").limit(n))


def discount_impact_across(wh: Warehouse, home_province: str = "Ceuta") -> DataFrame:
    """Discount impact outside the home province at order grain; each shipment once."""
    orders = _orders(wh, "customer_id", "customer_version", "channel", "discount_pct")
    o = _province(wh, _with_shipments(wh, orders, "channel", "discount_pct"))
    o = o.filter(F.col("province") != F.lit(home_province))
    o = o.withColumn("band", discount_band(F.col("discount_pct")))
    groups = ["channel", "band", "province"]
    agg = mark_orders(o, *groups).groupBy(*groups).agg(
        F.count_if("counts").alias("orders"),
        exact_mean("discount_pct").alias("avg_discount"),
        F.sum("net").cast(D22).alias("net"), F.sum("margin").cast(D22).alias("margin"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast(D22).alias("freight"))
    return (agg.withColumn("net_margin", (F.col("margin") - F.col("freight")).cast(D22))
            .orderBy("province", "band"))


def approx_sales_by_province(wh: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Per province: approximate distinct orders with exact net and margin.

    Orders are sketched (HyperLogLog, ``2**lg_config_k`` buckets, about 0.8%
    relative error at 14) per customer version before the customer join, so
    the join and the per-province merge move sketches of a few KB rather
    than order ids; net and margin are exact sums.
    """
    per_cust = wh.fact_sales.groupBy("customer_id", "customer_version").agg(
        F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"),
        F.sum("net").alias("net"), F.sum("line_margin").alias("margin"))
    agg = _province(wh, per_cust).groupBy("province").agg(
        F.hll_union_agg("sketch").alias("sketch"),
        F.sum("net").cast(D22).alias("net"), F.sum("margin").cast(D22).alias("margin"))
    return (agg.select("province", F.hll_sketch_estimate("sketch").cast("long").alias("approx_orders"),
                       "net", "margin")
            .orderBy(_desc_first("net")))


def stock_cover_by_location(wh: Warehouse, window_days: int = 90) -> DataFrame:
    """Days of stock left per product and warehouse at the current outbound pace.

    For each stock entry of the product's latest extract: ``daily_outbound`` =
    outbound ('salida') units of the inventory fact over the ``window_days``
    days ending on the latest movement date in the fact, divided by
    ``window_days``; ``cover_days`` = quantity / daily_outbound, rounded to 2
    places, NULL when nothing went out. The window end is a scalar subquery
    (one aggregate evaluated once), so no join and no driver-side value is needed.
    """
    inv = wh.fact_inventory.select("product_id", "location", "move_type", "quantity",
                                   F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("d"))
    end = inv.agg(F.max("d")).scalar()
    recent = inv.filter((F.col("move_type") == "salida") & (F.col("d") > F.date_sub(end, window_days)))
    out = recent.groupBy("product_id", "location").agg(F.sum("quantity").cast("long").alias("outbound"))
    stock = dims.latest_stock(wh.src).groupBy("product_id", "location").agg(F.max("quantity").alias("quantity"))
    j = stock.join(out, ["product_id", "location"], "left").fillna(0, subset=["outbound"])
    daily = (F.col("outbound").cast(dec(20, 0)) / F.lit(window_days)).cast(dec(20, 6))
    cover = F.round(F.try_divide(F.col("quantity").cast(dec(20, 0)) * F.lit(window_days),
                                 F.col("outbound").cast(dec(20, 0))), 2).cast(dec(20, 2))
    return j.select("product_id", "location", "quantity", "outbound",
                    daily.alias("daily_outbound"),
                    F.when(F.col("outbound") > 0, cover).alias("cover_days"))


# --------------------------------------------------------------------------
# Collections


def payment_delay_by_method(wh: Warehouse) -> DataFrame:
    """Per payment method and month paid: payments, amount paid and mean days from invoice to payment.

    Days may be negative (payments recorded before their invoice); every
    payment counts once.
    """
    f = wh.fact_payments.select("method", (F.col("paid_key") / 100).cast("int").alias("month"), "amount",
                                "days_to_pay")
    agg = f.groupBy("method", "month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(D22).alias("paid"),
        F.sum("days_to_pay").alias("_days"), F.count("days_to_pay").alias("_n"))
    mean = F.round(F.try_divide(F.col("_days").cast(dec(28, 2)), F.col("_n")), 2).cast(dec(18, 2))
    return agg.select("method", "month", "payments", "paid", mean.alias("avg_days_to_pay")) \
        .orderBy("method", "month")


def invoice_collection(wh: Warehouse) -> DataFrame:
    """Per invoice status: invoices, invoiced total, amount paid and outstanding amount.

    Every invoice counts once, paid or not; its paid amount is the sum of its
    payments (0.00 when none), also where the invoice names no customer. The
    payment fact would repeat the invoice total on every payment, and miss
    unpaid invoices and those without a customer.
    """
    paid = wh.src.table("payments").groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    inv = wh.src.table("invoices").select("invoice_id", F.col("status").alias("invoice_status"),
                                          F.col("total").alias("invoiced"))
    per_invoice = inv.join(paid, "invoice_id", "left")
    agg = per_invoice.groupBy("invoice_status").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("invoiced").cast(D22).alias("invoiced"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(D22).alias("paid"))
    return (agg.withColumn("outstanding", (F.col("invoiced") - F.col("paid")).cast(D22))
            .orderBy("invoice_status"))
