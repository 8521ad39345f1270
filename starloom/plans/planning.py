"""Figures for planning: the monthly result, the sales cube behind dashboards, and products bought together."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_of_key
from starloom.functions.money import dec
from starloom.plans.warehouse import Warehouse

D22 = dec(22)

# Levels of the cube's hierarchies, with the columns that each level fills.
PERIODS = {"total": [], "year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "quarter", "month"]}
PRODUCTS = {"total": [], "category": ["category"]}
REGIONS = {"total": [], "province": ["province"]}
CHANNELS = {"total": [], "channel": ["channel"]}
HIERARCHIES = {"period_level": PERIODS, "product_level": PRODUCTS, "region_level": REGIONS, "channel_level": CHANNELS}
MEMBERS = {"year": "int", "quarter": "int", "month": "int", "category": "string", "province": "string", "channel": "string"}
CUBE_KEYS = ["period_level", "year", "quarter", "month", "product_level", "category", "region_level", "province",
             "channel_level", "channel"]


def monthly_profit_statement(wh: Warehouse) -> DataFrame:
    """The result of every month after goods, freight, customs and commissions, with the year's running total.

    Each fact counts in the month of its own date: order, dispatch, commission or payment.
    Payments collected stand beside the result and are no part of it.
    """
    sums = ["net", "cost", "margin", "freight", "customs", "commissions", "collected"]

    def by_month(fact: DataFrame, key: str, **columns: str) -> DataFrame:
        months = fact.groupBy(month_of_key(key).alias("_month")).agg(*[F.sum(c).cast(D22).alias(n) for n, c in columns.items()])
        return months.select("_month", *[F.col(n) if n in columns else F.lit(None).cast(D22).alias(n) for n in sums])

    rows = by_month(wh.fact_sales, "date_key", net="net", cost="line_cost", margin="line_margin") \
        .unionAll(by_month(wh.fact_shipments, "dispatch_key", freight="freight", customs="customs_cost")) \
        .unionAll(by_month(wh.fact_commissions, "date_key", commissions="amount")) \
        .unionAll(by_month(wh.fact_payments, "paid_key", collected="amount"))
    months = rows.groupBy("_month").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast(D22).alias(n) for n in sums])
    result = F.col("margin") - F.col("freight") - F.col("customs") - F.col("commissions")
    so_far = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumns({"year": (F.col("_month") / 100).cast("int"), "month": F.col("_month") % 100,
                               "result": result.cast(D22)}) \
        .withColumn("year_to_date", F.sum("result").over(so_far).cast(D22)) \
        .select("year", "month", "net", "cost", "margin", "freight", "customs", "commissions", "result", "year_to_date", "collected") \
        .orderBy("year", "month")


def _group(row: Column, levels: tuple[str, ...]) -> Column:
    """The group that a row falls into at one combination of levels."""
    kept = {column for levels_of, level in zip(HIERARCHIES.values(), levels) for column in levels_of[level]}
    return F.struct(*[F.lit(level).alias(name) for name, level in zip(HIERARCHIES, levels)],
                    *[(row[c] if c in kept else F.lit(None)).cast(t).alias(c) for c, t in MEMBERS.items()])


def sales_cube(wh: Warehouse) -> DataFrame:
    """Orders, units, net revenue and margin for every combination of calendar, category, province and channel levels.

    Sales are shuffled once, by order. Each order then names the groups it belongs to, so
    that distinct orders become plain counts, which are summed before they are shuffled again.
    Sums come from the finest level, which holds one row per combination of members.
    """
    products = wh.dim_product.select("product_id", F.col("version").alias("product_version"), "category")
    customers = wh.dim_customer.select("customer_id", F.col("version").alias("customer_version"), "province")
    month = month_of_key("date_key")
    sales = wh.fact_sales.select("order_id", "product_id", "product_version", "customer_id", "customer_version", "channel",
                                 "quantity", "net", "line_margin", (month / 100).cast("int").alias("year"), (month % 100).alias("month")) \
        .join(products, ["product_id", "product_version"], "left").join(customers, ["customer_id", "customer_version"], "left") \
        .withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    sums = {"units": F.sum("quantity"), "net": F.sum("net"), "margin": F.sum("line_margin")}
    parts = sales.groupBy("order_id", *MEMBERS).agg(*[total.alias(name) for name, total in sums.items()])

    # An order has one part per category, or a few more where its lines were bound to several customer versions.
    # Orders with the same parts belong to the same groups, which are worked out once for all of them.
    orders = parts.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*MEMBERS))).alias("parts")) \
        .groupBy("parts").agg(F.count(F.lit(1)).alias("orders"))
    combinations = list(product(*HIERARCHIES.values()))

    def groups_at(levels: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("parts", lambda part: _group(part, levels)))

    counted = orders.select("orders", F.explode(F.flatten(F.array(*map(groups_at, combinations)))).alias("member")).groupBy("member") \
        .agg(F.sum("orders").alias("orders"))
    finest = parts.groupBy(*MEMBERS).agg(*[F.sum(name).alias(name) for name in sums])
    summed = finest.select(F.explode(F.array(*[_group(F.struct(*MEMBERS), levels) for levels in combinations])).alias("member"), *sums).groupBy("member") \
        .agg(*[F.sum(name).alias(name) for name in sums])
    both = counted.unionByName(summed, allowMissingColumns=True).groupBy("member").agg(
        *[F.sum(name).alias(name) for name in ("orders", *sums)])
    return both.select(*[f"member.{c}" for c in CUBE_KEYS], F.col("orders").cast("long"), F.col("units").cast("long"),
                       F.col("net").cast(D22), F.col("margin").cast(D22))


def product_affinity(wh: Warehouse) -> DataFrame:
    """How often two products are in one order, against what chance would give.

    One row per pair that any order holds, the smaller id first. ``lift`` above 1 means more
    often than by chance. Orders meet themselves on their id, where Spark splits a very
    large order over several tasks, and pairs are counted before they are shuffled. Products
    held are spread first: orders lie together already, and Spark would else build both sides,
    join them and count the pairs in the same tasks.
    """
    held = wh.fact_sales.select("order_id", "product_id").distinct()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = held.agg(F.count_distinct("order_id")).scalar()
    apart = held.repartition("order_id", "product_id")
    first, second = (apart.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    both, a, b = (F.col(f"orders_{name}").cast("double") for name in ("both", "a", "b"))
    return pairs.select("product_a", "product_b", "orders_a", "orders_b", "orders_both", (both / a).alias("share_a"),
                        (both / b).alias("share_b"), (both * all_orders / (a * b)).alias("lift"))
