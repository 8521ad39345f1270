"""Planning reports against plain loops over the facts."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D
from itertools import combinations, product

import pytest

from starloom import jobs
from starloom.plans.warehouse import Warehouse


@pytest.fixture(params=["sf01", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_monthly_profit_statement(spark, root):
    wh = Warehouse.from_sources(spark, root)
    months = defaultdict(lambda: [D("0.00")] * 7)
    for fact, key, columns in (("fact_sales", "date_key", {0: "net", 1: "line_cost", 2: "line_margin"}),
                               ("fact_shipments", "dispatch_key", {3: "freight", 4: "customs_cost"}),
                               ("fact_commissions", "date_key", {5: "amount"}), ("fact_payments", "paid_key", {6: "amount"})):
        for row in wh.table(fact).select(key, *columns.values()).collect():
            sums = months[divmod(row[key] // 100, 100)]
            for at, column in columns.items():
                sums[at] += row[column] or 0
    want, so_far = [], defaultdict(D)
    for (year, month), sums in sorted(months.items()):
        result = sums[2] - sums[3] - sums[4] - sums[5]
        so_far[year] += result
        want.append((year, month, *sums[:6], result, so_far[year], sums[6]))
    assert [tuple(r) for r in jobs.monthly_profit_statement(spark, root).collect()] == want


def test_sales_cube(spark, root):
    wh = Warehouse.from_sources(spark, root)
    categories = {(r.product_id, r.version): r.category for r in wh.dim_product.collect()}
    provinces = {(r.customer_id, r.version): r.province for r in wh.dim_customer.collect()}
    cube = defaultdict(lambda: [set(), 0, D("0.00"), D("0.00")])
    for r in wh.fact_sales.collect():
        year, month = divmod(r.date_key // 100, 100)
        quarter = (month + 2) // 3
        for key in product((("total", None, None, None), ("year", year, None, None), ("quarter", year, quarter, None),
                            ("month", year, quarter, month)),
                           (("total", None), ("category", categories[r.product_id, r.product_version])),
                           (("total", None), ("province", provinces[r.customer_id, r.customer_version])),
                           (("total", None), ("channel", r.channel))):
            group = cube[sum(key, ())]
            group[0].add(r.order_id)
            group[1:] = group[1] + r.quantity, group[2] + r.net, group[3] + r.line_margin
    want = {key: (len(group[0]), *group[1:]) for key, group in cube.items()}
    got = [tuple(r) for r in jobs.sales_cube(spark, root).collect()]
    assert len(got) == len(want) and {r[:10]: r[10:] for r in got} == want


def test_an_order_bound_to_two_provinces_counts_once_above_them(spark, sf001):
    from starloom.plans.planning import sales_cube
    wh = Warehouse.from_sources(spark, sf001)
    sales = spark.createDataFrame(
        [(1, 20240105, 1, 1, 1, 1, "web", 2, D("10.00"), D("4.00")), (1, 20240105, 2, 1, 1, 2, "web", 1, D("5.00"), D("1.00"))],
        "order_id long, date_key int, product_id long, product_version int, customer_id long, customer_version int, "
        "channel string, quantity int, net decimal(12,2), line_margin decimal(12,2)")
    products = spark.createDataFrame([(1, 1, "A"), (2, 1, "A")], "product_id long, version int, category string")
    customers = spark.createDataFrame([(1, 1, "Ceuta"), (1, 2, None)], "customer_id long, version int, province string")
    cube = sales_cube(Warehouse.from_tables(spark, {"fact_sales": sales, "dim_product": products, "dim_customer": customers}, wh.src))
    rows = [r for r in cube.collect() if (r.period_level, r.product_level, r.channel_level) == ("month", "category", "total")]
    assert sorted((r.region_level, r.province or "", r.orders, r.units) for r in rows) == \
        [("province", "", 1, 1), ("province", "Ceuta", 1, 2), ("total", "", 1, 3)]


def test_product_affinity(spark, root):
    orders, singles, pairs = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in Warehouse.from_sources(spark, root).fact_sales.select("order_id", "product_id").collect():
        orders[r.order_id].add(r.product_id)
    for products in orders.values():
        for one in products:
            singles[one] += 1
        for pair in combinations(sorted(products), 2):
            pairs[pair] += 1
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in jobs.product_affinity(spark, root).collect()}
    assert got.keys() == pairs.keys()
    for (a, b), both in pairs.items():
        assert got[a, b][:3] == (singles[a], singles[b], both)
        assert got[a, b][3:] == pytest.approx((both / singles[a], both / singles[b], both * len(orders) / (singles[a] * singles[b])))
