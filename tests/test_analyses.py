"""Analyses checked against brute-force pandas computations over the facts (sf0.01 and odd tables)."""

from __future__ import annotations

import os
from decimal import Decimal as D, ROUND_HALF_UP

import pandas as pd
import pytest

from conftest import DATA
from starloom.plans import analyses as A
from starloom.plans import dimensions as dims
from starloom.plans import reports as R
from starloom.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(spark, request):
    root = f"{DATA}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{request.param} tables not present")
    return Warehouse.from_sources(spark, root)


@pytest.fixture(scope="module")
def sales(wh):
    return wh.fact_sales.toPandas()


@pytest.fixture(scope="module")
def ships(wh):
    return wh.fact_shipments.toPandas()


def r2(x) -> D:
    return D(x).quantize(D("0.01"), rounding=ROUND_HALF_UP)


def test_rollup_levels_add_up(wh):
    r = A.revenue_rollup_calendar(wh).toPandas()
    total = r[r.level == "total"].net.iloc[0]
    assert r[r.level == "year"].net.sum() == total == r[r.level == "month"].net.sum()
    q = {(int(x.year), int(x.quarter)): x.total_net for x in R.revenue_by_quarter(wh).collect()}
    got = {(int(x.year), int(x.quarter)): x.net for x in r[r.level == "quarter"].itertuples()}
    assert got == q
    assert len(r[r.level == "total"]) == 1 and r[r.level == "total"][["year", "quarter", "month"]].isna().all(axis=None)


def test_product_rollup_adds_up(wh, sales):
    r = A.margin_rollup_product(wh).toPandas()
    assert r[r.level == "total"].net.iloc[0] == sales.net.sum()
    assert r[r.level == "product"].margin.sum() == sales.line_margin.sum()
    assert r[r.level == "product"]["product"].notna().all()


def test_customer_activity(wh, sales, ships, spark):
    got = A.customer_activity(wh).toPandas().set_index("customer_id")
    pays = wh.fact_payments.toPandas()
    s = sales.groupby("customer_id").agg(orders=("order_id", "nunique"), net=("net", "sum"))
    assert (got.loc[s.index, "orders"] == s.orders).all() and (got.loc[s.index, "net"] == s.net).all()
    p = pays.groupby("customer_id").agg(payments=("payment_id", "count"), paid=("amount", "sum"))
    assert (got.loc[p.index, "payments"] == p.payments).all() and (got.loc[p.index, "paid"] == p.paid).all()
    ids = set(sales.customer_id) | set(ships.customer_id) | set(pays.customer_id)
    assert set(got.index) == ids


@pytest.mark.parametrize("chunk_ids", [A.STOCK_CHUNK_IDS, 3])
def test_running_stock_matches_brute_force(wh, sf01, spark, chunk_ids):
    got = A.running_stock(wh, chunk_ids=chunk_ids).toPandas().set_index("move_id")
    stock = dims.latest_stock(wh.src).toPandas()
    moves = wh.src.table("stock_moves").toPandas().merge(stock[["product_id", "location", "quantity"]]
                                                         .rename(columns={"quantity": "now"}),
                                                         on=["product_id", "location"])
    sign = moves.move_type.map({"entrada": 1, "devolucion": 1, "salida": -1}).fillna(0).astype(int)
    moves["signed"] = sign * moves.quantity
    expected = {}
    for _, g in moves.groupby(["product_id", "location"]):
        g = g.sort_values(["move_date", "move_id"])
        later = g.signed[::-1].cumsum()[::-1] - g.signed
        for mid, now, lat in zip(g.move_id, g.now, later):
            expected[mid] = now - lat
    assert set(got.index) == set(expected)
    assert all(got.loc[m, "balance_after"] == v for m, v in expected.items())


def test_approx_orders_within_bounds(wh, sales, spark):
    got = A.approx_sales_by_province(wh).toPandas()
    cust = wh.dim_customer.select("customer_id", "version", "province").toPandas().rename(
        columns={"version": "customer_version"})
    x = sales.merge(cust, on=["customer_id", "customer_version"])
    exact = x.groupby("province", dropna=False).order_id.nunique()
    for row in got.itertuples():
        e = exact[row.province] if row.province in exact else exact[exact.index.isna()].iloc[0]
        assert abs(row.approx_orders - e) <= (5 if e < 100 else 0.05 * e)


def test_free_shipping_at_order_grain(wh, sales, ships):
    got = A.free_shipping_provinces(wh).toPandas()
    cust = wh.dim_customer.select("customer_id", "version", "province").toPandas().rename(
        columns={"version": "customer_version"})
    o = sales.merge(cust, on=["customer_id", "customer_version"]).groupby(["order_id", "province"], dropna=False) \
        .line_margin.sum().reset_index()
    lg = ships.groupby("order_id").total_logistics_cost.sum()
    o["logistics"] = o.order_id.map(lg).fillna(D("0.00"))
    p = o.groupby("province", dropna=False).agg(margin=("line_margin", "sum"), logistics=("logistics", "sum"))
    p["surplus"] = p.margin - p.logistics
    expected = p[p.surplus > 0]
    assert len(got) == len(expected)
    assert sorted(got.surplus) == sorted(expected.surplus)


def test_inventory_turnover_across(wh, sales):
    got = A.inventory_turnover_across(wh).toPandas()
    inv = wh.fact_inventory.toPandas()
    sold = sales.groupby("product_id").quantity.sum()
    inb = inv[inv.move_type == "entrada"].groupby("product_id").quantity.sum()
    rows = []
    for pid, s in sold.items():
        if s <= 0:
            continue
        i = inb.get(pid)
        pct = None if i is None or i == 0 else r2(D(100 * int(s)) / D(int(i)))
        rows.append((pid, pct))
    rows.sort(key=lambda t: (t[1] is not None, -(t[1] or 0), t[0]))
    assert list(got.product_id) == [p for p, _ in rows[:20]]


def test_safety_stock_candidates(wh, sales, ships):
    got = A.safety_stock_candidates(wh, k=5).toPandas()
    units = sales.groupby("product_id").quantity.sum().reset_index().sort_values(
        ["quantity", "product_id"], ascending=[False, True]).head(5)
    assert set(got.product_id) <= set(units.product_id)
    pid = units.product_id.iloc[0]
    orders = set(sales[sales.product_id == pid].order_id)
    hours = ships[ships.order_id.isin(orders)].customs_hours
    expected = r2(sum(hours, D(0)) / len(hours)) if len(hours) else None
    assert set(got[got.product_id == pid].avg_hold_hours) == {expected}
    assert (got.below_minimum == (got.quantity < got.minimum)).all()


def test_target_attainment_ranks(wh):
    t = A.target_attainment(wh).toPandas()
    for _, g in t.groupby(["year", "quarter"]):
        g = g.sort_values("rnk")
        vals = [v for v in g.attainment_pct if v is not None and not pd.isna(v)]
        assert vals == sorted(vals, reverse=True)
        assert g.rnk.min() == 1


def test_employee_ranking_across(wh, sales):
    got = A.employee_ranking_across(wh).toPandas().set_index("employee_id")
    comm = wh.fact_commissions.toPandas()
    for emp, g in sales.groupby("employee_id"):
        orders = set(g.order_id)
        c = comm[(comm.employee_id == emp) & comm.order_id.isin(orders)].amount.sum()
        assert got.loc[emp, "orders"] == len(orders) and got.loc[emp, "net"] == g.net.sum()
        assert got.loc[emp, "commissions"] == D(c)


def test_customs_delay_by_weekday(wh, ships):
    got = A.customs_delay_by_weekday(wh).toPandas()
    assert got.shipments.sum() == len(ships)
    assert got.weekday.between(1, 7).all()


def test_invoice_collection_counts_each_invoice_once(wh):
    got = A.invoice_collection(wh).toPandas().set_index("invoice_status")
    pays = wh.src.raw("payments").toPandas().drop_duplicates("payment_id").groupby("invoice_id").amount.sum()
    inv = wh.src.table("invoices").toPandas()
    inv["paid"] = inv.invoice_id.map(pays).fillna(D("0.00"))
    by_status = inv.groupby("status").agg(n=("total", "size"), total=("total", "sum"), paid=("paid", "sum"))
    assert set(got.index) == set(by_status.index)
    for status, row in by_status.iterrows():
        assert got.loc[status, "invoices"] == row.n
        assert got.loc[status, "invoiced"] == row.total and got.loc[status, "paid"] == row.paid
        assert got.loc[status, "outstanding"] == row.total - row.paid


def test_payment_delay_by_method(wh):
    got = A.payment_delay_by_method(wh).toPandas()
    pays = wh.fact_payments.toPandas()
    pays["month"] = pays.paid_key // 100
    g = pays.groupby(["method", "month"])
    for (method, month), grp in g:
        row = got[(got.method == method) & (got.month == month)].iloc[0]
        assert row.payments == len(grp) and row.paid == grp.amount.sum()
        assert row.avg_days_to_pay == r2(D(int(grp.days_to_pay.sum())) / D(len(grp)))


def test_stock_cover_by_location(wh):
    import datetime as dt
    got = A.stock_cover_by_location(wh, window_days=90).toPandas().set_index(["product_id", "location"])
    inv = wh.fact_inventory.toPandas()
    inv["d"] = pd.to_datetime(inv.date_key.astype(str), format="%Y%m%d").dt.date
    end = inv.d.max()
    recent = inv[(inv.move_type == "salida") & (inv.d > end - dt.timedelta(days=90))]
    out = recent.groupby(["product_id", "location"]).quantity.sum()
    stock = dims.latest_stock(wh.src).toPandas().groupby(["product_id", "location"]).quantity.max()
    assert set(got.index) == set(stock.index)
    for key, qty in stock.items():
        o = int(out.get(key, 0))
        row = got.loc[key]
        assert row.outbound == o
        expected = None if o == 0 else r2(D(int(qty) * 90) / D(o))
        assert (row.cover_days is None or pd.isna(row.cover_days)) if expected is None else row.cover_days == expected


def test_target_attainment_values(wh, sales):
    got = A.target_attainment(wh).toPandas().set_index(["employee_id", "year", "quarter"])
    targets = dims.latest_targets(wh.src).toPandas().groupby(["employee_id", "year", "quarter"]).amount.max()
    s = sales.assign(year=sales.date_key // 10000, quarter=(sales.date_key // 100 % 100 - 1) // 3 + 1) \
        .groupby(["employee_id", "year", "quarter"]).net.sum()
    comm = wh.fact_commissions.toPandas()
    c = comm.assign(year=comm.date_key // 10000, quarter=(comm.date_key // 100 % 100 - 1) // 3 + 1) \
        .groupby(["employee_id", "year", "quarter"]).amount.sum()
    assert set(got.index) == set(targets.index)
    for key, target in targets.items():
        row = got.loc[key]
        net = s.get(key, D("0.00"))
        assert row.target == target and row.net == net and row.commissions == c.get(key, D("0.00"))
        expected = None if target == 0 else r2(D(100) * net / target)
        assert (row.attainment_pct is None or pd.isna(row.attainment_pct)) if expected is None \
            else row.attainment_pct == expected
