"""Stock, order and invoice reports against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.running import sums_before
from starloom.plans import loads as L
from starloom.plans.orders import product_sales_growth
from starloom.plans.stock import supplier_lead_time
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet

CENT = D("0.01")


@pytest.fixture(params=["sf01", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def rounded(x):
    return x.quantize(CENT, ROUND_HALF_UP)


def grouped(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[row[key]].append(row)
    return found


def same(df, want):
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, want))


def latest_products(src):
    found = {}
    for row in src.raw("product_master").collect():
        if row.product_id not in found or row.extracted_on > found[row.product_id].extracted_on:
            found[row.product_id] = row
    return found


def moves_of(src):
    found = defaultdict(list)
    for m in sorted(src.raw("stock_moves").collect(), key=lambda m: (m.move_date, m.move_id)):
        found[m.product_id, m.location].append(m)
    return found


def test_stock_aging(spark, root):
    src = SourceSet(spark, root)
    moves, want = moves_of(src), []
    for product in latest_products(src).values():
        cost = product.cost
        for entry in product.stock:
            left = entry.quantity
            for m in reversed(moves[product.product_id, entry.location]):
                if m.move_type == "entrada" and m.quantity > 0 and m.move_date <= product.extracted_on and left > 0:
                    units = min(left, m.quantity)
                    left -= units
                    want.append((product.product_id, entry.location, m.move_id, m.move_date, (product.extracted_on - m.move_date).days,
                                 units, cost and units * cost.unit_cost, cost and cost.currency))
            if left > 0:
                want.append((product.product_id, entry.location, None, None, None, left, cost and left * cost.unit_cost, cost and cost.currency))
    same(jobs.stock_aging(spark, root), want)


@pytest.mark.parametrize("chunk_ids", [5, 4096])
def test_supplier_lead_time(spark, root, chunk_ids):
    src = SourceSet(spark, root)
    moves, signs = moves_of(src), {"entrada": 1, "devolucion": 1, "salida": -1}
    falls = defaultdict(list)
    for product in latest_products(src).values():
        if not product.cost or product.cost.supplier_id is None:
            continue
        found = falls[product.cost.supplier_id]
        for entry in product.stock:
            balance, back = entry.quantity, None
            for m in reversed(moves[product.product_id, entry.location]):
                before = balance - signs.get(m.move_type, 0) * m.quantity
                if balance < entry.minimum <= before:
                    found.append(back and (back - m.move_date).days)
                balance, back = before, m.move_date if m.move_type == "entrada" else back
    want = []
    for supplier, days in falls.items():
        ended = [d for d in days if d is not None]
        want.append((supplier, len(days), len(ended), rounded(D(sum(ended)) / len(ended)) if ended else None))
    same(supplier_lead_time(Warehouse.from_sources(spark, root), chunk_ids), want)


def test_landed_line_margin(spark, root):
    wh = Warehouse.from_sources(spark, root)
    shipments, want = grouped(wh.fact_shipments.collect(), "order_id"), []
    for order, lines in grouped(wh.fact_sales.collect(), "order_id").items():
        lines.sort(key=lambda line: line.line_id)
        weights = [max(line.gross, D(0)) for line in lines]
        shares = []
        for cost in ("freight", "customs_cost"):
            total, upto = sum((s[cost] for s in shipments.get(order, [])), D("0.00")), [D(0)]
            for i in range(len(lines)):
                upto.append(rounded(total * sum(weights[:i + 1]) / sum(weights)) if sum(weights) else total)
            shares.append([rounded(b - a) for a, b in zip(upto, upto[1:])])
            assert sum(shares[-1]) == total
        want += [(x.line_id, order, x.product_id, x.net, x.line_margin, f, c, x.line_margin - f - c) for x, f, c in zip(lines, *shares)]
    same(jobs.landed_line_margin(spark, root), want)


def paid_invoices(src):
    """Invoices with their distinct payments."""
    payments = grouped(set(src.raw("payments").collect()), "invoice_id")
    return [(i, payments.pop(i.invoice_id, [])) for i in src.raw("invoices").collect()], payments


def test_order_lifecycle(spark, root):
    src = SourceSet(spark, root)
    shipments, settled = grouped(src.raw("shipments").collect(), "order_id"), defaultdict(list)
    for invoice, payments in paid_invoices(src)[0]:
        days = sorted({p.paid_on for p in payments if sum(q.amount for q in payments if q.paid_on <= p.paid_on) >= invoice.total})
        settled[invoice.order_id].append((invoice.issued_on, days[0] if days else None))

    def last(days):
        return max(days) if days and None not in days else None

    want = []
    for order, states in grouped(src.raw("order_headers").collect(), "order_id").items():
        now, sent, bills = max(states, key=lambda s: s.changed_at), shipments[order], settled[order]
        delivered, paid = last([s.delivered_on for s in sent]), last([b[1] for b in bills])
        want.append((order, now.status, now.order_date, min((s.dispatched_on for s in sent), default=None),
                     last([c.released_on for s in sent for c in s.customs]), delivered, min((b[0] for b in bills), default=None), paid,
                     delivered and (delivered - now.order_date).days, paid and (paid - now.order_date).days))
    same(jobs.order_lifecycle(spark, root), want)


def test_invoice_reports(spark, root):
    src = SourceSet(spark, root)
    invoices, stray = paid_invoices(src)
    filed = defaultdict(lambda: [0, D("0.00"), D("0.00")])
    owed = defaultdict(lambda: [0, None] + [D("0.00")] * 7)
    billing = defaultdict(lambda: [D("0.00")] * 4)
    for line in L.line_measures_report(src).collect():
        billing[line.order_id][0] += line.net
    day = dt.date(2024, 6, 30)
    for i, payments in invoices:
        bill = billing[i.order_id]
        bill[3] += sum(p.amount for p in payments)
        if i.status == "anulada":
            continue
        bill[1] += i.gross
        bill[2] += i.total
        if i.tax_type in ("IVA", "IPSI"):
            tax = filed[f"{i.issued_on.year}-T{(i.issued_on.month + 2) // 3}", i.tax_type]
            tax[:] = tax[0] + 1, tax[1] + i.gross, tax[2] + i.tax_amount
        left, late = i.total - sum(p.amount for p in payments if p.paid_on <= day), (day - i.due_on).days
        if i.issued_on <= day and left:
            row = owed[i.customer_id]
            if left > 0:
                row[:2] = row[0] + 1, min(filter(None, (row[1], i.due_on)))
            row[7 if left < 0 else 2 + sum(late > limit for limit in (0, 30, 60, 90))] += left
            row[8] += left
    same(jobs.quarterly_tax_filings(spark, root), [(*key, *row) for key, row in filed.items()])
    same(jobs.receivables_aging(spark, root), [(key, *row) for key, row in owed.items()])
    states = {r.order_id: r.status for r in src.orders.collect()}
    want = [(order, states.get(order), *b, b[0] - b[1], b[2] - b[3]) for order, b in
            (billing | {order: billing[order] for order in states}).items()]
    if stray:
        paid = sum(p.amount for payments in stray.values() for p in payments)
        want.append((None, None, D("0.00"), D("0.00"), D("0.00"), paid, D("0.00"), -paid))
    same(jobs.billing_reconciliation(spark, root), want)


def growth_by_loop(wh, start, end):
    sums = defaultdict(lambda: [0, D("0.00"), D("0.00")] * 2)
    for r in wh.fact_sales.collect():
        day = dt.datetime.strptime(str(r.date_key), "%Y%m%d").date()
        for at, years in ((0, 0), (3, 1)):
            if start.replace(year=start.year - years) <= day <= end.replace(year=end.year - years):
                row = sums[r.product_id]
                row[at:at + 3] = row[at] + r.quantity, row[at + 1] + r.net, row[at + 2] + r.line_margin
    names = {r.product_id: (r.name, r.category) for r in wh.dim_product.filter("is_current").collect()}
    return [(p, *names[p], *s, rounded(100 * (s[1] - s[4]) / s[4]) if s[4] > 0 else None) for p, s in sums.items()]


def test_product_sales_growth(spark, root):
    want = growth_by_loop(Warehouse.from_sources(spark, root), dt.date(2024, 10, 1), dt.date(2024, 12, 31))
    same(jobs.product_sales_growth(spark, root), want)


def test_growth_reads_the_months_of_its_periods_only(spark, sf001, tmp_path, capsys):
    L.full_load(Warehouse.from_sources(spark, sf001), str(tmp_path))
    period = dt.date(2023, 12, 15), dt.date(2024, 1, 20)
    report = product_sales_growth(Warehouse.from_path(spark, str(tmp_path)), *period)
    same(report, growth_by_loop(Warehouse.from_sources(spark, sf001), *period))
    report.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 1 and all(month in filters[0] for month in ("202212", "202301", "202312", "202401"))


def test_running_sums_in_chunks(spark):
    rows = [(g, day, i, i % 7) for g in (1, 2) for i in range(g * 1000, g * 1000 + 50) for day in [i % 3]]
    df = spark.createDataFrame(rows, "g int, day int, id long, n int")
    for newest_first in (False, True):
        got = sums_before(df, ["g"], ["day", "id"], {"before": F.col("n")}, newest_first, chunk_ids=8)
        want = [(g, day, i, n, sum(r[3] for r in rows if r[0] == g and (r[1:3] > (day, i) if newest_first else r[1:3] < (day, i))))
                for g, day, i, n in rows]
        assert sorted(map(tuple, got.select("g", "day", "id", "n", "before").collect())) == sorted(want)
