"""Fact builders on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starloom.operators.scd2 import scd2_from_extracts
from starloom.plans import dimensions as dims
from starloom.plans import facts

E1, E2 = dt.date(2023, 1, 1), dt.date(2024, 1, 1)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, customer_id long, employee_id long, order_date date, "
                                       "status string, channel string, discount_pct decimal(5,2)")


def _dims(spark):
    product = scd2_from_extracts(spark.createDataFrame(
        [(1, D("10.00"), E1), (1, D("12.00"), E2)], "product_id long, unit_cost decimal(10,2), extracted_on date"),
        "product_id", ["unit_cost"])
    customer = scd2_from_extracts(spark.createDataFrame([(7, "Sevilla", E2)], "customer_id long, province string, "
                                                                          "extracted_on date"),
                                  "customer_id", ["province"])
    employee = scd2_from_extracts(spark.createDataFrame([(3, "Sur", E1)], "employee_id long, territory string, "
                                                                         "extracted_on date"),
                                  "employee_id", ["territory"])
    return product, customer, employee


def test_unlisted_rate_is_exempt_but_still_taxed(spark):
    lines = spark.createDataFrame([(1, 100, 1, 1, D("100.00"), D("7.00")), (2, 100, 1, 1, D("100.00"), D("4.00"))],
                                  "line_id long, order_id long, product_id long, quantity int, "
                                  "unit_price decimal(10,2), tax_rate_pct decimal(5,2)")
    orders = _orders(spark, [(100, 7, 3, dt.date(2024, 5, 1), "entregado", "web", None)])
    product, customer, employee = _dims(spark)
    rows = {r.line_id: r for r in facts.fact_sales(lines, orders, product, customer, employee,
                                                   dims.dim_tax(spark)).collect()}
    assert (rows[1].tax_type, rows[1].tax_pct, rows[1].tax) == ("EXENTO", D("0.00"), D("7.00"))
    assert (rows[2].tax_type, rows[2].tax_pct, rows[2].tax) == ("IPSI", D("4.00"), D("4.00"))
    assert rows[1].discount_pct == D("0.00") and rows[1].line_cost == D("12.00")  # current version's cost


def test_early_order_kept_by_current_binding_dropped_by_as_of(spark):
    lines = spark.createDataFrame([(1, 100, 1, 1, D("5.00"), D("0.00"))],
                                  "line_id long, order_id long, product_id long, quantity int, "
                                  "unit_price decimal(10,2), tax_rate_pct decimal(5,2)")
    # the order predates the customer's first extract (2024-01-01)
    orders = _orders(spark, [(100, 7, 3, dt.date(2023, 6, 1), "entregado", "web", D("0.00"))])
    product, customer, employee = _dims(spark)
    tax = dims.dim_tax(spark)
    assert facts.fact_sales(lines, orders, product, customer, employee, tax).count() == 1
    assert facts.fact_sales_as_of(lines, orders, product, customer, employee, tax).count() == 0


def test_shipment_keeps_lowest_declaration_and_unknown_delivery(spark):
    decl = "array<struct<declaration_id:bigint,declaration_no:string,filed_on:date,released_on:date," \
           "cost:decimal(10,2),incident:string,hold_hours:decimal(6,2)>>"
    ships = spark.createDataFrame([
        (1, 100, 5, dt.date(2024, 5, 2), dt.date(2024, 5, 6), None, D("10.00"), "Sevilla", "Sevilla", None,
         "en_transito", None, [(2, "B", None, None, D("9.00"), None, D("1.00")),
                               (1, "A", None, None, D("3.00"), None, None)]),
        (2, 100, 5, dt.date(2024, 5, 2), dt.date(2024, 5, 6), dt.date(2024, 5, 4), D("8.00"), "Sevilla", "Sevilla",
         None, "entregado", None, []),
    ], "shipment_id long, order_id long, carrier_id long, dispatched_on date, estimated_on date, delivered_on date, "
       f"freight decimal(10,2), dest_city string, dest_province string, postal_code string, status string, "
       f"weight_kg decimal(8,2), customs {decl}")
    orders = _orders(spark, [(100, 7, 3, dt.date(2024, 5, 1), "enviado", "web", None)])
    _, customer, _ = _dims(spark)
    carrier = spark.createDataFrame([(5,)], "carrier_id long")
    rows = {r.shipment_id: r for r in facts.fact_shipments(ships, orders.select("order_id", "customer_id"),
                                                           customer, carrier).collect()}
    first = rows[1]
    assert (first.customs_cost, first.customs_hours, first.total_logistics_cost) == (D("3.00"), D("0.00"), D("13.00"))
    assert (first.delivered_key, first.transit_days, first.late_days) == (0, None, None)
    second = rows[2]
    assert (second.customs_cost, second.transit_days, second.late_days, second.delivered_key) == (
        D("0.00"), 2, -2, 20240504)
