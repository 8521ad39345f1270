"""Fact-to-fact reports: the paired (fan-out) forms against their fan-out-free forms.

Small hand-made warehouses with known answers.
"""

from __future__ import annotations

from decimal import Decimal as D

from starloom.plans import analyses as A
from starloom.plans import dimensions as dims
from starloom.plans import reports as R
from starloom.plans.facts import SALES_COLUMNS, SHIPMENT_COLUMNS, INVENTORY_COLUMNS
from starloom.plans.warehouse import Warehouse

SALES_SCHEMA = ("line_id long, order_id long, date_key int, product_id long, product_version int, "
                "customer_id long, customer_version int, employee_id long, employee_version int, channel string, "
                "tax_type string, tax_pct decimal(5,2), order_status string, quantity int, "
                "unit_price decimal(10,2), discount_pct decimal(5,2), gross decimal(12,2), discount decimal(12,2), "
                "net decimal(12,2), tax decimal(12,2), total decimal(12,2), line_cost decimal(12,2), "
                "line_margin decimal(12,2)")
SHIP_SCHEMA = ("shipment_id long, order_id long, dispatch_key int, estimated_key int, delivered_key int, "
               "customer_id long, customer_version int, carrier_id long, status string, dest_province string, "
               "dest_city string, freight decimal(10,2), weight_kg decimal(8,2), transit_days int, late_days int, "
               "customs_cost decimal(10,2), customs_hours decimal(6,2), total_logistics_cost decimal(12,2)")
INV_SCHEMA = ("move_id long, date_key int, product_id long, product_version int, supplier_id long, "
              "location string, move_type string, reference string, quantity int, stock_after int, "
              "unit_cost decimal(10,2), total_cost decimal(12,2)")


def sale(line_id, order_id, qty=1, net="100.00", margin="50.00", product=1, discount="0.00", customer=1, version=1):
    return (line_id, order_id, 20240105, product, 1, customer, version, 1, 1, "web", "IPSI", D("4.00"), "entregado",
            qty, D("1.00"), D(discount), D(net), D("0.00"), D(net), D("0.00"), D(net), D("0.00"), D(margin))


def ship(shipment_id, order_id, freight="10.00", hours="0.00", carrier=1):
    return (shipment_id, order_id, 20240106, 20240110, 0, 1, 1, carrier, "entregado", "Madrid", "Madrid",
            D(freight), None, None, None, D("0.00"), D(hours), D(freight))


def move(move_id, qty, kind, product=1):
    return (move_id, 20240101, product, 1, None, "Almacén Ceuta", kind, None, qty, None, None, D("0.00"))


def warehouse(spark, sales=(), ships=(), moves=()):
    cust = spark.createDataFrame([(1, 1, "Madrid", False), (1, 2, "Sevilla", True), (2, 1, "Ceuta", True)],
                                 "customer_id long, version int, province string, is_current boolean")
    prod = spark.createDataFrame([(1, 1, "Cables", "Cable", None, None, True), (2, 1, "Cables", "Plug", None, None, True)],
                                 "product_id long, version int, category string, name string, "
                                 "supplier_name string, supplier_country string, is_current boolean")
    snow = spark.createDataFrame([(1, 1, 7, 3, "Cable"), (2, 1, 7, None, "Plug")],
                                 "product_id long, version int, category_id long, supplier_id long, name string")
    carrier = spark.createDataFrame([(1, "Rapid", "express")], "carrier_id long, name string, service_type string")
    return Warehouse.from_tables(spark, {
        "fact_sales": spark.createDataFrame(list(sales), SALES_SCHEMA).select(*SALES_COLUMNS),
        "fact_shipments": spark.createDataFrame(list(ships), SHIP_SCHEMA).select(*SHIPMENT_COLUMNS),
        "fact_inventory": spark.createDataFrame(list(moves), INV_SCHEMA).select(*INVENTORY_COLUMNS),
        "dim_customer": cust, "dim_product": prod, "dim_carrier": carrier,
        "dim_product_snowflake": snow, "dim_category": spark.createDataFrame([(7, "Wires")], "category_id long, name string"),
        "dim_supplier": spark.createDataFrame([(3, "Acme", "Spain")], "supplier_id long, name string, country string"),
        "date_dimension": dims.date_dimension(spark), "dim_tax": dims.dim_tax(spark),
    })


def test_freight_counts_once_per_line_when_paired(spark):
    wh = warehouse(spark, sales=[sale(1, 10), sale(2, 10)], ships=[ship(1, 10)])
    paired = R.net_margin_by_province(wh).first()
    assert paired.net_margin == D("80.00")  # margin 100 minus freight 10 counted on both lines
    across = A.net_margin_by_province_across(wh).first()
    assert across.net_margin == D("90.00")


def test_freight_counts_once_when_an_order_has_two_customer_versions(spark):
    wh = warehouse(spark, sales=[sale(1, 10), sale(2, 10, version=2)], ships=[ship(1, 10)])
    across = {r.province: (r.net, r.freight) for r in A.net_margin_by_province_across(wh).collect()}
    assert across == {"Madrid": (D("100.00"), D("0.00")), "Sevilla": (D("100.00"), D("10.00"))}
    impact = {r.province: (r.orders, r.freight) for r in A.discount_impact_across(wh).collect()}
    assert impact == {"Madrid": (1, D("0.00")), "Sevilla": (1, D("10.00"))}
    free = {r.province: r.surplus for r in A.free_shipping_provinces(wh).collect()}
    assert free == {"Madrid": D("50.00"), "Sevilla": D("40.00")}


def test_two_shipments_double_the_lines(spark):
    wh = warehouse(spark, sales=[sale(1, 10)], ships=[ship(1, 10, "10.00"), ship(2, 10, "20.00")])
    r = R.sales_by_province(wh).first()
    assert (r.orders, r.net, r.avg_freight) == (1, D("200.00"), D("15.00"))


def test_turnover_pairs_sales_with_movements(spark):
    wh = warehouse(spark, sales=[sale(1, 10, qty=1), sale(2, 11, qty=2)],
                   moves=[move(1, 10, "entrada"), move(2, 20, "entrada"), move(3, 5, "salida")])
    r = R.inventory_turnover(wh).first()
    assert (r.sold, r.inbound, r.outbound, r.turnover_pct) == (9, 60, 10, D("15.00"))
    a = A.inventory_turnover_across(wh).first()
    assert (a.sold, a.inbound, a.outbound, a.turnover_pct) == (3, 30, 5, D("10.00"))


def test_product_without_inbound_ranks_first(spark):
    wh = warehouse(spark, sales=[sale(1, 10, qty=1, product=1), sale(2, 11, qty=5, product=2)],
                   moves=[move(1, 10, "entrada", product=1)])
    first = R.inventory_turnover(wh).first()
    assert first.product == "Plug" and first.turnover_pct is None


def test_missing_customs_hours_count_zero_in_star(spark):
    wh = warehouse(spark, ships=[ship(1, 10, hours="4.00"), ship(2, 11, hours="0.00")])
    assert R.customs_delay_by_carrier(wh).first().avg_hold_hours == D("2.00")


def test_discount_bands(spark):
    sales = [sale(i, 100 + i, discount=d) for i, d in enumerate(["0.00", "4.99", "5.00", "9.99", "10.00"])]
    wh = warehouse(spark, sales=sales)
    got = {r.band: r.orders for r in R.discount_impact(wh).collect()}
    assert got == {"Sin descuento": 1, "< 5%": 1, "5-10%": 2, ">= 10%": 1}


def test_home_province_is_left_out(spark):
    wh = warehouse(spark, sales=[sale(1, 10, customer=1), sale(2, 11, customer=2)])
    assert {r.province for r in R.discount_impact(wh).collect()} == {"Madrid"}
    assert {r.province for r in A.discount_impact_across(wh).collect()} == {"Madrid"}


def test_snowflake_reports_take_names_from_the_sub_dimensions(spark):
    wh = warehouse(spark, sales=[sale(1, 10, qty=2), sale(2, 11, qty=3, net="50.00", margin="-10.00", product=2)])
    margin = ("Wires", "IPSI", D("150.00"), D("0.00"), D("40.00"))
    assert [tuple(r) for r in R.margin_by_category_tax_snowflake(wh).collect()] == [margin]
    row = R.margin_pct_by_category_tax_snowflake(wh).first()
    assert (row.category, row.net, row.margin, row.margin_pct) == ("Wires", D("150.00"), D("40.00"), D("26.67"))
    assert [tuple(r) for r in R.sales_by_category_snowflake(wh).collect()] == [("Wires", D("150.00"))]
    assert [tuple(r) for r in R.units_by_supplier_product_snowflake(wh).collect()] == [("Acme", "Spain", "Cable", 2)]
    star = {tuple(r) for r in R.units_by_supplier_product(wh).collect()}
    assert star == {(None, None, "Cable", 2), (None, None, "Plug", 3)}


def test_customs_delay_by_weekday_is_the_mean_over_shipments(spark):
    wh = warehouse(spark, ships=[ship(1, 10, hours="4.00"), ship(2, 11, hours="1.00"), ship(3, 12, hours="0.00")])
    # 6 January 2024 was a Saturday.
    assert [tuple(r) for r in A.customs_delay_by_weekday(wh).collect()] == [("Rapid", 6, 3, D("1.67"))]


def test_discount_impact_averages_lines_and_counts_shipments_once(spark):
    wh = warehouse(spark, sales=[sale(1, 10, discount="5.00"), sale(2, 11, discount="8.00"), sale(3, 11, discount="8.00")],
                   ships=[ship(1, 11)])
    row = A.discount_impact_across(wh).first()
    assert (row.orders, row.avg_discount, row.net, row.margin, row.freight, row.net_margin) == (
        2, D("6.50"), D("300.00"), D("150.00"), D("10.00"), D("140.00"))
