"""Validation reports and warehouse integrity checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from starloom.operators.quality import count_orphans
from starloom.plans import checks as C
from starloom.plans import dimensions as dims
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.sources.sinks import read_snapshot


@pytest.fixture(scope="module")
def wh(spark, sf01):
    return Warehouse.from_sources(spark, sf01)


def test_one_row_per_rule_zero_included(spark, sf01):
    src = SourceSet(spark, sf01)
    assert C.validate_keys(src).count() == sum(len(k) for k in C.SOURCE_KEYS.values())
    assert C.validate_ranges(src).count() == len(C.RANGE_RULES)
    assert C.validate_references(src).count() == len(C.REFERENCES)
    assert C.validate_lengths(src).count() == sum(len(v) for v in C.LENGTH_LIMITS.values())


def test_domains_find_case_and_accent_variants(spark, sf01):
    bad = {(r.table_name, r.column_name, r.value) for r in C.validate_domains(SourceSet(spark, sf01)).collect()}
    assert ("stock_moves", "location", "Almacen Ceuta") in bad
    assert all(v not in ("entrada", "Almacén Ceuta") for _, _, v in bad)


class HandMade(SourceSet):
    """Source tables with the rows given as dicts; columns left out are NULL, tables left out empty."""

    def __init__(self, spark, **tables):
        super().__init__(spark, "")
        self.tables = tables

    def raw(self, name):
        return self.spark.createDataFrame(self.tables.get(name, []), SOURCE_SCHEMAS[name])


def failing(report, value):
    """The report's non-zero counts by their rule's names."""
    return {tuple(row)[:-1]: row[value] for row in report.collect() if row[value]}


def test_range_rules_count_rows_and_list_elements(spark):
    line = {"line_id": 1, "quantity": 0, "unit_price": D("1.00")}
    src = HandMade(
        spark,
        order_lines=[line, line, {"line_id": 2, "quantity": None, "unit_price": D("-1.00")}, {"line_id": 3, "quantity": -4}],
        product_master=[{"product_id": 1, "stock": [{"quantity": -1, "minimum": -1}, {"quantity": -2, "minimum": None}, None]},
                        {"product_id": 2, "stock": None, "cost": {"unit_cost": D("0.00")}}],
        employee_master=[{"employee_id": 1, "targets": [{"year": 2019, "quarter": 5, "amount": D("1.00")}]}])
    assert failing(C.validate_ranges(src), "violations") == {
        ("order_lines.quantity > 0",): 2, ("order_lines.unit_price > 0",): 1, ("product_master.stock.quantity >= 0",): 2,
        ("product_master.stock.minimum >= 0",): 1, ("product_master.cost.unit_cost > 0",): 1,
        ("employee_master.targets.year >= 2020",): 1, ("employee_master.targets.quarter between 1 and 4",): 1}


def test_lengths_count_characters_not_bytes(spark):
    src = HandMade(spark, customer_master=[{"customer_id": 1, "phone": "é" * 20}, {"customer_id": 2, "phone": "é" * 21}],
                   shipments=[{"shipment_id": 1, "customs": [{"declaration_no": "x" * 51}, {"declaration_no": "x" * 99},
                                                             {"declaration_no": "x" * 50}, None]},
                              {"shipment_id": 2, "customs": None}])
    assert failing(C.validate_lengths(src), "violations") == {
        ("customer_master", "phone"): 1, ("shipments", "customs.declaration_no"): 2}


def test_references_count_distinct_rows_without_parent(spark):
    payment = {"payment_id": 1, "invoice_id": 8}
    src = HandMade(spark, invoices=[{"invoice_id": 7}, {"invoice_id": 9, "customer_id": 1}],
                   payments=[payment, payment, {"payment_id": 2, "invoice_id": 7}, {"payment_id": 3}, {"payment_id": 4, "invoice_id": 8}],
                   product_master=[{"product_id": 1, "cost": {"supplier_id": 5}}, {"product_id": 2, "cost": None}])
    assert failing(C.validate_references(src), "orphans") == {
        ("payments.invoice_id", "invoices"): 2, ("invoices.customer_id", "customer_master"): 1,
        ("product_master.cost.supplier_id", "supplier_master"): 1}


def test_keys_count_values_of_several_rows(spark):
    day = dt.date(2024, 1, 1)
    copy = {"customer_id": 1, "email": "a", "tax_id": None, "extracted_on": day}
    src = HandMade(spark, customer_master=[copy, copy, {"customer_id": 2, "email": "a", "tax_id": None, "extracted_on": day}],
                   shipments=[{"shipment_id": 1, "order_id": 5}, {"shipment_id": 1, "order_id": 5}, {"shipment_id": 2, "order_id": 5}])
    assert failing(C.validate_keys(src), "violations") == {
        ("customer_master", "email,extracted_on"): 1, ("shipments", "shipment_id"): 1, ("shipments", "order_id"): 1}


def test_foreign_keys_find_orphans_of_every_kind(spark):
    fact = spark.createDataFrame([(20240101, 1, 1, None, "Almacén Ceuta"), (20240101, 1, 2, 9, "Almacén Ceuta"),
                                  (1, 1, None, 9, None), (None, None, 1, 4, "elsewhere")],
                                 "date_key int, product_id long, product_version int, supplier_id long, location string")
    wh = Warehouse.from_tables(spark, {
        "fact_inventory": fact, "date_dimension": dims.date_dimension(spark), "dim_location": dims.dim_location(spark),
        "dim_product": spark.createDataFrame([(1, 1)], "product_id long, version int"),
        "dim_supplier": spark.createDataFrame([(4,)], "supplier_id int")})
    got = {r.role: r.orphans for r in C.warehouse_foreign_keys(wh, ["fact_inventory"]).collect()}
    assert got == {"date_key": 1, "product_id": 2, "supplier_id": 2, "location": 1}


def test_rejects_name_the_first_lookup_that_failed(spark):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    src = HandMade(
        spark,
        product_master=[{"product_id": 1, "extracted_on": day}], customer_master=[{"customer_id": 1, "extracted_on": day}],
        employee_master=[{"employee_id": 1, "extracted_on": day}],
        order_headers=[{"order_id": 1, "customer_id": 1, "employee_id": 1, "changed_at": at},
                       {"order_id": 2, "customer_id": 2, "employee_id": 2, "changed_at": at},
                       {"order_id": 3, "customer_id": 1, "employee_id": None, "changed_at": at}],
        order_lines=[{"line_id": i, "order_id": order, "product_id": product}
                     for i, (order, product) in enumerate([(1, 1), (9, 9), (2, 9), (2, 1), (3, 1)])],
        stock_moves=[{"move_id": 1, "product_id": 1, "location": "Almacén Ceuta"}, {"move_id": 2, "product_id": 1, "location": "x"},
                     {"move_id": 3, "product_id": 2, "location": "x"}],
        shipments=[{"shipment_id": 1, "order_id": 1, "carrier_id": 3}, {"shipment_id": 2, "order_id": 2}, {"shipment_id": 3, "order_id": 9}],
        invoices=[{"invoice_id": 1, "customer_id": 1}, {"invoice_id": 2}],
        payments=[{"payment_id": i, "invoice_id": i} for i in (1, 2, 3)],
        commissions=[{"commission_id": 1, "employee_id": 1}, {"commission_id": 2, "employee_id": 2}])
    got = {tuple(r) for r in C.load_rejects(Warehouse(spark, src=src)).collect()}
    assert got == {
        ("fact_sales", 1, "order"), ("fact_sales", 2, "product"), ("fact_sales", 3, "customer"), ("fact_sales", 4, "employee"),
        ("fact_inventory", 2, "location"), ("fact_inventory", 3, "product"),
        ("fact_shipments", 1, "carrier"), ("fact_shipments", 2, "customer"), ("fact_shipments", 3, "order"),
        ("fact_payments", 2, "customer"), ("fact_payments", 3, "invoice"), ("fact_commissions", 2, "employee")}


def test_type2_history_is_consistent(wh):
    assert {r.violations for r in C.scd2_history_check(wh).collect()} == {0}


def test_history_check_detects_overlaps(spark):
    dim = spark.createDataFrame([
        (1, 1, dt.date(2023, 1, 1), dt.date(2023, 12, 31), False),
        (1, 2, dt.date(2023, 6, 1), dt.date(9999, 12, 31), True),      # overlaps version 1
        (1, 3, dt.date(2024, 1, 1), dt.date(9999, 12, 31), True),      # overlaps version 2, second current row
        (2, 1, dt.date(2024, 1, 1), dt.date(2023, 12, 31), False),     # empty interval
        (2, 3, dt.date(2024, 1, 1), dt.date(9999, 12, 31), False),     # gap and open mismatch
    ], "customer_id long, version int, valid_from date, valid_to date, is_current boolean")
    wh = Warehouse.from_tables(spark, {"dim_customer": dim, "dim_employee": dim.limit(0).withColumnRenamed(
        "customer_id", "employee_id"), "dim_product": dim.limit(0).withColumnRenamed("customer_id", "product_id")})
    got = {r.check: r.violations for r in C.scd2_history_check(wh).filter("dimension = 'dim_customer'").collect()}
    assert got == {"current_not_one": 2, "overlap": 2, "empty_interval": 1, "open_mismatch": 1, "version_gap": 1}


def test_rejects_and_facts_account_for_every_source_id(wh):
    rejects = wh.spark.createDataFrame([], "fact string, source_id long, reason string").unionByName(
        C.load_rejects(wh))
    sources = {"fact_sales": ("order_lines", "line_id"), "fact_inventory": ("stock_moves", "move_id"),
               "fact_shipments": ("shipments", "shipment_id"), "fact_payments": ("payments", "payment_id"),
               "fact_commissions": ("commissions", "commission_id")}
    for fact, (table, key) in sources.items():
        ids = wh.src.table(table).select(key).distinct().count()
        kept = wh.table(fact).count()
        dropped = rejects.filter(f"fact = '{fact}'").count()
        assert kept + dropped == ids, fact


def test_loaded_facts_reference_existing_members(wh):
    orphans = {(r.fact, r.role): r.orphans for r in C.warehouse_foreign_keys(wh).collect()}
    assert all(v == 0 for k, v in orphans.items() if k[1] != "channel")


def test_strict_sources_drop_exactly_the_quarantined_rows(spark, sf01):
    src = SourceSet(spark, sf01)
    q = C.quarantine(src).toPandas()
    strict = C.StrictSources(spark, sf01)
    for table in ["order_lines", "order_headers", "stock_moves", "product_master", "shipments"]:
        n_bad = (q.table_name == table).sum()
        assert strict.raw(table).count() == src.raw(table).count() - n_bad, table
    assert set(q[q.table_name == "stock_moves"].reason) >= {"stock_moves.location in list"}
    assert "order_lines.quantity > 0" in set(q[q.table_name == "order_lines"].reason)


def test_strict_load_writes_quarantine(spark, sf001, tmp_path):
    from starloom.plans import loads as L
    target = str(tmp_path / "wh")
    counts = {r.table_name: r.rows for r in L.full_load(Warehouse.from_sources(spark, sf001), target,
                                                        strict=True).collect()}
    quarantined = read_snapshot(spark, f"{target}/_quarantine/source_rows")
    assert quarantined.columns == ["table_name", "reason", "row"]
    rejects = read_snapshot(spark, f"{target}/_quarantine/load_rejects")
    assert counts["fact_sales"] <= Warehouse.from_sources(spark, sf001).fact_sales.count()
    assert rejects.columns == ["fact", "source_id", "reason"]


def test_not_null_counts_distinct_rows(spark, tmp_path):
    # made-up payments: a row with NULL date and method, an exact repeat of it, and one with only a NULL date
    rows = [(1, 10, None, "5.00", None, "r1"), (1, 10, None, "5.00", None, "r1"), (2, 10, None, "6.00", "bizum", None)]
    df = spark.createDataFrame(rows, "payment_id long, invoice_id long, paid_on date, amount string, "
                                     "method string, reference string")
    df.selectExpr("payment_id", "invoice_id", "paid_on", "cast(amount as decimal(12,2)) amount", "method",
                  "reference").write.parquet(f"{tmp_path}/payments.parquet")
    report = C.validate_not_null(SourceSet(spark, str(tmp_path)), tables=["payments"])
    got = {r.column_name: r.violations for r in report.collect()}
    assert got == {"payment_id": 0, "invoice_id": 0, "paid_on": 2, "amount": 0, "method": 1}


def test_not_null_report_has_a_row_per_required_column(spark, sf01):
    report = C.validate_not_null(SourceSet(spark, sf01))
    assert report.count() == sum(len(v) for v in C.REQUIRED.values())
    assert {r.violations for r in report.collect()} == {0}


def test_keys_differ_by_a_microsecond(spark):
    from starloom.operators.quality import key_entries
    rows = spark.sql("select 1L order_id, timestamp_ntz'2024-01-01 00:00:00.000001' changed_at "
                     "union all select 1L, timestamp_ntz'2024-01-01 00:00:00.000002'")
    assert key_entries(rows, "order_headers", [["order_id", "changed_at"]]).distinct().count() == 2


def test_strict_sources_leave_out_both_rows_of_a_conflicting_key(spark, tmp_path):
    # made-up orders: two different rows of one order and instant, an exact repeat, and one a microsecond later
    columns = "order_id long, customer_id long, employee_id long, order_date string, status string, channel string, " \
              "discount_pct string, notes string, changed_at string"
    rows = [(1, 1, 1, "2024-01-01", "pendiente", "web", None, None, "2024-01-01 10:00:00.000001"),
            (1, 1, 1, "2024-01-01", "enviado", "web", None, None, "2024-01-01 10:00:00.000001"),
            (1, 1, 1, "2024-01-01", "enviado", "web", None, None, "2024-01-01 10:00:00.000002"),
            (2, 1, 1, "2024-01-01", "enviado", "web", None, None, "2024-01-01 10:00:00"),
            (2, 1, 1, "2024-01-01", "enviado", "web", None, None, "2024-01-01 10:00:00")]
    spark.createDataFrame(rows, columns).withColumns({
        "order_date": F.to_date("order_date"), "discount_pct": F.col("discount_pct").cast("decimal(5,2)"),
        "changed_at": F.col("changed_at").cast("timestamp_ntz")}).write.parquet(f"{tmp_path}/order_headers.parquet")
    held = C.quarantined_rows(SourceSet(spark, str(tmp_path)), "order_headers").collect()
    assert [r.reason for r in held] == ["order_headers key order_id,changed_at"] * 2
    kept = C.StrictSources(spark, str(tmp_path)).raw("order_headers").collect()
    assert sorted((r.order_id, r.changed_at.microsecond) for r in kept) == [(1, 2), (2, 0), (2, 0)]


@pytest.mark.parametrize("report", [C.validate_ranges, C.validate_lengths, C.validate_not_null])
def test_rows_without_faults_are_not_compared_for_repeats(spark, sf01, report):
    plan = report(SourceSet(spark, sf01))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Filter ") >= plan.count("Relation ") > 0


def test_required_columns_count_repeated_rows_once(spark):
    line = {"line_id": 1, "order_id": None, "product_id": 1, "quantity": 1, "unit_price": D("1.00"), "tax_rate_pct": None}
    src = HandMade(spark, order_lines=[line, line, {**line, "line_id": 2, "order_id": 5}, {**line, "line_id": 3, "order_id": 5,
                                                                                          "tax_rate_pct": D("4.00")}])
    assert failing(C.validate_not_null(src, ["order_lines"]), "violations") == {
        ("order_lines", "order_id"): 1, ("order_lines", "tax_rate_pct"): 2}


def test_orphans_of_keys_with_several_parts(spark):
    known = spark.createDataFrame([("a, b", None), ("a", "b"), ("c", "null")], "x string, y string")
    used = spark.createDataFrame([("a, b", None), ("a", "b"), ("c", None), ("c", None), ("a", "b, "), (None, "b")], "x string, y string")
    found = count_orphans({"child": (used, [("pair", "parent", ["x", "y"]), ("one", "single", ["x"])])},
                          {"parent": (known, ["x", "y"]), "single": (known, ["x"])})
    assert {tuple(row) for row in found.collect()} == {("child", "pair", "parent", 3), ("child", "one", "single", 0)}
    # Names of rules would be most of what a key weighs while keys are counted.
    assert "Aggregate [rule#" in found._jdf.queryExecution().optimizedPlan().toString()
