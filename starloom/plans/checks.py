"""Source validation reports, load rejects and warehouse integrity checks.

Every report returns one row per declared rule, zero counts included. All
rules on a table are counted in one pass over it, and no rows are collected
to the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.operators.quality import count_orphans, counted, key_entries, key_text, out_of_domain, union_all
from starloom.operators.scd2 import OPEN_END
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.schemas import MAY_REPEAT, SOURCE_SCHEMAS
from starloom.sources.sinks import NOTHING_WRITTEN

# --------------------------------------------------------------------------
# Row counts


def row_count_audit(src: SourceSet) -> DataFrame:
    """Stored rows (exact repeats included) of every source table present, by name."""
    frames = []
    for name in sorted(SOURCE_SCHEMAS):
        try:
            df = src.raw(name)
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:
                continue
            raise
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), F.col("rows").cast("long")))
    return union_all(frames).orderBy("table_name")


# --------------------------------------------------------------------------
# Keys

# Declared primary and unique keys per source table.
SOURCE_KEYS = {
    "supplier_master": [["supplier_id", "extracted_on"]],
    "carrier_master": [["carrier_id", "extracted_on"]],
    "customer_master": [["customer_id", "extracted_on"], ["email", "extracted_on"], ["tax_id", "extracted_on"]],
    "product_master": [["product_id", "extracted_on"], ["sku", "extracted_on"]],
    "employee_master": [["employee_id", "extracted_on"], ["email", "extracted_on"]],
    "order_headers": [["order_id", "changed_at"]],
    "order_lines": [["line_id"], ["order_id", "product_id"]],
    "shipments": [["shipment_id"], ["order_id"]],
    "invoices": [["invoice_id"], ["invoice_no"], ["order_id"]],
    "payments": [["payment_id"], ["reference"]],
    "commissions": [["commission_id"]],
    "stock_moves": [["move_id"]],
}


def validate_keys(src: SourceSet) -> DataFrame:
    """Distinct key values held by two or more different rows, per table and key.

    Tables that may hold exact repeats are first de-duplicated on whole rows.
    Every key rule then turns each row into one (table, key, key value)
    entry, and a single aggregation over the entries of all tables counts
    the values held by more than one row, so the report costs one shuffle
    whatever the number of rules. Rules without conflicts report 0.
    """
    entries = []
    for table, keys in SOURCE_KEYS.items():
        rows = src.raw(table)
        rows = rows.distinct() if table in MAY_REPEAT else rows
        entries.append(key_entries(rows, table, keys))
    conflicts = (union_all(entries).groupBy("table_name", "key", "value").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > 1).groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("violations")))
    rules = src.spark.createDataFrame([(t, ",".join(k)) for t, keys in SOURCE_KEYS.items() for k in keys],
                                      "table_name string, key string")
    return rules.join(conflicts, ["table_name", "key"], "left").select(
        "table_name", "key", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


# --------------------------------------------------------------------------
# Domains

WAREHOUSES = ["Almacén Ceuta", "Almacén Algeciras", "Almacén Málaga"]

# Declared enumerations: (table, column) -> allowed values.
DOMAINS = {
    ("order_headers", "status"): ["pendiente", "confirmado", "enviado", "entregado", "cancelado"],
    ("order_headers", "channel"): ["web", "telefono", "marketplace"],
    ("employee_master", "territory"): ["Ceuta", "Sur", "Norte", "Centro", "Este", "Oeste"],
    ("stock_moves", "move_type"): ["entrada", "salida", "ajuste", "devolucion"],
    ("stock_moves", "location"): WAREHOUSES,
    ("carrier_master", "service_type"): ["express", "estandar", "maritimo", "terrestre"],
    ("shipments", "status"): ["preparando", "en_transito", "aduanas", "entregado", "devuelto"],
    ("invoices", "tax_type"): ["IVA", "IPSI", "IGIC", "EXENTO"],
    ("invoices", "status"): ["emitida", "pagada", "vencida", "anulada"],
    ("payments", "method"): ["tarjeta", "transferencia", "bizum", "paypal", "contrarreembolso"],
}


def validate_domains(src: SourceSet) -> DataFrame:
    """Values outside each enumeration with the number of distinct rows (or list elements) holding them.

    Each table is read once, and only its offending rows are compared for repeats.
    """
    def outside(table: str) -> DataFrame:
        found = [F.when(out_of_domain(F.col(col), allowed), F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")))
                 for (t, col), allowed in DOMAINS.items() if t == table]
        listed = F.array_compact(F.array(*found)) if found else F.transform(
            F.filter("stock", lambda x: out_of_domain(x["location"], WAREHOUSES)),
            lambda x: F.struct(F.lit("stock.location").alias("column_name"), x["location"].alias("value")))
        rows = src.table(table, where=F.size(listed) > 0)
        return rows.select(F.lit(table).alias("table_name"), F.inline(listed))

    found = union_all([outside(table) for table in dict.fromkeys([t for t, _ in DOMAINS] + ["product_master"])])
    return found.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def offending(src: SourceSet, table: str, bad: list[Column]) -> DataFrame:
    """Distinct rows that break any of the rules ``bad``; the others are neither compared for repeats nor shuffled."""
    return src.table(table, where=reduce(or_, bad))


# --------------------------------------------------------------------------
# Ranges

# Declared numeric rules: name -> (table, list field or None, predicate SQL on the row or on an element x).
RANGE_RULES = {
    "product_master.sale_price > 0": ("product_master", None, "sale_price > 0"),
    "product_master.regional_price > 0": ("product_master", None, "regional_price > 0"),
    "product_master.cost.unit_cost > 0": ("product_master", None, "cost.unit_cost > 0"),
    "product_master.stock.quantity >= 0": ("product_master", "stock", "x.quantity >= 0"),
    "product_master.stock.minimum >= 0": ("product_master", "stock", "x.minimum >= 0"),
    "order_lines.quantity > 0": ("order_lines", None, "quantity > 0"),
    "order_lines.unit_price > 0": ("order_lines", None, "unit_price > 0"),
    "order_headers.discount_pct between 0 and 100": ("order_headers", None, "discount_pct BETWEEN 0 AND 100"),
    "employee_master.base_salary > 0": ("employee_master", None, "base_salary > 0"),
    "employee_master.targets.amount > 0": ("employee_master", "targets", "x.amount > 0"),
    "employee_master.targets.year >= 2020": ("employee_master", "targets", "x.year >= 2020"),
    "employee_master.targets.quarter between 1 and 4": ("employee_master", "targets", "x.quarter BETWEEN 1 AND 4"),
    "stock_moves.quantity > 0": ("stock_moves", None, "quantity > 0"),
    "shipments.weight_kg > 0": ("shipments", None, "weight_kg > 0"),
    "shipments.freight >= 0": ("shipments", None, "freight >= 0"),
    "payments.amount > 0": ("payments", None, "amount > 0"),
    "commissions.amount >= 0": ("commissions", None, "amount >= 0"),
    "commissions.rate_pct >= 0": ("commissions", None, "rate_pct >= 0"),
    "invoices.gross >= 0": ("invoices", None, "gross >= 0"),
}


def validate_ranges(src: SourceSet) -> DataFrame:
    """Distinct rows (or list elements) failing each numeric rule; a NULL value passes."""
    def failing(field: str | None, predicate: str) -> Column:
        # NOT (p) is NULL when the value is NULL, so NULLs are not counted.
        if field is None:
            return F.count_if(~F.expr(predicate))
        return F.sum(F.array_size(F.expr(f"filter({field}, x -> NOT ({predicate}))")))

    rules: dict[str, dict[str, Column]] = {}
    bad: dict[str, list[Column]] = {}
    for rule, (table, field, predicate) in RANGE_RULES.items():
        rules.setdefault(table, {})[rule] = failing(field, predicate)
        bad.setdefault(table, []).append(F.expr(f"exists({field}, x -> NOT ({predicate}))" if field else f"NOT ({predicate})"))
    return union_all([counted(offending(src, table, bad[table]), "rule", counts) for table, counts in rules.items()])


# --------------------------------------------------------------------------
# References

# Reference edges: (child table, child column expression, parent table, parent id column).
REFERENCES = [
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "product_master", "product_id"),
    ("order_headers", "customer_id", "customer_master", "customer_id"),
    ("order_headers", "employee_id", "employee_master", "employee_id"),
    ("commissions", "employee_id", "employee_master", "employee_id"),
    ("commissions", "order_id", "order_headers", "order_id"),
    ("shipments", "order_id", "order_headers", "order_id"),
    ("shipments", "carrier_id", "carrier_master", "carrier_id"),
    ("invoices", "order_id", "order_headers", "order_id"),
    ("invoices", "customer_id", "customer_master", "customer_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("stock_moves", "product_id", "product_master", "product_id"),
    ("product_master", "cost.supplier_id", "supplier_master", "supplier_id"),
]


def validate_references(src: SourceSet) -> DataFrame:
    """Distinct child rows whose non-NULL reference matches no parent row in any extract."""
    children: dict[str, list[tuple[str, str, list[str]]]] = {}
    for child, col, parent, _ in REFERENCES:
        children.setdefault(child, []).append((col, parent, [col]))
    found = count_orphans({child: (src.table(child), refs) for child, refs in children.items()},
                          {parent: (src.raw(parent), [pid]) for _, _, parent, pid in REFERENCES})
    return found.select(F.concat_ws(".", "table_name", "column_name").alias("child"), "parent", "orphans")


# --------------------------------------------------------------------------
# Required columns

# Columns each source table declares as required (never NULL).
REQUIRED = {
    "supplier_master": ["supplier_id", "name", "country", "active", "extracted_on"],
    "carrier_master": ["carrier_id", "name", "service_type", "active", "extracted_on"],
    "customer_master": ["customer_id", "name", "email", "country", "signup_date", "extracted_on"],
    "product_master": ["product_id", "name", "sku", "category", "sale_price", "regional_price", "active",
                       "stock", "extracted_on"],
    "employee_master": ["employee_id", "first_name", "last_name", "email", "personal_tax_id", "department",
                        "territory", "job_title", "hire_date", "base_salary", "active", "targets", "extracted_on"],
    "order_headers": ["order_id", "customer_id", "employee_id", "order_date", "status", "channel", "changed_at"],
    "order_lines": ["line_id", "order_id", "product_id", "quantity", "unit_price", "tax_rate_pct"],
    "shipments": ["shipment_id", "order_id", "carrier_id", "dispatched_on", "estimated_on", "freight",
                  "dest_city", "dest_province", "status", "customs"],
    "invoices": ["invoice_id", "invoice_no", "order_id", "issued_on", "due_on", "gross", "tax_type", "tax_pct",
                 "tax_amount", "total", "status"],
    "payments": ["payment_id", "invoice_id", "paid_on", "amount", "method"],
    "commissions": ["commission_id", "employee_id", "amount", "rate_pct", "commission_date"],
    "stock_moves": ["move_id", "product_id", "move_type", "quantity", "location", "move_date"],
}


def validate_not_null(src: SourceSet, tables: list[str] | None = None) -> DataFrame:
    """Distinct rows with a NULL in each required column; one row per (table, column), zeros included.

    All columns of a table are counted in one aggregate over that table.
    """
    return union_all([
        counted(offending(src, table, [F.col(c).isNull() for c in REQUIRED[table]]), "column_name",
                {c: F.count_if(F.col(c).isNull()) for c in REQUIRED[table]})
        .select(F.lit(table).alias("table_name"), "column_name", "violations") for table in tables or REQUIRED])


# --------------------------------------------------------------------------
# Lengths

# Declared maximum lengths in characters: table -> {column: limit}.
LENGTH_LIMITS = {
    "customer_master": {"name": 150, "email": 150, "phone": 20, "address": 200, "city": 100, "province": 100,
                        "postal_code": 10, "country": 100, "tax_id": 20},
    "product_master": {"name": 150, "sku": 50, "brand": 100, "category.name": 100},
    "employee_master": {"first_name": 100, "last_name": 150, "email": 150, "phone": 20, "personal_tax_id": 15,
                        "territory": 100, "job_title": 100},
    "supplier_master": {"name": 150, "country": 100, "contact": 150, "email": 150, "phone": 30, "tax_id": 20},
    "carrier_master": {"name": 150, "tax_id": 20, "service_type": 50, "customs_agent": 150, "phone": 30,
                       "email": 150},
    "order_headers": {"status": 30, "channel": 30},
    "shipments": {"dest_city": 100, "dest_province": 100, "postal_code": 10, "status": 30,
                  "customs.declaration_no": 50},
    "invoices": {"invoice_no": 30, "tax_type": 10, "status": 20},
    "payments": {"method": 30, "reference": 100},
    "stock_moves": {"move_type": 20, "location": 50, "reference": 100},
}


def validate_lengths(src: SourceSet) -> DataFrame:
    """Distinct rows (list elements for customs) whose text exceeds its declared length.

    ``char_length`` counts Unicode code points, so accents count once. All
    columns of a table are checked in one aggregate over that table.
    """
    def too_long(column: str, limit: int) -> Column:
        if column.startswith("customs."):
            return F.sum(F.array_size(F.filter(column, lambda text: F.char_length(text) > limit)))
        return F.count_if(F.char_length(column) > limit)

    def any_too_long(column: str, limit: int) -> Column:
        if column.startswith("customs."):
            return F.exists(column, lambda text: F.char_length(text) > limit)
        return F.char_length(column) > limit

    return union_all([
        counted(offending(src, table, [any_too_long(c, n) for c, n in limits.items()]), "column_name",
                {c: too_long(c, n) for c, n in limits.items()})
        .select(F.lit(table).alias("table_name"), "column_name", "violations") for table, limits in LENGTH_LIMITS.items()])


# --------------------------------------------------------------------------
# Load rejects


def _first_failure(df: DataFrame, fact: str, id_col: str, reasons: list[tuple[str, F.Column]]) -> DataFrame:
    reason = F.lit(None).cast("string")
    for name, ok in reversed(reasons):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.select(F.lit(fact).alias("fact"), F.col(id_col).cast("long").alias("source_id"),
                     reason.alias("reason")).filter(F.col("reason").isNotNull())


def _current_ids(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.filter("is_current").select(F.col(key), F.lit(True).alias(flag))


def load_rejects(wh: Warehouse) -> DataFrame:
    """Source ids each fact load drops, with the first lookup that failed."""
    src = wh.src
    orders = src.orders_with("customer_id", "employee_id").select(
        "order_id", "customer_id", "employee_id", F.lit(True).alias("_order"))
    prod = _current_ids(wh.dim_product, "product_id", "_product")
    cust = _current_ids(wh.dim_customer, "customer_id", "_customer")
    emp = _current_ids(wh.dim_employee, "employee_id", "_employee")

    sales = (src.lines.select("line_id", "order_id", "product_id").join(orders, "order_id", "left")
             .join(prod, "product_id", "left").join(cust, "customer_id", "left").join(emp, "employee_id", "left"))
    sales = _first_failure(sales, "fact_sales", "line_id", [
        ("order", F.col("_order")), ("product", F.col("_product")), ("customer", F.col("_customer")),
        ("employee", F.col("_employee"))])

    loc = F.broadcast(wh.dim_location.select("location", F.lit(True).alias("_location")))
    moves = src.table("stock_moves").select("move_id", "product_id", "location") \
        .join(prod, "product_id", "left").join(loc, "location", "left")
    moves = _first_failure(moves, "fact_inventory", "move_id", [
        ("product", F.col("_product")), ("location", F.col("_location"))])

    car = wh.dim_carrier.select("carrier_id", F.lit(True).alias("_carrier"))
    ships = (src.table("shipments").select("shipment_id", "order_id", "carrier_id")
             .join(orders.select("order_id", "customer_id", "_order"), "order_id", "left")
             .join(cust, "customer_id", "left").join(car, "carrier_id", "left"))
    ships = _first_failure(ships, "fact_shipments", "shipment_id", [
        ("order", F.col("_order")), ("customer", F.col("_customer")), ("carrier", F.col("_carrier"))])

    inv = src.table("invoices").select("invoice_id", "customer_id", F.lit(True).alias("_invoice"))
    pays = (src.table("payments").select("payment_id", "invoice_id").join(inv, "invoice_id", "left")
            .join(cust, "customer_id", "left"))
    pays = _first_failure(pays, "fact_payments", "payment_id", [
        ("invoice", F.col("_invoice")), ("customer", F.col("_customer"))])

    comm = src.table("commissions").select("commission_id", "employee_id").join(emp, "employee_id", "left")
    comm = _first_failure(comm, "fact_commissions", "commission_id", [("employee", F.col("_employee"))])
    return union_all([sales, moves, ships, pays, comm])


# --------------------------------------------------------------------------
# Type-2 history integrity

SCD2_DIMENSIONS = {"dim_customer": "customer_id", "dim_employee": "employee_id", "dim_product": "product_id"}


def _overlapping_pairs(dim: DataFrame, key: str) -> DataFrame:
    """Number of version pairs of one member whose non-empty intervals share a day.

    A sweep over start and end events per member: at each interval start the
    number of intervals already open is the number of earlier intervals it
    overlaps. No pairs are formed, and a member's events are bounded by its
    version count.
    """
    spans = dim.filter(F.col("valid_to") >= F.col("valid_from")).select(key, "version", "valid_from", "valid_to")
    starts = spans.select(key, F.col("valid_from").alias("at"), F.lit(1).alias("kind"),
                          F.col("version").alias("ord"), F.lit(1).alias("delta"))
    ends = spans.filter(F.col("valid_to") < F.lit(OPEN_END)).select(
        key, F.date_add("valid_to", 1).alias("at"), F.lit(0).alias("kind"), F.col("version").alias("ord"),
        F.lit(-1).alias("delta"))
    w = Window.partitionBy(key).orderBy("at", "kind", "ord").rowsBetween(Window.unboundedPreceding, 0)
    ev = starts.unionByName(ends).withColumn("open", F.sum("delta").over(w))
    return ev.filter(F.col("kind") == 1).agg(F.coalesce(F.sum(F.col("open") - 1), F.lit(0)).alias("n"))


def scd2_history_check(wh: Warehouse) -> DataFrame:
    """Per type-2 dimension: members without exactly one current row, overlapping,
    empty or wrongly flagged intervals, and members whose versions are not 1..n."""
    frames = []
    for name, key in SCD2_DIMENSIONS.items():
        dim = wh.table(name)
        per_member = dim.groupBy(key).agg(
            F.count_if(F.col("is_current")).alias("cur"), F.count(F.lit(1)).alias("n"),
            F.min("version").alias("lo"), F.max("version").alias("hi"),
            F.countDistinct("version").alias("nd"))
        member_checks = per_member.agg(
            F.count_if(F.col("cur") != 1).alias("current_not_one"),
            F.count_if((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("nd") != F.col("n")))
            .alias("version_gap"))
        row_checks = dim.agg(
            F.count_if(F.col("valid_to") < F.col("valid_from")).alias("empty_interval"),
            F.count_if(~F.col("is_current").eqNullSafe(F.col("valid_to") == F.lit(OPEN_END))).alias("open_mismatch"))
        overlap = _overlapping_pairs(dim, key).select(F.lit("overlap").alias("check"), F.col("n").alias("violations"))
        one = union_all([
            member_checks.selectExpr("stack(2, 'current_not_one', current_not_one, 'version_gap', version_gap) "
                                     "as (check, violations)"),
            row_checks.selectExpr("stack(2, 'empty_interval', empty_interval, 'open_mismatch', open_mismatch) "
                                  "as (check, violations)"),
            overlap])
        frames.append(one.select(F.lit(name).alias("dimension"), "check", F.col("violations").cast("long")))
    return union_all(frames)


# --------------------------------------------------------------------------
# Warehouse foreign keys

DIMENSION_KEYS = {
    "date_dimension": ["date_key"], "dim_product": ["product_id", "version"], "dim_customer": ["customer_id", "version"],
    "dim_employee": ["employee_id", "version"], "dim_supplier": ["supplier_id"], "dim_carrier": ["carrier_id"],
    "dim_channel": ["channel"], "dim_location": ["location"], "dim_tax": ["tax_type", "tax_pct"],
}

# Fact references: fact -> [(role, dimension, fact columns)].
FACT_REFERENCES = {
    "fact_sales": [
        ("date_key", "date_dimension", ["date_key"]),
        ("product_id", "dim_product", ["product_id", "product_version"]),
        ("customer_id", "dim_customer", ["customer_id", "customer_version"]),
        ("employee_id", "dim_employee", ["employee_id", "employee_version"]),
        ("channel", "dim_channel", ["channel"]),
        ("tax_type", "dim_tax", ["tax_type", "tax_pct"]),
    ],
    "fact_inventory": [
        ("date_key", "date_dimension", ["date_key"]),
        ("product_id", "dim_product", ["product_id", "product_version"]),
        ("supplier_id", "dim_supplier", ["supplier_id"]),
        ("location", "dim_location", ["location"]),
    ],
    "fact_shipments": [
        ("dispatch_key", "date_dimension", ["dispatch_key"]),
        ("estimated_key", "date_dimension", ["estimated_key"]),
        ("delivered_key", "date_dimension", ["delivered_key"]),
        ("customer_id", "dim_customer", ["customer_id", "customer_version"]),
        ("carrier_id", "dim_carrier", ["carrier_id"]),
    ],
    "fact_payments": [
        ("paid_key", "date_dimension", ["paid_key"]),
        ("issued_key", "date_dimension", ["issued_key"]),
        ("due_key", "date_dimension", ["due_key"]),
        ("customer_id", "dim_customer", ["customer_id", "customer_version"]),
        ("tax_type", "dim_tax", ["tax_type", "tax_pct"]),
    ],
    "fact_commissions": [
        ("date_key", "date_dimension", ["date_key"]),
        ("employee_id", "dim_employee", ["employee_id", "employee_version"]),
    ],
}


def warehouse_foreign_keys(wh: Warehouse, facts: list[str] | None = None) -> DataFrame:
    """Fact rows whose non-NULL dimension reference has no dimension row, per fact and role."""
    references = {fact: FACT_REFERENCES[fact] for fact in facts or FACT_REFERENCES}
    used = {dim for refs in references.values() for _, dim, _ in refs}
    found = count_orphans({fact: (wh.table(fact), refs) for fact, refs in references.items()},
                          {dim: (wh.table(dim), key) for dim, key in DIMENSION_KEYS.items() if dim in used})
    return found.select(F.col("table_name").alias("fact"), F.col("column_name").alias("role"), "orphans")


# --------------------------------------------------------------------------
# Quarantine for strict loads


def row_violations(table: str) -> list[tuple[str, F.Column]]:
    """(rule, condition true on an offending row) for the row-level rules of one source table."""
    rules = []
    for (t, col), allowed in DOMAINS.items():
        if t == table:
            rules.append((f"{t}.{col} in list", out_of_domain(F.col(col), allowed)))
    if table == "product_master":
        rules.append(("product_master.stock.location in list",
                      F.exists("stock", lambda x: out_of_domain(x["location"], WAREHOUSES))))
    for rule, (t, field, predicate) in RANGE_RULES.items():
        if t != table:
            continue
        bad = (F.expr(f"exists({field}, x -> NOT coalesce({predicate}, true))") if field
               else ~F.coalesce(F.expr(predicate), F.lit(True)))
        rules.append((rule, bad))
    return rules


def quarantined_rows(src: SourceSet, table: str) -> DataFrame:
    """Rows of one source table that break a row rule or carry a conflicting key.

    Returns (table_name, reason, row) with the first failed rule as reason and
    the row as JSON text, so tables of any shape share one quarantine table.
    """
    df = src.raw(table)
    reason = F.lit(None).cast("string")
    for rule, bad in reversed(row_violations(table)):
        reason = F.when(bad, F.lit(rule)).otherwise(reason)
    flagged = df.withColumn("_reason", reason)
    for keys in SOURCE_KEYS.get(table, []):
        distinct_rows = df.distinct() if table in MAY_REPEAT else df
        conflicts = key_entries(distinct_rows, table, [keys]).groupBy("value").count() \
            .filter("count > 1").select(F.col("value").alias("_conflict"), F.lit(True).alias("_hit"))
        flagged = flagged.withColumn("_conflict", key_text(keys)).join(conflicts, "_conflict", "left") \
            .withColumn("_reason", F.coalesce(F.col("_reason"),
                                              F.when(F.col("_hit"), F.lit(f"{table} key {','.join(keys)}"))))\
            .drop("_conflict", "_hit")
    bad = flagged.filter(F.col("_reason").isNotNull())
    return bad.select(F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
                      F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def quarantine(src: SourceSet) -> DataFrame:
    """Offending rows of every source table (table_name, reason, row)."""
    return union_all([quarantined_rows(src, t) for t in SOURCE_SCHEMAS])


class StrictSources(SourceSet):
    """The sources without the rows a strict load quarantines."""

    def raw(self, name: str) -> DataFrame:
        df = super().raw(name)
        for _, bad in row_violations(name):
            df = df.filter(~F.coalesce(bad, F.lit(False)))
        for keys in SOURCE_KEYS.get(name, []):
            rows = super().raw(name)
            rows = rows.distinct() if name in MAY_REPEAT else rows
            conflicts = key_entries(rows, name, [keys]).groupBy("value").count().filter("count > 1") \
                .select(F.col("value").alias("_conflict"))
            df = df.withColumn("_conflict", key_text(keys)) \
                .join(conflicts, "_conflict", "left_anti").drop("_conflict")
        return df
