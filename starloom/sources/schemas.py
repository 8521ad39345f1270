"""Declared schemas of the operational source tables.

Every source is read with its declared schema, never inferred, so a file
whose columns drift fails at read time instead of producing wrong joins.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


L, I, S, B, D = LongType(), IntegerType(), StringType(), BooleanType(), DateType()


def dec(p: int, s: int = 2) -> DecimalType:
    return DecimalType(p, s)


SUPPLIER_MASTER = _s(
    ("supplier_id", L), ("name", S), ("country", S), ("contact", S), ("email", S),
    ("phone", S), ("tax_id", S), ("active", B), ("extracted_on", D))

CARRIER_MASTER = _s(
    ("carrier_id", L), ("name", S), ("tax_id", S), ("service_type", S), ("customs_agent", S),
    ("phone", S), ("email", S), ("active", B), ("extracted_on", D))

CUSTOMER_MASTER = _s(
    ("customer_id", L), ("name", S), ("email", S), ("phone", S), ("address", S), ("city", S),
    ("province", S), ("postal_code", S), ("country", S), ("tax_id", S), ("signup_date", D),
    ("extracted_on", D))

CATEGORY = _s(("category_id", L), ("name", S), ("description", S), ("active", B))
COST = _s(("supplier_id", L), ("unit_cost", dec(10)), ("currency", S), ("updated_on", D))
STOCK_ENTRY = _s(("location", S), ("quantity", I), ("minimum", I), ("last_inbound", D))

PRODUCT_MASTER = _s(
    ("product_id", L), ("name", S), ("sku", S), ("category", CATEGORY),
    ("sale_price", dec(10)), ("regional_price", dec(10)), ("brand", S), ("active", B),
    ("cost", COST), ("stock", ArrayType(STOCK_ENTRY, True)), ("extracted_on", D))

DEPARTMENT = _s(("department_id", L), ("name", S), ("description", S))
TARGET = _s(("year", I), ("quarter", I), ("amount", dec(12)))

EMPLOYEE_MASTER = _s(
    ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("personal_tax_id", S), ("department", DEPARTMENT), ("territory", S), ("job_title", S),
    ("hire_date", D), ("base_salary", dec(10)), ("active", B),
    ("targets", ArrayType(TARGET, True)), ("extracted_on", D))

ORDER_HEADERS = _s(
    ("order_id", L), ("customer_id", L), ("employee_id", L), ("order_date", D), ("status", S),
    ("channel", S), ("discount_pct", dec(5)), ("notes", S), ("changed_at", TimestampNTZType()))

ORDER_LINES = _s(
    ("line_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
    ("unit_price", dec(10)), ("tax_rate_pct", dec(5)))

DECLARATION = _s(
    ("declaration_id", L), ("declaration_no", S), ("filed_on", D), ("released_on", D),
    ("cost", dec(10)), ("incident", S), ("hold_hours", dec(6)))

SHIPMENTS = _s(
    ("shipment_id", L), ("order_id", L), ("carrier_id", L), ("dispatched_on", D),
    ("estimated_on", D), ("delivered_on", D), ("freight", dec(10)), ("dest_city", S),
    ("dest_province", S), ("postal_code", S), ("status", S), ("weight_kg", dec(8)),
    ("customs", ArrayType(DECLARATION, True)))

INVOICES = _s(
    ("invoice_id", L), ("invoice_no", S), ("order_id", L), ("customer_id", L), ("issued_on", D),
    ("due_on", D), ("gross", dec(12)), ("tax_type", S), ("tax_pct", dec(5)),
    ("tax_amount", dec(12)), ("total", dec(12)), ("status", S))

PAYMENTS = _s(
    ("payment_id", L), ("invoice_id", L), ("paid_on", D), ("amount", dec(12)), ("method", S),
    ("reference", S))

COMMISSIONS = _s(
    ("commission_id", L), ("employee_id", L), ("order_id", L), ("amount", dec(10)),
    ("rate_pct", dec(5)), ("commission_date", D))

STOCK_MOVES = _s(
    ("move_id", L), ("product_id", L), ("move_type", S), ("quantity", I), ("location", S),
    ("move_date", D), ("reference", S), ("notes", S))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "supplier_master": SUPPLIER_MASTER,
    "carrier_master": CARRIER_MASTER,
    "customer_master": CUSTOMER_MASTER,
    "product_master": PRODUCT_MASTER,
    "employee_master": EMPLOYEE_MASTER,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "shipments": SHIPMENTS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "commissions": COMMISSIONS,
    "stock_moves": STOCK_MOVES,
}

# Columns that identify a stored row: rows equal on them are exact copies of
# one another, so de-duplicating on them keeps every distinct fact once.
ROW_IDENTITY: dict[str, list[str]] = {
    "supplier_master": ["supplier_id", "extracted_on"],
    "carrier_master": ["carrier_id", "extracted_on"],
    "customer_master": ["customer_id", "extracted_on"],
    "product_master": ["product_id", "extracted_on"],
    "employee_master": ["employee_id", "extracted_on"],
    "order_headers": ["order_id", "changed_at"],
    "order_lines": ["line_id"],
    "shipments": ["shipment_id"],
    "invoices": ["invoice_id"],
    "payments": ["payment_id"],
    "commissions": ["commission_id"],
    "stock_moves": ["move_id"],
}

# Tables whose rows may repeat exactly; the others promise unique identities,
# so reading them needs no de-duplicating shuffle.
MAY_REPEAT = {"supplier_master", "customer_master", "product_master", "order_headers",
              "order_lines", "payments"}

# Member key of each extract table. De-duplicating extracts clustered by it
# leaves them partitioned for the per-member window of the type-2 replay, so
# both share one shuffle; a member's group holds one row per extract.
MEMBER_KEY = {"supplier_master": "supplier_id", "carrier_master": "carrier_id", "customer_master": "customer_id",
              "product_master": "product_id", "employee_master": "employee_id"}

# The row that a detail row belongs to. Readers join or group by it next, so details are
# clustered by it while their repeats are removed; copies agree on it like on every column.
PARENT_KEY = {"order_lines": "order_id", "payments": "invoice_id"}
