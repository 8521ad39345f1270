"""Dimension builders.

Static dimensions are literal rows; the calendar is generated; type-1
dimensions merge extracts with :func:`scd1_from_extracts`; type-2 dimensions
replay extracts with :func:`scd2_from_extracts`.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, ShortType, StringType, StructField, StructType,
)

from starloom.functions.dates import date_key
from starloom.operators.merge import scd1_from_extracts
from starloom.operators.scd2 import scd2_from_extracts
from starloom.sources.catalog import SourceSet

# Sales channels: (channel, description, channel_type).
CHANNELS = [
    ("web", "Pedido realizado a través del portal web", "digital"),
    ("telefono", "Pedido realizado por atención telefónica", "humano"),
    ("marketplace", "Pedido a través de marketplace externo", "digital"),
]

# Warehouses: (location, city, province, country, location_type).
LOCATIONS = [
    ("Almacén Ceuta", "Ceuta", "Ceuta", "España", "almacen"),
    ("Almacén Algeciras", "Algeciras", "Cádiz", "España", "almacen"),
    ("Almacén Málaga", "Málaga", "Málaga", "España", "almacen"),
]

# Tax members: (tax_type, tax_pct, description, territory).
TAXES = [
    ("IVA", "21.00", "IVA general 21%", "Península y Baleares"),
    ("IVA", "10.00", "IVA reducido 10%", "Península y Baleares"),
    ("IVA", "4.00", "IVA superreducido 4%", "Península y Baleares"),
    ("IPSI", "0.50", "IPSI tipo 0.5% Ceuta", "Ceuta"),
    ("IPSI", "4.00", "IPSI tipo 4% Ceuta", "Ceuta"),
    ("IGIC", "7.00", "IGIC general 7%", "Canarias"),
    ("EXENTO", "0.00", "Operación exenta de impuesto", "Global"),
]

# Spanish month names (January first) and weekday names (Monday first).
MONTH_NAMES_ES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                  "Septiembre", "Octubre", "Noviembre", "Diciembre"]
DAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

UNKNOWN_NAME = "Desconocido"
UNKNOWN_DATE = _dt.date(1900, 1, 1)

CHANNEL_SCHEMA = StructType([StructField("channel", StringType(), False),
                             StructField("description", StringType(), True),
                             StructField("channel_type", StringType(), True)])
LOCATION_SCHEMA = StructType([StructField(n, StringType(), n != "location")
                              for n in ["location", "city", "province", "country", "location_type"]])
TAX_SCHEMA = StructType([StructField("tax_type", StringType(), False),
                         StructField("tax_pct", DecimalType(5, 2), False),
                         StructField("description", StringType(), True),
                         StructField("territory", StringType(), True)])


def dim_channel(spark: SparkSession) -> DataFrame:
    """The three sales channels."""
    return spark.createDataFrame(CHANNELS, CHANNEL_SCHEMA)


def dim_location(spark: SparkSession) -> DataFrame:
    """The three warehouses."""
    return spark.createDataFrame(LOCATIONS, LOCATION_SCHEMA)


def dim_tax(spark: SparkSession) -> DataFrame:
    """The seven (tax type, rate) members."""
    rows = [(t, Decimal(p), d, terr) for t, p, d, terr in TAXES]
    return spark.createDataFrame(rows, TAX_SCHEMA)


def date_dimension(spark: SparkSession, start: _dt.date = _dt.date(2020, 1, 1),
                   end: _dt.date = _dt.date(2030, 12, 31),
                   month_names: list[str] = MONTH_NAMES_ES,
                   day_names: list[str] = DAY_NAMES_ES,
                   holidays: list[_dt.date] | None = None) -> DataFrame:
    """One row per day of ``[start, end]`` plus the unknown member (key 0).

    ISO week and weekday (Monday 1) sit beside the calendar year, so
    2021-01-03 is week 53 of year 2021. ``holidays`` marks is_holiday.
    """
    short = ShortType()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    iso_weekday = (F.weekday("date") + 1)
    months = F.array(*[F.lit(m) for m in month_names])
    weekdays = F.array(*[F.lit(d) for d in day_names])
    holiday_set = [F.lit(h) for h in (holidays or [])]
    is_holiday = F.col("date").isin(*holiday_set) if holiday_set else F.lit(False)
    cal = days.select(
        date_key("date").alias("date_key"),
        F.col("date"),
        F.year("date").cast(short).alias("year"),
        F.quarter("date").cast(short).alias("quarter"),
        F.month("date").cast(short).alias("month"),
        F.weekofyear("date").cast(short).alias("iso_week"),
        F.dayofmonth("date").cast(short).alias("day"),
        iso_weekday.cast(short).alias("iso_weekday"),
        F.element_at(months, F.month("date")).alias("month_name"),
        F.element_at(weekdays, iso_weekday).alias("day_name"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string"), F.lit("-"),
                 F.year("date").cast("string")).alias("quarter_label"),
        is_holiday.alias("is_holiday"),
        (iso_weekday >= 6).alias("is_weekend"),
    )
    unknown = spark.createDataFrame(
        [(0, UNKNOWN_DATE, 1900, 1, 1, 1, 1, 1, UNKNOWN_NAME, UNKNOWN_NAME, "Q0-0000", False, False)],
        StructType([StructField("date_key", IntegerType()), StructField("date", DateType()),
                    *[StructField(n, short) for n in
                      ["year", "quarter", "month", "iso_week", "day", "iso_weekday"]],
                    StructField("month_name", StringType()), StructField("day_name", StringType()),
                    StructField("quarter_label", StringType()),
                    StructField("is_holiday", BooleanType()), StructField("is_weekend", BooleanType())]))
    return cal.unionByName(unknown)


# Columns each type-1 load overwrites; the others keep their first values.
SUPPLIER_UPDATES = ["name", "country", "active"]
CARRIER_UPDATES = ["name", "service_type", "active"]
CATEGORY_UPDATES = ["name", "description", "active"]

# Tracked columns of the type-2 dimensions.
CUSTOMER_TRACKED = ["address", "city", "province", "email"]
EMPLOYEE_TRACKED = ["job_title", "department", "territory", "base_salary"]
PRODUCT_TRACKED = ["sale_price", "unit_cost", "category", "active"]


def supplier_extracts(src: SourceSet) -> DataFrame:
    return src.table("supplier_master").select(
        "supplier_id", "name", "country", "contact", "email", "phone", "tax_id", "active", "extracted_on")


def carrier_extracts(src: SourceSet) -> DataFrame:
    return src.table("carrier_master").select(
        "carrier_id", "name", "tax_id", "service_type", "customs_agent", "active", "extracted_on")


def category_extracts(src: SourceSet) -> DataFrame:
    """Per extract, each category's struct as carried by its lowest product_id."""
    p = src.table("product_master")
    agg = p.groupBy(F.col("category.category_id").alias("category_id"), "extracted_on") \
        .agg(F.min_by(F.col("category"), F.col("product_id")).alias("_c"))
    return agg.select("category_id", F.col("_c.name").alias("name"), F.col("_c.description").alias("description"),
                      F.col("_c.active").alias("active"), "extracted_on")


def customer_extracts(src: SourceSet) -> DataFrame:
    ext = src.table("customer_master").withColumn(
        "segment", F.when(F.col("tax_id").isNotNull(), F.lit("B2B")).otherwise(F.lit("B2C")))
    return ext.select("customer_id", "name", "email", "phone", "address", "city", "province", "postal_code",
                      "country", "tax_id", "segment", "signup_date", "extracted_on")


def employee_extracts(src: SourceSet) -> DataFrame:
    return src.table("employee_master").select(
        "employee_id",
        F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("full_name"),
        "first_name", "last_name", "email", "personal_tax_id",
        F.col("department.name").alias("department"),
        "job_title", "territory", "base_salary", "active", "hire_date", "extracted_on")


def dim_supplier(src: SourceSet) -> DataFrame:
    """Type-1 supplier dimension (name, country and active flag overwritten)."""
    return scd1_from_extracts(supplier_extracts(src), "supplier_id", SUPPLIER_UPDATES)


def dim_carrier(src: SourceSet) -> DataFrame:
    """Type-1 carrier dimension (name, service type and active flag overwritten)."""
    return scd1_from_extracts(carrier_extracts(src), "carrier_id", CARRIER_UPDATES)


def dim_category(src: SourceSet) -> DataFrame:
    """Type-1 category sub-dimension from the categories carried by product extracts.

    Within an extract a category takes the struct of its lowest product_id;
    across extracts the latest one wins, NULL description included.
    """
    return scd1_from_extracts(category_extracts(src), "category_id", CATEGORY_UPDATES)


def dim_customer(src: SourceSet) -> DataFrame:
    """Type-2 customer dimension tracking address, city, province and e-mail."""
    return scd2_from_extracts(customer_extracts(src), "customer_id", CUSTOMER_TRACKED)


def dim_employee(src: SourceSet) -> DataFrame:
    """Type-2 employee dimension with the department flattened.

    Tracks job title, department, territory and base salary; the full name
    is "last_name, first_name".
    """
    return scd2_from_extracts(employee_extracts(src), "employee_id", EMPLOYEE_TRACKED)


def product_extracts(src: SourceSet) -> DataFrame:
    """Product extracts flattened: category, cost and the same-day supplier row."""
    p = src.table("product_master")
    s = src.table("supplier_master").select(
        F.col("supplier_id").alias("_s_id"), F.col("extracted_on").alias("_s_on"),
        F.col("name").alias("supplier_name"), F.col("country").alias("supplier_country"))
    flat = p.select(
        "product_id", "name", "sku",
        F.col("category.category_id").alias("category_id"),
        F.col("category.name").alias("category"),
        F.col("category.description").alias("category_description"),
        "brand", "sale_price", "regional_price",
        F.col("cost.unit_cost").alias("unit_cost"),
        F.coalesce(F.col("cost.currency"), F.lit("EUR")).alias("cost_currency"),
        F.col("cost.supplier_id").alias("supplier_id"),
        "active", "extracted_on")
    joined = flat.join(s, (flat["supplier_id"] == s["_s_id"]) & (flat["extracted_on"] == s["_s_on"]), "left")
    unit_margin = F.when(F.col("unit_cost").isNull(), F.lit(Decimal("0.00"))) \
        .otherwise(F.col("sale_price") - F.col("unit_cost")).cast(DecimalType(10, 2))
    return joined.select(
        "product_id", "name", "sku", "category_id", "category", "category_description", "brand",
        "sale_price", "regional_price", "unit_cost", unit_margin.alias("unit_margin"),
        "cost_currency", "supplier_id", "supplier_name", "supplier_country", "active", "extracted_on")


def dim_product(src: SourceSet) -> DataFrame:
    """Type-2 product dimension tracking sale price, unit cost, category and active flag."""
    return scd2_from_extracts(product_extracts(src), "product_id", PRODUCT_TRACKED)


SNOWFLAKE_PRODUCT_COLS = ["product_id", "version", "name", "sku", "category_id", "supplier_id", "brand",
                          "sale_price", "regional_price", "unit_cost", "cost_currency", "active",
                          "valid_from", "valid_to", "is_current"]


def dim_product_snowflake(product: DataFrame, supplier: DataFrame) -> DataFrame:
    """Product versions holding category and supplier keys instead of their text.

    Same (product_id, version) rows as the star dimension, so facts join both
    layouts with the same keys; a supplier key is kept only when the supplier
    dimension has that member.
    """
    known = supplier.select(F.col("supplier_id").alias("_known_supplier"))
    joined = product.join(known, product["supplier_id"] == known["_known_supplier"], "left")
    return joined.withColumn("supplier_id", F.col("_known_supplier")).select(*SNOWFLAKE_PRODUCT_COLS)


def latest_stock(src: SourceSet) -> DataFrame:
    """Stock entries (product, location, quantity, minimum) of each product's latest extract."""
    latest = src.latest_extract("product_master", "product_id").select("product_id", "stock")
    return latest.select("product_id", F.inline("stock")).select(
        "product_id", "location", "quantity", "minimum", "last_inbound")


def latest_targets(src: SourceSet) -> DataFrame:
    """Quarterly targets (employee, year, quarter, amount) of each employee's latest extract."""
    latest = src.latest_extract("employee_master", "employee_id").select("employee_id", "targets")
    return latest.select("employee_id", F.inline("targets")).select(
        "employee_id", "year", "quarter", "amount")


# How each stored dimension is kept: extract builder, member key, and either
# the columns a type-1 load overwrites or the columns a type-2 load tracks.
TYPE1 = {
    "dim_supplier": (supplier_extracts, "supplier_id", SUPPLIER_UPDATES),
    "dim_carrier": (carrier_extracts, "carrier_id", CARRIER_UPDATES),
    "dim_category": (category_extracts, "category_id", CATEGORY_UPDATES),
}
TYPE2 = {
    "dim_customer": (customer_extracts, "customer_id", CUSTOMER_TRACKED),
    "dim_employee": (employee_extracts, "employee_id", EMPLOYEE_TRACKED),
    "dim_product": (product_extracts, "product_id", PRODUCT_TRACKED),
}
