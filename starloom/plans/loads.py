"""Warehouse loads: the full build, the merge of new extracts, and the control table of all loads.

Order of a full load: validation reports, static and type-1 dimensions,
type-2 dimensions, the snowflake tables, the five facts, then the control
table last. Facts are insert-only by natural key, so a rerun or a restart
after a crash adds no rows.
:mod:`starloom.plans.increments` keeps the facts up to date afterwards.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from starloom.functions.money import line_measures
from starloom.operators.merge import scd1_merge, update_where, with_defaults
from starloom.operators.scd2 import scd2_merge
from starloom.plans import dimensions as dims
from starloom.plans import checks
from starloom.plans.erasure import keep_erased
from starloom.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from starloom.sources.catalog import SourceSet, distinct_rows
from starloom.sources.schemas import ROW_IDENTITY
from starloom.sources.sinks import insert_missing_rows, read_snapshot, table_path, write_snapshot

FACT_KEYS = {
    "fact_sales": ("line_id", "date_key"),
    "fact_inventory": ("move_id", "date_key"),
    "fact_shipments": ("shipment_id", "dispatch_key"),
    "fact_payments": ("payment_id", "paid_key"),
    "fact_commissions": ("commission_id", "date_key"),
}

CONTROL = "load_control"
INITIAL_MARK = "1970-01-01 00:00:00"
VALIDATION_REPORTS = ["validate_keys", "validate_domains", "validate_ranges", "validate_references",
                      "validate_lengths", "validate_not_null"]


# --------------------------------------------------------------------------
# Source-level jobs


def order_current_state(src: SourceSet) -> DataFrame:
    """Each order's row with the greatest ``changed_at`` (values copied unchanged)."""
    return src.orders


def line_measures_report(src: SourceSet) -> DataFrame:
    """The seven money measures of every line of a known order, plus the unrounded net.

    Cost is the unit cost of the product's latest extract (NULL or unknown
    product counts 0).
    """
    orders = src.orders_with("discount_pct")
    cost = src.latest_extract("product_master", "product_id").select(
        "product_id", F.col("cost.unit_cost").alias("unit_cost"))
    x = src.lines.join(orders, "order_id", "inner").join(cost, "product_id", "left")
    m = line_measures("quantity", "unit_price", "discount_pct", "tax_rate_pct", "unit_cost")
    return x.select("line_id", "order_id", *[v.alias(k) for k, v in m.items()])


def late_order_changes(src: SourceSet, mark: _dt.datetime) -> DataFrame:
    """State changes recorded at or after ``mark`` for orders dated before the mark's day.

    These are the changes an incremental load keyed on order date never sees.
    """
    mark_day = mark.date()
    # Copies agree on every column, so filtering before removing them is the
    # same and lets both predicates reach the Parquet scan.
    rows = distinct_rows(src.raw("order_headers").filter(
        (F.col("changed_at") >= F.lit(mark)) & (F.col("order_date") < F.lit(mark_day))), ROW_IDENTITY["order_headers"])
    return rows.select("order_id", "order_date", "status", "changed_at",
                       F.datediff(F.to_date("changed_at"), F.col("order_date")).alias("lag_days"))


# --------------------------------------------------------------------------
# Control table


def initial_control(spark: SparkSession) -> DataFrame:
    """One row per fact that has not been loaded incrementally yet."""
    processes = spark.createDataFrame([(fact,) for fact in FACTS], "process string")
    return with_defaults(processes, {
        "mark": F.lit(INITIAL_MARK).cast(TimestampNTZType()), "rows": F.lit(0).cast("long"),
        "duration_ms": F.lit(0).cast("long"), "status": F.lit("ok")})


def read_mark(spark: SparkSession, warehouse: str, process: str) -> _dt.datetime:
    """The stored mark of one process (its only row in the control table)."""
    control = read_snapshot(spark, table_path(warehouse, CONTROL))
    row = control.filter(F.col("process") == process).select("mark").first()
    return row["mark"]


def record_load(spark: SparkSession, warehouse: str, process: str, mark: _dt.datetime | None, rows: int,
                duration_ms: int, status: str = "ok") -> None:
    """Store a process's new mark (None: keep the old one), row count, duration and status, after its data."""
    path = table_path(warehouse, CONTROL)
    current = read_snapshot(spark, path)
    current = initial_control(spark) if current is None else current
    updated = update_where(current, F.col("process") == process, {
        "mark": F.coalesce(F.lit(mark).cast(TimestampNTZType()), F.col("mark")), "rows": F.lit(rows).cast("long"),
        "duration_ms": F.lit(duration_ms).cast("long"), "status": F.lit(status)})
    write_snapshot(updated.coalesce(1), path)


# --------------------------------------------------------------------------
# Full load


def _run_all(tasks: list, workers: int) -> None:
    """Run independent write jobs from ``workers`` threads; Spark schedules their
    stages side by side. The first failure is raised once all have finished."""
    if workers <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
    for f in futures:
        f.result()


def full_load(wh_src: Warehouse, warehouse: str, strict: bool = False, parallel_writes: int = 4) -> DataFrame:
    """Build and write every dimension and fact; returns rows per written table.

    Phases run in order — validation reports (to ``_reports``; a strict load
    also writes the offending source rows to ``_quarantine/source_rows`` and
    loads only the others), dimensions, facts (insert-only, partitioned by
    month) with the rows their lookups dropped (``_quarantine/load_rejects``),
    and the control table last. Writes within a phase are independent and run
    ``parallel_writes`` at a time.
    """
    spark = wh_src.spark
    src = wh_src.src
    _run_all([lambda n=name: write_snapshot(getattr(checks, n)(src).coalesce(1),
                                            table_path(warehouse, f"_reports/{n}"))
              for name in VALIDATION_REPORTS], parallel_writes)
    if strict:
        write_snapshot(checks.quarantine(src), table_path(warehouse, "_quarantine/source_rows"))
        wh_src = Warehouse(spark, src=checks.StrictSources(spark, src.root))
    own = [name for name in DIMENSIONS if name != "dim_product_snowflake"]

    def dimension(name: str) -> DataFrame:
        table = wh_src.table(name)
        return keep_erased(spark, warehouse, table) if name == "dim_customer" else table

    _run_all([lambda n=name: write_snapshot(dimension(n), table_path(warehouse, n)) for name in own], parallel_writes)
    split = Warehouse(spark, path=warehouse, stored=set(own)).dim_product_snowflake
    write_snapshot(split, table_path(warehouse, "dim_product_snowflake"))
    # Facts bind to the dimensions just written, so stored facts and dimensions agree.
    built = Warehouse(spark, src=wh_src.src, path=warehouse, stored=set(DIMENSIONS))
    for name in DIMENSIONS:
        built.table(name)  # resolve the stored dimensions once, before the threads share them
    fact_writes = [lambda n=name: insert_missing_rows(spark, built.table(n), table_path(warehouse, n),
                                                      [FACT_KEYS[n][0]], FACT_KEYS[n][1]) for name in FACTS]
    fact_writes.append(lambda: write_snapshot(checks.load_rejects(built),
                                              table_path(warehouse, "_quarantine/load_rejects")))
    _run_all(fact_writes, parallel_writes)
    control_path = table_path(warehouse, CONTROL)
    if read_snapshot(spark, control_path) is None:
        write_snapshot(initial_control(spark).coalesce(1), control_path)
    return table_counts(spark, warehouse)


def apply_extract(src: SourceSet, warehouse: str, extracted_on: _dt.date) -> None:
    """Merge the master extracts of one day into the stored dimensions.

    Type-1 dimensions upsert the extract (listed columns overwritten, new
    members inserted); type-2 dimensions run one :func:`scd2_merge` against
    their current rows, closing changed versions the day before. The snowflake product
    dimension is rebuilt from the new product and supplier dimensions. Extracts must be applied
    in date order. Personal data of erased customers is not taken in again, so a change in it
    alone makes no new version.
    """
    spark = src.spark

    def stored(name: str) -> DataFrame:
        return read_snapshot(spark, table_path(warehouse, name))

    day = F.col("extracted_on") == F.lit(extracted_on)
    for name, (extracts, key, updates) in dims.TYPE1.items():
        merged = scd1_merge(stored(name), extracts(src).filter(day).drop("extracted_on"), key, updates)
        write_snapshot(merged, table_path(warehouse, name))
    for name, (extracts, key, tracked) in dims.TYPE2.items():
        extract = extracts(src).filter(day).drop("extracted_on")
        if name == "dim_customer":
            extract = keep_erased(spark, warehouse, extract)
        merged = scd2_merge(stored(name), extract, key, tracked, extracted_on)
        write_snapshot(merged, table_path(warehouse, name))
    write_snapshot(dims.dim_product_snowflake(stored("dim_product"), stored("dim_supplier")),
                   table_path(warehouse, "dim_product_snowflake"))


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows now stored in each warehouse table and the control table."""
    frames = []
    for name in DIMENSIONS + FACTS + [CONTROL]:
        path = table_path(warehouse, name)
        df = spark.read.parquet(path) if name in FACTS else read_snapshot(spark, path)
        frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return checks.union_all(frames)
