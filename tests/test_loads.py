"""Warehouse loads: idempotent full load, restart after a partial load, merge of new extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import analyses as A
from starloom.plans import loads as L
from starloom.plans.increments import SourcesAsOf
from starloom.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import insert_missing_rows, read_snapshot, table_path, write_snapshot


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_full_load_rerun_adds_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    first = _counts(L.full_load(Warehouse.from_sources(spark, sf001), target))
    second = _counts(L.full_load(Warehouse.from_sources(spark, sf001), target))
    assert first == second
    assert set(first) == set(DIMENSIONS + FACTS + ["load_control"])
    built = Warehouse.from_sources(spark, sf001)
    stored = Warehouse.from_path(spark, target)
    for name in FACTS:
        assert stored.table(name).count() == built.table(name).count()
        assert stored.table(name).subtract(built.table(name)).count() == 0
    assert stored.fact_sales.groupBy("line_id").count().filter("count > 1").count() == 0
    assert spark.read.parquet(f"{target}/fact_sales").select("month").distinct().count() > 1
    with_sources = Warehouse.from_path(spark, target, root=sf001)
    for analysis in [A.target_attainment, A.running_stock, A.safety_stock_candidates, A.stock_cover_by_location,
                     A.invoice_collection]:
        assert sorted(map(str, analysis(with_sources).collect())) == sorted(map(str, analysis(built).collect()))


def test_failed_rewrite_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_snapshot(spark, path) is None
    write_snapshot(spark.range(10), path)
    with pytest.raises(Exception, match="disk full"):
        write_snapshot(spark.range(20).select(F.when(F.col("id") == 19, F.raise_error(F.lit("disk full"))).otherwise(F.col("id"))
                                              .alias("id")), path)
    assert read_snapshot(spark, path).count() == 10
    write_snapshot(spark.range(20), path)
    assert read_snapshot(spark, path).count() == 20


def test_restart_after_partial_load(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    wh = Warehouse.from_sources(spark, sf001)
    for name in DIMENSIONS:
        write_snapshot(wh.table(name), table_path(target, name))
    # a crashed run stored only part of one fact
    part = wh.fact_sales.filter(F.col("line_id") % 2 == 0)
    insert_missing_rows(spark, part, table_path(target, "fact_sales"), ["line_id"], "date_key")
    counts = _counts(L.full_load(Warehouse.from_sources(spark, sf001), target))
    assert counts["fact_sales"] == wh.fact_sales.count()
    assert counts["load_control"] == 5


def test_applying_the_next_extract_equals_a_full_replay(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    first = dt.datetime(2024, 1, 1, 23, 59)
    L.full_load(Warehouse(spark, src=SourcesAsOf(spark, sf001, first)), target)
    L.apply_extract(SourceSet(spark, sf001), target, dt.date(2025, 1, 1))
    stored = Warehouse.from_path(spark, target)
    replay = Warehouse.from_sources(spark, sf001)
    for name in ["dim_supplier", "dim_carrier", "dim_category", "dim_customer", "dim_employee", "dim_product",
                 "dim_product_snowflake"]:
        got = stored.table(name)
        want = replay.table(name).select(*got.columns)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), name
