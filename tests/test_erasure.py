"""Erased personal data stays out of the stored customer dimension."""

from __future__ import annotations

import datetime as dt

from starloom.plans import loads as L
from starloom.plans.erasure import PERSONAL, erase_customers
from starloom.plans.increments import SourcesAsOf
from starloom.plans.warehouse import Warehouse
from starloom.sources.catalog import SourceSet
from starloom.sources.sinks import read_snapshot, table_path

CUTOFF = dt.date(2023, 12, 31)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_run_changes_nothing(spark, sf001, tmp_path):
    src, target = SourceSet(spark, sf001), str(tmp_path / "wh")
    first = rows(erase_customers(src, target, CUTOFF))
    assert {r[-1] for r in first} == {True, False}
    assert rows(erase_customers(src, target, CUTOFF)) == first


def test_a_new_dimension_never_holds_erased_values(spark, sf001, tmp_path):
    erased = erase_customers(SourceSet(spark, sf001), str(tmp_path / "wh"), CUTOFF).filter("erased")
    everything = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "wh" / "dim_customer"))
    assert everything.join(erased.select("customer_id"), "customer_id", "left_semi") \
        .filter(" or ".join(f"{c} is not null" for c in PERSONAL)).count() == 0


def test_later_loads_do_not_bring_erased_values_back(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    L.full_load(Warehouse(spark, src=SourcesAsOf(spark, sf001, dt.datetime(2024, 1, 1, 23, 59))), target)
    src = SourceSet(spark, sf001)
    before = read_snapshot(spark, table_path(target, "dim_customer"))
    erased = erase_customers(src, target, CUTOFF)
    ids = erased.filter("erased").select("customer_id").distinct()
    others = [c for c in before.columns if c not in PERSONAL]
    assert rows(erased.select(*others)) == rows(before.select(*others))

    def brought_back():
        stored = read_snapshot(spark, table_path(target, "dim_customer"))
        return stored.join(ids, "customer_id", "left_semi").filter(" or ".join(f"{c} is not null" for c in PERSONAL)).count()

    assert ids.count() and brought_back() == 0
    L.apply_extract(src, target, dt.date(2025, 1, 1))
    assert brought_back() == 0
    L.full_load(Warehouse.from_sources(spark, sf001), target)
    assert brought_back() == 0
