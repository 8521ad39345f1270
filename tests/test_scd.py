"""Slowly changing dimensions: transitions, replay versus step-by-step merge, type 1."""

from __future__ import annotations

import datetime as dt

from starloom.operators.merge import scd1_from_extracts, scd1_merge, upsert
from starloom.operators.scd2 import OPEN_END, scd2_from_extracts, scd2_merge

D1, D2, D3 = dt.date(2023, 1, 1), dt.date(2024, 3, 10), dt.date(2025, 1, 1)
SCHEMA = "id long, city string, phone string, extracted_on date"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_transitions(spark):
    ext = spark.createDataFrame([
        (1, None, "a", D1), (1, "A", "a", D2), (1, "A", "b", D3),   # tracked NULL -> A, then untracked change
        (2, "X", "p", D1),                                          # absent later: stays current
        (3, "Y", "q", D2),                                          # first seen late
    ], SCHEMA)
    dim = scd2_from_extracts(ext, "id", ["city"])
    got = {(r.id, r.version): (r.city, r.phone, r.valid_from, r.valid_to, r.is_current) for r in dim.collect()}
    assert got == {
        (1, 1): (None, "a", D1, dt.date(2024, 3, 9), False),
        (1, 2): ("A", "a", D2, OPEN_END, True),   # untracked phone change not written
        (2, 1): ("X", "p", D1, OPEN_END, True),
        (3, 1): ("Y", "q", D2, OPEN_END, True),
    }


def test_replay_equals_successive_merges(spark):
    ext = spark.createDataFrame([
        (1, "A", "a", D1), (1, "B", "a", D2), (1, "A", "z", D3),
        (2, "X", "p", D1), (2, "X", "q", D2), (2, None, "q", D3),
        (3, "Y", "q", D2), (4, None, None, D3),
    ], SCHEMA)
    replay = scd2_from_extracts(ext, "id", ["city"])
    dim = scd2_from_extracts(ext.filter(ext.extracted_on == D1), "id", ["city"])
    for day in (D2, D3):
        dim = scd2_merge(dim, ext.filter(ext.extracted_on == day).drop("extracted_on"), "id", ["city"], day)
    assert _rows(dim.select(*replay.columns)) == _rows(replay)


def test_merge_with_same_extract_changes_nothing(spark):
    ext = spark.createDataFrame([(1, "A", "a", D1), (2, "B", "b", D1)], SCHEMA)
    dim = scd2_from_extracts(ext, "id", ["city"])
    again = scd2_merge(dim, ext.drop("extracted_on"), "id", ["city"], D2)
    assert _rows(again) == _rows(dim)


def test_type1_partial_overwrite_keeps_other_columns(spark):
    ext = spark.createDataFrame([
        (1, "Old", "old@x", D1), (1, "New", "new@x", D2), (2, "Kept", None, D1), (2, None, "late@x", D3),
    ], "id long, name string, email string, extracted_on date")
    dim = scd1_from_extracts(ext, "id", ["name"])
    assert _rows(dim) == [(1, "New", "old@x"), (2, None, None)]  # NULL overwrites; email keeps first value


def test_type1_merge_matches_replay(spark):
    ext = spark.createDataFrame([
        (1, "Old", "old@x", D1), (1, "New", "new@x", D2), (2, "B", None, D2), (3, "C", "c@x", D1),
    ], "id long, name string, email string, extracted_on date")
    first = scd1_from_extracts(ext.filter(ext.extracted_on == D1), "id", ["name"])
    merged = scd1_merge(first, ext.filter(ext.extracted_on == D2).drop("extracted_on"), "id", ["name"])
    assert _rows(merged) == _rows(scd1_from_extracts(ext, "id", ["name"]))


def test_upsert_overwrites_with_null_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, v string, w string")
    source = spark.createDataFrame([(1, None, "changed"), (3, "c", "z")], "k long, v string, w string")
    assert _rows(upsert(target, source, ["k"], ["v"])) == [(1, None, "x"), (2, "b", "y"), (3, "c", "z")]


def test_surrogate_keys_are_stable_and_bounded(spark):
    import pytest
    from starloom.functions.keys import surrogate_key
    df = spark.createDataFrame([(7, 1), (7, 2), (8, 1)], "nk long, v int")
    assert [r.k for r in df.select(surrogate_key("nk", "v").alias("k")).collect()] == [700001, 700002, 800001]
    with pytest.raises(Exception):
        spark.createDataFrame([(7, 100000)], "nk long, v int").select(surrogate_key("nk", "v")).collect()


def test_extract_since_rereads_the_boundary_day(spark):
    from starloom.operators.delta import extract_since
    df = spark.createDataFrame([(1, dt.date(2024, 3, 9)), (2, dt.date(2024, 3, 10)), (3, dt.date(2024, 3, 11))],
                               "id long, d date")
    mark = dt.datetime(2024, 3, 10, 15, 0)
    assert [r.id for r in extract_since(df, "d", mark).orderBy("id").collect()] == [2, 3]
    assert [r.id for r in extract_since(df, "d", mark, lookback_days=1).orderBy("id").collect()] == [1, 2, 3]


def test_defaults_fill_only_missing_columns(spark):
    from pyspark.sql import functions as F
    from starloom.operators.merge import with_defaults
    df = spark.createDataFrame([(1, None)], "id long, currency string")
    out = with_defaults(df, {"currency": F.lit("EUR"), "active": F.lit(True)})
    assert [tuple(r) for r in out.collect()] == [(1, None, True)]  # explicit NULL stays NULL


def test_backdated_first_version(spark):
    early = dt.date(1900, 1, 1)
    ext = spark.createDataFrame([(1, "A", "a", D1), (1, "B", "a", D2), (2, "X", "p", D2)], SCHEMA)
    dim = scd2_from_extracts(ext, "id", ["city"], initial_valid_from=early)
    got = {(r.id, r.version): r.valid_from for r in dim.collect()}
    assert got == {(1, 1): early, (1, 2): D2, (2, 1): early}
    merged = scd2_merge(scd2_from_extracts(ext.filter(ext.extracted_on == D1), "id", ["city"], initial_valid_from=early),
                        ext.filter(ext.extracted_on == D2).drop("extracted_on"), "id", ["city"], D2,
                        initial_valid_from=early)
    assert sorted(map(tuple, merged.select(*dim.columns).collect())) == sorted(map(tuple, dim.collect()))
