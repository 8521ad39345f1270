"""Money measures: independent rounding, NULL handling and exact means."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from starloom.functions.money import exact_mean, line_measures, percent


def _measures(spark, q, p, d, t, c):
    df = spark.createDataFrame([(q, D(p), None if d is None else D(d), D(t), None if c is None else D(c))],
                               "q int, p decimal(10,2), d decimal(5,2), t decimal(5,2), c decimal(10,2)")
    m = line_measures("q", "p", "d", "t", "c")
    return df.select(*[v.alias(k) for k, v in m.items()]).first().asDict()


def test_each_measure_rounds_on_its_own(spark):
    r = _measures(spark, 1, "10.10", "5", "4", "10.00")
    assert (r["gross"], r["discount"], r["net"], r["tax"], r["total"], r["line_margin"]) == (
        D("10.10"), D("0.51"), D("9.60"), D("0.38"), D("9.98"), D("-0.41"))
    assert r["net_unrounded"] == D("9.595000")
    # net is rounded from the unrounded value, so it can differ from gross - discount
    assert r["net"] != r["gross"] - r["discount"]


def test_missing_discount_and_cost_count_zero(spark):
    r = _measures(spark, 2, "50.00", None, "0", None)
    assert (r["net"], r["line_cost"], r["line_margin"]) == (D("100.00"), D("0.00"), D("100.00"))


def test_half_rounds_away_from_zero(spark):
    r = _measures(spark, 1, "0.05", "10", "0", "0.05")
    assert r["discount"] == D("0.01")  # 0.005 -> 0.01
    assert r["line_margin"] == D("-0.01")  # -0.005 -> -0.01


def test_exact_mean_does_not_round_twice(spark):
    # a true mean of 0.00499975 must round to 0.00, not through 0.005 to 0.01
    rows = [(D("0.01"),)] * 19999 + [(D("-0.00"),)] * 20001
    df = spark.createDataFrame(rows, "x decimal(10,2)")
    assert df.agg(exact_mean("x").alias("m")).first()["m"] == D("0.00")


def test_exact_mean_ties_round_up(spark):
    df = spark.createDataFrame([(D("18.61"),), (D("18.62"),)], "x decimal(10,2)")
    assert df.agg(exact_mean("x").alias("m")).first()["m"] == D("18.62")


def test_percent_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(D("5.00"), D("0.00")), (D("1.00"), D("3.00"))], "a decimal(12,2), b decimal(12,2)")
    got = [r["p"] for r in df.select(percent("a", "b").alias("p")).orderBy(F.col("b")).collect()]
    assert got == [None, D("33.33")]
