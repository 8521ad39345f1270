"""Reading the source tables: exact repeats go, at the cost of one shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.sources.catalog import SourceSet


def test_order_lines_are_shuffled_once_for_their_repeats_and_their_order(spark, tmp_path):
    rows = [(1, 7, 100, 2), (1, 7, 100, 2), (2, 7, 100, 2), (3, 8, 101, 5)]
    spark.createDataFrame(rows, "line_id long, order_id long, product_id long, quantity int") \
        .withColumns({"unit_price": F.lit(3).cast("decimal(10,2)"), "tax_rate_pct": F.lit(4).cast("decimal(5,2)")}) \
        .write.parquet(f"{tmp_path}/order_lines.parquet")
    units = SourceSet(spark, str(tmp_path)).lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    assert sorted(units.collect()) == [(7, 4), (8, 5)]
    assert _shuffles(units) == 1


def test_payments_are_shuffled_once_for_their_repeats_and_their_invoice(spark, tmp_path):
    rows = [(1, 7, 100), (1, 7, 100), (2, 7, 50), (3, 8, 20)]
    spark.createDataFrame(rows, "payment_id long, invoice_id long, amount int") \
        .withColumns({"amount": F.col("amount").cast("decimal(12,2)"), "paid_on": F.lit("2024-01-31").cast("date"),
                      "method": F.lit("bizum"), "reference": F.lit(None).cast("string")}) \
        .write.parquet(f"{tmp_path}/payments.parquet")
    paid = SourceSet(spark, str(tmp_path)).table("payments").groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    assert sorted(paid.collect()) == [(7, 150), (8, 20)]
    assert _shuffles(paid) == 1


def _shuffles(df) -> int:
    """Exchanges in the plan that Spark starts with."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")
