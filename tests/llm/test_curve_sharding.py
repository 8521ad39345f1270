from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.llm.curve_sharding import curve_index, shard_along_curve, text_edges


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    cells = [F.expr(f"cast((id >> {i * bits}) & {2 ** bits - 1} as int)").alias(f"c{i}") for i in range(dims)]
    grid = spark.range(2 ** (dims * bits)).select(*cells)
    path = grid.withColumn("place", curve_index([F.col(f"c{i}") for i in range(dims)], bits)).orderBy("place").collect()
    assert [r.place for r in path] == list(range(2 ** (dims * bits)))
    assert {sum(abs(a[i] - b[i]) for i in range(dims)) for a, b in zip(path, path[1:])} == {1}


def table(spark, n):
    kinds = ["en", None, "de", ""]
    return spark.createDataFrame([(i // 2, kinds[i * i % 4], float(i % 9) if i % 7 else float("nan"), i % 50 + 1, "x")
                                  for i in range(n)], "doc_id long, lang string, score double, bytes long, cell string")


@pytest.mark.parametrize("n", [0, 3, 101])
def test_row_counts_are_at_most_one_apart_and_slots_have_no_gaps(spark, n):
    got = shard_along_curve(table(spark, n), ["lang", "score"], F.col("bytes"), shards=4).toPandas()
    assert len(got) == n
    if n:
        counts = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"]).reindex(range(4), fill_value=0)
        assert counts["count"].max() - counts["count"].min() <= 1
        filled = counts[counts["count"] > 0]
        assert (filled["min"] == 0).all() and (filled["max"] + 1 == filled["count"]).all()
        assert (filled["nunique"] == filled["count"]).all()


def test_byte_balance_and_pruning(spark):
    rows = table(spark, 2000)
    got = shard_along_curve(rows, ["lang", "bytes"], F.col("bytes"), shards=4, balance="bytes")
    assert got.columns == [*rows.columns, "shard", "slot"]
    totals = [r.b for r in got.groupBy("shard").agg(F.sum("bytes").alias("b")).collect()]
    assert max(totals) - min(totals) <= 100
    spread = got.groupBy("shard").agg((F.max("bytes") - F.min("bytes")).alias("w")).agg(F.min("w")).first()[0]
    assert spread < 49


def test_texts_with_a_long_common_prefix_are_told_apart(spark):
    def sources_per_shard(prefix):
        rows = spark.createDataFrame([(i, prefix + str(i * 7 % 8), i % 40 + 1) for i in range(1600)], "doc_id long, source string, size long")
        got = shard_along_curve(rows, ["source", "size"], F.col("size"), shards=8)
        return [r.n for r in got.groupBy("shard").agg(F.countDistinct("source").alias("n")).orderBy("shard").collect()]

    short = sources_per_shard("s")
    assert sources_per_shard("common_crawl_snapshot_") == short and sum(short) < 4 * 8


def test_shards_follow_a_plain_sort_by_curve_place(spark):
    rows = spark.createDataFrame([(i, f"long-prefix-{i * i % 16:02}", i * 31 % 400) for i in range(400)], "doc_id long, source string, size long")
    plain = rows.collect()
    ordered = sorted(r.source for r in plain)
    edges = [ordered[25 * i - 1] for i in range(1, 16)]
    cells = {source: sum(source > edge for edge in edges) for source in ordered}
    grid = spark.createDataFrame([(r.doc_id, cells[r.source], r.size // 25) for r in plain], "doc_id long, x int, y int")
    place = {r.doc_id: r.place for r in grid.withColumn("place", curve_index([F.col("x"), F.col("y")], 4)).collect()}
    got = shard_along_curve(rows, ["source", "size"], F.col("size"), shards=4).orderBy("shard", "slot").collect()
    places = [place[r.doc_id] for r in got]
    assert places == sorted(places)


def test_text_edges_match_plain_quantiles(spark):
    values = [f"x{i * i % 37:02}" for i in range(500)] + ["hot"] * 300 + [None] * 50
    known = sorted(v for v in values if v is not None)
    got = text_edges(spark.createDataFrame([(v,) for v in values], "v string").repartition(5), 16)
    assert got == [known[-(-i * len(known) // 16) - 1] for i in range(1, 16)]
    assert text_edges(spark.createDataFrame([], "v string"), 16) == []
