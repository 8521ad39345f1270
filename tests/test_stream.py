"""Streaming sales load: final state equals the as-of fact; restarts and late data are safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.facts import SALES_COLUMNS
from starloom.plans.warehouse import Warehouse
from starloom.sources.schemas import ORDER_HEADERS, ORDER_LINES
from starloom.streaming.sales import SalesStream, stream_sales_load


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*SALES_COLUMNS).collect())


def test_stream_equals_as_of_fact_and_restart_is_a_no_op(spark, sf001, tmp_path):
    target = str(tmp_path / "stream")
    expected = _sorted(Warehouse.from_sources(spark, sf001).fact_sales_as_of)
    assert _sorted(stream_sales_load(spark, sf001, target)) == expected
    assert _sorted(stream_sales_load(spark, sf001, target)) == expected


def test_folder_tables_arrive_in_several_batches(spark, sf001, tmp_path):
    lines, states = f"{tmp_path}/order_lines.parquet", f"{tmp_path}/order_headers.parquet"
    spark.read.schema(ORDER_LINES).parquet(f"{sf001}/order_lines.parquet").repartition(3).write.parquet(lines)
    spark.read.schema(ORDER_HEADERS).parquet(f"{sf001}/order_headers.parquet").repartition(2).write.parquet(states)
    stream = SalesStream(spark, sf001, str(tmp_path / "target"), files_per_batch=1)
    query = stream.start(lines, states)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p.numInputRows]) == 3
    assert _sorted(stream.fact()) == _sorted(Warehouse.from_sources(spark, sf001).fact_sales_as_of)


def test_late_lines_and_late_states(spark, sf001, tmp_path):
    lines_dir, states_dir = str(tmp_path / "lines"), str(tmp_path / "states")
    lines = spark.read.schema(ORDER_LINES).parquet(f"{sf001}/order_lines.parquet")
    states = spark.read.schema(ORDER_HEADERS).parquet(f"{sf001}/order_headers.parquet")
    cut = dt.datetime(2023, 6, 1)
    # first arrival: half of the lines, the early states; later: the rest, replayed lines included
    lines.filter(F.col("line_id") % 2 == 0).write.parquet(f"{lines_dir}/a")
    states.filter(F.col("changed_at") < cut).write.parquet(f"{states_dir}/a")
    stream = SalesStream(spark, sf001, str(tmp_path / "target"))
    stream.start(f"{lines_dir}/*", f"{states_dir}/*").awaitTermination()
    lines.write.parquet(f"{lines_dir}/b")
    states.filter(F.col("changed_at") >= cut).write.parquet(f"{states_dir}/b")
    stream.start(f"{lines_dir}/*", f"{states_dir}/*").awaitTermination()
    assert _sorted(stream.fact()) == _sorted(Warehouse.from_sources(spark, sf001).fact_sales_as_of)


def test_compaction_keeps_the_fact_while_the_stream_goes_on(spark, sf001, tmp_path):
    lines_dir, states_dir = str(tmp_path / "lines"), str(tmp_path / "states")
    lines = spark.read.schema(ORDER_LINES).parquet(f"{sf001}/order_lines.parquet")
    states = spark.read.schema(ORDER_HEADERS).parquet(f"{sf001}/order_headers.parquet")
    early = F.col("changed_at") < dt.datetime(2023, 6, 1)
    stream = SalesStream(spark, sf001, str(tmp_path / "target"))
    for name, some_lines, some_states in [("a", "line_id % 3 = 0", early), ("b", "line_id % 3 = 1", early), ("c", "line_id % 3 < 3", ~early)]:
        lines.filter(some_lines).write.parquet(f"{lines_dir}/{name}")
        states.filter(some_states).write.parquet(f"{states_dir}/{name}")
        stream.start(f"{lines_dir}/*", f"{states_dir}/*").awaitTermination()
        before = _sorted(stream.fact())
        stored = stream.compact()
        assert stored.count() == stored.select("line_id").distinct().count() == len(before)
        assert _sorted(stored) == _sorted(stream.fact()) == before
        files = stored.inputFiles()
        assert stream.compact().inputFiles() == files  # nothing new: nothing written
    assert before == _sorted(Warehouse.from_sources(spark, sf001).fact_sales_as_of)
    # An unfinished batch stays in the log: made up here by a row that no finished batch wrote.
    row = spark.read.parquet(stream.fact_log).filter("not _deleted").limit(1).withColumn("batch_id", F.lit(99)).withColumn("quantity", F.lit(-5))
    row.write.mode("append").partitionBy("batch_id").parquet(stream.fact_log)
    assert stream.compact().filter("quantity = -5").count() == 0 and stream.fact().filter("quantity = -5").count() == 1


def test_compacted_months(spark, sf001, tmp_path):
    got = {r.month: (r.lines, r.orders, r.net) for r in jobs.compact_sales_stream(spark, sf001, str(tmp_path / "stream")).collect()}
    want = {}
    for r in Warehouse.from_sources(spark, sf001).fact_sales_as_of.collect():
        lines, orders, net = want.get(r.date_key // 100, (0, set(), 0))
        want[r.date_key // 100] = lines + 1, orders | {r.order_id}, net + r.net
    assert got == {month: (lines, len(orders), net) for month, (lines, orders, net) in want.items()}


def test_stream_equals_as_of_fact_on_odd_tables(spark, odd_root, tmp_path):
    import os
    import pytest
    if not os.path.isdir(odd_root):
        pytest.skip("odd tables not present")
    expected = _sorted(Warehouse.from_sources(spark, odd_root).fact_sales_as_of)
    assert _sorted(stream_sales_load(spark, odd_root, str(tmp_path / "stream"))) == expected


def test_reading_the_fact_sorts_no_rows_before_they_are_shuffled(spark, tmp_path):
    row = {c: F.lit(None).cast("long") for c in SALES_COLUMNS}
    stream = SalesStream(spark, str(tmp_path), str(tmp_path / "target"))
    batches = [(0, 1, 10, False), (0, 2, 20, False), (1, 1, 11, False), (1, 2, None, True), (1, 3, 30, False)]
    spark.createDataFrame(batches, "batch_id long, line_id long, quantity long, _deleted boolean") \
        .withColumns({c: v for c, v in row.items() if c not in ("line_id", "quantity")}) \
        .write.partitionBy("batch_id").parquet(stream.fact_log)
    fact = stream.fact()
    assert sorted(fact.select("line_id", "quantity").collect()) == [(1, 11), (3, 30)]
    before_shuffle = fact._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
