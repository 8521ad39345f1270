from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.mixing import mix, plan_mix, raised_targets, rotating_weights, source_targets, split_blocks

SCHEMA = "doc_id long, text string, source string, size int"


def rows(spark, repeat=1):
    texts = ["a b c", "", None, "one", " x\ty ", "w " * 500]
    sources = ["s1", "s2", None, "s1", "s3"]
    return spark.createDataFrame([(i * 31 + j, texts[(i + j) % 6], sources[(i * 7 + j) % 5], 1)
                                  for i in range(40) for j in range(repeat)], SCHEMA)


def test_targets_stop_at_the_most_repeats_and_share_the_excess():
    targets = source_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 240)
    assert targets["a"] == 20
    assert round(targets["b"], 6) == round(220 * 2 / 3, 6)
    assert round(sum(targets.values()), 6) == 240
    assert source_targets({"a": 0, "b": 4}, {"a": 1, "b": 1}, 100) == {"a": 0, "b": 8}


def test_splitting_tree_deals_every_block_once_and_evenly():
    counts = split_blocks([1000, 10, 0, 333], 7, np.random.default_rng(1))
    assert counts.sum(axis=1).tolist() == [1000, 10, 0, 333]
    assert np.ptp(counts.sum(axis=0)) <= 1
    assert (counts >= 0).all()


def test_each_source_meets_its_target_and_reruns_agree(spark):
    docs = rows(spark)
    plan = plan_mix(docs, shards=4).toPandas()
    assert len(plan) == docs.count()
    by_source = plan.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 0.5).all()
    assert (plan.taken <= 2 * plan["size"]).all()
    again = plan_mix(docs.repartition(3), shards=4).toPandas()
    order = plan.sort_values("doc_id").taken.tolist()
    assert again.sort_values("doc_id").taken.tolist() == order


def test_raised_targets_keep_every_source_whole():
    assert raised_targets({"a": 10, "b": 30, "c": 100}) == {"a": 20, "b": 60, "c": 100}
    assert raised_targets({}) == {}


def test_weights_rotate_by_code_point_with_null_last():
    assert rotating_weights([None, "b", "B", "a"]) == {"B": 5, "a": 2, "b": 1, None: 5}


def test_mixed_texts_hold_the_planned_words_and_columns(spark):
    docs = rows(spark).withColumn("words", F.lit("extra"))
    mixed = mix(docs, shards=4)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_place"]
    got = mixed.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0))))).first()[0]
    assert got == plan_mix(docs, shards=4).agg(F.sum("taken")).first()[0]


def test_empty_table(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_document_without_id_is_mixed_in(spark):
    docs = spark.createDataFrame([(None, "a b", "s", 1), (1, "c", "s", 1)], SCHEMA)
    assert {r.text for r in mix(docs, targets=raised_targets).collect()} == {"a b", "c"}


def test_different_texts_under_one_null_or_repeated_id_are_all_mixed_in(spark):
    docs = spark.createDataFrame([(None, "a b", "s", 1), (None, "c", "s", 1), (5, "d", "s", 1), (5, "e", "s", 1), (5, "e", None, 1)], SCHEMA)
    assert {(r.text, r.source) for r in mix(docs, targets=raised_targets).collect()} == {(r.text, r.source) for r in docs.collect()}


def test_whole_documents_keep_their_line_breaks(spark):
    docs = spark.createDataFrame([(i, "a\nb  c\td\n" + "e " * i, "s" if i else "t", 1) for i in range(9)], SCHEMA)
    texts = {r.text for r in docs.collect()}
    mixed = mix(docs, targets=lambda sizes: {s: 1.4 * n for s, n in sizes.items()}, whole=True).collect()
    assert {r.text for r in mixed} == texts
    assert len(mixed) > len(texts)
