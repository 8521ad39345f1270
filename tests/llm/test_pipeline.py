"""The corpus pipeline stage by stage, on made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.mixing import mix, shuffled
from starloom.llm.pieces import SPACE, Pieces, encoder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, mix_shard string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, root = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b + c for a, b, c in product("bdlmnr", "aeiou", "st")]
    good = [" ".join(rng.choice(words) for _ in range(60)).capitalize() + "." for _ in range(300)]
    junk = ["$$$ CLICK >>> " * rng.randrange(5, 30) + str(rng.random()) for _ in range(200)]
    near = [text + " indeed" for text in good[:20]]
    texts = [*good, *junk, *near, *good[20:50], None, "", " ", "word"]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], COLUMNS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(500) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, good, junk


def test_every_stage_keeps_what_it_should(spark, corpus):
    root, good, junk = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), stage(spark, docs, root).schema)
        seen[name] = docs
        if name != "encode":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    texts = {name: Counter(r.text for r in df.collect()) for name, df in seen.items() if name != "encode"}
    assert set(good) <= set(texts["quality"]) and not set(junk) & set(texts["quality"])
    assert max(texts["exact duplicates"].values()) == 1 and set(texts["exact duplicates"]) >= set(good)
    left = set(texts["near duplicates"])
    assert all((text in left) != (text + " indeed" in left) for text in good[:20]) and set(good[20:]) <= left
    assert {t for t in left if t and t.strip()} == set(texts["mix"]) and max(texts["mix"].values()) <= 2
    assert seen["encode"].count() == sum(texts["mix"].values()) and seen["encode"].where("n_pieces = 0").count() == 0


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).count() == 0


def test_repeats_lie_apart_after_the_shuffle(spark):
    docs = spark.createDataFrame([(i, f"a b c {i}", "s", i) for i in range(1000)], "doc_id long, text string, source string, mix_shard long")
    twice = shuffled(mix(docs, targets=lambda sizes: {s: 2 * n for s, n in sizes.items()}, whole=True))
    assert twice.columns == ["doc_id", "text", "source", "mix_shard", "mix_place"]
    order = [r.doc_id for r in twice.withColumn("task", F.spark_partition_id()).orderBy("task", "mix_shard", "mix_place").collect()]
    assert Counter(Counter(order).values()) == {2: 1000}
    assert sum(a == b for a, b in zip(order, order[1:])) < 10


def test_unigram_pieces_take_the_best_sum_and_one_id_per_unknown_run():
    texts = ["<unk>", SPACE, "a", "b", "ab", "aba", SPACE + "a", "ba"]
    scores = [0.0, -2.51, -1.53, -2.27, -3.01, -3.59, -2.77, -3.28]
    encode = encoder(Pieces(texts, scores, ["unknown", *["text"] * 7], {}))

    def best(text):
        paths = {0: (0.0, [])}
        for end in range(1, len(text) + 1):
            found = [(paths[end - len(t)][0] + s, [*paths[end - len(t)][1], i]) for i, (t, s) in enumerate(zip(texts, scores))
                     if i and text[:end].endswith(t)]
            found = found or [(paths[end - 1][0] + min(scores) - 10, paths[end - 1][1] + [0] * (paths[end - 1][1][-1:] != [0]))]
            paths[end] = max(found)
        return paths[len(text)][0], paths[len(text)][1]

    for text in ["ab", "abab ba", "xx", "a xyz b", "x\ny a", "aba xx yy ab"]:
        assert encode(text) == best(SPACE + text.replace(" ", SPACE))[1], text
