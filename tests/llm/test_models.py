"""Operators that learn or search: held-out accuracy, brute force and round trips on made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours
from starloom.llm.language import language, train_language
from starloom.llm.lm_scoring import score_texts
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.personal_data import personal_data
from starloom.llm.pieces import decode_pieces, encode_pieces, load_pieces, round_trip
from starloom.llm.quality import quality_score, train_quality


@pytest.mark.parametrize("block_bytes", [neighbours.BLOCK_BYTES, 1200])
def test_neighbours_match_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 6)), 1).astype(np.float32)
    vectors[200:] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [None] * 6), (1004, [float("inf")] * 6), (1005, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    got = nearest_neighbours(table, "id", "vector", F.col("id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        gaps = vectors.astype(float) - vectors[q].astype(float)
        distance = np.sqrt((gaps * gaps).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
        want += [(q, rank, i, distance[i]) for rank, i in enumerate(near, 1)]
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want])
    assert nearest_neighbours(table.limit(0), "id", "vector", F.lit(True)).count() == 0


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [1.0, 0.5])] * 8 + [(i, [1.0, float(i)]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = nearest_neighbours(table, "id", "vector", F.col("id") == 0, k=4).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 2), (3, 3, 3), (4, 4, 4)]


def test_pieces_match_the_reference_encoder_and_decode_to_the_text(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pieces = sentencepiece.SentencePieceProcessor(model_file=file), load_pieces(file)
    rng = random.Random(3)
    parts = [*"ab eéth  \n\t漢.129-\0😀", "    ", "the ", "ing", "x" * 300]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(400))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", encode_pieces(F.col("text"), pieces))
    for row in docs.withColumn("back", decode_pieces(F.col("ids"), pieces)).collect():
        assert row.ids == (None if row.text is None else model.encode(row.text))
        assert row.back == row.text
    both = docs.withColumn("both", round_trip(F.col("text"), pieces))
    assert both.where(~F.col("both.piece_ids").eqNullSafe(F.col("ids")) | ~F.col("both.restored")).count() == 0
    lost = spark.createDataFrame([("a\u2581b",)], "text string").select(round_trip(F.col("text"), pieces).alias("both"))
    assert not lost.first().both.restored
    assert docs.limit(0).select(round_trip(F.col("text"), pieces)).count() == 0


def prose(rng, letters, n=80):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, "abcdefgh" if i % 3 else "ABC!|#"), int(i % 3 > 0)) for i in range(600)] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(docs.where("doc_id < 400").select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = docs.withColumn("score", quality_score(F.col("text"), model)).where("doc_id >= 400").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.7) == (r.quality == 1) for r in scored if r.doc_id < 900)
    nothing = train_quality(docs.select("doc_id", "text").limit(0), docs.select("doc_id", "quality").limit(0))
    assert docs.limit(1).select(quality_score(F.col("text"), nothing).alias("s")).first().s == pytest.approx(0.5)


def test_language_on_held_out_rows(spark):
    rng = random.Random(6)
    alphabets = {"xx": "aeioulmn", "yy": "äöüßkrtz", "zz": "bcdfghjp"}
    rows = [(i, prose(rng, alphabets[lang], 5 + i % 200), lang) for i in range(300) for lang in [list(alphabets)[i % 3]]]
    rows += [(900, None, None), (901, "12 34 !", None), (902, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = train_language(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").withColumn("found", language(F.col("text"), network)).collect()
    right = [r.found.lang == r.lang for r in found if r.doc_id < 900]
    assert sum(right) >= 0.97 * len(right)
    assert [r.found.lang for r in found if r.doc_id >= 900] == ["und"] * 3
    assert all(0 <= r.found.score <= 1 for r in found)


@pytest.mark.parametrize("options", [{}, {"order": 2}, {"order": 4}])
def test_backoff_scores_match_a_plain_count(spark, options):
    texts = ["a b a b c", "a b", "", None, "q", "b c a b z", "c a b a b"]
    order = options.get("order", 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").split() for t in texts]

    def counts(but, n):
        grams = {}
        for i, ws in enumerate(words):
            for j in range(len(ws) - n + 1) if i != but else ():
                grams[tuple(ws[j:j + n])] = grams.get(tuple(ws[j:j + n]), 0) + 1
        return grams

    for row in score_texts(docs, **options).collect():
        grams = [counts(row.doc_id, n) for n in range(1, order + 1)]
        total, want = sum(grams[0].values()), 0.0
        for j, word in enumerate(words[row.doc_id]):
            ending = [tuple(words[row.doc_id][j - n + 1:j + 1]) for n in range(1, min(order, j + 1) + 1)]
            n = max((n for n, gram in enumerate(ending, 1) if gram in grams[n - 1]), default=1)
            context = grams[n - 2][ending[n - 1][:-1]] if n > 1 else total
            want += np.log(0.4 ** (order - n) * grams[n - 1].get(ending[n - 1], 1) / context)
        assert row.log_score == pytest.approx(want), row
        assert row.n_words == len(words[row.doc_id])
    assert score_texts(docs.limit(0)).count() == 0


def test_rules_for_personal_data_match_plain_searches(spark):
    """Every address and number here is made up for the test."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(8)
    parts = ["a@b.com", "_x@c.d-e.org", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (523) 555-1055",
             "é", "😀", " ", "x", "7", "+", "-", "\n", "0" * 400, "z" * 400]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data(docs).collect():
        found = sorted((m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[row.doc_id] or "") if holds(kind, m[0]))
        assert [(s.kind, s.start, s.end) for s in row.spans if s.by_rule] == [(k, a, b) for a, _, k, b in found], texts[row.doc_id]
    assert personal_data(docs.limit(0)).count() == 0


def test_trees_add_what_the_rules_pass_over(spark):
    """Every address and number here is made up for the test."""
    rng, docs, missed, known = random.Random(4), [], {}, {}
    for i in range(1500):
        words = rng.choices(["tree", "river", "stone", "in 2024", "for 12.50", "number 5550132", "page 7,", "lot 5235550132"], k=12)
        at, number = rng.randrange(12), f"({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}"
        cue, mark = rng.choice(["phone ", "Call: ", "tel. ", "river "]), ["+1 ", "", "1 ", None][i % 4]
        if mark is not None:
            words[at] = f"{cue}{mark}{number}"
            start = len(" ".join(words[:at])) + (at > 0) + len(cue)
            (known if mark == "+1 " else missed)[i] = (start, start + len(mark + number))
        if i % 8 == 3:
            words[at] = "mail joe@localhost" if i % 16 == 3 else "mail joe@mail.example"
        docs.append((i, " ".join(words)))
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: (s.start, s.end) for i, spans in found.items() for s in spans if s.kind == "number"} == missed
    assert {i: (s.start, s.end) for i, spans in found.items() for s in spans if s.kind == "phone"} == known
    assert {docs[i][1][s.start:s.end] for i, spans in found.items() for s in spans if s.kind == "contact"} == {"joe@localhost"}


def test_places_in_a_text_with_very_many_numbers(spark):
    text = " ".join(f"n{i}" for i in range(20_000)) + " 1.2.3.4"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = [s for s in personal_data(docs).first().spans if s.by_rule]
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [("ip", "1.2.3.4")]
